"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_WORDS_CTE = rf"""
    split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    words AS (
        SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
            unnest(words) AS word
        FROM split
    )
"""

SIMILAR_DOCUMENT_LINKS = f"""
    WITH RECURSIVE {_WORDS_CTE},
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER last_five AS shingle
        FROM words
        WINDOW last_five AS (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
        QUALIFY place >= least(n_words, 5)
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
        )
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS member FROM documents
        UNION
        SELECT doc_id, other FROM reached JOIN links ON one = member
    )
    SELECT doc_id, n_shingles, min(member) AS component_id,
        (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

SIMILAR_DOCUMENTS = (
    f"SELECT doc_id, n_shingles, component_id FROM ({SIMILAR_DOCUMENT_LINKS})"
)

LANGUAGE_MODEL_SCORES = f"""
    WITH {_WORDS_CTE},
    ngrams AS (
        SELECT *, lag(word) OVER text || ' ' || word AS pair,
            lag(word, 2) OVER text || ' ' || lag(word) OVER text || ' ' || word AS triple
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ),
    elsewhere AS (
        SELECT doc_id, place, greatest(count(*) OVER () - n_words, 1) AS others,
            count(word) OVER (PARTITION BY word)
                - count(word) OVER (PARTITION BY word, doc_id) AS singles,
            count(pair) OVER (PARTITION BY pair)
                - count(pair) OVER (PARTITION BY pair, doc_id) AS pairs,
            count(triple) OVER (PARTITION BY triple)
                - count(triple) OVER (PARTITION BY triple, doc_id) AS triples
        FROM ngrams
    ),
    scores AS (
        SELECT doc_id, singles, CASE
            WHEN triples > 0 THEN triples / lag(pairs) OVER text
            WHEN pairs > 0 THEN pow(0.4, least(place, 3) - 2) * pairs / lag(singles) OVER text
            WHEN singles > 0 THEN pow(0.4, least(place, 3) - 1) * singles / others
            ELSE pow(0.4, least(place, 3)) / others
        END AS score
        FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
    SELECT doc_id, count(score) AS n_words, count(*) FILTER (singles = 0) AS n_unknown,
        coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
    FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""

BEST_MATCHES = f"""
    WITH {_WORDS_CTE},
    postings AS (SELECT doc_id, word, n_words, count(*) AS uses FROM words GROUP BY ALL),
    impacts AS MATERIALIZED (
        SELECT doc_id, word,
            ln(1 + ((SELECT count(*) FROM documents) - holders + 0.5e0) / (holders + 0.5e0))
            * uses * 2.2e0
            / (uses + 1.2e0 * (0.25e0 + 0.75e0 * n_words / (SELECT avg(len(words)) FROM split)))
            AS impact
        FROM (SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM postings)
    ),
    scores AS (
        SELECT asking.doc_id AS query_id, found.doc_id,
            sum(ceil(found.impact * pow(2, 28))) / pow(2, 28) AS score
        FROM impacts asking JOIN impacts found USING (word)
        WHERE asking.doc_id % 20 = 0 GROUP BY ALL
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::int AS rank,
        doc_id, score
    FROM scores QUALIFY rank <= 10
"""
