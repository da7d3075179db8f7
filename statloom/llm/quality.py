"""Quality filtering with built-in DataFrame functions: heuristic rules and an n-gram model.

The model scores similarity to trusted documents as a log-likelihood ratio. Unigrams and bigrams
are hashed into a fixed number of buckets, over which the trusted documents and the raw corpus each
define a multinomial distribution. A document's score is the mean of
``log(trusted probability / raw probability)`` over its n-grams: about 0 or higher for text similar
to the trusted set, and clearly lower for text that is not represented in it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.corpus import (
    ROW,
    WORD_PATTERN,
    let,
    with_scalar_lookup,
    unpack_rows,
    text_or_empty,
)
from statloom.llm.scratch import checkpoint_result
from statloom.operators.joins import with_totals

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Runs of ASCII punctuation are separate tokens, so they are counted independently of words.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

_REPEAT_WINDOW_WORDS = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and model hyperparameters.

    The default ``min_log_ratio`` drops a document if its average n-gram is over a fifth less
    frequent in trusted documents than in the corpus. ``prior`` is a smoothing term added to each
    bucket's observed and expected trusted counts, so that a small trusted set does not
    over-penalize unseen words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.25
    buckets: int = 1 << 16
    prior: float = 4.0


@dataclass(frozen=True)
class QualityModel:
    """Quality rules and a single-row DataFrame holding the array of per-bucket log ratios."""

    rules: QualityRules
    log_ratios: DataFrame


def mark_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = 1_000_000
) -> DataFrame:
    """Return each ``text``, flagged as ``trusted`` if its ``doc_id`` is in ``trusted_ids``.

    If there are more than ``max_trusted`` ids, that many are sampled by hash. This bounds the
    broadcast size, so the corpus is never shuffled.
    """
    sampled_ids = (
        trusted_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    trusted_flags = F.broadcast(sampled_ids.withColumn("trusted", F.lit(True)))
    return (
        docs.select("doc_id", "text")
        .join(trusted_flags, "doc_id", "left")
        .drop("doc_id")
    )


def fit_quality_model(
    texts: DataFrame, rules: QualityRules = QualityRules()
) -> QualityModel:
    """Fit the model in one scan by counting n-grams in ``text``, overall and in ``trusted`` rows.

    To use external trusted texts, append them to the corpus. A NULL flag means untrusted, and
    duplicate rows are all counted. With no trusted text every ratio is 1, so only the base rules
    take effect.
    """
    ngrams = texts.select(
        "trusted", F.explode(_extract_ngram_features(text_or_empty())).alias("ngram")
    )
    bucket = F.pmod("ngram", F.lit(rules.buckets)).alias("id")
    count_exprs = F.count("*").alias("raw"), F.count_if("trusted").alias("trusted")
    zero_counts = texts.sparkSession.range(rules.buckets).select(
        "id", F.lit(0), F.lit(0)
    )
    counts = checkpoint_result(ngrams.groupBy(bucket).agg(*count_exprs)).union(
        zero_counts
    )

    trusted_share = counts.agg(
        F.zeroifnull(F.try_divide(F.sum("trusted"), F.sum("raw"))).alias("share")
    )
    bucket_counts = counts.groupBy("id").agg(
        *[F.sum(name).alias(name) for name in ("raw", "trusted")]
    )
    ratio = (F.col("trusted") + rules.prior) / (
        F.col("raw") * F.col("share") + rules.prior
    )
    sorted_ratios = F.sort_array(
        F.collect_list(F.struct("id", F.log(ratio).alias("log_ratio")))
    )
    return QualityModel(
        rules, with_totals(bucket_counts, trusted_share).agg(sorted_ratios["log_ratio"])
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add quality metrics to each document in one scan, without a shuffle. The new columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in a five-word window that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``log_ratio``: similarity to the trusted texts, or NULL if the text has no words;
    - ``kept``: whether the base rules pass and ``log_ratio`` is at least ``min_log_ratio``.

    NULL or empty text gets zero counts and fails. Each row is evaluated on its own text only.
    """
    output_columns = (*_COUNT_COLUMNS, "base_failed", "log_ratio", "kept")
    return unpack_rows(
        _evaluate_quality(docs, model), **{name: F.col(name) for name in output_columns}
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, unchanged."""
    return unpack_rows(_evaluate_quality(docs, model).filter("kept"))


def _evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    rules = model.rules

    def compute_metrics(text: Column, log_ratios: Column) -> Column:
        score = _mean_log_ratio(
            _extract_ngram_features(text), log_ratios, rules.buckets
        )
        return _base_counts(text, score.alias("log_ratio"))

    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    meets_min_score = F.coalesce(
        F.col("log_ratio") >= rules.min_log_ratio, F.lit(False)
    )
    return (
        with_scalar_lookup(docs, text_or_empty(), model.log_ratios, compute_metrics)
        .select(ROW, "result.*")
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("kept", ~F.col("base_failed") & meets_min_score)
    )


def _base_counts(text: Column, *extra_fields: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(_window_hashes(words), _count_repeated_words),
        )
        count_fields = [
            value.cast("long").alias(name)
            for name, value in zip(_COUNT_COLUMNS, values)
        ]
        return F.struct(*count_fields, *extra_fields)

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_counts)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return let(hashes, lambda unigrams: _ngram_hashes(unigrams, _REPEAT_WINDOW_WORDS))


def _ngram_hashes(hashes: Column, order: int) -> Column:
    first_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - (order - 1), F.lit(0))
    )
    return F.transform(
        first_hashes,
        lambda first, i: F.xxhash64(first, *[hashes[i + n] for n in range(1, order)]),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated windows. Sorting groups duplicates in O(n log n) for n words."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            neighbours = [
                F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            ]
            return item["window"].isin(neighbours)

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first start has no predecessor, and least() ignores the resulting NULL.
        increments = F.transform(
            starts,
            lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    starts = let(F.sort_array(indexed_windows), find_repeated_starts)
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(starts, count_covered_words)
    )


def _extract_ngram_features(text: Column) -> Column:
    """Return the hashes of all token unigrams and bigrams."""
    hashes = F.transform(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.xxhash64(t)
    )
    return let(hashes, lambda unigrams: F.concat(unigrams, _ngram_hashes(unigrams, 2)))


def _mean_log_ratio(ngrams: Column, log_ratios: Column, n_buckets: int) -> Column:
    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + log_ratios[F.pmod(ngram, F.lit(n_buckets))]

    return let(
        ngrams,
        lambda hashes: F.try_divide(
            F.aggregate(hashes, F.lit(0.0), add_log_ratio), F.size(hashes)
        ),
    )
