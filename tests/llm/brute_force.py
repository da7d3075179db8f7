"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict

import tiktoken

from statloom.llm.bpe_words import SPLIT_PATTERN, read_ranks


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return (text or "").encode().lower().split()


def ngrams(items, order):
    return [
        tuple(items[start : start + order]) for start in range(len(items) - order + 1)
    ]


def removed_spans(texts, min_length):
    """Return each text's maximal byte spans that repeat earlier content. Expects texts in ID order."""
    seen, result = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        result.append([match.span() for match in re.finditer(b"\1+", duplicate_mask)])
    return result


def segments_outside_spans(text, spans):
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def tiktoken_encoder(ranks_file):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_file),
        special_tokens={},
    )
    return encoding.encode_ordinary


def mix_targets(sizes, weights, size_factor, max_copies):
    """Allocate target sizes by weight, capping each source and redistributing the excess."""
    capped = {}
    while True:
        remaining = size_factor * sum(sizes.values()) - sum(capped.values())
        total_weight = (
            sum(weights[source] for source in sizes if source not in capped) or math.inf
        )
        targets = {
            s: remaining * weights[s] / total_weight for s in sizes if s not in capped
        }
        over_cap = {
            s: max_copies * sizes[s]
            for s in targets
            if targets[s] > max_copies * sizes[s]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def backoff_scores(texts, order, backoff):
    """Return each text's unknown word count and log score, using leave-one-out n-gram counts."""
    documents = [lowercase_words(text) for text in texts]
    doc_counts = [
        Counter(g for n in range(1, order + 1) for g in ngrams(d, n)) for d in documents
    ]
    corpus_counts = Counter()
    n_corpus_words = sum(map(len, documents))
    for counts in doc_counts:
        corpus_counts.update(counts)

    def score_ngram(ngram, counts, n_other_words):
        if not ngram:
            return 1 / n_other_words
        if freq := corpus_counts[ngram] - counts[ngram]:
            history = ngram[:-1]
            return freq / (
                corpus_counts[history] - counts[history] if history else n_other_words
            )
        return backoff * score_ngram(ngram[1:], counts, n_other_words)

    result = []
    for document, counts in zip(documents, doc_counts):
        ends = range(1, len(document) + 1)
        doc_ngrams = [tuple(document[max(end - order, 0) : end]) for end in ends]
        n_other_words = max(n_corpus_words - len(document), 1)
        n_unknown = sum(corpus_counts[word,] == counts[word,] for word in document)
        result.append(
            (
                n_unknown,
                sum(
                    math.log(score_ngram(g, counts, n_other_words)) for g in doc_ngrams
                ),
            )
        )
    return result


def similarity_clusters(rows, threshold_pct=80, width=5):
    """Return (shingle count, minimum ID in its component, link count) for each (id, text) row."""
    sequences = [lowercase_words(text) for _, text in rows]
    shingle_sets = [
        set(ngrams(seq, min(width, len(seq)))) if seq else set() for seq in sequences
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    adjacency = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        union_sizes = {
            j: len(shingles) + len(shingle_sets[j]) - n for j, n in overlaps.items()
        }
        adjacency.append(
            [j for j in overlaps if 100 * overlaps[j] >= threshold_pct * union_sizes[j]]
        )

    def find_component_id(start):
        visited, frontier = {start}, {start}
        while frontier := {j for i in frontier for j in adjacency[i]} - visited:
            visited |= frontier
        return min(
            (rows[n][0] for n in visited if rows[n][0] is not None), default=None
        )

    return [
        (len(s), find_component_id(i), len(adjacency[i]))
        for i, s in enumerate(shingle_sets)
    ]


def bm25_top_k(rows, queries, k, k1=1.2, b=0.75):
    """Return the top-k (query ID, rank, document ID, score) per query by exhaustive BM25 scoring."""
    documents = [Counter(lowercase_words(text)) for _, text in rows]
    doc_freqs = Counter(term for document in documents for term in document)
    mean_length = sum(document.total() for document in documents) / len(rows)
    result = []
    for query_id, text in queries:
        terms, hits = set(lowercase_words(text)), []
        for (doc_id, _), document in zip(rows, documents):
            length_norm = k1 * (1 - b + b * document.total() / mean_length)
            term_scores = [
                math.log(
                    1 + (len(rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                * (document[term] * (k1 + 1) / (document[term] + length_norm))
                for term in terms & document.keys()
            ]
            if term_scores:
                hits.append((doc_id, math.fsum(term_scores)))
        hits.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        result += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return result


def quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = ngrams(tokens, 5)
    counts = Counter(windows)
    repeated = {
        s + n
        for s, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
