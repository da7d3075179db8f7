"""Stupid-backoff scores (Brants et al., "Large language models in machine translation", 2007).

Corpus-wide n-gram counts are aggregated into hash-partitioned tables and joined to each document's
n-grams. The per-word log scores are then summed per document.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.arrays import parent_indices, concat_ranges
from statloom.llm.corpus import KEY, join_results_to_rows, unpack_rows
from statloom.llm.count_tables import NgramCounts, Ngrams, map_with_counts
from statloom.llm.scratch import checkpoint_result, scratch_space
from statloom.llm.word_blocks import (
    KEY_FIELDS,
    WordBlock,
    corpus_size,
    build_word_blocks,
)


def with_lm_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score each document using leave-one-out n-gram counts from all other rows.

    Words are split on ASCII whitespace with A-Z lowercased. A word's score is the count of its
    longest known n-gram divided by the count of that n-gram's context, multiplied by ``backoff``
    for each context word dropped. A word found in no other row backs off once more, to a count
    of 1. A document's own n-grams are excluded because it would otherwise always predict itself.

    Adds ``n_words``, ``n_unknown`` (words found in no other row), ``log_score`` (the sum of the
    natural log scores) and ``perplexity``, which is ``exp(-log_score / n_words)``. A text with no
    words gets 0, 0, 0 and NULL. Duplicate rows count toward each other's scores, like other copies.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order is at least 1, and the backoff lies above 0 and up to 1."
        )
    with scratch_space(docs.sparkSession) as scratch:
        blocks = scratch.store(build_word_blocks(docs))
        _, n_words = corpus_size(blocks)
        scored = map_with_counts(
            blocks,
            partial(_extract_ngrams, order=order),
            partial(_score_block, order=order, backoff=backoff, corpus_words=n_words),
            f"{KEY_FIELDS}, n_words long, n_unknown long, log_score double",
            max_ngrams=order * n_words,
            passes=order,
            scratch=scratch,
        )
        scores = checkpoint_result(scored.dropDuplicates(list(KEY)))
    return unpack_rows(
        join_results_to_rows(docs, scores),
        **{name: F.col(name) for name in ("n_words", "n_unknown", "log_score")},
        perplexity=F.exp(-F.try_divide("log_score", "n_words")),
    )


def _extract_ngrams(block: WordBlock, order: int) -> Ngrams:
    """Return a block's unigrams, then its bigrams, and so on up to ``order``."""
    positions = concat_ranges(0, block.lengths)
    doc_indices = parent_indices(block.lengths)
    hashes = [
        ngrams[positions >= context_len]
        for context_len, ngrams in enumerate(block.ngrams(order))
    ]
    ngram_docs = [doc_indices[positions >= context_len] for context_len in range(order)]
    return Ngrams(np.concatenate(hashes), np.concatenate(ngram_docs))


def _score_block(
    block: WordBlock,
    _: Ngrams,
    counts: NgramCounts,
    order: int,
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    positions = concat_ranges(0, block.lengths)
    doc_indices = parent_indices(block.lengths)
    context_counts = np.maximum(corpus_words - block.lengths, 1)[doc_indices]
    log_scores, offset = -np.log(context_counts), 0
    for context_len in range(order):
        has_context = positions >= context_len
        order_slice = slice(offset, offset + np.count_nonzero(has_context))
        other_doc_counts = np.zeros(len(doc_indices), np.int64)
        other_doc_counts[has_context] = (
            counts.in_corpus[order_slice] - counts.in_document[order_slice]
        )
        is_known = other_doc_counts > 0
        log_scores[has_context] += math.log(backoff)
        log_scores[is_known] = np.log(
            other_doc_counts[is_known] / context_counts[is_known]
        )
        context_counts = np.roll(other_doc_counts, 1)
        offset = order_slice.stop
    is_oov = (counts.in_corpus == counts.in_document)[: len(doc_indices)]
    return pa.table(
        {
            **block.keys,
            "n_words": block.lengths,
            "n_unknown": np.bincount(doc_indices[is_oov], minlength=len(block.lengths)),
            "log_score": np.bincount(
                doc_indices, log_scores, len(block.lengths)
            ).astype(float),
        }
    )
