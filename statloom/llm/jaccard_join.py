"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

With one row per document and one column per shingle, the pairwise overlaps are the incidence
matrix times its transpose. Bounds derived from the set sizes prune nearly all of that product
without false negatives:

- A shingle unique to one document adds no overlap. Documents with too few shared ones cannot link.
- Documents with identical sets are deduplicated into one row, so duplicates add no comparisons.
- Rows are sorted to cluster similar sets, then split into blocks of bounded size. A row enters a
  tile only if the other block has a row of compatible size (length filter) that contains one of
  its rarest shingles (prefix filter).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.numbers import to_exact_fraction
from statloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix_hashes,
)
from statloom.llm.blocked_product import BlockedProduct
from statloom.llm.components import find_connected_components
from statloom.llm.corpus import (
    ID,
    KEY,
    ROW,
    join_results_to_rows,
    select_with_key,
    restore_doc_id,
    pack_row,
    unpack_rows,
)
from statloom.llm.count_tables import NgramCounts, Ngrams, map_with_counts
from statloom.llm.scratch import ScratchSpace, checkpoint_result, scratch_space
from statloom.llm.word_blocks import (
    KEY_FIELDS,
    WordBlock,
    corpus_size,
    build_word_blocks,
)
from statloom.operators.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle width and matrix block size limits.

    A document's set holds its distinct sequences of ``shingle_words`` words, split on ASCII
    whitespace with A-Z lowercased. A shorter document has a single shingle of all its words. The
    block limits bound task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_rows: int = 512
    block_entries: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold lies above 0 and up to 1, and a shingle has a word."
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction."""
        return to_exact_fraction(self.threshold)


def with_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the smallest id in the row's connected component, or NULL if all are NULL.
    ``n_links`` counts the other rows it links to, including its duplicates. Counting requires
    comparing every pair of distinct texts in a group, which finding the groups alone does not.
    A text that is NULL or has no words has no shingles or links and uses its own id.
    """
    rows = join_results_to_rows(
        docs, _find_duplicate_groups(docs, similarity, count_links)
    )
    component_id = F.coalesce(restore_doc_id(F.col("first")[ID]), F.col(ROW)["doc_id"])
    link_columns = {"n_links": F.zeroifnull("n_links")} if count_links else {}
    return unpack_rows(
        rows, n_shingles=F.col("n_shingles"), component_id=component_id, **link_columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``with_similar_groups``.

    Ties are broken by the smaller text hash, then by the other columns compared as a string. A
    document with no words forms its own group, so only its duplicate rows are dropped.
    """
    groups = _find_duplicate_groups(docs, similarity, count_links=False)
    duplicate_keys = groups.filter(F.col("first") != F.struct(*KEY)).select(*KEY)
    tiebreaker = F.struct(
        *[F.col(ROW)[name] for name in docs.columns if name != "text"]
    )
    rows_by_key = select_with_key(docs, pack_row()).groupBy(*KEY)
    deduplicated = rows_by_key.agg(F.min_by(ROW, tiebreaker.cast("string")).alias(ROW))
    return unpack_rows(deduplicated.join(duplicate_keys, list(KEY), "anti"))


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return ``n_shingles``, the group's ``first`` key and optionally ``n_links`` for each key."""
    with scratch_space(docs.sparkSession) as scratch:
        block_limits = similarity.block_rows, similarity.block_entries
        product = BlockedProduct(similarity.share, *block_limits, scratch)
        shingle_sets = _build_shingle_sets(docs, similarity, scratch)
        matrix = scratch.store(
            _build_matrix_rows(shingle_sets.filter(F.col("n_shared") > 0), product)
        )
        nodes = matrix.select("node", "set_id", "first", "copies")
        if count_links:
            links = product.all_links(matrix)
            roots = find_connected_components(links, scratch)
            nodes = nodes.join(
                links.groupBy("node").agg(F.sum("links").alias("n_links")), "node"
            )
            nodes = nodes.withColumn("n_links", F.col("n_links") + F.col("copies") - 1)
        else:
            roots = product.roots(matrix)

        set_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        return checkpoint_result(
            _assign_groups_to_docs(
                shingle_sets, scratch.store(set_roots.drop("node")), scratch
            )
        )


def _assign_groups_to_docs(
    shingle_sets: DataFrame, set_roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Propagate each group's ``first`` key to its shingle sets, then to their documents.

    To handle skew, large groups and heavily duplicated sets are spread across tasks based on their
    counts. Documents that cannot link, including all those with no words, bypass both joins.
    """
    groups = set_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("sets")
    )
    set_groups = lookup_join(
        set_roots.drop("first"), scratch.store(groups), ["root"], "sets"
    )
    set_groups = scratch.store(set_groups.drop("root", "sets"))
    is_candidate = F.col("n_shared") > 0
    candidates = shingle_sets.filter(is_candidate).select(*KEY, "n_shingles", "set_id")
    grouped = lookup_join(candidates, set_groups, ["set_id"], "copies").drop(
        "set_id", "copies"
    )
    singletons = shingle_sets.filter(~is_candidate).select(
        *KEY, "n_shingles", F.struct(*KEY).alias("first")
    )
    return grouped.unionByName(singletons, allowMissingColumns=True).distinct()


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    with scratch_space(docs.sparkSession) as count_scratch:
        blocks = count_scratch.store(build_word_blocks(docs))
        shingle_sets = map_with_counts(
            blocks,
            partial(_extract_shingles, width=similarity.shingle_words),
            partial(_summarize_shingle_sets, share=similarity.share),
            f"{KEY_FIELDS}, set_id binary, n_shingles long, n_shared long, shared array<long>",
            max_ngrams=corpus_size(blocks)[1],
            passes=2,
            scratch=count_scratch,
        )
        return scratch.store(shingle_sets.withColumn("min_hash", F.array_min("shared")))


def _extract_shingles(block: WordBlock, width: int) -> Ngrams:
    doc_indices = parent_indices(block.lengths)
    widths = np.minimum(block.lengths, width)[doc_indices]
    hashes = np.empty(len(doc_indices), np.uint64)
    for order, ngrams in enumerate(block.ngrams(width), 1):
        np.copyto(hashes, ngrams, where=widths == order)
    is_complete = concat_ranges(1, block.lengths) >= widths
    return Ngrams(hashes[is_complete], doc_indices[is_complete])


def _summarize_shingle_sets(
    block: WordBlock, shingles: Ngrams, counts: NgramCounts, share: Fraction
) -> pa.Table:
    """Return each set's size, 128-bit hash and, if it can link, shared shingles (rarest first)."""
    hashes = shingles.hashes[counts.is_first]
    doc_indices = shingles.docs[counts.is_first]
    totals = counts.in_corpus[counts.is_first]
    n_docs = len(block.lengths)
    set_sizes = np.bincount(doc_indices, minlength=n_docs)
    set_ids = np.zeros((2, n_docs), np.uint64)
    np.add.at(set_ids[0], doc_indices, mix_hashes(hashes))
    np.add.at(set_ids[1], doc_indices, mix_hashes(mix_hashes(hashes)))

    is_shared = totals > counts.in_document[counts.is_first]
    n_shared = np.bincount(doc_indices[is_shared], minlength=n_docs)
    n_shared[n_shared * share.denominator < set_sizes * share.numerator] = 0
    selected = np.flatnonzero(is_shared & (n_shared > 0)[doc_indices])
    selected = selected[np.argsort(hashes[selected])]
    selected = selected[np.lexsort((totals[selected], doc_indices[selected]))]
    return pa.table(
        {
            **block.keys,
            "set_id": to_binary_array(set_ids.T.ravel(), 2 * np.arange(n_docs + 1)),
            "n_shingles": set_sizes,
            "n_shared": n_shared,
            "shared": to_list_array(
                hashes[selected].view(np.int64), lengths_to_offsets(n_shared)
            ),
        }
    )


def _build_matrix_rows(shingle_sets: DataFrame, product: BlockedProduct) -> DataFrame:
    """Build one row per distinct shingle set, with a unique ``node`` id and its ``block``.

    Similar sets usually share their minimum hash, so sorting by it colocates them in one block.
    """
    distinct_sets = shingle_sets.groupBy(
        "set_id", "min_hash", "n_shingles", "n_shared"
    ).agg(F.count("*").alias("copies"), F.min(F.struct(*KEY)).alias("first"))
    block_assignments = product.with_blocks(
        distinct_sets, F.struct("min_hash", "n_shingles", "set_id")
    )
    entries = shingle_sets.select("set_id", "shared").dropDuplicates(["set_id"])
    return entries.join(block_assignments.withColumnRenamed("offset", "node"), "set_id")
