"""Select the tiles of a blocked incidence matrix to multiply, and the rows each tile needs.

Each row represents a set: its ``node`` ID, its size ``n_shingles``, its number of ``copies``, and
``shared``, the ``n_shared`` shingles that also occur in other sets, ordered rarest first.

Candidates are pruned by prefix filtering: if the first shingle two sets have in common appears
late in that list, too few remain for the pair to reach the Jaccard threshold. Each prefix shingle
therefore becomes a *probe* that records the maximum size of a matching set. A row is compared with
another block only if that block has a probe for the same shingle within the size bounds.

Each tile aggregates its overlaps locally and returns one row per set, so pairs are never emitted.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.numbers import integer_divide, quantile_position
from statloom.llm.arrays import list_lengths
from statloom.llm.components import find_connected_components
from statloom.llm.overlap_tiles import find_component_roots, count_overlaps
from statloom.llm.scratch import ScratchSpace
from statloom.operators.ordering import running_totals
from statloom.session import task_count

_CANDIDATE_BLOCK_COLUMNS = ("other", "smallest", "farthest")


@dataclass(frozen=True)
class BlockedProduct:
    """Blocked similarity join with a Jaccard threshold, block size limits and scratch storage."""

    share: Fraction
    block_rows: int
    block_entries: int
    scratch: ScratchSpace

    def with_blocks(self, df: DataFrame, order: Column) -> DataFrame:
        """Assign each row an ``offset`` and a ``block``, ordered by the unique key ``order``."""
        row_weight = F.greatest(
            "n_shared", F.lit(self.block_entries // self.block_rows)
        )
        totals = running_totals(
            df.withColumns({"place": order, "load": row_weight}), "place", ["load"]
        )
        offset = F.col("cumulative_load") - F.col("load")
        block = integer_divide(offset, self.block_entries)
        return totals.select(*df.columns, offset.alias("offset"), block.alias("block"))

    def all_links(self, matrix: DataFrame) -> DataFrame:
        """Return the ``links`` count and local ``root`` of each ``node`` in every candidate tile.

        A cluster of near-duplicates that spans n blocks requires n * n / 2 tiles.
        """
        probes = self._probes(matrix)
        return self._multiply(
            matrix,
            probes.join(self.scratch.store(_candidate_blocks(probes)), "shingle"),
        )

    def roots(self, matrix: DataFrame) -> DataFrame:
        """Return connected component roots, skipping tiles that cannot merge components.

        The first pass compares each block that has a probe for a shingle with only the next such
        block, which connects a cluster of near-duplicates in linear time. The second pass only
        needs to compare rows that are still in different components.
        """
        probes = self._probes(matrix)
        candidate_blocks = self.scratch.store(_candidate_blocks(probes))
        window = Window.partitionBy("shingle").orderBy("other")
        candidate = F.struct(*_CANDIDATE_BLOCK_COLUMNS)
        neighbors = F.array(
            F.lag(candidate).over(window), F.lead(candidate).over(window)
        ).alias("sides")
        adjacent_blocks = candidate_blocks.select(
            "shingle", F.col("other").alias("block"), neighbors
        )
        candidates = probes.join(adjacent_blocks, ["shingle", "block"]).select(
            "*", F.inline("sides")
        )
        roots = find_connected_components(
            self._multiply(matrix, candidates), self.scratch
        )

        frequent_shingles = (
            candidate_blocks.groupBy("shingle")
            .count()
            .filter(F.col("count") > 2)
            .select("shingle")
        )
        if (frequent_shingles := self.scratch.store(frequent_shingles)).isEmpty():
            return roots
        unresolved_probes = self._contested(
            probes.join(frequent_shingles, "shingle", "semi"), roots
        )
        if unresolved_probes.isEmpty():
            return roots
        cross_component_edges = self._links_across(matrix, unresolved_probes).select(
            *roots.columns
        )
        return find_connected_components(
            roots.union(cross_component_edges), self.scratch
        )

    def _probes(self, matrix: DataFrame) -> DataFrame:
        size = F.col("n_shingles")
        n_shared = F.col("n_shared")
        prefix = F.slice(
            "shared", 1, n_shared - quantile_position(size, self.share) + 1
        )
        # A match requires Jaccard similarity overlap / (size + other size - overlap) >= share.
        numerator, denominator = self.share.as_integer_ratio()
        max_size = (
            integer_divide(
                (n_shared - F.col("skipped")) * (numerator + denominator), numerator
            )
            - size
        )
        probes = matrix.select("*", F.posexplode(prefix).alias("skipped", "shingle"))
        return probes.select(
            "node", "block", "n_shingles", "shingle", max_size.alias("reach")
        )

    def _contested(self, probes: DataFrame, roots: DataFrame) -> DataFrame:
        """Return probes whose shingle spans components, flagging those outside the largest as ``minor``."""
        labeled_probes = probes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        largest_component = F.max_by("root", F.struct("count", "root")).alias("largest")
        by_shingle = (
            labeled_probes.groupBy("shingle", "root").count().groupBy("shingle")
        )
        split_shingles = by_shingle.agg(
            largest_component, F.count("*").alias("parties")
        ).filter(F.col("parties") > 1)
        unresolved_probes = labeled_probes.join(
            self.scratch.store(split_shingles), "shingle"
        )
        return self.scratch.store(
            unresolved_probes.withColumn("minor", F.col("root") != F.col("largest"))
        )

    def _links_across(
        self, matrix: DataFrame, unresolved_probes: DataFrame
    ) -> DataFrame:
        """Find edges between components.

        Rows flagged ``minor`` are grouped into their own blocks, so a large component is compared
        with only those few blocks.
        """
        nodes = unresolved_probes.groupBy("node").agg(F.max("minor").alias("minor"))
        node_sizes = nodes.join(matrix.select("node", "n_shared"), "node")
        blocks = self.with_blocks(node_sizes, F.struct("minor", "node")).select(
            "node", "block"
        )
        blocks = self.scratch.store(blocks)
        matrix, probes = (
            df.drop("block").join(blocks, "node") for df in (matrix, unresolved_probes)
        )
        # Candidate blocks flagged minor join with all probes; the rest join only with minor probes.
        join_key = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("minor"))))
        candidate_blocks = self.scratch.store(
            _candidate_blocks(probes, "minor").withColumn("minor", join_key)
        )
        return self._multiply(
            matrix, probes.join(candidate_blocks, ["shingle", "minor"])
        )

    def _multiply(self, matrix: DataFrame, candidates: DataFrame) -> DataFrame:
        """Multiply each block with itself, and each probe's row with its candidate blocks."""
        share = self.share

        def multiply_tile(tile: pa.Table) -> pa.Table:
            return _compute_tile_edges(
                tile.sort_by([("block", "ascending"), ("node", "ascending")]), share
            )

        within_bounds = (F.col("smallest") <= F.col("reach")) & (
            F.col("n_shingles") <= F.col("farthest")
        )
        cross_block = candidates.filter(
            within_bounds & (F.col("other") != F.col("block"))
        ).select("node", "other")
        assignments = cross_block.distinct().union(matrix.select("node", "block"))
        tile_keys = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        tile_rows = matrix.join(assignments, "node").withColumns(tile_keys)
        tiles = tile_rows.select(
            *tile_keys, "node", "block", "n_shingles", "copies", "shared"
        )
        grouped_tiles = tiles.repartition(
            task_count(matrix.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        return self.scratch.store(
            grouped_tiles.applyInArrow(
                multiply_tile, "node long, root long, links long"
            )
        )


def _candidate_blocks(probes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the widest probe size bounds for each shingle and block (aliased as ``other``)."""
    groups = probes.groupBy("shingle", *extra_keys, F.col("block").alias("other"))
    return groups.agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    )


def _compute_tile_edges(tile: pa.Table, share: Fraction) -> pa.Table:
    nodes, blocks, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "block", "n_shingles", "copies")
    )
    left = slice(0, np.searchsorted(blocks, tile["low"][0].as_py(), "right"))
    right = slice(np.searchsorted(blocks, tile["high"][0].as_py()), len(nodes))
    shared = tile["shared"].combine_chunks()
    row_indices = np.arange(len(nodes))
    shingles = shared.flatten().to_numpy().view(np.uint64)
    overlaps = count_overlaps(shingles, list_lengths(shared), left, right)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    adjacency = overlaps * share.denominator >= union_sizes * share.numerator
    adjacency &= row_indices[left, None] < row_indices[right]
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    roots = find_component_roots(len(nodes), src, dst + right.start)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts})
