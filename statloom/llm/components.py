"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The two steps alternately redirect edges to smaller nodes, without adding edges, until every
component is a star. Node degrees are computed before each join to spread hot keys across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.scratch import ScratchSpace
from statloom.operators.joins import lookup_join


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges are undirected, with endpoints in the ``node`` and ``root`` columns. Nodes that are their
    own root are omitted from the result.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = scratch.store(
        edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()
    )
    while not _is_star_forest(
        node_stats := scratch.store(_summarize_neighbours(edges))
    ):
        edges = scratch.store(_large_star(edges, node_stats))
        edges = scratch.store(_small_star(edges, scratch))
    return edges


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Count each node's ``smaller`` and ``larger`` neighbours and find the ``least`` smaller one."""
    to_smaller = F.struct("node", F.col("root").alias("below"))
    to_larger = F.struct(
        F.col("root").alias("node"), F.lit(None).cast("long").alias("below")
    )
    return (
        edges.select(F.inline(F.array(to_smaller, to_larger)))
        .groupBy("node")
        .agg(
            F.count("below").alias("smaller"),
            F.count_if(F.isnull("below")).alias("larger"),
            F.min("below").alias("least"),
        )
    )


def _is_star_forest(node_stats: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    return node_stats.filter(F.col("smaller") + F.sign("larger") > 1).isEmpty()


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's minimum neighbour, if it is smaller."""
    roots = node_stats.filter(F.col("larger") > 0).select(
        F.col("node").alias("root"), "larger", "least"
    )
    joined = lookup_join(edges, roots, ["root"], "larger")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    node_stats = edges.groupBy("node").agg(
        F.count("*").alias("smaller"), F.min("root").alias("least")
    )
    joined = lookup_join(edges, scratch.store(node_stats), ["node"], "smaller")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source_node, "least").toDF("node", "root").distinct()
