"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from propensa.llm.frames import checkpoint_and_cleanup, with_salted_aggregates


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component; roots get no row.

    ``pairs`` is an edge list with two non-null integer columns. The iteration count is logarithmic in the
    longest chain, and no iteration adds edges. High-degree nodes are salted, so no task holds a whole component.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = checkpoint_and_cleanup(oriented.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(
            _small_star(checkpoint_and_cleanup(_large_star(edges))).distinct()
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_salted_aggregates(
        _symmetrize_edges(edges),
        "node",
        ["other"],
        lowest=(F.min, least("node", "other")),
    )
    return with_min.filter("other > node").selectExpr("other AS high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    with_min = with_salted_aggregates(
        edges, "high", ["low"], lowest=(F.min, col("low"))
    )
    return with_min.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return nodes.filter("lowest < node AND degree > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
