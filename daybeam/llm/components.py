"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.llm.groups import with_group_aggregates
from daybeam.session import materialized


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has exactly one neighbour."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(F.min("other").alias("least"), F.count("*").alias("n"))
    return node_stats.filter("least < node AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], {"least": F.min("other")}, "other"
    )
    return with_min.filter("other > node").selectExpr(
        "other AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, ["high"], {"least": F.min("low")}, "low")
    return with_min.selectExpr("if(low = least, high, low) AS high", "least AS low")


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, the component's minimum node, which has no row itself.

    The edge count never grows, and the number of iterations is roughly logarithmic in the longest
    path. Each iteration is checkpointed to shared storage, so losing an executor costs at most one
    iteration.
    """
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    edges = materialized(edges.select(*endpoints).filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS component")
