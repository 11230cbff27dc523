"""Connected components for graphs of arbitrary size and topology.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, long paths shrink geometrically, and
a node's neighbours are only aggregated, never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import checkpoint_narrow_to_parquet


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    endpoints = F.explode(F.array("high", "low")).alias("high")
    joined = lookup(edges, _min_neighbours(edges), "high")
    return (
        joined.select(endpoints, F.col("least").alias("low"))
        .filter("high != low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    is_unconverged = F.expr("bool_or(side = 'high') AND count(*) > 1").alias("tangled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("tangled").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (``node``, ``root``) rows, where the root is the component's minimum node.

    Roots and isolated nodes are omitted.
    """
    oriented_edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = checkpoint_narrow_to_parquet(
        oriented_edges.filter("high != low").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_narrow_to_parquet(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")
