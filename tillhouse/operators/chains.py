"""Linked list ranking by pointer doubling, in O(log n) iterations for a list of length n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import checkpoint_to_parquet


def chain_positions(links: DataFrame) -> DataFrame:
    """Compute each node's position in its chain.

    ``links`` has one row per ``node`` with its ``successor`` (null at the tail) and ``is_start``.
    The result has one row per node reachable from a start node, with the 1-based ``position`` of
    its first visit. Traversal stops when it encounters a cycle.
    """
    state = links.selectExpr(
        "node", "successor AS jump", "IF(is_start, 1L, NULL) AS position"
    )
    state, stride = checkpoint_to_parquet(state), 1
    # Invariant: all positions up to `stride` are known, and `jump` points `stride` nodes ahead.
    while not state.filter(F.col("position") == stride).isEmpty():
        next_jumps = state.selectExpr("node AS jump", "jump AS longer_jump").dropna()
        doubled = lookup(state, next_jumps, "jump").selectExpr(
            "node", "longer_jump", "position"
        )
        new_positions = state.selectExpr(
            "jump AS node", f"position + {stride} AS position"
        ).dropna()
        by_node = doubled.unionByName(new_positions, allowMissingColumns=True).groupBy(
            "node"
        )
        state = by_node.agg(
            F.max("longer_jump").alias("jump"), F.min("position").alias("position")
        )
        state = checkpoint_to_parquet(state)
        stride = 2 * stride
    return state.select("node", "position").dropna()
