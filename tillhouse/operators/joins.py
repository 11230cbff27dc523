"""Many-to-one joins that tolerate skewed keys on the larger side.

These joins do not force a broadcast. Spark broadcasts the smaller side only when its measured size
is small enough. Otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed
partitions across tasks. AQE only does this if both inputs come directly from a shuffle and no
downstream step relies on the join's partitioning. These functions guarantee both conditions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas.declare import TIMESTAMP

# 500,000 keys produce a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000

type Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def _forget_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Rewrite ``key`` as an equivalent expression so the planner does not reuse a shuffle on it."""
    return rows.withColumn(key, F.expr(f"greatest({key}, {key})"))


def skew_join(
    rows: DataFrame, other: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Perform an equi-join with a plan that lets AQE split skewed partitions."""
    join_keys = key_list(on)
    joined = rows.join(_forget_partitioning(other, join_keys[0]), join_keys, how)
    return _forget_partitioning(joined, join_keys[0])


def lookup(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Left join ``table``, which must have unique keys. Its columns are null for unmatched rows."""
    return skew_join(rows, table, on, "left")


def flag_matches(
    rows: DataFrame, table: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``table``."""
    distinct_keys = (
        table.select(*key_list(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(rows, distinct_keys, on).withColumn(flag_col, F.isnotnull(flag_col))


def matching(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key exists in ``table``, which must have unique keys (left semi join)."""
    return skew_join(rows, table.select(*key_list(on)), on, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Return rows whose key is null or missing from ``table``, which must have unique keys."""
    return skew_join(rows, table.select(*key_list(on)), on, "left_anti")


def filter_new_rows(batch: DataFrame, existing: DataFrame, on: Keys) -> DataFrame:
    """Apply ``anti_join`` to a batch with unique keys and a potentially much larger table.

    Existing keys are first filtered to those in the batch. A small batch is then broadcast, and
    the existing table is scanned but never shuffled.
    """
    return anti_join(batch, matching(existing.select(*key_list(on)), batch, on), on)


def range_predicates(batch: DataFrame, *columns: str) -> list[Column]:
    """Build a BETWEEN predicate for each column from the batch's minimum and maximum.

    Filtering a stored table with it before joining on that column preserves all matches. When IDs
    increase over time, data skipping limits the scan to the most recent files.
    """
    min_max = batch.agg(
        *(F.array(F.min(name), F.max(name)) for name in columns)
    ).first()
    return [F.col(name).between(*bounds) for name, bounds in zip(columns, min_max)]


def time_bounds(
    batch: DataFrame, column: str, margin: timedelta = timedelta()
) -> list[Column]:
    """Return the batch's min and max timestamps as literals, padded by ``margin`` on each side."""
    min_max = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    start, end = (F.lit(text).cast(TIMESTAMP) for text in min_max)
    return [start - F.lit(margin), end + F.lit(margin)]


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a materialized table of keys and add a broadcast hint if it is small enough."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_ROWS else keys_df
