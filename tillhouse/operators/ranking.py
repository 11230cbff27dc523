"""Deduplication, ranking and row numbering without shuffling a whole table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.joins import Keys, key_list
from tillhouse.session import checkpoint

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _deduplicate_by_key(
    rows: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName], agg_func
) -> DataFrame:
    keys = key_list(keys)
    selected_row = agg_func(F.struct(*rows.drop(*keys).columns), F.struct(*order_by))
    return (
        rows.groupBy(*keys)
        .agg(selected_row.alias("_chosen"))
        .select(*keys, "_chosen.*")
    )


def first_per_key(
    rows: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with nulls sorting first.

    Each task partially aggregates its rows before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorting first."""
    return _deduplicate_by_key(rows, keys, order_by, F.max_by)


def top_per_group(
    rows: DataFrame, group_by: Keys, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``limit``
    rows even for a skewed group.
    """
    window = Window.partitionBy(*key_list(group_by)).orderBy(*order_by)
    return rows.withColumn("position", F.row_number().over(window)).filter(
        f"position <= {limit}"
    )


def _range_partition(
    rows: DataFrame, group_by: list[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows into evenly sized range partitions. A large group spans multiple partitions.

    Partition boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    sort_columns = [*group_by, *order_by]
    helper_columns = {
        "_group": F.struct(*group_by or [F.lit(0)]),
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return checkpoint(sorted_df.withColumns(helper_columns))


def _add_partition_offsets(
    df: DataFrame, weight: Column, local_total: Column, output_column: str
) -> DataFrame:
    """Offset each partition-local running total by its group's total from preceding partitions."""
    preceding_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        df.groupBy("_group", "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_group",
            "_slice",
            F.sum("_weight").over(preceding_window).alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    # At most one group crosses each partition boundary, so there are fewer offsets than partitions.
    return (
        df.withColumn(output_column, local_total)
        .join(F.broadcast(offsets_df), ["_group", "_slice"], "left")
        .withColumn(output_column, F.col(output_column) + null_to_zero("_carried"))
        .drop("_group", "_slice", "_row", "_carried")
    )


def running_total(
    rows: DataFrame,
    group_by: Keys,
    order_by: Sequence[ColumnOrName],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row."""
    window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    local_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _add_partition_offsets(
        _range_partition(rows, key_list(group_by), order_by),
        weight,
        local_total,
        output_column,
    )


def number_rows(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    group_by: Keys = (),
) -> DataFrame:
    """Add a 1-based bigint row number in the given order, restarting for each group."""
    if group_by:
        return running_total(rows, group_by, order_by, F.lit(1), output_column)
    local_row_number = F.col("_row").bitwiseAND(_ROW_INDEX_MASK) + 1
    return _add_partition_offsets(
        _range_partition(rows, [], order_by), F.lit(1), local_row_number, output_column
    )


def counts_below(rows: DataFrame, group_by: Keys, value_column: str) -> DataFrame:
    """For each group and distinct value, count the rows with a strictly lower value as ``below``.

    Joining the result back gives ranks and percentiles that are equal for tied values.
    """
    counts_df = rows.groupBy(*key_list(group_by), value_column).agg(
        F.count("*").alias("_rows")
    )
    cumulative_df = running_total(
        counts_df, group_by, [value_column], F.col("_rows"), "_through"
    )
    return cumulative_df.selectExpr(
        *key_list(group_by), value_column, "_through - _rows AS below"
    )
