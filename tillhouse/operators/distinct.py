"""Exact distinct counts for many columns with low per-task memory usage."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.operators.frames import with_labels, union_batches
from tillhouse.schemas.declare import type_family
from tillhouse.session import checkpoint, map_concurrently


def value_groups(df: DataFrame) -> DataFrame:
    """Unpivot columns of the same type and group by column index (``place``) and ``value``.

    ``frequency`` is a group's row count and ``kinds`` is its distinct count. Integers are packed
    into 64-bit bitmaps, one bit per value, so that consecutive IDs share one entry.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("place", "cell")
    )
    value_expr, distinct_expr = "cell", "1"
    if type_family(df.dtypes[0][1]) == "integer":
        value_expr = "shiftright(cell, 6)"
        distinct_expr = "bit_count(bit_or(shiftleft(1L, int(cell & 63))))"
    grouped = unpivoted.groupBy("place", F.expr(value_expr).alias("value"))
    return grouped.agg(
        F.count("*").alias("frequency"), F.expr(distinct_expr).alias("kinds")
    )


def distinct_counts(
    tables: Mapping[str, DataFrame],
    extra_aggs: Callable[[str], Sequence[Column]] = lambda family: (),
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``distinct_count`` per column of non-empty tables.

    ``extra_aggs`` maps a type family to additional aggregates over a column's ``value_groups``.

    Each (table, data type) pair runs as a separate job. As branches of a single union they would
    split the available cores, leaving each branch with a few oversized tasks.
    """

    def compute_counts(table_and_type: tuple[str, str]) -> DataFrame:
        table_name, type_name = table_and_type
        columns = [
            name for name, dtype in tables[table_name].dtypes if dtype == type_name
        ]
        groups = value_groups(tables[table_name].select(*map(quoted, columns)))
        counts = groups.groupBy("place").agg(
            F.sum("frequency").alias("row_count"),
            F.expr("sum(IF(value IS NULL, frequency, 0)) AS null_count"),
            F.expr("sum(IF(value IS NULL, 0, kinds)) AS distinct_count"),
            *extra_aggs(type_family(type_name)),
        )
        column_counts = counts.withColumn(
            "column_name", F.lit(columns)[F.col("place")]
        ).drop("place")
        return checkpoint(with_labels(column_counts, table_name=table_name))

    spark = next(iter(tables.values())).sparkSession
    table_type_pairs = dict.fromkeys(
        (name, dtype) for name, df in tables.items() for _, dtype in df.dtypes
    )
    return union_batches(map_concurrently(spark, compute_counts, table_type_pairs))
