"""Helpers for creating, unioning and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.schemas.declare import Table


def literal_array(rows: Iterable[Mapping], ddl: str) -> Column:
    """Build a literal array of structs for labels, settings and other fixed-size lists."""
    return F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{ddl}>>"
    )


def literal_rows(spark: SparkSession, rows: Sequence[Mapping], ddl: str) -> DataFrame:
    """Create a DataFrame of literals that needs no Python worker. Missing values are null."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_array(rows, ddl)))


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return literal_rows(spark, [], ddl).limit(0)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def conform_to_schema(
    rows: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match the table's schema, followed by the ``keep`` columns.

    Missing columns are filled with their declared default, or null. Existing nulls are preserved.
    """
    input_cols = set(rows.columns)
    select_exprs = []
    for field in table.fields:
        default_expr = "NULL" if field.default is None else field.default
        value_expr = quoted(field.name) if field.name in input_cols else default_expr
        select_exprs.append(
            f"CAST({value_expr} AS {field.type}) AS {quoted(field.name)}"
        )
    return rows.selectExpr(*select_exprs, *keep)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
