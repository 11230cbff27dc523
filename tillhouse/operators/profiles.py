"""Table profiling: row counts, null counts, distinct counts, frequent values and previews."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.operators.distinct import distinct_counts
from tillhouse.operators.frames import with_labels, literal_rows, union_batches
from tillhouse.operators.ranking import number_rows
from tillhouse.schemas.declare import type_family
from tillhouse.session import map_concurrently

log = logging.getLogger(__name__)

type Tables = Mapping[str, DataFrame]

CATEGORICAL = ("text", "boolean")
MAX_LISTED_VALUES = 9
# 2**14 HLL registers give a standard error of 0.8%. The quantile accuracy bounds rank error to 0.05%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000
_COLUMN_KEY = ["table_name", "column_name"]


def table_counts(
    spark: SparkSession,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Return row and column counts for each table. Unreadable tables get status 'error'."""

    def count_table(name: str) -> dict:
        try:
            df = read_table(name)
            shape = {"row_count": df.count(), "column_count": len(df.columns)}
        except (PySparkException, Py4JJavaError) as exc:
            log.warning("Cannot read table %s: %s", name, str(exc).splitlines()[0])
            return {"table_name": name, "status": "error"}
        return {"table_name": name, "status": "success", **shape}

    schema = "table_name string, status string, row_count bigint, column_count int"
    return literal_rows(
        spark, map_concurrently(spark, count_table, table_names), schema
    )


def columns_by_family(df: DataFrame, families: Collection[str]) -> list[str]:
    """Return the names of the columns in the given type families."""
    return [name for name, dtype in df.dtypes if type_family(dtype) in families]


def column_list(tables: Tables) -> DataFrame:
    """Return each column's position and type family from the schema, without reading data."""
    spark = next(iter(tables.values())).sparkSession
    columns = [
        dict(
            table_name=table,
            column_name=name,
            position=position,
            type_family=type_family(dtype),
        )
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    schema = "table_name string, column_name string, position int, type_family string"
    return literal_rows(spark, columns, schema)


def frequencies(tables: Tables) -> DataFrame:
    """Return value counts per column, with ``value`` as a string and nulls flagged by ``is_null``.

    Columns of the same type are aggregated together in their native type, so only distinct values
    are cast to string.
    """
    unpivoted_by_type = defaultdict(list)
    for table, df in tables.items():
        for type_name in dict.fromkeys(dtype for _, dtype in df.dtypes):
            columns = [quoted(name) for name, dtype in df.dtypes if dtype == type_name]
            unpivoted_df = df.unpivot([], columns, "column_name", "value")
            unpivoted_by_type[type_name].append(
                with_labels(unpivoted_df, table_name=table)
            )
    return union_batches(
        union_batches(unpivoted_dfs)
        .groupBy(*_COLUMN_KEY, "value")
        .agg(F.count("*").alias("frequency"))
        .selectExpr(
            *_COLUMN_KEY,
            "string(value) AS value",
            "value IS NULL AS is_null",
            "frequency",
        )
        for unpivoted_dfs in unpivoted_by_type.values()
    )


def _select_categorical(tables: Tables) -> Tables:
    return {
        table: df.select(*map(quoted, columns_by_family(df, CATEGORICAL)))
        for table, df in tables.items()
    }


def null_counts(df: DataFrame) -> DataFrame:
    """Return null counts for columns that contain nulls, in one scan without shuffling the data."""
    columns = [quoted(name) for name in df.columns]
    counts_df = df.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in columns)
    )
    return counts_df.unpivot([], columns, "column_name", "null_count").filter(
        "null_count > 0"
    )


def _value_list(family: str) -> list[Column]:
    if family not in CATEGORICAL:
        return [F.lit(None).cast("string").alias("value_list")]
    # Use a frequent-items sketch as a bounded-size set. It is exact until it reaches capacity, and
    # its result is only used for columns whose cardinality is well below that capacity.
    top_k_sql = (
        f"approx_top_k(string(value), {MAX_LISTED_VALUES}, {4 * MAX_LISTED_VALUES})"
    )
    values = F.sort_array(
        F.expr(f"{top_k_sql} FILTER (WHERE value IS NOT NULL)")["item"]
    )
    is_low_cardinality = F.count("value").between(1, MAX_LISTED_VALUES)
    return [F.when(is_low_cardinality, F.array_join(values, "|")).alias("value_list")]


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's type, row count, null count and exact distinct count.

    Values are also listed for low-cardinality categorical columns.
    """
    profile_df = column_list(tables).join(
        distinct_counts(tables, _value_list), _COLUMN_KEY, "left"
    )
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def describe_categorical(tables: Tables) -> DataFrame:
    """Return the non-null count, distinct count and mode of each string and boolean column."""
    tables = _select_categorical(tables)
    stats_df = (
        frequencies(tables)
        .dropna(subset="value")
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.sum("frequency").alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.min_by("value", F.struct(F.negative("frequency"), "value")).alias(
                "top_value"
            ),
            F.max("frequency").alias("top_count"),
        )
    )
    summary_df = (
        column_list(tables).select(*_COLUMN_KEY).join(stats_df, _COLUMN_KEY, "left")
    )
    return summary_df.fillna(0, ["value_count", "distinct_count"])


def value_shares(tables: Tables) -> DataFrame:
    """Return the count, percentage and descending frequency rank of each column's non-null values."""
    counts_df = frequencies(tables).dropna(subset="value")
    ranked_df = number_rows(
        counts_df, [F.desc("frequency"), "value"], "position", _COLUMN_KEY
    )
    totals_df = ranked_df.groupBy(*_COLUMN_KEY).agg(F.sum("frequency").alias("total"))
    return ranked_df.join(F.broadcast(totals_df), _COLUMN_KEY).selectExpr(
        *_COLUMN_KEY,
        "value",
        "frequency AS row_count",
        "100D * frequency / total AS percent",
        "CAST(position AS INT) AS position",
    )


def approx_profile(df: DataFrame, measure_columns: Collection[str]) -> DataFrame:
    """Return exact non-null counts and approximate distinct counts for each column.

    Approximate quartiles are included for ``measure_columns``. A single scan builds fixed-size
    sketches, and only the sketches are shuffled.
    """

    def build_profile_sql(name: str) -> str:
        column = quoted(name)
        hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        numeric_sql = f"CAST({column if name in measure_columns else 'NULL'} AS DOUBLE)"
        return f"""named_struct(
            'value_count', count({column}),
            'approx_distinct', hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_BITS})),
            'quartiles', percentile_approx({numeric_sql}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})
        ) AS {column}"""

    profiles_df = df.selectExpr(*map(build_profile_sql, df.columns))
    return profiles_df.unpivot(
        [], [*map(quoted, df.columns)], "column_name", "profile"
    ).selectExpr(
        "column_name",
        "profile.value_count",
        "profile.approx_distinct",
        "profile.quartiles[0] AS p25",
        "profile.quartiles[1] AS median",
        "profile.quartiles[2] AS p75",
    )


def _lowest_ids(df: DataFrame, id_column: str, limit: int) -> list:
    """Find the lowest distinct ids using top-k scans. Only heavily duplicated ids need a rescan."""
    batch_size = 100 * limit
    ids, remaining_df = [], df.select(id_column).dropna()
    while True:
        batch = [row[0] for row in remaining_df.orderBy(id_column).take(batch_size)]
        ids += dict.fromkeys(batch)
        if len(ids) >= limit or len(batch) < batch_size:
            return ids[:limit]
        remaining_df = remaining_df.filter(F.col(id_column) > ids[-1])


def preview(df: DataFrame, id_column: str, limit: int = 5) -> DataFrame:
    """Return distinct rows for the ``limit`` lowest ids, with each id's 1-based ``position``."""
    ids = _lowest_ids(df, id_column, limit)
    id_array = F.lit(ids).cast(f"array<{dict(df.dtypes)[id_column]}>")
    preview_df = df.filter(F.col(id_column).isin(ids)).distinct()
    return preview_df.withColumn(
        "position", F.array_position(id_array, F.col(id_column)).cast("int")
    )
