"""Write one CSV table per group, each with its own schema, in a single Spark job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import to_path_segment
from tillhouse.operators.joins import skew_join
from tillhouse.session import checkpoint
from tillhouse.sinks.files import publish_atomically

MAX_RECORDS_PER_TASK = 500_000


def _infer_group_schemas(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    field_names_df = df.select(
        *group_cols, F.posexplode_outer(F.map_keys("fields")).alias("index", "name")
    )
    return (
        field_names_df.groupBy(*group_cols, "name")
        .agg(F.expr("count_if(coalesce(index, 0) = 0) AS records_begun"))
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list("name")).alias("columns"),
            F.sum("records_begun").alias("record_count"),
        )
    )


def _format_csv_line(values: Column) -> Column:
    def quote_field(value: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )

    # A row holding a single null would produce a blank line, which CSV readers skip.
    line = F.array_join(F.transform(values, quote_field), ",", null_replacement="")
    return F.regexp_replace(line, r"\A\z", '""')


def write_csv_per_group(
    df: DataFrame, group_cols: Sequence[str], path: str
) -> DataFrame:
    """Write the records' ``fields`` maps as CSV, with one directory per group.

    Returns each group's sorted ``columns`` and ``record_count``. Spark's CSV writer uses one header
    for the whole output, so the lines are built as expressions and written as text. Each group is
    split across tasks in proportion to its record count, and each task writes a header.
    """
    spark = df.sparkSession
    schemas_df = checkpoint(_infer_group_schemas(df, group_cols))
    total_records = schemas_df.agg(F.sum("record_count")).first()[0] or 1
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_records // MAX_RECORDS_PER_TASK + 1
    )
    tables_df = schemas_df.withColumns(
        {
            "table": F.concat_ws(
                "+", *(to_path_segment(F.col(c).cast("string")) for c in group_cols)
            ),
            "parts": F.ceil(F.col("record_count") * num_partitions / total_records),
        }
    )
    header_lines_df = tables_df.select(
        "table",
        F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
        F.lit(0).alias("section"),
        _format_csv_line(F.col("columns")).alias("line"),
    )
    data_lines_df = skew_join(df, tables_df, group_cols).select(
        "table",
        F.pmod(F.xxhash64(*df.drop("fields").columns), "parts").alias("part"),
        F.lit(1).alias("section"),
        _format_csv_line(
            F.transform("columns", lambda name: F.col("fields")[name])
        ).alias("line"),
    )
    lines_df = (
        header_lines_df.unionByName(data_lines_df)
        .repartitionById(
            num_partitions, F.expr(f"int(pmod(hash(table) + part, {num_partitions}))")
        )
        .sortWithinPartitions("table", "section")
        .select("table", "line")
    )
    publish_atomically(spark, path, lines_df.write.partitionBy("table").text)
    return schemas_df
