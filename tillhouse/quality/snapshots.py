"""Validate the schema of each shop's latest snapshot files before loading them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.convert import is_number
from tillhouse.operators.frames import literal_array
from tillhouse.operators.joins import lookup
from tillhouse.schemas.declare import NUMERIC_FAMILIES
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import checkpoint
from tillhouse.sources.snapshots import read_latest_snapshot_blocks, get_snapshot_schema

_FILE_KEY = ["source_name", "entity"]


def _expected_files() -> Column:
    """Build an array literal with the expected and numeric columns of each entity's file."""
    schemas = {entity: get_snapshot_schema(entity) for entity in ENTITIES}
    rows = (
        {
            "entity": entity,
            "expected": schema.columns,
            "numeric": [
                field.name
                for field in schema.fields
                if field.family in NUMERIC_FAMILIES
            ],
        }
        for entity, schema in schemas.items()
    )
    return literal_array(
        rows, "entity string, expected array<string>, numeric array<string>"
    )


def _non_numeric_columns() -> Column:
    """Return the names of a block's columns that contain a non-numeric value."""

    def has_non_numeric_value(_name: Column, index: Column) -> Column:
        return F.exists("records", lambda record: ~is_number(record[index]))

    return F.filter("columns", has_non_numeric_value)


def verify_snapshot_files(landing_df: DataFrame) -> DataFrame:
    """Run ``verify_snapshots`` on the latest snapshots in a landing area."""
    return verify_snapshots(read_latest_snapshot_blocks(landing_df))


def verify_snapshots(blocks_df: DataFrame) -> DataFrame:
    """Return one validation result per shop and entity.

    A missing or unreadable file or a missing column fails; other findings are only warnings.
    """
    files_df = checkpoint(
        blocks_df.withColumn("wordy", F.explode_outer(_non_numeric_columns()))
        .groupBy(*_FILE_KEY, "error", "columns", "record_count")
        .agg(F.collect_set("wordy").alias("wordy"))
    )
    expected_df = (
        files_df.select("source_name")
        .distinct()
        .select("*", F.inline(_expected_files()))
    )

    def format_column_list(names: Column) -> Column:
        return F.when(F.isnull("error"), F.array_join(F.sort_array(names), ","))

    status = F.when(F.isnotnull("error"), "unreadable").when(
        F.isnull("columns"), "missing"
    )
    return (
        lookup(expected_df, files_df, _FILE_KEY)
        .select(
            *_FILE_KEY,
            status.otherwise("read").alias("status"),
            "record_count",
            format_column_list(F.array_except("expected", "columns")).alias(
                "missing_columns"
            ),
            format_column_list(F.array_except("columns", "expected")).alias(
                "extra_columns"
            ),
            format_column_list(F.array_intersect("numeric", "wordy")).alias(
                "mistyped_columns"
            ),
        )
        .withColumn("passed", F.expr("missing_columns <=> ''"))
        .withColumn(
            "source_passed",
            F.bool_and("passed").over(Window.partitionBy("source_name")),
        )
    )
