"""Typed scans of well-formed files, using Spark's readers for splitting and predicate pushdown.

Use ``tillhouse.sources.landing`` for files that may be corrupt or have inconsistent schemas.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tillhouse.formats import get_format_options

type Schema = StructType | str | None


def _build_reader(spark: SparkSession, schema: Schema) -> DataFrameReader:
    return (
        spark.read.schema(schema) if schema else spark.read.option("inferSchema", True)
    )


def scan_csv(
    spark: SparkSession, path: str, schema: Schema = None, **options
) -> DataFrame:
    """Read CSV with a header, quotes escaped by doubling, and multiline quoted fields.

    ``options`` are Spark CSV options, such as ``sep`` and ``encoding``. Pass ``multiLine=False``
    when no field contains a line break, so that large files can be split.
    """
    options = {"header": True, "escape": '"', "multiLine": True, **options}
    return _build_reader(spark, schema).options(**options).csv(path)


def scan_json(
    spark: SparkSession,
    path: str,
    schema: Schema = None,
    *,
    arrays: bool = False,
    **options,
) -> DataFrame:
    """Read JSON Lines, or one JSON array of records per file if ``arrays`` is true."""
    return _build_reader(spark, schema).options(multiLine=arrays, **options).json(path)


def scan_parquet(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read Parquet with the given schema, or infer it from the files."""
    return _build_reader(spark, schema).parquet(path)


def scan_export(
    spark: SparkSession, path: str, file_format: str, schema: Schema
) -> DataFrame:
    """Read the output of ``tillhouse.sinks.files.write_if_absent``, preserving values exactly."""
    options = get_format_options(file_format)
    if file_format == "csv":
        # An unquoted empty field is always null. Setting nullValue to a sentinel that matches
        # no data stops Spark from also reading a quoted empty string as null.
        return scan_csv(spark, path, schema, nullValue=uuid.uuid4().hex, **options)
    if file_format == "json":
        return scan_json(spark, path, schema, **options)
    return scan_parquet(spark, path, schema)
