"""Data quality checks on the stored star schema, which also detect post-load corruption."""

from collections.abc import Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import with_labels, empty_dataframe, union_batches
from tillhouse.operators.joins import flag_matches
from tillhouse.run import Run
from tillhouse.schemas import warehouse as star
from tillhouse.schemas.declare import Table
from tillhouse.session import checkpoint, map_concurrently
from tillhouse.warehouse.dimensions import PRICE_COLUMNS

CHECKED_TABLES = (*star.TARGET_TABLES.values(), star.DIM_DATE)
# Report aliases for surrogate keys, to distinguish them from the source IDs in the extracts.
SURROGATE_NAMES = {
    "customer_id": "customer_sk",
    "product_id": "product_sk",
    "location_id": "location_sk",
    "transaction_id": "transaction_sk",
    "transaction_item_id": "item_sk",
}


def _check(
    name: str, column: str, violation_count: Column, severity: str = "error"
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(SURROGATE_NAMES.get(column, column)).alias("column_name"),
        F.lit(severity).alias("severity"),
        violation_count.cast("bigint").alias("offending"),
    )


def _find_schema_mismatches(run: Run, table_def: Table) -> set[tuple[str, str]]:
    """Return a (check, column) pair per mismatch between stored files and the declared schema."""
    directories = run.table(table_def).folders()
    mismatches = set()
    if not run.table(table_def).exists():
        return {("table_exists", "")}
    for directory in directories:
        reader = run.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        try:
            dtypes = dict(reader.parquet(directory).dtypes)
        except (PySparkException, Py4JJavaError):
            if reader.schema(table_def.ddl).parquet(directory).inputFiles():
                mismatches.add(("table_readable", ""))
            continue
        for field in table_def.fields:
            if dtypes.get(field.name) != field.type:
                mismatches.add(
                    (
                        "column_type" if field.name in dtypes else "column_exists",
                        field.name,
                    )
                )
    return mismatches


def _value_checks(table_def: Table) -> Iterator[Column]:
    # Check only the key and date of dim_date, since its other columns are derived from the date.
    for field in (
        table_def.fields[:2] if table_def is star.DIM_DATE else table_def.fields
    ):
        name, value = field.name, F.col(field.name)
        if field.unique:
            yield _check("unique", name, F.count(value) - F.count_distinct(value))
        if field.required:
            yield _check("not_null", name, F.count_if(value.isNull()))
        if field.parent == star.DIM_DATE.name:
            yield _check("calendar", name, F.count_if(~F.col(f"{name}_known")))
        elif field.parent:
            yield _check(
                "reference",
                name,
                F.count_if(value.isNotNull() & ~F.col(f"{name}_known")),
            )
        if name in PRICE_COLUMNS:
            yield _check("non_negative", name, F.count_if(value < 0))
        elif field.family == "decimal" and table_def is star.FACT_TRANSACTION:
            yield _check("non_negative", name, F.count_if(value < 0), "warning")
        elif name == "quantity":
            yield _check("positive", name, F.count_if(value <= 0))


def _run_checks(
    table_def: Table, tables: Mapping[str, DataFrame], mismatches: set
) -> DataFrame:
    """Run all checks for one table in a single pass."""
    df = tables[table_def.name]
    for field in table_def.fields:
        if field.parent:
            parent_df = tables[field.parent]
            parent_keys_df = parent_df.select(parent_df[0].alias(field.name))
            df = flag_matches(df, parent_keys_df, field.name, f"{field.name}_known")
    checks = [
        *(_check(*mismatch, F.lit(1)) for mismatch in sorted(mismatches)),
        *_value_checks(table_def),
    ]
    counts_df = df.agg(
        F.array(*checks).alias("checks"), F.count("*").alias("record_count")
    )
    return with_labels(
        counts_df.select(F.inline("checks"), "record_count"), table_name=table_def.name
    )


def verify_star(run: Run) -> DataFrame:
    """Return one row per table, check and column, with table-level and run-level pass flags.

    Keys must be unique, required values non-null, foreign keys valid, prices non-negative and
    quantities positive. A negative order amount is only a warning. A table that is missing,
    unreadable or has a schema mismatch gets a failing row and is treated as empty in other checks.
    """
    mismatches = map_concurrently(
        run.spark,
        lambda table_def: _find_schema_mismatches(run, table_def),
        CHECKED_TABLES,
    )
    tables = {
        table_def.name: (
            empty_dataframe(run.spark, table_def.ddl)
            if errors
            else run.table(table_def).read()
        )
        for table_def, errors in zip(CHECKED_TABLES, mismatches)
    }
    results = (
        _run_checks(table_def, tables, errors)
        for table_def, errors in zip(CHECKED_TABLES, mismatches)
    )
    passed = F.expr("bool_and(severity != 'error' OR offending = 0)")
    table_passed = passed.over(Window.partitionBy("table_name"))
    report_df = checkpoint(
        union_batches(results).withColumn("table_passed", table_passed)
    )
    return report_df.withColumn("run_passed", F.lit(report_df.agg(passed).first()[0]))
