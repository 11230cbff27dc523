"""Data quality jobs for the extracts, snapshot files and loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_batches
from tillhouse.plans import inputs
from tillhouse.plans.registry import quality_gate, job
from tillhouse.quality import dataset, expectations, keys, lengths, snapshots, star
from tillhouse.schemas import extracts
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import map_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables
from tillhouse.warehouse.refresh import refresh


@quality_gate("run_passed")
def verify_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the five entities' schemas, required values, keys, referential integrity and amounts."""
    report_df = dataset.verify_dataset(
        SourceTables(spark, data_dir).all_as_stored(ENTITIES.values())
    )
    return settings.start_run(spark).save("reports/validation", report_df, "json")


@quality_gate("all_passed")
def verify_expectations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the extract's row counts, prices and dates against the configured expectations."""
    entities = SourceTables(spark, data_dir).entities()
    report_df = expectations.verify_expectations(entities, settings.expectations)
    return settings.start_run(spark).save("reports/expectations", report_df, "json")


@quality_gate("source_passed")
def verify_snapshot_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each shop's latest snapshot files for missing entities or columns and type mismatches."""
    report_df = snapshots.verify_snapshot_files(
        inputs.snapshots(spark, data_dir, settings)
    )
    return settings.start_run(spark).save("reports/snapshot_files", report_df, "json")


@quality_gate("run_passed")
def verify_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the star schema's columns, keys, referential integrity, required values and amounts.

    If an output directory is configured, its warehouse is read without modification. Otherwise no
    warehouse exists, so the extracts are first loaded into a temporary one.
    """
    run = settings.start_run(spark)
    if settings.out_dir is None:
        refresh(
            run,
            SourceTables(spark, data_dir).entities(),
            settings.calendar,
            settings.source,
        )
    report_df = star.verify_star(run)
    run.save("reports/warehouse", report_df, "json")
    return report_df


@job
def orphan_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List orders, line items and inventory counts with no matching parent row or calendar date."""
    tables = SourceTables(spark, data_dir).by_name(
        *ENTITIES.values(), extracts.INVENTORY
    )
    child_tables = (
        extracts.TRANSACTIONS,
        extracts.TRANSACTION_ITEMS,
        extracts.INVENTORY,
    )
    return union_batches(
        keys.orphan_rows(tables, child, settings.calendar) for child in child_tables
    )


@job
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, natural keys and emails, distinguishing redelivered rows from conflicts."""
    tables = SourceTables(spark, data_dir)
    return union_batches(
        keys.duplicate_keys(tables.read(table), table) for table in ENTITIES.values()
    )


@job
def check_value_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List strings exceeding warehouse length limits, and write valid and invalid rows separately."""
    run = settings.start_run(spark)
    tables = SourceTables(spark, data_dir)
    constrained_dfs = {
        table: tables.read(table)
        for table in ENTITIES.values()
        if any(field.max_length for field in table.fields)
    }
    map_concurrently(
        spark,
        lambda table: lengths.write_by_length_outcome(
            run, constrained_dfs[table], table
        ),
        constrained_dfs,
    )
    return union_batches(
        lengths.find_length_violations(df, table)
        for table, df in constrained_dfs.items()
    )
