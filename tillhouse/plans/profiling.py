"""Jobs that profile the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import exploration, series
from tillhouse.formats import get_format_options
from tillhouse.operators import distributions, profiles
from tillhouse.operators.frames import with_labels, union_batches
from tillhouse.plans.registry import job
from tillhouse.schemas import extracts
from tillhouse.schemas.declare import Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import map_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import Dataset, SourceTables


def _load_measured_entities(spark: SparkSession, data_dir: str) -> Dataset:
    return SourceTables(spark, data_dir).entities(*series.ENTITIES_WITH_MEASURES)


@job
def table_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows and columns of every table, continuing on read errors."""
    table_names = [
        *(table.name for table in extracts.BUSINESS_TABLES),
        *settings.extra_tables,
    ]
    return profiles.table_counts(
        spark, table_names, SourceTables(spark, data_dir).as_stored
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls and distinct values of every column in the five entities."""
    return profiles.column_profile(
        SourceTables(spark, data_dir).all_as_stored(ENTITIES.values())
    )


@job
def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns containing nulls in all tables and collections, scanning each once."""
    tables = SourceTables(spark, data_dir).by_name(*extracts.BUSINESS_TABLES)
    return union_batches(
        with_labels(profiles.null_counts(df), table_name=name)
        for name, df in tables.items()
    )


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the two largest tables cheaply, with approximate distinct counts and quartiles."""
    tables = SourceTables(spark, data_dir)
    return union_batches(
        with_labels(
            profiles.approx_profile(
                tables.read(table), series.get_measure_columns(table)
            ),
            table_name=table.name,
        )
        for table in (extracts.TRANSACTIONS, extracts.TRANSACTION_ITEMS)
    )


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for all measures, basket sizes and per-customer totals."""
    return series.describe_measures(_load_measured_entities(spark, data_dir))


@job
def describe_purchase_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact summary statistics for buyers' orders, spend, recency, timespan and frequency."""
    transactions_df = SourceTables(spark, data_dir).transactions()
    return series.describe_purchase_metrics(transactions_df, settings.as_of)


@job
def describe_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min, max and quartiles of every time column and of purchase times."""
    return series.describe_time_columns(SourceTables(spark, data_dir).entities())


@job
def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of every string and boolean column."""
    tables = (
        extracts.CUSTOMERS,
        extracts.PRODUCTS,
        extracts.LOCATIONS,
        extracts.TRANSACTIONS,
    )
    return profiles.describe_categorical(SourceTables(spark, data_dir).by_name(*tables))


@job
def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distributions of customer active status, payment method and channel."""
    tables = SourceTables(spark, data_dir)
    shares_df = profiles.value_shares(
        {
            "customers": tables.customers().select("is_active"),
            "transactions": tables.transactions().select("payment_method", "channel"),
        }
    )
    return shares_df.drop("table_name").withColumnRenamed("column_name", "attribute")


@job
def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin prices, order amounts, basket sizes, orders and spend per customer, and margins."""
    counts = series.build_histogram_series(_load_measured_entities(spark, data_dir))
    return distributions.histogram(counts, series.bin_count())


@job
def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves to overlay on the histograms."""
    counts = series.build_histogram_series(_load_measured_entities(spark, data_dir))
    return distributions.density_curve(counts, series.bin_count())


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of prices, amounts, basket sizes, and prices in the largest categories."""
    counts = series.build_box_plot_series(_load_measured_entities(spark, data_dir))
    return distributions.box_stats(counts)


@job
def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of each entity: the rows with the five lowest ids."""

    def preview_table(table: Table) -> DataFrame:
        preview_df = profiles.preview(
            SourceTables(spark, data_dir).read(table), table.id_column
        )
        formatted_df = preview_df.select(
            "position",
            F.col(table.id_column).alias("row_id"),
            "created_at",
            F.to_json(F.struct(*table.columns), get_format_options("json")).alias(
                "row_json"
            ),
        )
        return with_labels(formatted_df, table_name=table.name)

    return union_batches(map_concurrently(spark, preview_table, ENTITIES.values()))


@job
def exploration_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save all exploratory analysis tables and return the key findings."""
    dataset = SourceTables(spark, data_dir).present_entities()
    return exploration.run_exploration(
        settings.start_run(spark), dataset, settings.as_of
    )
