"""Order and sales analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import orders, sales, sketches
from tillhouse.plans.registry import job
from tillhouse.schemas.fields import ADDRESS_COLUMNS
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables


@job
def transaction_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions with the address of their location."""
    tables = SourceTables(spark, data_dir)
    enriched_df = sales.with_address(tables.transactions(), tables.locations())
    return enriched_df.select(
        "transaction_id", "total_amount", "created_at", *ADDRESS_COLUMNS
    )


@job
def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by sales."""
    tables = SourceTables(spark, data_dir)
    return sales.country_sales(tables.transactions(), tables.locations())


@job
def state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by sales across all countries."""
    tables = SourceTables(spark, data_dir)
    return sales.state_sales(tables.transactions(), tables.locations())


@job
def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and sales by date, month, weekday and hour of day."""
    return sales.aggregate_sales_over_time(SourceTables(spark, data_dir).transactions())


@job
def dashboard_sales_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the dashboard sales cube by month, country and channel, with all subtotals."""
    tables = SourceTables(spark, data_dir)
    cube_df = sales.build_sales_cube(tables.transactions(), tables.locations())
    return settings.start_run(spark).save("dashboard/sales_cube", cube_df)


@job
def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct buyers per day and over trailing 7-day and 30-day windows."""
    transactions_df = SourceTables(spark, data_dir).transactions()
    return sketches.estimate_rolling_buyers(transactions_df, settings.trading_days)


@job
def items_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's basket size as its number of lines."""
    return orders.compute_basket_sizes(SourceTables(spark, data_dir).items())


@job
def reprice_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save order lines at the current list price, discount and tax, and return order totals."""
    tables = SourceTables(spark, data_dir)
    lines_df = orders.join_list_prices(tables.items(), tables.products())
    priced_df = orders.compute_line_amounts(
        lines_df, settings.discount_rate, settings.tax_rate
    )
    return orders.compute_order_totals(
        settings.start_run(spark).save("priced_lines", priced_df)
    )


@job
def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header and lines do not match, or where either is missing."""
    tables = SourceTables(spark, data_dir)
    return orders.reconcile_orders(tables.transactions(), tables.items())


@job
def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save deduplicated orders with missing values filled, standardized labels and time fields."""
    tables = SourceTables(spark, data_dir)
    cleaned_df = orders.clean_transactions(tables.transactions(), tables.items())
    return settings.start_run(spark).save("clean_transactions", cleaned_df)
