"""Customer and browsing analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import browsing, customers, identity, rfm
from tillhouse.plans.registry import job
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables


@job
def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer records that are flagged as active."""
    return customers.filter_active_customers(
        SourceTables(spark, data_dir).customers()
    ).select(
        "customer_id", "customer_key", "first_name", "last_name", "email", "created_at"
    )


@job
def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customer records per month."""
    return customers.monthly_registrations(SourceTables(spark, data_dir).customers())


@job
def customer_purchase_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each buyer's orders, spend, recency and purchase frequency."""
    return customers.compute_purchase_metrics(
        SourceTables(spark, data_dir).transactions(), settings.as_of
    )


@job
def rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign recency, frequency and monetary (RFM) segments to each buyer."""
    return rfm.assign_rfm_segments(
        SourceTables(spark, data_dir).transactions(), settings.as_of
    )


@job
def rfm_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the buyers in each recency, frequency and monetary segment."""
    return rfm.compute_rfm_distribution(rfm_segments(spark, data_dir, settings))


@job
def approx_spend_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign monetary segments from approximate quintiles, avoiding a global sort."""
    return rfm.assign_approx_spend_segments(
        SourceTables(spark, data_dir).transactions()
    )


@job
def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    transactions_df = SourceTables(spark, data_dir).transactions()
    return customers.cohort_retention(transactions_df, settings.trading_days)


@job
def customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save one row of features per customer from orders, browsing and carts, with RFM scores."""
    tables = SourceTables(spark, data_dir)
    source_dfs = (
        tables.customers(),
        tables.transactions(),
        tables.views(),
        tables.carts(),
    )
    features_df = customers.customer_features(
        *source_dfs, settings.trading_days, settings.as_of
    )
    return settings.start_run(spark).save("features/customers", features_df)


@job
def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping records that share a key, email or phone number."""
    return identity.resolve_identities(SourceTables(spark, data_dir).customers())


@job
def recently_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five most recently viewed products."""
    return browsing.get_recently_viewed(SourceTables(spark, data_dir).views())


@job
def browsing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions reaching the cart and checkout funnel stages, by month and device."""
    return browsing.browsing_funnel(SourceTables(spark, data_dir).views())


@job
def cart_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cart values, flag stale carts and verify conversions against orders."""
    tables = SourceTables(spark, data_dir)
    return browsing.cart_outcomes(tables.carts(), tables.transactions(), settings.as_of)
