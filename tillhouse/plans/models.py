"""Model training jobs. The most recent sales are held out for evaluation against a baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.common import get_customer_orders
from tillhouse.analytics.demand import compute_daily_demand
from tillhouse.models import churn, clusters, forecast, lifetime_value, recommender
from tillhouse.models.history import quarter_before
from tillhouse.plans.registry import job
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables

FORECAST_DAYS = 28


def _load_orders(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return get_customer_orders(
        SourceTables(spark, data_dir).transactions(), settings.trading_days
    )


@job
def customer_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    orders_df = _load_orders(spark, data_dir, settings)
    return clusters.cluster_customers(
        settings.start_run(spark), orders_df, settings.as_of
    )


@job
def churn_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict, as of a quarter ago, each buyer's probability of churn (no purchase that quarter)."""
    run = settings.start_run(spark)
    orders_df = _load_orders(spark, data_dir, settings)
    return churn.score_churn_risk(
        run, orders_df, quarter_before(settings.as_of), settings.as_of
    )


@job
def customer_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict, as of a quarter ago, each buyer's spend over the next quarter and year."""
    run = settings.start_run(spark)
    orders_df = _load_orders(spark, data_dir, settings)
    return lifetime_value.lifetime_value(
        run, orders_df, quarter_before(settings.as_of), settings.as_of
    )


@job
def product_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend, as of a quarter ago, ten products that each customer has not yet purchased."""
    tables = SourceTables(spark, data_dir)
    purchases_df = recommender.first_purchases(
        tables.transactions(), tables.items(), tables.products(), settings.trading_days
    )
    cutoff = quarter_before(settings.as_of)
    return recommender.product_recommendations(
        settings.start_run(spark), purchases_df, cutoff
    )


@job
def demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each category's unit forecast on the last four weeks, using only earlier data."""
    tables = SourceTables(spark, data_dir)
    demand_df = compute_daily_demand(
        tables.items(), tables.products(), settings.trading_days
    )
    forecast_start = settings.as_of - timedelta(days=FORECAST_DAYS)
    return forecast.backtest(
        settings.start_run(spark), demand_df, forecast_start, FORECAST_DAYS
    )
