"""Build numeric series as value counts for summary statistics and charts."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import (
    compute_purchase_metrics,
    compute_purchase_totals,
)
from tillhouse.analytics.orders import compute_basket_sizes
from tillhouse.analytics.products import (
    filter_to_largest_categories,
    product_performance,
)
from tillhouse.operators.distributions import (
    describe,
    describe_timestamps,
    value_counts,
)
from tillhouse.operators.frames import union_batches
from tillhouse.schemas.declare import TIMESTAMP, Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import checkpoint
from tillhouse.sources.tables import Dataset

ENTITIES_WITH_MEASURES = ("products", "transactions", "transaction_items")
DEFAULT_BINS = 30
BASKET_BINS = 20
_PURCHASE_TIME_COLUMNS = ("first_purchase", "last_purchase")
_BASKET_SERIES_COLUMNS = {"basket": "line_count"}
_CUSTOMER_SERIES_COLUMNS = {"orders": "transaction_count", "spend": "total_spend"}


def get_measure_columns(table: Table) -> list[str]:
    """Return the names of the amount and quantity columns, excluding IDs."""
    return [
        f.name for f in table.fields if f.family == "decimal" or f.name == "quantity"
    ]


def bin_count() -> Column:
    """Return the number of histogram bins for each row's ``series``."""
    return F.when(F.col("series") == "basket", BASKET_BINS).otherwise(DEFAULT_BINS)


def _iter_base_series(dataset: Dataset) -> Iterator[DataFrame]:
    """Yield value counts for prices, order amounts and basket sizes, skipping missing entities."""
    if "products" in dataset:
        yield value_counts(dataset["products"], {"price": "unit_price"})
    if "transactions" in dataset:
        yield value_counts(dataset["transactions"], {"amount": "total_amount"})
    if "transaction_items" in dataset:
        yield value_counts(
            compute_basket_sizes(dataset["transaction_items"]), _BASKET_SERIES_COLUMNS
        )


def build_histogram_series(dataset: Dataset) -> DataFrame:
    """Build value counts for histograms.

    Covers price, order amount, basket size, orders and spend per customer, and profit margin.
    """
    series = list(_iter_base_series(dataset))
    if "transactions" in dataset:
        series.append(
            value_counts(
                compute_purchase_totals(dataset["transactions"]),
                _CUSTOMER_SERIES_COLUMNS,
            )
        )
    if {"transaction_items", "products"} <= dataset.keys():
        performance = product_performance(
            dataset["transaction_items"], dataset["products"]
        )
        margin = F.round(F.try_divide("total_profit", "total_revenue"), 4)
        series.append(
            value_counts(performance.withColumn("margin", margin), {"margin": "margin"})
        )
    return checkpoint(union_batches(series))


def build_box_plot_series(dataset: Dataset) -> DataFrame:
    """Build value counts for box plots.

    Covers price, order amount, basket size, and price within each of the five largest categories.
    """
    series = list(_iter_base_series(dataset))
    if "products" in dataset:
        prices = filter_to_largest_categories(dataset["products"]).selectExpr(
            "'price:' || category AS series", "unit_price AS value"
        )
        series.append(
            prices.dropna()
            .groupBy("series", "value")
            .agg(F.count("*").alias("frequency"))
        )
    return checkpoint(union_batches(series))


def describe_measures(dataset: Dataset) -> DataFrame:
    """Compute exact statistics for all measures, basket sizes, and per-customer orders and spend."""
    sources = [
        (compute_basket_sizes(dataset["transaction_items"]), _BASKET_SERIES_COLUMNS),
        (compute_purchase_totals(dataset["transactions"]), _CUSTOMER_SERIES_COLUMNS),
    ]
    for entity, df in dataset.items():
        table = ENTITIES[entity]
        sources.append(
            (df, {f"{table.name}.{name}": name for name in get_measure_columns(table)})
        )
    counts = union_batches(value_counts(df, series) for df, series in sources if series)
    return describe(counts, (name for _, series in sources for name in series))


def describe_purchase_metrics(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute exact statistics for each numeric purchase metric across all buyers."""
    metrics = compute_purchase_metrics(transactions, as_of).drop(
        "customer_id", *_PURCHASE_TIME_COLUMNS
    )
    counts = value_counts(metrics, {name: name for name in metrics.columns})
    return describe(counts, metrics.columns).withColumnRenamed("series", "metric")


def describe_time_columns(dataset: Dataset) -> DataFrame:
    """Compute exact statistics for all timestamp columns and buyers' first and last purchases."""
    sources = []
    for entity, df in dataset.items():
        table = ENTITIES[entity]
        timestamp_columns = (
            field.name for field in table.fields if field.type == TIMESTAMP
        )
        sources.append(
            (df, {f"{table.name}.{name}": name for name in timestamp_columns})
        )
    if "transactions" in dataset:
        buyers = compute_purchase_totals(dataset["transactions"])
        sources.append((buyers, {name: name for name in _PURCHASE_TIME_COLUMNS}))
    counts = union_batches(value_counts(df, series) for df, series in sources)
    return describe_timestamps(
        counts, (name for _, series in sources for name in series)
    )
