"""Run exploratory analysis on a dataset's entities and save the report tables."""

import logging
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import customers, products, rfm, sales, series
from tillhouse.functions.money import sum_money
from tillhouse.functions.times import time_fields
from tillhouse.operators import distributions, profiles
from tillhouse.operators.frames import empty_dataframe, union_batches
from tillhouse.operators.joins import lookup
from tillhouse.run import Run
from tillhouse.schemas.declare import TOTAL
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import Dataset

log = logging.getLogger(__name__)

type Save = Callable[[str, DataFrame], DataFrame]


class ReportContext(NamedTuple):
    """Inputs shared by report sections. ``save`` writes a table and returns the saved data."""

    data: Dataset
    as_of: date
    save: Save


def _save_profiles(report: ReportContext) -> None:
    report.save("column_profile", profiles.column_profile(report.data))


def _save_timestamp_stats(report: ReportContext) -> None:
    report.save("describe_times", series.describe_time_columns(report.data))


def _save_numeric_stats(report: ReportContext) -> None:
    report.save("describe_numeric", series.describe_measures(report.data))


def _save_purchase_stats(report: ReportContext) -> None:
    stats = series.describe_purchase_metrics(report.data["transactions"], report.as_of)
    report.save("describe_purchase_metrics", stats)


def _save_customer_stats(report: ReportContext) -> None:
    customers_df = report.data["customers"]
    activity_flags = {"customers": customers_df.select("is_active")}
    report.save("customer_activity", profiles.value_shares(activity_flags))
    report.save("monthly_registrations", customers.monthly_registrations(customers_df))


def _save_rfm_segments(report: ReportContext) -> None:
    segments = rfm.assign_rfm_segments(report.data["transactions"], report.as_of)
    report.save("rfm_distribution", rfm.compute_rfm_distribution(segments))


def _save_catalog_stats(report: ReportContext) -> None:
    report.save("largest_groups", products.get_largest_groups(report.data["products"]))


def _save_distributions(report: ReportContext) -> None:
    if report.data.keys() & series.ENTITIES_WITH_MEASURES:
        counts = series.build_histogram_series(report.data)
        report.save("histograms", distributions.histogram(counts, series.bin_count()))
        report.save(
            "density_curves", distributions.density_curve(counts, series.bin_count())
        )


def _save_box_plot_stats(report: ReportContext) -> None:
    if report.data.keys() & series.ENTITIES_WITH_MEASURES:
        report.save(
            "box_stats",
            distributions.box_stats(series.build_box_plot_series(report.data)),
        )


def _save_product_performance(report: ReportContext) -> None:
    performance = products.product_performance(
        report.data["transaction_items"], report.data["products"]
    )
    performance = report.save("product_performance", performance)
    report.save(
        "category_brand_performance", products.compute_group_performance(performance)
    )
    report.save("top_products", products.top_products(performance))


def _save_geographic_sales(report: ReportContext) -> None:
    orders = report.data["transactions"]
    locations = report.data["locations"]
    report.save("country_sales", sales.country_sales(orders, locations))
    report.save("state_sales", sales.state_sales(orders, locations))


def _save_sales_patterns(report: ReportContext) -> None:
    orders = report.data["transactions"]
    report.save("sales_over_time", sales.aggregate_sales_over_time(orders))
    payment_and_channel = {"transactions": orders.select("payment_method", "channel")}
    report.save(
        "payment_and_channel_shares", profiles.value_shares(payment_and_channel)
    )


# Maps each report section to the entities it requires.
SECTION_REQUIRED_ENTITIES = {
    _save_profiles: (),
    _save_timestamp_stats: (),
    _save_numeric_stats: ("transactions", "transaction_items"),
    _save_purchase_stats: ("transactions",),
    _save_distributions: (),
    _save_box_plot_stats: (),
    _save_customer_stats: ("customers",),
    _save_rfm_segments: ("transactions",),
    _save_product_performance: ("transaction_items", "products"),
    _save_geographic_sales: ("transactions", "locations"),
    _save_sales_patterns: ("transactions",),
    _save_catalog_stats: ("products",),
}


def _aggregate_by_groupings(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Sum ``amount`` and ``row_count`` by each dimension separately, in a single pass."""
    labeled = df.withColumns({name: F.col(name).cast("string") for name in dimensions})
    return (
        labeled.unpivot(["amount", "row_count"], dimensions, "finding", "label")
        .dropna(subset="label")
        .groupBy("finding", "label")
        .agg(sum_money("amount").alias("amount"), F.sum("row_count").alias("row_count"))
    )


def _aggregate_product_revenue(dataset: Dataset) -> DataFrame:
    """Aggregate revenue by product, and by category and brand if the dataset includes products."""
    product_sales = products.aggregate_product_sales(
        dataset["transaction_items"]
    ).selectExpr(
        "product_id",
        "product_id AS product",
        "total_revenue AS amount",
        "times_sold AS row_count",
    )
    if "products" not in dataset:
        return _aggregate_by_groupings(product_sales, ["product"])
    attributes = dataset["products"].select("product_id", *products.GROUPING_COLUMNS)
    return _aggregate_by_groupings(
        lookup(product_sales, attributes, "product_id"),
        ["product", *products.GROUPING_COLUMNS],
    )


def _aggregate_order_sales(dataset: Dataset) -> DataFrame:
    """Aggregate sales by customer, payment method, channel, month, weekday and hour.

    Sales are also aggregated by country if the dataset includes locations.
    """
    orders = (
        dataset["transactions"]
        .withColumnsRenamed({"customer_id": "customer", "total_amount": "amount"})
        .withColumns({**time_fields("created_at"), "row_count": F.lit(1)})
    )
    dimensions = ["customer", "payment_method", "channel", "month", "weekday", "hour"]
    if "locations" not in dataset:
        return _aggregate_by_groupings(orders, dimensions)
    countries = dataset["locations"].select("location_id", "country")
    return _aggregate_by_groupings(
        lookup(orders, countries, "location_id"), [*dimensions, "country"]
    )


def compute_key_findings(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return the group with the highest sales amount in each available dimension.

    Covers product, category, brand, customer, country, payment method, channel and time.
    """
    aggregates = [
        empty_dataframe(
            spark, f"finding string, label string, amount {TOTAL}, row_count bigint"
        )
    ]
    if "transaction_items" in dataset:
        aggregates.append(_aggregate_product_revenue(dataset))
    if "transactions" in dataset:
        aggregates.append(_aggregate_order_sales(dataset))

    sort_key = F.struct(F.negative("amount"), "label")
    top_group = F.min_by(F.struct("label", "amount", "row_count"), sort_key)
    return (
        union_batches(aggregates)
        .groupBy("finding")
        .agg(top_group.alias("leader"), F.count("*").alias("group_count"))
        .select("finding", "leader.*", "group_count")
    )


def run_exploration(run: Run, dataset: Dataset, as_of: date) -> DataFrame:
    """Save each report section whose required entities are present and return the key findings."""
    if not dataset:
        raise ValueError("There is no entity to explore.")
    report = ReportContext(
        dataset, as_of, lambda name, df: run.save(f"exploration/{name}", df)
    )
    runnable_sections = [
        section
        for section, required in SECTION_REQUIRED_ENTITIES.items()
        if dataset.keys() >= set(required)
    ]
    if len(runnable_sections) < len(SECTION_REQUIRED_ENTITIES):
        log.warning("Skipping the sections that need more than %s.", sorted(dataset))
    map_concurrently(run.spark, lambda section: section(report), runnable_sections)
    return report.save("key_findings", compute_key_findings(run.spark, dataset))
