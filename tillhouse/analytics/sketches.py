"""Approximate dashboard metrics using mergeable sketches.

The input is scanned once, and only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DateRange, month_label
from tillhouse.operators.frames import union_batches
from tillhouse.operators.profiles import SKETCH_BITS

# At this sketch size, a count is overestimated by at most 0.022% of the month's lines. A 0.075%
# threshold therefore includes every product with at least 0.1% and none with less than 0.05%.
MAX_TRACKED_PRODUCTS = 12_000
MIN_REPORTED_SHARE = 0.00075
MAX_REPORTED_PRODUCTS = 2_000


def estimate_rolling_buyers(
    transactions: DataFrame,
    date_range: DateRange,
    window_sizes: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate distinct buyers over rolling windows of ``window_sizes`` days ending on each date."""
    daily_sketches = (
        transactions.filter(
            F.isnotnull("customer_id") & date_range.covers("created_at")
        )
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    )
    # Replicate each daily sketch to every date whose longest window includes that day.
    exploded_sketches = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .withColumn("sale_date", F.date_add("day", "age"))
        .filter(F.col("sale_date") <= date_range.last)
    )
    date_spine = transactions.sparkSession.range(1).select(
        F.explode(date_range.days()).alias("sale_date")
    )

    def estimate_buyers(window_size: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < window_size, F.col("buyers"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"buyers_{window_size}d")

    return (
        union_batches([exploded_sketches, date_spine])
        .groupBy("sale_date")
        .agg(*map(estimate_buyers, window_sizes))
    )


def estimate_best_sellers(items: DataFrame) -> DataFrame:
    """Return each month's most frequently sold products with their approximate line counts."""
    top_products = F.expr(
        f"approx_top_k(product_id, {MAX_REPORTED_PRODUCTS}, {MAX_TRACKED_PRODUCTS})"
    )
    return (
        items.dropna(subset=["product_id", "created_at"])
        .groupBy(F.trunc("created_at", "month").alias("month"))
        .agg(F.count("*").alias("month_lines"), top_products.alias("frequent"))
        .select(
            "month",
            "month_lines",
            F.inline("frequent").alias("product_id", "approx_lines"),
        )
        .filter(F.col("approx_lines") >= MIN_REPORTED_SHARE * F.col("month_lines"))
        .select(
            month_label("month").alias("month"),
            "product_id",
            "month_lines",
            "approx_lines",
        )
    )
