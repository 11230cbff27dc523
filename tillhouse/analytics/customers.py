"""Customer registrations, purchase metrics, cohort retention and RFM features."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.common import get_customer_orders, deduplicate_page_views
from tillhouse.functions.money import sum_money, safe_ratio, sum_or_zero
from tillhouse.functions.times import (
    DateRange,
    days_before,
    month_label,
    whole_days_between,
)
from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.operators.ranking import counts_below
from tillhouse.session import checkpoint, run_concurrently

NUM_SCORE_BUCKETS = 5
# Maps each RFM score to its source measure, signed so that higher is better.
SCORED_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "total_spend",
}


def filter_active_customers(customers: DataFrame) -> DataFrame:
    """Return customers flagged as active. A null flag is treated as inactive."""
    return customers.filter("is_active")


def monthly_registrations(customers: DataFrame) -> DataFrame:
    """Count customer records and distinct customers per registration month."""
    return (
        customers.dropna(subset="created_at")
        .groupBy(month_label("created_at").alias("month"))
        .agg(
            F.count("*").alias("registrations"),
            F.count_distinct("customer_key").alias("distinct_customers"),
        )
    )


def compute_purchase_totals(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, total spend, and first and last purchase time per customer id."""
    return (
        transactions.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            sum_money("total_amount").alias("total_spend"),
            F.min("created_at").alias("first_purchase"),
            F.max("created_at").alias("last_purchase"),
        )
    )


def compute_purchase_metrics(transactions: DataFrame, as_of: date) -> DataFrame:
    """Extend ``compute_purchase_totals`` with average order value, recency and days per order.

    Recency counts calendar days, whereas the timespan counts whole 24-hour periods.
    """
    timespan = whole_days_between("first_purchase", "last_purchase")
    return compute_purchase_totals(transactions).select(
        "customer_id",
        "transaction_count",
        "total_spend",
        safe_ratio("total_spend", "transaction_count").alias("avg_transaction_value"),
        "first_purchase",
        "last_purchase",
        days_before("first_purchase", as_of).alias("days_since_first_purchase"),
        days_before("last_purchase", as_of).alias("days_since_last_purchase"),
        timespan.alias("purchase_timespan"),
        (timespan / F.col("transaction_count")).alias("purchase_frequency"),
    )


def cohort_retention(transactions: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    # Both windows run over monthly totals, so each partition has at most one row per month.
    monthly_spend = (
        get_customer_orders(transactions, date_range)
        .groupBy("customer_id", F.trunc("created_at", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        monthly_spend.groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"), sum_money("spend").alias("revenue")
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def _with_rfm_scores(features: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5, based on the share of buyers strictly lower on each measure."""
    measures = {
        score_col: F.expr(f"IF(order_count > 0, {expr}, NULL)")
        for score_col, expr in SCORED_MEASURES.items()
    }
    buyers = features.filter("order_count > 0").withColumns(measures)
    buyer_count, lower_counts = run_concurrently(
        features.sparkSession,
        buyers.count,
        lambda: counts_below(
            buyers.unpivot([], list(measures), "score", "level"), "score", "level"
        ),
    )
    bucket = F.expr(f"int(1 + {NUM_SCORE_BUCKETS} * below DIV {buyer_count})")
    buckets = checkpoint(lower_counts.withColumn("grade", bucket))
    for score_col, measure in measures.items():
        score_lookup = buckets.filter(F.col("score") == score_col).selectExpr(
            "level", f"grade AS {score_col}"
        )
        features = lookup(
            features.withColumn("level", measure), score_lookup, "level"
        ).drop("level")
    return features


def _aggregate_customer_orders(
    transactions: DataFrame, date_range: DateRange
) -> DataFrame:
    return (
        get_customer_orders(transactions, date_range, "is_return")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_return").alias("returns"),
            F.sum("total_amount").alias("spend"),
            F.max("created_at").alias("last_order"),
        )
    )


def customer_features(
    customers: DataFrame,
    transactions: DataFrame,
    views: DataFrame,
    carts: DataFrame,
    date_range: DateRange,
    as_of: date,
) -> DataFrame:
    """Build order, RFM, page view and abandoned cart features, with one row per customer key.

    Orders are combined across all customer ids that share a key. The sources are unioned and
    aggregated once instead of being joined one by one.
    """
    key_mapping = customers.select("customer_id", "customer_key").dropna()
    sources = [
        key_mapping.selectExpr("customer_key", "true AS is_customer"),
        skew_join(
            _aggregate_customer_orders(transactions, date_range),
            key_mapping,
            "customer_id",
        ),
        deduplicate_page_views(views, "customer_key"),
        carts.filter("status = 'abandoned'").select("customer_key", "cart_id"),
    ]
    features = checkpoint(
        union_batches(sources)
        .groupBy("customer_key")
        .agg(
            F.bool_or("is_customer").alias("is_customer"),
            sum_or_zero("orders").alias("order_count"),
            sum_or_zero("returns").alias("return_count"),
            sum_money("spend").alias("total_spend"),
            days_before(F.max("last_order"), as_of).alias("recency_days"),
            F.count("view_id").alias("view_count"),
            F.count("cart_id").alias("abandoned_carts"),
        )
        .filter("is_customer")
    )
    return _with_rfm_scores(features).select(
        "customer_key",
        "order_count",
        "return_count",
        "total_spend",
        "recency_days",
        *SCORED_MEASURES,
        "view_count",
        "abandoned_carts",
    )
