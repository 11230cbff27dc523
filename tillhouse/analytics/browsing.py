"""Page view and shopping cart analytics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.common import deduplicate_page_views
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.text import ascii_lower, null_to_unknown
from tillhouse.functions.times import moment, month_label
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import first_per_key, top_per_group
from tillhouse.schemas.declare import TOTAL

STALE_AFTER = timedelta(days=7)


def get_recently_viewed(views: DataFrame, limit: int = 5) -> DataFrame:
    """Return each customer's recently viewed products, ranked most recent first."""
    view_stats = (
        deduplicate_page_views(views, "customer_key", "product_key", "viewed_at")
        .groupBy("customer_key", "product_key")
        .agg(
            F.max("viewed_at").alias("last_viewed_at"), F.count("*").alias("view_count")
        )
    )
    order_by = [F.desc("last_viewed_at"), "product_key"]
    return top_per_group(view_stats, "customer_key", order_by, limit).select(
        "customer_key", "position", "product_key", "last_viewed_at", "view_count"
    )


def _get_action_timestamps(action_type: str) -> Column:
    return F.filter("actions", lambda action: action["action_type"] == action_type)[
        "action_at"
    ]


def browsing_funnel(views: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage (view, add to cart, checkout) by month and device.

    A checkout follows an add-to-cart if and only if the last checkout is at or after the first
    add-to-cart. Each session therefore aggregates to two timestamps, without sorting its views.
    """
    first_view = F.min(F.struct("viewed_at", "view_id", "device"))
    sessions = (
        views.dropna(subset="session_id")
        .groupBy("customer_key", "session_id")
        .agg(
            month_label(first_view["viewed_at"]).alias("month"),
            null_to_unknown(ascii_lower(first_view["device"])).alias("device"),
            F.min(F.array_min(_get_action_timestamps("add_to_cart"))).alias(
                "first_addition"
            ),
            F.max(F.array_max(_get_action_timestamps("start_checkout"))).alias(
                "last_checkout"
            ),
        )
    )
    return (
        sessions.groupBy("month", "device")
        .agg(
            F.count("*").alias("session_count"),
            F.count("first_addition").alias("cart_sessions"),
            F.count_if(F.expr("last_checkout >= first_addition")).alias(
                "checkout_sessions"
            ),
        )
        .withColumn("checkout_rate", F.expr("checkout_sessions / session_count"))
    )


def _compute_cart_value() -> Column:
    def add_item_value(total: Column, item: Column) -> Column:
        item_value = F.when(
            item["quantity"] > 0,
            item["quantity"] * item["price_at_add"].try_cast(TOTAL),
        )
        return (total + null_to_zero(item_value)).cast(TOTAL)

    return null_to_zero(F.aggregate("cart_items", F.lit(0).cast(TOTAL), add_item_value))


def cart_outcomes(carts: DataFrame, transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute each cart's value and classify its outcome.

    An active cart is 'stale' after a week of inactivity. A converted cart is 'unconfirmed' unless
    the order it references exists.
    """
    orders = first_per_key(
        transactions.dropna(subset="transaction_key").select(
            "transaction_key", "received_at", "transaction_id", "total_amount"
        ),
        "transaction_key",
        ["received_at", "transaction_id"],
    )
    is_converted = F.col("status") == "converted"
    is_idle = F.coalesce("last_activity", "created_at") < moment(as_of - STALE_AFTER)
    enriched_carts = carts.withColumns(
        {
            "transaction_key": F.when(
                is_converted, F.col("conversion_info.transaction_key")
            ),
            "item_count": null_to_zero(F.array_size("cart_items")),
            "cart_value": _compute_cart_value(),
        }
    )
    outcome = (
        F.when((F.col("status") == "active") & is_idle, "stale")
        .when(is_converted & F.isnull("transaction_id"), "unconfirmed")
        .otherwise(F.col("status"))
    )
    return lookup(enriched_carts, orders, "transaction_key").select(
        "cart_id",
        "customer_key",
        outcome.alias("outcome"),
        "item_count",
        "cart_value",
        F.col("total_amount").alias("order_amount"),
    )
