"""Streaming jobs that maintain live tables from order headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import sum_money
from tillhouse.functions.text import null_to_unknown
from tillhouse.functions.times import date_id, truncate_to_hour
from tillhouse.operators import rules
from tillhouse.operators.joins import lookup, filter_new_rows
from tillhouse.operators.ranking import first_per_key
from tillhouse.run import Run
from tillhouse.schemas.declare import AMOUNT, TIMESTAMP, TOTAL, Field, Table
from tillhouse.schemas.extracts import TRANSACTIONS
from tillhouse.session import run_concurrently
from tillhouse.sinks.tables import AppendTable
from tillhouse.streaming.queries import (
    upsert_aggregates,
    deduplicate_batch,
    is_on_time,
    start_query,
    stream_to_table,
)

LIVE_ORDERS = Table(
    "live_orders",
    (
        Field("transaction_key", required=True),
        Field("transaction_id", "bigint"),
        Field("customer_key"),
        Field("date_id", "int"),
        Field("total_amount", AMOUNT, required=True),
        Field("channel"),
        Field("created_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP),
    ),
    dated_by="created_at",
)
REJECTED_ORDERS = Table(
    "quarantine/live_orders", (*TRANSACTIONS.fields, Field("reason"))
)
LATE_ORDERS = Table("late_orders", TRANSACTIONS.fields)
HOURLY_SALES = Table(
    "hourly_sales",
    (
        Field("hour_start", TIMESTAMP),
        Field("channel"),
        Field("order_count", "bigint"),
        Field("total_sales", TOTAL),
    ),
    merge_key=("hour_start", "channel"),
)
CUSTOMER_TOTALS = Table(
    "customer_totals",
    (
        Field("customer_id", "bigint"),
        Field("order_count", "bigint"),
        Field("total_spend", TOTAL),
        Field("first_purchase", TIMESTAMP),
        Field("last_purchase", TIMESTAMP),
        Field("last_channel"),
        Field("last_transaction_id", "bigint"),
    ),
    merge_key=("customer_id",),
)


def start_order_load(
    run: Run, orders: DataFrame, customers: DataFrame
) -> list[StreamingQuery]:
    """Append the first valid row for each ``transaction_key`` to ``live_orders``.

    An order can be resubmitted at any time, so no watermark could bound the deduplication state.
    Rows are deduplicated against the target table instead.
    """
    target = run.table(LIVE_ORDERS)
    quarantine = run.table(REJECTED_ORDERS)
    customer_keys = customers.select("customer_id", "customer_key")
    key = "transaction_key"

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        deduped = first_per_key(
            rules.filter_accepted(batch_df), key, ["received_at", "transaction_id"]
        )
        new_orders = lookup(
            filter_new_rows(deduped, target.read(), key), customer_keys, "customer_id"
        )
        run_concurrently(
            run.spark,
            lambda: target.append(new_orders, batch_id),
            lambda: quarantine.append(rules.filter_rejected(batch_df), batch_id),
        )

    dated_orders = orders.withColumn("date_id", date_id("created_at"))
    validated_orders = rules.apply_rules(
        dated_orders, rules.required_rules(LIVE_ORDERS)
    )
    return [start_query(run, LIVE_ORDERS.name, validated_orders, process_batch)]


def _get_seen_orders_table(run: Run, aggregate_table: Table) -> AppendTable:
    columns = "transaction_id", "customer_id", "total_amount", "channel", "created_at"
    fields = tuple(map(TRANSACTIONS.field, columns))
    return run.table(
        Table(f"seen/{aggregate_table.name}", fields, dated_by="created_at")
    )


def start_hourly_sales(run: Run, orders: DataFrame) -> list[StreamingQuery]:
    """Maintain ``hourly_sales`` per channel. Orders that are not on time go to ``late_orders``."""
    agg_exprs = {
        "order_count": F.sum("order_count"),
        "total_sales": sum_money("total_sales"),
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        updates = deduplicate_batch(
            _get_seen_orders_table(run, HOURLY_SALES), batch_df, batch_id
        ).select(
            truncate_to_hour("created_at").alias("hour_start"),
            null_to_unknown("channel").alias("channel"),
            F.lit(1).alias("order_count"),
            F.col("total_amount").alias("total_sales"),
        )
        upsert_aggregates(run.table(HOURLY_SALES), updates, agg_exprs, batch_id)

    on_time = is_on_time("created_at")
    return [
        start_query(run, HOURLY_SALES.name, orders.filter(on_time), process_batch),
        stream_to_table(run, LATE_ORDERS, orders.filter(~on_time)),
    ]


def start_customer_totals(run: Run, orders: DataFrame) -> list[StreamingQuery]:
    """Maintain ``customer_totals``, upserting only the customers affected by each micro-batch."""
    recency = F.when(
        F.isnotnull("last_purchase"), F.struct("last_purchase", "last_transaction_id")
    )
    agg_exprs = {
        "order_count": F.sum("order_count"),
        "total_spend": sum_money("total_spend"),
        "first_purchase": F.min("first_purchase"),
        "last_purchase": F.max("last_purchase"),
        "last_channel": F.max_by("last_channel", recency),
        "last_transaction_id": F.max_by("last_transaction_id", recency),
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        updates = deduplicate_batch(
            _get_seen_orders_table(run, CUSTOMER_TOTALS), batch_df, batch_id
        ).selectExpr(
            "customer_id",
            "1 AS order_count",
            "total_amount AS total_spend",
            "created_at AS first_purchase",
            "created_at AS last_purchase",
            "channel AS last_channel",
            "transaction_id AS last_transaction_id",
        )
        upsert_aggregates(run.table(CUSTOMER_TOTALS), updates, agg_exprs, batch_id)

    return [
        start_query(
            run,
            CUSTOMER_TOTALS.name,
            orders.dropna(subset="customer_id"),
            process_batch,
        )
    ]
