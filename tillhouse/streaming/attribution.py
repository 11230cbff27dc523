"""Attribute streaming orders to the page views that preceded them.

Spark's stream-stream join passes every row of both streams through the state store and cannot
split a skewed key. Instead, both streams are appended to tables partitioned by month, and each
micro-batch's new rows are joined only to the time range of the other table that could match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import epoch_seconds, seconds_between
from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import anti_join, skew_join, time_bounds
from tillhouse.run import Run
from tillhouse.schemas.declare import TIMESTAMP, Field, Table
from tillhouse.session import run_concurrently
from tillhouse.streaming.queries import deduplicate_batch, is_on_time, start_query

LOOKBACK_SECONDS = 3600
_ORDER_ID = Field("transaction_id", "bigint")
_CUSTOMER = Field("customer_key")
_VIEW_FIELDS = (Field("view_id", "bigint"), _CUSTOMER, Field("product_key"))

VIEWS_BEFORE_ORDERS = Table(
    "views_before_orders", (_ORDER_ID, *_VIEW_FIELDS, Field("seconds_before", "bigint"))
)
SEEN_VIEWS = Table(
    "seen/attributed_views",
    (*_VIEW_FIELDS, Field("viewed_at", TIMESTAMP)),
    dated_by="viewed_at",
)
SEEN_ORDERS = Table(
    "seen/attributed_orders",
    (_ORDER_ID, _CUSTOMER, Field("created_at", TIMESTAMP)),
    dated_by="created_at",
)


def _join_views_to_orders(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each order to its customer's views within the lookback window.

    The join key includes a time bucket the size of the window, so an order is compared only with
    views in its own bucket and the previous one, however active the customer is at other times.
    """
    view_bucket, order_bucket = (
        F.floor(epoch_seconds(column) / LOOKBACK_SECONDS)
        for column in ("viewed_at", "created_at")
    )
    views = views.withColumn("period", F.explode(F.array(view_bucket, view_bucket + 1)))
    seconds_before = seconds_between("viewed_at", "created_at")
    return (
        skew_join(
            views, orders.withColumn("period", order_bucket), ["customer_key", "period"]
        )
        .filter(seconds_before.between(0, LOOKBACK_SECONDS))
        .withColumn("seconds_before", F.floor(seconds_before))
    )


def start_attribution(
    run: Run, views: DataFrame, orders: DataFrame, customers: DataFrame
) -> list[StreamingQuery]:
    """Maintain ``views_before_orders``, joining orders to the customer's views in the prior hour.

    Rows that fail ``is_on_time`` and orders from unknown customers are excluded.
    """
    seen_views = run.table(SEEN_VIEWS)
    seen_orders = run.table(SEEN_ORDERS)
    customer_keys = customers.select("customer_id", "customer_key").dropna()
    on_time_views = views.filter(is_on_time("viewed_at")).select(*SEEN_VIEWS.columns)
    order_columns = ["transaction_id", "customer_id", "created_at"]
    on_time_orders = orders.filter(is_on_time("created_at")).select(*order_columns)
    lookback = timedelta(seconds=LOOKBACK_SECONDS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        keyed_orders = skew_join(
            batch_df.select(*order_columns), customer_keys, "customer_id"
        )
        new_views, new_orders = run_concurrently(
            run.spark,
            lambda: deduplicate_batch(
                seen_views, batch_df.dropna(subset="view_id"), batch_id
            ),
            lambda: deduplicate_batch(seen_orders, keyed_orders, batch_id),
        )
        candidate_views = seen_views.read_between(
            *time_bounds(new_orders, "created_at", lookback)
        )
        candidate_orders = seen_orders.read_between(
            *time_bounds(new_views, "viewed_at", lookback)
        )
        old_orders = anti_join(candidate_orders, new_orders, "transaction_id")
        pairs = _join_views_to_orders(candidate_views, new_orders).unionByName(
            _join_views_to_orders(new_views, old_orders)
        )
        run.table(VIEWS_BEFORE_ORDERS).append(pairs, batch_id)

    return [
        start_query(
            run,
            VIEWS_BEFORE_ORDERS.name,
            union_batches([on_time_views, on_time_orders]),
            process_batch,
        )
    ]
