"""Rank the most viewed products per seven-day sliding window from the page view stream.

Views are counted no matter how late they arrive, so no window is ever final. Counts are therefore
stored in a table of daily totals rather than in streaming state, which could never be evicted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.ranking import top_per_group
from tillhouse.run import Run
from tillhouse.schemas.declare import Field, Table
from tillhouse.schemas.extracts import VIEWS
from tillhouse.streaming.queries import deduplicate_batch, start_query

WINDOW_DAYS = 7
COUNTED_VIEWS = Table(
    "seen/trending_products",
    tuple(map(VIEWS.field, ("view_id", "product_key", "viewed_at"))),
    dated_by="viewed_at",
)
DAILY_VIEWS = Table(
    "daily_product_views",
    (Field("day", "date"), Field("product_key"), Field("views", "bigint")),
)
TRENDING_PRODUCTS = Table(
    "trending_products",
    (
        Field("window_start", "date"),
        Field("position", "int"),
        Field("product_key"),
        Field("view_count", "bigint"),
    ),
    merge_key=("window_start", "position"),
)


def _rank_windows(
    daily_views: DataFrame, changed_days: DataFrame, limit: int
) -> DataFrame:
    """Rank products for only the windows that contain a day in ``changed_days``."""
    offset = WINDOW_DAYS - 1
    earliest_day = F.lit(changed_days.agg(F.min("day")).first()[0]).cast("date")
    # Small enough to broadcast: at most seven rows per calendar day.
    window_days = (
        changed_days.selectExpr(
            f"explode(sequence(day - {offset}, day)) AS window_start"
        )
        .distinct()
        .withColumn(
            "day", F.expr(f"explode(sequence(window_start, window_start + {offset}))")
        )
    )
    counts = (
        daily_views.filter(F.col("day") >= F.date_sub(earliest_day, offset))
        .join(F.broadcast(window_days), "day")
        .groupBy("window_start", "product_key")
        .agg(F.sum("views").alias("view_count"))
    )
    return top_per_group(
        counts, "window_start", [F.desc("view_count"), "product_key"], limit
    )


def start_trending(run: Run, views: DataFrame, limit: int = 5) -> list[StreamingQuery]:
    """Start upserting ``trending_products``. Counts only grow, so no position needs deleting."""
    daily = run.table(DAILY_VIEWS)
    ranking = run.table(TRENDING_PRODUCTS)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        new_views = deduplicate_batch(run.table(COUNTED_VIEWS), batch, batch_id)
        per_day = new_views.groupBy(F.to_date("viewed_at").alias("day"), "product_key")
        daily.append(per_day.agg(F.count("*").alias("views")), batch_id)
        ranking.upsert(
            _rank_windows(daily.read(), daily.read(batch_id), limit), batch_id
        )

    return [
        start_query(
            run,
            TRENDING_PRODUCTS.name,
            views.select(*COUNTED_VIEWS.columns),
            process_batch,
        )
    ]
