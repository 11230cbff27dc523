"""Sessionize the page view stream incrementally.

Spark's session window emits a session only after it closes, and processes all of a customer's views
in one task. Open sessions are also needed, and the guest account is a skewed key, so views are
stored in a table instead and each micro-batch recomputes the sessions near its own views.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import skew_join, time_bounds
from tillhouse.operators.sessions import with_session_start
from tillhouse.run import Run
from tillhouse.schemas.declare import TIMESTAMP, Field, Table
from tillhouse.schemas.extracts import VIEWS
from tillhouse.session import checkpoint
from tillhouse.streaming.queries import (
    deduplicate_batch,
    is_on_time,
    start_query,
    stream_to_table,
)

SESSION_GAP = timedelta(minutes=30)
_SESSION_KEY = ("customer_key", "session_start")
_SESSION_FIELDS = (
    Field("customer_key"),
    Field("session_start", TIMESTAMP),
    Field("session_end", TIMESTAMP),
    Field("view_count", "bigint"),
    Field("product_count", "bigint"),
    Field("seconds_spent", "bigint"),
)
_VIEW_COLUMNS = (
    "view_id",
    "customer_key",
    "product_key",
    "viewed_at",
    "time_spent_seconds",
)

# A session that was merged into an earlier one remains in the table with a view count of zero.
SESSIONS = Table("browsing_sessions", _SESSION_FIELDS, merge_key=_SESSION_KEY)
SESSION_VIEWS = Table(
    "seen/browsing_sessions",
    tuple(map(VIEWS.field, _VIEW_COLUMNS)),
    dated_by="viewed_at",
)
LATE_VIEWS = Table("late_views", VIEWS.fields)


def _aggregate_sessions(views: DataFrame) -> DataFrame:
    return views.groupBy(*_SESSION_KEY).agg(
        F.max("viewed_at").alias("session_end"),
        F.count("view_id").alias("view_count"),
        F.count_distinct("product_key").alias("product_count"),
        F.sum(F.greatest("time_spent_seconds", F.lit(0))).alias("seconds_spent"),
    )


def _get_customer_time_ranges(timestamps: DataFrame) -> DataFrame:
    """Return the earliest and latest ``viewed_at`` for each customer."""
    by_customer = timestamps.groupBy("customer_key")
    return by_customer.agg(
        F.min("viewed_at").alias("since"), F.max("viewed_at").alias("until")
    )


def _recompute_sessions(run: Run, new_views: DataFrame) -> DataFrame:
    """Recompute sessions that the new views start, extend or merge, including superseded ones."""
    gap = F.lit(SESSION_GAP)
    timestamps = new_views.select("customer_key", "viewed_at")
    affected = checkpoint(
        skew_join(
            read_sessions(run), _get_customer_time_ranges(timestamps), "customer_key"
        )
        .filter(F.col("session_end") >= F.col("since") - gap)
        .filter(F.col("session_start") <= F.col("until") + gap)
    )
    boundaries = affected.select(
        "customer_key", F.explode(F.array("session_start", "session_end"))
    )
    timestamps = timestamps.union(boundaries)
    stored_views = run.table(SESSION_VIEWS).read_between(
        *time_bounds(timestamps, "viewed_at")
    )
    views_in_range = skew_join(
        stored_views, _get_customer_time_ranges(timestamps), "customer_key"
    )
    views_in_range = checkpoint(
        views_in_range.filter("viewed_at BETWEEN since AND until")
    )
    sessionized = with_session_start(
        views_in_range, "customer_key", "viewed_at", SESSION_GAP
    )
    return _aggregate_sessions(
        union_batches([sessionized, affected.select(*_SESSION_KEY)])
    )


def start_sessions(run: Run, views: DataFrame) -> list[StreamingQuery]:
    """Start queries that update ``browsing_sessions`` and route late views to ``late_views``."""
    sessions_table = run.table(SESSIONS)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        if not sessions_table.holds(batch_id):
            new_views = deduplicate_batch(run.table(SESSION_VIEWS), batch, batch_id)
            sessions_table.upsert(_recompute_sessions(run, new_views), batch_id)

    on_time = is_on_time("viewed_at")
    return [
        start_query(
            run,
            SESSIONS.name,
            views.filter(on_time).select(*_VIEW_COLUMNS),
            process_batch,
        ),
        stream_to_table(run, LATE_VIEWS, views.filter(~on_time)),
    ]


def read_sessions(run: Run) -> DataFrame:
    """Return the current sessions, including open ones."""
    return run.table(SESSIONS).read().filter("view_count > 0")
