"""Event sessionization by inactivity gap, robust to skewed keys."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import epoch_seconds
from tillhouse.operators.joins import lookup


def with_session_start(
    events_df: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start``. A key's session ends after inactivity longer than ``gap``.

    Events are grouped into time buckets of width ``gap``, so a key's events in one bucket always
    share a session. Each bucket is aggregated to its first and last timestamp, so the rows per key
    in the gap-detection window are bounded by the time range rather than the event count.
    """
    bucketed_df = events_df.withColumn(
        "_slot", F.floor(epoch_seconds(time_column) / int(gap.total_seconds()))
    )
    bounds_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(time_column).alias("_from"), F.max(time_column).alias("_to")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("_from") - F.lag("_to").over(window) <= F.make_dt_interval(
        secs=F.lit(int(gap.total_seconds()))
    )
    starts_df = bounds_df.withColumn(
        "_start", F.when(is_same_session, None).otherwise(F.col("_from"))
    ).select(key, "_slot", F.max("_start").over(window).alias("session_start"))
    return lookup(bucketed_df, starts_df, [key, "_slot"]).drop("_slot")
