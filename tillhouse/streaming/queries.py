"""Shared streaming helpers for late data, deduplication and exactly-once sinks."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import filesystem
from tillhouse.functions.times import seconds_between
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.joins import filter_new_rows, time_bounds, range_predicates
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.session import is_local_mode, scoped_conf
from tillhouse.sinks.tables import AppendTable, KeyedTable

ALLOWED_DELAY = timedelta(hours=24)


def _build_query_conf(spark: SparkSession) -> dict[str, str]:
    """Return query config overrides. The default 200 shuffle partitions are too many locally."""
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return {}


def read_parquet_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Stream the Parquet files under ``folder`` regardless of age, as copied files may be old."""
    filesystem.make_directory(spark, folder)
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    return reader.parquet(folder, recursiveFileLookup=True)


def is_on_time(event_time_column: str) -> Column:
    """Return a non-null predicate for rows received within ``ALLOWED_DELAY`` after event time.

    It depends only on the row itself, so results are independent of micro-batch boundaries.
    """
    delay = seconds_between(event_time_column, "received_at")
    return F.coalesce(
        delay.between(0, int(ALLOWED_DELAY.total_seconds())), F.lit(False)
    )


def deduplicate_batch(
    seen: AppendTable, batch_df: DataFrame, batch_id: str
) -> DataFrame:
    """Append to ``seen`` and return the distinct rows whose ID was not in an earlier batch.

    Duplicates share the original's event time, so only the batch's months and ID range are scanned.
    """
    if not seen.holds(batch_id):
        df = conform_to_schema(batch_df, seen.layout).distinct()
        id_column = seen.layout.id_column
        if seen.folders():
            time_range = time_bounds(batch_df, seen.layout.dated_by)
            existing = seen.read_between(*time_range).filter(
                *range_predicates(batch_df, id_column)
            )
            df = filter_new_rows(df, existing, id_column)
        seen.append(df, batch_id)
    return seen.read(batch_id)


def upsert_aggregates(
    table: KeyedTable,
    updates: DataFrame,
    agg_exprs: Mapping[str, Column],
    batch_id: str,
) -> None:
    """Union ``updates`` with the stored rows for their keys, apply ``agg_exprs`` and upsert."""
    combined = conform_to_schema(updates, table.layout).unionByName(
        table.rows_for(updates)
    )
    aliased_exprs = (expr.alias(name) for name, expr in agg_exprs.items())
    table.upsert(
        combined.groupBy(*table.layout.merge_key).agg(*aliased_exprs), batch_id
    )


def start_query(
    run: Run, name: str, stream: DataFrame, handler: Callable[[DataFrame, str], None]
) -> StreamingQuery:
    """Start or resume a query that calls ``handler`` with each micro-batch and its ID."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: handler(df, f"{batch_id:09d}")
    )
    with scoped_conf(run.spark, _build_query_conf(run.spark)):
        return writer.start(checkpointLocation=run.path(f"checkpoints/{name}"))


def stream_to_table(run: Run, table: Table, stream: DataFrame) -> StreamingQuery:
    """Append all rows of a stream to a table."""
    return start_query(run, table.name, stream, run.table(table).append)


def drain_and_stop(
    queries: Sequence[StreamingQuery],
    delivery_callbacks: Iterable[Callable[[], None]] = (),
) -> None:
    """Process all available data, repeat after each delivery callback, then stop the queries."""

    def drain() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        drain()
        for deliver in delivery_callbacks:
            deliver()
            drain()
    finally:
        for query in queries:
            query.stop()
