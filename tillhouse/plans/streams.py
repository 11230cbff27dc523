"""Jobs that run streaming queries over all available input and return their output table.

With ``replay_batches`` set, a job replays the stored rows it has not yet processed, in arrival
order. With 0, it uses the table's directory as a file source and reads only the files added since
its last run, which avoids a full table scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans import inputs
from tillhouse.plans.registry import job
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.schemas.extracts import CUSTOMERS, TRANSACTIONS, VIEWS
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.landing import LANDING_TABLE
from tillhouse.sources.tables import SourceTables
from tillhouse.streaming import attribution, orders, prices, sessions, trending
from tillhouse.streaming.queries import drain_and_stop, read_parquet_stream
from tillhouse.streaming.replay import Replay


def _run_streams(
    tables: SourceTables,
    settings: Settings,
    start_queries: Callable[..., list[StreamingQuery]],
    stream_tables: Sequence[Table],
    static_tables: Sequence[Table] = (),
) -> Run:
    """Call ``start_queries`` with a run, streams and static tables, then process all input."""
    run = settings.start_run(tables.spark)
    lookup_dfs = [tables.read(table) for table in static_tables]
    if settings.replay_batches:
        history = {table: tables.read(table) for table in stream_tables}
        replay = Replay(run, start_queries.__name__, history, settings.replay_batches)
        replay.play(start_queries(run, *map(replay.stream, stream_tables), *lookup_dfs))
    else:
        streams = [
            read_parquet_stream(run.spark, tables.path(table.name), table)
            for table in stream_tables
        ]
        drain_and_stop(start_queries(run, *streams, *lookup_dfs))
    return run


@job
def stream_load_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load order headers as they arrive, exactly once per order."""
    tables = SourceTables(spark, data_dir)
    run = _run_streams(
        tables, settings, orders.start_order_load, [TRANSACTIONS], [CUSTOMERS]
    )
    return run.table(orders.LIVE_ORDERS).read()


@job
def stream_hourly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by hour and channel, quarantining orders that arrive over a day late."""
    run = _run_streams(
        SourceTables(spark, data_dir),
        settings,
        orders.start_hourly_sales,
        [TRANSACTIONS],
    )
    return run.table(orders.HOURLY_SALES).read()


@job
def stream_customer_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each customer's order count, total spend and latest purchase."""
    tables = SourceTables(spark, data_dir)
    run = _run_streams(tables, settings, orders.start_customer_totals, [TRANSACTIONS])
    return run.table(orders.CUSTOMER_TOTALS).read().drop("last_transaction_id")


@job
def stream_browsing_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize each customer's page views, splitting on inactivity gaps over 30 minutes."""
    run = _run_streams(
        SourceTables(spark, data_dir), settings, sessions.start_sessions, [VIEWS]
    )
    return sessions.read_sessions(run)


@job
def stream_trending_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track the five most viewed products over a seven-day window that slides daily."""
    run = _run_streams(
        SourceTables(spark, data_dir), settings, trending.start_trending, [VIEWS]
    )
    return run.table(trending.TRENDING_PRODUCTS).read()


@job
def stream_view_to_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each order to its customer's views in the preceding hour, whichever arrives first."""
    tables = SourceTables(spark, data_dir)
    start_queries = attribution.start_attribution
    run = _run_streams(
        tables, settings, start_queries, [VIEWS, TRANSACTIONS], [CUSTOMERS]
    )
    return run.table(attribution.VIEWS_BEFORE_ORDERS).read()


@job
def stream_supplier_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update each product's latest cost price from unprocessed supplier price lists."""
    run = settings.start_run(spark)
    price_lists_df = inputs.price_lists(spark, data_dir, settings)
    num_batches = settings.replay_batches or 1
    replay = Replay(
        run, "price_lists", {LANDING_TABLE: price_lists_df}, num_batches, "modified_at"
    )
    replay.play(
        prices.start_supplier_prices(
            run, replay.stream(LANDING_TABLE), settings.price_lists
        )
    )
    return run.table(prices.SUPPLIER_PRICES).read()
