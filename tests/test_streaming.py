"""Test that streaming results are independent of micro-batch boundaries, failures and restarts."""

import os
import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyarrow import parquet

from tests.awkward import EdgeCaseTableGenerator
from tests.support import (
    create_arrow_table,
    assert_rows,
    create_df,
    collect_sorted_rows,
    fetch_duckdb_rows,
    stop_at_rename,
    write_tables,
)
from tillhouse.plans import JOBS, equivalent_sql, streams
from tillhouse.schemas.extracts import LANDED_FILES, TRANSACTIONS, VIEWS
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.streaming import orders, prices, sessions
from tillhouse.streaming.replay import Replay

LATE_PREDICATE = "(received_at BETWEEN {0} AND {0} + INTERVAL 24 HOURS) IS NOT TRUE"
INCOMPLETE_PREDICATE = (
    "transaction_key IS NULL OR total_amount IS NULL OR created_at IS NULL"
)
# Per job: the table whose write is interrupted, then any side output's table, source and predicate.
STREAMS = {
    "stream_load_transactions": (
        "quarantine/live_orders",
        orders.REJECTED_ORDERS,
        TRANSACTIONS,
        INCOMPLETE_PREDICATE,
    ),
    "stream_hourly_sales": (
        "hourly_sales",
        orders.LATE_ORDERS,
        TRANSACTIONS,
        LATE_PREDICATE.format("created_at"),
    ),
    "stream_browsing_sessions": (
        "browsing_sessions",
        sessions.LATE_VIEWS,
        VIEWS,
        LATE_PREDICATE.format("viewed_at"),
    ),
    "stream_customer_totals": ("customer_totals",),
    "stream_trending_products": ("trending_products",),
    "stream_view_to_purchase": ("views_before_orders",),
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=4).tables()
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_failure(spark, awkward, settings, run, name):
    interrupted_table, *side_output = STREAMS[name]
    job = JOBS[name].function
    settings = replace(settings, replay_batches=4)
    with stop_at_rename(f"out/{interrupted_table}/.*000000001$"):
        job(spark, awkward, settings)

    assert_rows(
        job(spark, awkward, settings),
        fetch_duckdb_rows(awkward, equivalent_sql()[name]),
    )
    if side_output:
        table, source, predicate = side_output
        expected = fetch_duckdb_rows(
            awkward, f"SELECT {source.id_column} FROM {source.name} WHERE {predicate}"
        )
        assert_rows(run.table(table).read().select(source.id_column), expected)


def play_in_order(run, schema, batches, start_queries) -> None:
    """Replay the batches in the given order, restarting the streaming queries before each one."""
    rows = [
        row | {"turn": datetime(2030, 1, batch_number)}
        for batch_number, batch in enumerate(batches, 1)
        for row in batch
    ]
    source_df = create_df(run.spark, f"{schema.ddl}, turn timestamp_ntz", rows)
    replay = Replay(run, "test", {schema: source_df}, len(rows), arrival="turn")
    delivered_count = 0
    for batch in batches:
        delivered_count += len(batch)
        replay.play(start_queries(run, replay.stream(schema)), delivered_count)


def make_order(
    order_id: int, created_at: str, received_at: str, channel: str = "web"
) -> dict:
    values = dict(
        customer_id=1, total_amount=10, created_at=created_at, received_at=received_at
    )
    return dict(transaction_id=order_id, channel=channel, **values)


def test_customer_totals_count_late_and_duplicate_orders_once(run):
    latest_order = make_order(1, "2025-06-01", "2025-06-01")
    batches = [
        [latest_order],
        [latest_order, make_order(2, "2024-01-01", "2025-06-01", "phone")],
    ]
    play_in_order(run, TRANSACTIONS, batches, orders.start_customer_totals)
    totals_df = run.table(orders.CUSTOMER_TOTALS).read()
    assert collect_sorted_rows(totals_df) == [
        (1, 2, 20, datetime(2024, 1, 1), datetime(2025, 6, 1), "web", 1)
    ]


def test_out_of_order_events_are_counted_regardless_of_age(run):
    old_order = make_order(1, "1970-01-01", "1970-01-01")
    recent_order = make_order(2, "2025-06-02", "2025-06-02")
    batches = [
        [old_order, recent_order],
        [make_order(3, "2025-01-01", "2025-01-01"), old_order],
    ]

    def start_queries(run, stream_df):
        return orders.start_hourly_sales(run, stream_df) + orders.start_customer_totals(
            run, stream_df
        )

    play_in_order(run, TRANSACTIONS, batches, start_queries)
    assert collect_sorted_rows(
        run.table(orders.HOURLY_SALES).read(), "order_count"
    ) == 3 * [(1,)]
    assert collect_sorted_rows(
        run.table(orders.CUSTOMER_TOTALS).read(), "order_count"
    ) == [(3,)]


def test_out_of_order_view_merges_two_sessions(run):
    noon = datetime(2025, 6, 1, 12)

    def make_view(view_id: int, offset_minutes: int, delay_hours: int) -> dict:
        event_time = noon + timedelta(minutes=offset_minutes)
        timestamps = dict(
            viewed_at=event_time, received_at=event_time + timedelta(hours=delay_hours)
        )
        return dict(
            view_id=view_id,
            customer_key="c",
            product_key="p",
            time_spent_seconds=5,
            **timestamps,
        )

    batches = [
        [make_view(1, 0, 0), make_view(2, 60, 0)],
        [make_view(3, 30, 24)],
        [make_view(3, 30, 24), make_view(4, 9000, 0)],
    ]
    play_in_order(run, VIEWS, batches, sessions.start_sessions)
    last_view_time = noon + timedelta(minutes=9000)
    assert_rows(
        sessions.read_sessions(run),
        [
            ("c", noon, noon + timedelta(hours=1), 3, 1, 15),
            ("c", last_view_time, last_view_time, 1, 1, 5),
        ],
    )


@pytest.mark.parametrize("arrival", ["abcd", "dcba"])
def test_uses_latest_price_list_regardless_of_arrival_order(run, arrival):
    price_lists = {
        "a": (2, "P;1.00\nQ;7\n"),
        "b": (2, 'P;5.555\nP;6\nQ;on request\n;1\nR;-0.001\n"é;\n";0\n'),
        "c": (1, "P;0.50;\nQ;1\n"),
        "d": (3, 'P;"9\n'),
    }
    files = {
        name: dict(
            file_path=f"pricelists/{name}.csv",
            file_bytes=f"product_key;cost_price\n{text}".encode("ISO-8859-1"),
            modified_at=datetime(2025, 1, day),
        )
        for name, (day, text) in price_lists.items()
    }

    def start_queries(run, stream_df):
        return prices.start_supplier_prices(
            run, stream_df, DEFAULT_SETTINGS.price_lists
        )

    play_in_order(
        run,
        LANDED_FILES,
        [[files[name] for name in batch] for batch in (arrival[:2], arrival[2:])],
        start_queries,
    )
    assert collect_sorted_rows(
        run.table(prices.SUPPLIER_PRICES).read().drop("modified_at")
    ) == [
        ("P", Decimal("5.56"), "pricelists/b.csv", 4),
        ("Q", 7, "pricelists/a.csv", 2),
        ("é;\n", 0, "pricelists/b.csv", 1),
    ]
    assert_rows(
        run.table(prices.REJECTED_PRICES).read().select("file_path", "record_number"),
        [
            *(("pricelists/b.csv", record_number) for record_number in (3, 4, 5)),
            ("pricelists/d.csv", 1),
        ],
    )


def test_stream_join_retains_state_when_one_input_lags(spark, tmp_path, settings):
    folder = write_tables(
        tmp_path / "tables", raw_customers=[dict(customer_id=1, customer_key="c")]
    )
    live_dir = tmp_path / "live"
    live_dir.mkdir()
    shutil.copy(f"{folder}/raw_customers.parquet", live_dir)

    def ingest_batch(schema, file_name: str, *rows: dict) -> list[tuple]:
        table_dir = live_dir / f"{schema.name}.parquet"
        table_dir.mkdir(exist_ok=True)
        parquet.write_table(create_arrow_table(schema.ddl, rows), table_dir / file_name)
        matches_df = streams.stream_view_to_purchase(
            spark, str(live_dir), replace(settings, replay_batches=0)
        )
        return collect_sorted_rows(
            matches_df, "transaction_id", "view_id", "seconds_before"
        )

    def make_view(view_id: int, event_time: str) -> dict:
        return dict(
            view_id=view_id,
            customer_key="c",
            product_key="p",
            viewed_at=event_time,
            received_at=event_time,
        )

    assert (
        ingest_batch(TRANSACTIONS, "1", make_order(1, "2025-01-01", "2025-01-01")) == []
    )
    assert (
        ingest_batch(
            VIEWS, "1", make_view(1, "2025-02-01 11:00"), make_view(2, "2025-12-01")
        )
        == []
    )
    noon_order = make_order(2, "2025-02-01 12:00", "2025-02-02 12:00")
    assert (
        ingest_batch(TRANSACTIONS, "2", noon_order)
        == ingest_batch(TRANSACTIONS, "3", noon_order)
        == [(2, 1, 3600)]
    )


def test_landing_directory_stream_resumes_from_checkpoint(spark, tmp_path, settings):
    price_lists_dir = tmp_path / "landing" / "pricelists"
    price_lists_dir.mkdir(parents=True)
    landing_settings = replace(settings, landing_dir=str(price_lists_dir.parent))
    for file_name, price, mtime in (
        ("new.csv", 2, 1_700_000_000),
        ("copied late.csv", 1, 1_500_000_000),
    ):
        (price_lists_dir / file_name).write_text(f"product_key;cost_price\nP;{price}\n")
        os.utime(price_lists_dir / file_name, (mtime, mtime))
        current_prices_df = streams.stream_supplier_prices(
            spark, "unused", landing_settings
        )
    assert collect_sorted_rows(current_prices_df) == [
        ("P", 2, "pricelists/new.csv", datetime(2023, 11, 14, 22, 13, 20), 2)
    ]
