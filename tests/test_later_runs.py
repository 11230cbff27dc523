"""Test that incremental runs over two days produce the same result as a single full load."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from hashlib import sha256

import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_duckdb_rows,
    read_parquet_rows,
    write_tables,
)
from tillhouse.plans import JOBS, equivalent_sql
from tillhouse.schemas.extracts import SOURCE_SCHEMAS
from tillhouse.settings import DEFAULT_SETTINGS

ORDERS = {"raw_transactions": "transaction_key"}
VIEWS = {"browsing_history": "view_id"}
# Incremental source tables for each job. Half of their rows are withheld on day one, based on a
# hash of the named column, so day two includes rows from across the whole time range.
INCREMENTAL_SOURCES = {
    "load_fact_transaction": ORDERS,
    "load_fact_inventory": {"raw_inventory": "inventory_id"},
    "load_dim_customer": {"raw_customers": "customer_id"},
    "load_dim_product": {"raw_products": "product_id"},
    "load_dim_location": {"raw_locations": "location_id"},
    "stream_browsing_sessions": VIEWS,
    "stream_view_to_purchase": VIEWS | ORDERS,
    "stream_trending_products": VIEWS,
    "stream_load_transactions": ORDERS,
    "stream_hourly_sales": ORDERS,
    "stream_customer_totals": ORDERS,
    "stream_supplier_prices": {"landed_files": "file_path"},
}


def first_half(rows: list[dict], column: str) -> list[dict]:
    keys = {row[column] for row in rows}
    first_day_keys = set(
        sorted(keys, key=lambda value: sha256(str(value).encode()).digest())[::2]
    )
    return [row for row in rows if row[column] in first_day_keys]


def drop_history_columns(columns, rows) -> list[tuple]:
    """Drop the columns whose values depend on which run loaded each row."""
    keep_mask = [
        not name.endswith(("_sk", "last_change", "first_run")) for name in columns
    ]
    return [tuple(value for value, keep in zip(row, keep_mask) if keep) for row in rows]


@pytest.fixture(scope="module")
def whole(spark, samples, tmp_path_factory) -> str:
    """Write the full input: the smallest sample tables, with several landed price lists."""
    tables = {
        table: read_parquet_rows(samples / "sf0.001", table) for table in SOURCE_SCHEMAS
    }
    files = read_parquet_rows(samples / "sf0.01", "landed_files")
    tables["landed_files"] = [
        row for row in files if row["file_path"].startswith("pricelists/")
    ]
    return write_tables(tmp_path_factory.mktemp("whole"), **tables)


@pytest.fixture(scope="module")
def days(spark, whole, tmp_path_factory):
    """Map each job to a future of its columns and its rows after day one, day two and a retry."""
    base_dir = tmp_path_factory.mktemp("days")
    tables = {table: read_parquet_rows(whole, table) for table in SOURCE_SCHEMAS}

    def run_incremental_scenario(name: str) -> tuple:
        partial_tables = {
            table: first_half(tables[table], column)
            for table, column in INCREMENTAL_SOURCES[name].items()
        }
        partial_dir = write_tables(base_dir / name / "half", **tables | partial_tables)
        results = []
        settings = replace(
            DEFAULT_SETTINGS, out_dir=str(base_dir / name / "out"), replay_batches=2
        )
        for folder, day in ((partial_dir, 1), (whole, 2), (whole, 2)):
            result_df = JOBS[name].run(
                spark, folder, replace(settings, run_at=datetime(2026, 1, day))
            )
            results.append(collect_sorted_rows(result_df))
        return result_df.columns, *results

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_incremental_scenario, name)
            for name in INCREMENTAL_SOURCES
        }


@pytest.mark.parametrize("name", INCREMENTAL_SOURCES)
def test_incremental_load_matches_full_load_and_is_idempotent(spark, whole, days, name):
    columns, day1_rows, day2_rows, retry_rows = days[name].result()
    job = JOBS[name].function
    query = equivalent_sql().get(name)
    expected = (
        fetch_duckdb_rows(whole, query)
        if query
        else collect_sorted_rows(job(spark, whole))
    )
    assert day1_rows != day2_rows == retry_rows
    assert_same_rows(
        drop_history_columns(columns, day2_rows),
        drop_history_columns(columns, expected),
    )


@pytest.mark.parametrize(
    "name", ["load_dim_customer", "load_dim_product", "load_fact_transaction"]
)
def test_surrogate_keys_are_stable_across_runs(days, name):
    _, day1_rows, day2_rows, _ = days[name].result()
    assert {row[:2] for row in day1_rows} < {row[:2] for row in day2_rows}
    assert sorted(row[1] for row in day2_rows) == list(range(1, len(day2_rows) + 1))
