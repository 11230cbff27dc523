"""Approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import fetch_duckdb_rows, write_tables
from tillhouse.analytics.rfm import SEGMENT_LABELS
from tillhouse.analytics.sketches import estimate_best_sellers
from tillhouse.plans import customers, profiling, sales


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.1")


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def is_within_rank_tolerance(value, sorted_values: list, quantile: float) -> bool:
    """Return whether the value occurs in the list within 0.5% (plus one) of the target rank."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_column_profile(spark, folder):
    profile = profiling.approx_column_profile(spark, folder).collect()
    assert len(profile) == 22
    for table, column, count, distinct_count, *quartiles in profile:
        rows = fetch_duckdb_rows(
            folder, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        assert count == len(rows) and is_near(distinct_count, len(set(rows)))
        if column.endswith(("amount", "price", "total", "quantity")):
            sorted_values = sorted(float(value) for (value,) in rows)
            assert all(
                is_within_rank_tolerance(value, sorted_values, i / 4)
                for i, value in enumerate(quartiles, 1)
            )
        else:
            assert quartiles == [None, None, None]


def test_spend_quintiles(spark, folder):
    buyers = customers.approx_spend_quintiles(spark, folder).collect()
    exact_spend_sql = "SELECT customer_id, coalesce(sum(total_amount), 0) FROM raw_transactions GROUP BY 1"
    assert {row[:2] for row in buyers} == {
        row for row in fetch_duckdb_rows(folder, exact_spend_sql) if row[0]
    }
    sorted_spend = sorted(row.total_spend for row in buyers)
    bin_edges = sorted({row.upper_edge for row in buyers} - {None})
    assert [
        is_within_rank_tolerance(edge, sorted_spend, i / 5)
        for i, edge in enumerate(bin_edges, 1)
    ] == 4 * [True]
    for _, spend, segment, edge in buyers:
        bin_index = bisect_left(bin_edges, spend)
        assert (segment, edge) == (
            (SEGMENT_LABELS["monetary"][bin_index], [*bin_edges, None][bin_index])
            if spend > 0
            else (None, None)
        )


def test_rolling_buyers(spark, folder, tmp_path):
    single_transaction = [
        dict(transaction_id=1, customer_id=0, created_at="2025-12-20 23:59")
    ]
    for data_dir in (
        folder,
        write_tables(tmp_path, raw_transactions=single_transaction),
    ):
        exact_rows = fetch_duckdb_rows(
            data_dir,
            """SELECT day, count(DISTINCT customer_id) FILTER (age < 1),
                      count(DISTINCT customer_id) FILTER (age < 7), count(DISTINCT customer_id)
               FROM (SELECT customer_id, range AS age, created_at::DATE + range::INT AS day
                     FROM raw_transactions, range(30) WHERE year(created_at) IN (2024, 2025))
               GROUP BY day""",
        )
        exact_counts_by_day = {day: counts for day, *counts in exact_rows}
        approx_rows = sales.approx_rolling_buyers(spark, data_dir).collect()
        assert len({row.sale_date for row in approx_rows}) == len(approx_rows) == 731
        for day, *estimates in approx_rows:
            assert all(map(is_near, estimates, exact_counts_by_day.get(day, (0, 0, 0))))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    line_items_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "bigint(pow(400000, rand(1))) AS product_id",
        "TIMESTAMP_NTZ '2025-03-01' AS created_at",
    )
    exact_counts = dict(line_items_df.groupBy("product_id").count().collect())
    approx_counts = {
        row.product_id: row.approx_lines
        for row in estimate_best_sellers(line_items_df).collect()
    }
    assert len(exact_counts) > 50_000
    assert {
        product_id for product_id, count in exact_counts.items() if count >= 400
    } <= approx_counts.keys()
    assert all(
        exact_counts[product_id] >= 200 >= abs(count - exact_counts[product_id])
        for product_id, count in approx_counts.items()
    )
