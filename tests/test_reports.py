"""Hand-computed test cases for the business rules behind the reports and data quality checks."""

import json
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    read_parquet_rows,
    write_tables,
)
from tillhouse.analytics import customers, identity, orders, rfm
from tillhouse.analytics.exploration import run_exploration
from tillhouse.plans import profiling
from tillhouse.quality.dataset import verify_dataset
from tillhouse.quality.expectations import Expectations, verify_expectations
from tillhouse.schemas.extracts import CUSTOMERS, ENTITIES, PRODUCTS, TRANSACTIONS
from tillhouse.sources.tables import SourceTables

AS_OF = date(2026, 1, 1)


def test_recency_counts_calendar_days_and_timespan_whole_days(spark):
    transactions = [
        dict(customer_id=1, created_at=ts)
        for ts in ("2025-12-01 23:00", "2025-12-03 01:00")
    ]
    metrics = customers.compute_purchase_metrics(
        create_df(spark, TRANSACTIONS, transactions), AS_OF
    ).first()
    assert (metrics.total_spend, *metrics[-4:]) == (0, 31, 29, 1, 0.5)


def test_rfm_segments_include_upper_bound_and_exclude_zero(spark):
    expected = {
        -1: None,
        0: None,
        1: "1-30 days",
        30: "1-30 days",
        31: "31-60 days",
        181: "181+ days",
    }
    transactions = [
        dict(customer_id=n, total_amount=9, created_at=str(AS_OF - timedelta(n)))
        for n in expected
    ]
    segments_df = rfm.assign_rfm_segments(
        create_df(spark, TRANSACTIONS, transactions), AS_OF
    )
    assert (
        dict(collect_sorted_rows(segments_df, "recency_days", "recency_segment"))
        == expected
    )
    assert set(collect_sorted_rows(segments_df, "monetary_segment")) == {
        ("Bottom 20%",)
    }


def test_line_amounts_round_half_up(spark):
    lines_df = create_df(
        spark, "unit_price decimal(10,2), quantity int", [("19.99", 3), ("0.05", 1)]
    )
    amounts_df = orders.compute_line_amounts(
        lines_df, Decimal("0.10"), Decimal("0.08")
    ).drop(*lines_df.columns)
    assert_rows(
        amounts_df,
        [map(Decimal, row.split()) for row in ("6.00 53.97 4.32", "0.01 0.04 0.00")],
    )


def test_identity_resolution_is_transitive_and_ignores_blanks(spark):
    # The email addresses and phone numbers are synthetic.
    records = [
        (5, "A", " Ann@Example.com", None),
        (4, "B", "ann@example.com ", "(555) 01-00"),
        (9, None, "", "5550100"),
        (7, "A", None, None),
        (1, "5550100", " ", "n/a"),
        (2, "", "É@example.com", "-"),
        (3, "", "é@example.com", None),
    ]
    customers_df = create_df(
        spark,
        "customer_id bigint, customer_key string, email string, phone string",
        records,
    )
    assert_rows(
        identity.resolve_identities(customers_df),
        [*((n, 4, 4, 2) for n in (4, 5, 7, 9)), *((n, n, 1, 1) for n in (1, 2, 3))],
    )


def test_entity_validation_fails_on_errors_but_not_warnings(spark):
    timestamps = dict(created_at="2025-01-01", updated_at="2025-01-01")
    refund = dict(
        transaction_id=1,
        transaction_key="t",
        customer_id=1,
        total_amount=-1,
        created_at="2025-01-01",
    )
    customers_df = create_df(
        spark, CUSTOMERS, [dict(customer_id=1, customer_key="c", **timestamps)]
    )
    products_df = create_df(
        spark,
        PRODUCTS,
        [dict(product_id=1, product_key="p", product_name="Tin", **timestamps)],
    )
    report_df = verify_dataset(
        {
            "raw_customers": customers_df.selectExpr(
                "* EXCEPT (phone)", "5550100 AS phone", "1 AS shoe_size"
            ),
            "raw_products": products_df.drop("unit_price"),
            "raw_transactions": create_df(spark, TRANSACTIONS, [refund]),
            "undeclared": spark.range(1),
        }
    )
    assert collect_sorted_rows(
        report_df.filter("offending > 0").drop("offending", "record_count")
    ) == [
        ("raw_customers", "extra_column", "shoe_size", "warning", True, False),
        ("raw_customers", "type_family", "phone", "warning", True, False),
        ("raw_products", "missing_column", "unit_price", "error", False, False),
        ("raw_transactions", "non_negative", "total_amount", "warning", True, False),
    ]
    assert set(
        collect_sorted_rows(
            verify_dataset({"raw_customers": customers_df}), "run_passed"
        )
    ) == {(True,)}


def test_expectations_at_boundary_values(spark):
    count_cases = {
        "a": (1000, 950, True),
        "b": (1000, 949, False),
        "c": (20, 25, True),
        "d": (20, 26, False),
    }
    dataset = {
        name: spark.range(actual) for name, (_, actual, _) in count_cases.items()
    } | {
        "products": create_df(
            spark, PRODUCTS, [dict(unit_price=price) for price in (5, 500, None)]
        ),
        "transactions": create_df(
            spark, TRANSACTIONS, [dict(created_at="2025-12-31 00:00:01")]
        ),
    }
    expectations = replace(
        Expectations(), row_counts={name: case[0] for name, case in count_cases.items()}
    )
    assert dict(
        collect_sorted_rows(
            verify_expectations(dataset, expectations), "check_name", "passed"
        )
    ) == {
        **{f"num_{name}": passed for name, (_, _, passed) in count_cases.items()},
        "price_range": True,
        "transaction_date_range": False,
    }


def test_table_counts_continues_after_corrupt_table(spark, tmp_path):
    folder = write_tables(tmp_path, raw_products=[dict(product_id=1)])
    # Simulate corruption with a file that is not valid Parquet.
    (tmp_path / "carts.parquet").write_text("damaged")
    counts = {
        name: tuple(rest)
        for name, *rest in profiling.table_counts(spark, folder).collect()
    }
    assert (counts["carts"], counts["raw_products"]) == (
        ("error", None, None),
        ("success", 1, 14),
    )


def test_previews_match_source_rows(spark, samples):
    folder = samples / "sf0.001"
    previews = profiling.preview_rows(spark, str(folder)).collect()
    assert len(previews) == 25
    for table in ENTITIES.values():
        rows_by_id = {
            row[table.id_column]: row for row in read_parquet_rows(folder, table.name)
        }
        for _, position, row_id, created_at, row_json in (
            row for row in previews if row[0] == table.name
        ):
            assert (row_id, created_at) == (
                sorted(rows_by_id)[position - 1],
                rows_by_id[row_id]["created_at"],
            )
            assert list(json.loads(row_json)) == [
                name for name, value in rows_by_id[row_id].items() if value is not None
            ]


@pytest.mark.parametrize(
    ("entity", "findings", "saved", "skipped"),
    [
        ("customers", set(), "monthly_registrations", "histograms"),
        ("transaction_items", {"product"}, "histograms", "product_performance"),
    ],
)
def test_exploration_skips_reports_for_missing_entities(
    spark, samples, run, entity, findings, saved, skipped
):
    dataset = SourceTables(spark, str(samples / "sf0.001")).entities(entity)
    assert {
        row.finding for row in run_exploration(run, dataset, AS_OF).collect()
    } == findings
    assert run.has_saved(f"exploration/{saved}") and not run.has_saved(
        f"exploration/{skipped}"
    )
