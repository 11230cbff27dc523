"""Test the reports against hand-calculated results for a small synthetic shop dataset."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.analytics.baskets import mine_association_rules, mine_frequent_itemsets
from tillhouse.plans import JOBS
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.warehouse.catalog_updates import PRODUCT_CATALOG

AUDIT_TIMESTAMPS = dict(created_at="2024-01-01", updated_at="2024-01-01")
CART_TIMESTAMPS = dict(created_at="2025-12-24")
MONDAY = "2025-01-06 09:30"
TUESDAY = "2025-01-07 09:00"
MARCH = "2025-03-04 18:00"


def make_product(
    product_id, key, category, brand, price, cost, updated_at="2024-01-01"
):
    timestamps = "2024-01-01", updated_at
    return (
        product_id,
        key,
        key.title(),
        None,
        category,
        None,
        brand,
        None,
        price,
        cost,
        *timestamps,
    )


def view(
    view_id,
    customer_key,
    product_key,
    viewed_at,
    session_id=None,
    device=None,
    **actions,
):
    action_records = [
        dict(action_type=action_type, action_at=timestamp)
        for action_type, timestamp in actions.items()
    ]
    keys = dict(view_id=view_id, customer_key=customer_key, product_key=product_key)
    return dict(
        **keys,
        viewed_at=viewed_at,
        session_id=session_id,
        device=device,
        actions=action_records,
    )


def make_cart(cart_id, customer_key, status, order=None, items=None):
    nested_fields = dict(cart_items=items, conversion_info=dict(transaction_key=order))
    return dict(
        cart_id=cart_id,
        customer_key=customer_key,
        status=status,
        **nested_fields,
        **CART_TIMESTAMPS,
    )


TEA_PRICES = [
    (8.0, datetime(2025, 3, 1)),
    (4.0, datetime(2025, 1, 1)),
    (9.0, datetime(2025, 3, 1)),
]
SHOP_TABLES = dict(
    raw_customers=[
        dict(customer_id=1, customer_key="ann", email="ann@example.com"),
        dict(customer_id=2, customer_key="ann", email="ann@example.com"),
        dict(customer_id=3, customer_key="bob", phone="0" * 21),
        dict(customer_id=4, customer_key="cy"),
    ],
    raw_products=[
        make_product(1, "tea", "drinks", "A", 5, 2),
        make_product(2, "tea", "drinks", "A", 6, 3, updated_at="2024-06-01"),
        make_product(3, "mug", "home", "B", 10, None),
        make_product(4, "soda", "drinks", "B", 1, 1),
    ],
    raw_locations=[
        dict(location_id=1, country="US", state="CA", **AUDIT_TIMESTAMPS),
        dict(location_id=2, country="DE", **AUDIT_TIMESTAMPS),
    ],
    raw_transactions=[
        *2
        * [
            (
                1,
                "t1",
                1,
                1,
                30,
                0,
                0,
                None,
                " Gift - Card",
                "web",
                False,
                MONDAY,
                MONDAY,
            )
        ],
        (2, "t2", 2, 2, 10, 1, 0, 0, "cash", "store", True, MARCH, MARCH),
        (3, "t3", 3, 9, None, 0, 0, 0, None, "web", None, TUESDAY, TUESDAY),
        (4, "t1", None, 1, 5, 0, 0, 0, "cash", None, False, "2026-01-01", "2026-01-01"),
        (5, "t5", 3, 2, 7, 0, 0, 0, "cash", "store", False, MARCH, MARCH),
    ],
    raw_transaction_items=[
        *4 * [(1, 1, 1, 4, 5, 0, 0, 20, MONDAY)],
        (2, 1, 3, 1, 10, 0, 0, 10, MONDAY),
        (3, 2, 1, 1, 10, 0, 0, 10, MARCH),
        (4, 3, 2, 2, 6, 0, 0, 12, "2025-12-02"),
        (5, 8, 9, -1, 3, 0, 0, -3, None),
    ],
    raw_inventory=[
        (1, 1, 1, "2025-11-15", 9, 0, 5, 20, "2025-11-15", "2025-11-15"),
        (2, 1, 1, "2025-12-10", 6, 1, 5, 20, "2025-12-10", "2025-12-11"),
        (3, 1, 1, "2025-12-10", 50, 0, 5, 20, "2025-12-10", None),
        (4, 2, 2, "2025-12-31", 0, 0, 0, 10, "2025-12-31", "2025-12-31"),
        (5, 3, 7, "2025-12-01", 1, None, 5, 10, "2025-12-01", "2025-12-01"),
    ],
    browsing_history=[
        *2
        * [
            view(1, "ann", "tea", "2025-01-31", "s", "Mobile", add_to_cart="2025-01-31")
        ],
        view(
            2, "ann", "mug", "2025-02-01", "s", "desktop", start_checkout="2025-02-01"
        ),
        view(
            3,
            "bob",
            "tea",
            MONDAY,
            "s",
            "mobile",
            start_checkout=MONDAY,
            add_to_cart=TUESDAY,
        ),
        view(4, "bob", "tea", MONDAY),
    ],
    carts=[
        make_cart(
            "a",
            "ann",
            "active",
            items=[dict(quantity=n, price_at_add=2.504) for n in (2, 0)],
        ),
        make_cart("b", "bob", "converted", order="t1"),
        make_cart("c", "bob", "converted", order="lost"),
        make_cart("d", "ann", "abandoned"),
    ],
    product_catalog=[
        dict(
            product_key="tea",
            product_name="Old tea",
            price=dict(
                current_price=5.0,
                currency="EUR",
                history=[
                    dict(price=price, effective_date=day) for price, day in TEA_PRICES
                ],
            ),
            reviews=[dict(rating=rating) for rating in (5, 2, 9)],
            created_at="2024-01-01",
        )
    ],
)

# Expected rows keyed by job name, with a where clause to filter the longer results.
EXPECTED = {
    "product_performance": [
        (1, "Tea", "drinks", "A", 5, 2, 5, 17, 90, 34, 56, 56 / 90),
        (2, "Tea", "drinks", "A", 6, 3, 1, 2, 12, 6, 6, 0.5),
        (3, "Mug", "home", "B", 10, None, 1, 1, 10, None, None, None),
        (9, None, None, None, None, None, 1, -1, -3, None, None, None),
    ],
    "top_products": [
        ("revenue", 1, 1, "Tea", "drinks", 5, 90, 56, 56 / 90),
        ("revenue", 2, 2, "Tea", "drinks", 1, 12, 6, 0.5),
        ("revenue", 3, 3, "Mug", "home", 1, 10, None, None),
        ("revenue", 4, 9, None, None, 1, -3, None, None),
        ("margin", 1, 1, "Tea", "drinks", 5, 90, 56, 56 / 90),
    ],
    "category_brand_performance": [
        ("category", "drinks", 6, 19, 102, 1, True),
        ("category", "home", 1, 1, 10, 2, True),
        ("brand", "A", 6, 19, 102, 1, True),
        ("brand", "B", 1, 1, 10, 2, True),
    ],
    "country_sales": [("US", 3, 65, 65 / 3, 1, True), ("DE", 2, 17, 8.5, 2, True)],
    "state_sales": [("US", "CA", 3, 65, 1, True)],
    "sales_over_time where position <= 3": [
        ("date", "2025-01-06", 1, 2, 60),
        ("date", "2025-01-07", 2, 1, 0),
        ("date", "2025-03-04", 3, 2, 17),
        ("month", "2025-01", 1, 3, 60),
        ("month", "2025-03", 2, 2, 17),
        ("month", "2026-01", 3, 1, 5),
        ("weekday", "Monday", 1, 2, 60),
        ("weekday", "Tuesday", 2, 3, 17),
        ("weekday", "Wednesday", 3, None, None),
        ("hour", "00", 1, 1, 5),
        ("hour", "09", 2, 3, 60),
        ("hour", "18", 3, 2, 17),
    ],
    "column_profile where column_name IN ('channel', 'is_return', 'quantity')": [
        ("raw_transactions", "channel", 10, "text", 6, 1, 2, "store|web"),
        ("raw_transactions", "is_return", 11, "boolean", 6, 1, 2, "false|true"),
        ("raw_transaction_items", "quantity", 4, "integer", 8, 0, 4, None),
    ],
    "orphan_rows": [
        ("raw_transactions", "location_id", 3, "unknown", 1),
        ("raw_transactions", "customer_id", 4, "null", 1),
        ("raw_transactions", "created_at", 4, "unknown", 1),
        ("raw_transaction_items", "transaction_id", 5, "unknown", 1),
        ("raw_transaction_items", "product_id", 5, "unknown", 1),
        ("raw_inventory", "location_id", 5, "unknown", 1),
    ],
    "duplicate_keys": [
        ("raw_customers", "customer_key", "ann", 2, 2),
        ("raw_customers", "email", "ann@example.com", 2, 2),
        ("raw_products", "product_key", "tea", 2, 2),
        ("raw_transactions", "transaction_id", "1", 2, 1),
        ("raw_transactions", "transaction_key", "t1", 3, 2),
        ("raw_transaction_items", "transaction_item_id", "1", 4, 1),
    ],
    "check_value_fit": [("raw_customers", 3, "phone", 21, 20, True)],
    "cohort_retention": [
        ("2025-01", 0, 2, 2, 1.0, 30),
        ("2025-01", 2, 2, 1, 0.5, 7),
        ("2025-03", 0, 1, 1, 1.0, 10),
    ],
    "customer_features": [
        ("ann", 2, 1, 40, 303, 1, 1, 3, 2, 1),
        ("bob", 2, 0, 7, 303, 1, 1, 1, 2, 0),
        ("cy", 0, 0, 0, None, None, None, None, 0, 0),
    ],
    "product_features": [
        ("tea", "drinks", 7, 42, 21, 3, 2, 3.5, 1),
        ("mug", "home", 1, 10, None, 1, 0, None, 1),
        ("soda", "drinks", 0, 0, 0, 0, 0, None, 2),
    ],
    "price_at_sale": [
        (1, "tea", 5, datetime(2025, 1, 1), 4, 1),
        (2, "mug", 10, None, None, None),
        (3, "tea", 10, datetime(2025, 3, 1), 9, 1),
        (4, "tea", 6, datetime(2025, 3, 1), 9, -3),
        (5, None, 3, None, None, None),
    ],
    # Doubling the price of tea cut units sold to a quarter, so the elasticity is -2.
    "price_elasticity": [("drinks", 1, 2, -2.0)],
    "reorder_report": [
        (1, 1, date(2025, 12, 10), 5, 5, 20, 0),
        (2, 2, date(2025, 12, 31), 0, 0, 10, 2),
    ],
    "inventory_valuation": [
        (date(2025, 11, 30), "drinks", 1, 9, 18, 0),
        (date(2025, 12, 31), "drinks", 2, 6, 12, 0),
        (date(2025, 12, 31), "home", 1, 1, 0, 1),
    ],
    "refresh_inventory": [
        ("tea", "US", None, "CA", None, None, 20251115, 9, 9),
        ("tea", "US", None, "CA", None, None, 20251210, 6, 5),
        ("tea", "DE", None, None, None, None, 20251231, 0, 0),
    ],
    "browsing_funnel": [("2025-01", "mobile", 2, 2, 1, 0.5)],
    "cart_outcomes": [
        ("a", "ann", "stale", 2, 5, None),
        ("b", "bob", "converted", 0, 0, 30),
        ("c", "bob", "unconfirmed", 0, 0, None),
        ("d", "ann", "abandoned", 0, 0, None),
    ],
    "dashboard_sales_cube where level IN (5, 7)": [
        (5, "ALL", "US", "ALL", 2, 1, 35, 17.5, 0.0),
        (5, "ALL", "DE", "ALL", 2, 2, 17, 8.5, 0.5),
        (5, "ALL", "unknown", "ALL", 1, 1, 0, 0.0, 0.0),
        (7, "ALL", "ALL", "ALL", 5, 3, 52, 10.4, 0.2),
    ],
    "clean_transactions where month = '2025-01'": [
        (1, "gift_card", "web", 30, False, 0, 0, 0, False, date(2025, 1, 6))
        + ("2025-01", "Monday", 9),
        (
            3,
            "unknown",
            "web",
            12,
            True,
            0,
            0,
            0,
            False,
            date(2025, 1, 7),
            "2025-01",
            "Tuesday",
            9,
        ),
    ],
    "reconcile_order_totals": [
        (2, "mismatch", 1, 0, 1, 0),
        (3, "mismatch", 1, -12, 0, 0),
        (4, "no_lines", 0, 5, 0, 0),
        (5, "no_lines", 0, 7, 0, 0),
        (8, "no_header", 1, 3, 0, 0),
    ],
    "exploration_report": [
        ("product", "1", 90, 5, 4),
        ("category", "drinks", 102, 6, 2),
        ("brand", "A", 102, 6, 2),
        ("customer", "1", 60, 2, 3),
        ("country", "US", 65, 3, 2),
        ("payment_method", " Gift - Card", 60, 2, 2),
        ("channel", "web", 60, 3, 2),
        ("month", "2025-01", 60, 3, 3),
        ("weekday", "Monday", 60, 2, 3),
        ("hour", "9", 60, 3, 3),
    ],
    "describe_purchase_metrics where metric = 'transaction_count'": [
        ("transaction_count", 3, 5 / 3, (1 / 3) ** 0.5, 1.0, 1.5, 2.0, 2.0, 2.0)
    ],
    "describe_times where series = 'first_purchase'": [
        (
            "first_purchase",
            3,
            datetime(2025, 1, 25, 20, 10),
            datetime(2025, 1, 6, 9, 30),
        )
        + (
            datetime(2025, 1, 6, 21, 15),
            datetime(2025, 1, 7, 9),
            datetime(2025, 2, 4, 13, 30),
        )
        + (datetime(2025, 3, 4, 18),)
    ],
    "update_product_catalog where product_key != 'soda'": [
        ("tea", "updated", "Tea", "drinks", "A", 6.0, datetime(2024, 6, 1))
        + (4, datetime(2025, 3, 1), 3),
        ("mug", "inserted", "Mug", "home", "B", 10.0, datetime(2024, 1, 1))
        + (1, datetime(2024, 1, 1), 0),
    ],
}


@pytest.fixture(scope="module")
def shop_settings(tmp_path_factory):
    return replace(DEFAULT_SETTINGS, out_dir=str(tmp_path_factory.mktemp("out")))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, shop_settings):
    source_dir = write_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)

    def run_case(case: str) -> list:
        job_name, _, condition = case.partition(" where ")
        return collect_sorted_rows(
            JOBS[job_name]
            .run(spark, source_dir, shop_settings)
            .filter(condition or "true")
        )

    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, case) for case in EXPECTED}


@pytest.fixture(scope="module")
def written(spark, results, shop_settings):
    """Return the run after all jobs have written their tables."""
    return shop_settings.start_run(spark)


@pytest.mark.parametrize("case", EXPECTED)
def test_job_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])


def test_rows_with_oversized_values_are_rejected_without_truncation(spark, written):
    outcomes = spark.read.parquet(written.batch_path("value_fit/raw_customers"))
    accepted_rows = [(customer_id, None, "accepted") for customer_id in (1, 2, 4)]
    assert_rows(
        outcomes["customer_id", "phone", "outcome"],
        [*accepted_rows, (3, "0" * 21, "rejected")],
    )


@pytest.mark.parametrize(
    "case",
    [
        case
        for case in EXPECTED
        if case.startswith(("describe", "country", "top", "sales"))
    ],
)
def test_exploration_report_writes_sections(spark, written, case):
    job_name, _, condition = case.partition(" where ")
    section = spark.read.parquet(written.batch_path(f"exploration/{job_name}"))
    assert_rows(section.filter(condition or "true"), EXPECTED[case])


def test_catalog_update_preserves_fields_missing_from_extract(written):
    tea = written.table(PRODUCT_CATALOG).read().filter("product_key = 'tea'").first()
    assert tea.price == (6.0, "EUR", [*TEA_PRICES, (6.0, datetime(2024, 6, 1))])
    assert [review.rating for review in tea.reviews] == [5, 2, 9]


def test_mines_frequent_itemsets_and_association_rules(spark):
    baskets = [(1, 2, 3, 3), (1, 2, 3), (1, 2), (1, 4)]
    lines = [
        (order_id, product_id, 1)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    items = create_df(
        spark, "transaction_id long, product_id long, quantity int", [*lines, (3, 2, 0)]
    )
    assert_rows(
        mine_frequent_itemsets(items, min_baskets=2, max_size=3),
        [(1, 2, None, 2, 3), (1, 3, None, 2, 2), (2, 3, None, 2, 2), (1, 2, 3, 3, 2)],
    )
    assert_rows(
        mine_association_rules(items, 3),
        [(1, 2, 3, 0.75, 0.75, 1.0), (2, 1, 3, 0.75, 1.0, 1.0)],
    )
