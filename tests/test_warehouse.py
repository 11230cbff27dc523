"""Test that warehouse loads preserve ids and references across retries, failures and batches."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    stop_at_rename,
    write_tables,
)
from tillhouse.functions.times import DateRange, moment
from tillhouse.quality.star import verify_star
from tillhouse.schemas import extracts, warehouse
from tillhouse.schemas.warehouse import STAGING_TABLES, STAR_TABLES
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources.tables import SourceTables
from tillhouse.warehouse import dimensions, facts, staging
from tillhouse.warehouse.calendar import build_calendar_rows, load_calendar
from tillhouse.warehouse.catalog import Catalog
from tillhouse.warehouse.collections import insert_documents
from tillhouse.warehouse.history import get_current_quarantine
from tillhouse.warehouse.reconciliation import ReconciliationError, reconcile
from tillhouse.warehouse.refresh import refresh


@pytest.fixture(scope="module")
def dataset(spark, samples):
    return SourceTables(spark, str(samples / "sf0.001")).entities()


@pytest.fixture(scope="module")
def loaded(spark, dataset, tmp_path_factory):
    """Return a run that has completed a successful warehouse refresh."""
    run = replace(
        DEFAULT_SETTINGS, out_dir=str(tmp_path_factory.mktemp("ware'house"))
    ).start_run(spark)
    refresh(run, dataset, DEFAULT_SETTINGS.calendar, "test")
    return run


def collect_star_schema_rows(run) -> dict[str, list]:
    return {
        layout.name: collect_sorted_rows(run.table(layout).read())
        for layout in STAR_TABLES
    }


def test_primary_keys_are_unique_and_foreign_keys_resolve(loaded):
    rows = {
        layout.name: loaded.table(layout).read().collect() for layout in STAR_TABLES
    }
    ids = {name: {row[0] for row in table} for name, table in rows.items()}
    for layout in STAR_TABLES:
        assert len(ids[layout.name]) == len(rows[layout.name])
        for field in layout.fields:
            if field.parent:
                assert {row[field.name] for row in rows[layout.name]} - {None} <= ids[
                    field.parent
                ]


@pytest.mark.parametrize("entity", ["transactions", "transaction_items"])
def test_every_id_is_loaded_or_quarantined(spark, loaded, dataset, entity):
    fact = warehouse.TARGET_TABLES[entity]
    reader = spark.read.schema("source_id bigint")
    quarantine_glob = (
        f"{loaded.root}/quarantine/{{{STAGING_TABLES[entity].name},{fact.name}}}"
    )
    tables = loaded.table(fact).read(), reader.parquet(
        quarantine_glob, recursiveFileLookup=True
    )
    id_sets = [set(collect_sorted_rows(table, "source_id")) for table in tables]
    source_ids = set(
        collect_sorted_rows(dataset[entity], extracts.ENTITIES[entity].id_column)
    )
    assert (
        all(id_sets)
        and set.union(*id_sets) == source_ids
        and sum(map(len, id_sets)) == len(source_ids)
    )


def test_detects_corruption_after_load(spark, loaded, dataset, run):
    shutil.copytree(loaded.root, run.root, ignore=shutil.ignore_patterns("dim_date"))
    lines = run.table(warehouse.FACT_TRANSACTION_ITEM)
    invalid_values = {
        "quantity": F.lit(0),
        "product_id": F.lit(-1),
        "line_total": F.lit(None),
    }
    lines.append(lines.read().limit(1).withColumns(invalid_values), "by-hand")
    with pytest.raises(ReconciliationError, match="^raw_transaction_items"):
        reconcile(run, dataset, "test")

    products = run.table(warehouse.DIM_PRODUCT)
    wrong_schema_df = (
        products.read().drop("brand").withColumn("unit_price", F.lit("free"))
    )
    wrong_schema_df.write.parquet(f"{products.path}/000000001-full-by-hand")
    report = verify_star(run).filter(
        "offending > 0 AND severity = 'error' AND NOT run_passed"
    )
    failed_checks = set(
        collect_sorted_rows(report, "table_name", "check_name", "column_name")
    )
    assert failed_checks - {("dim_customer", "unique", "email")} == {
        ("dim_date", "table_exists", ""),
        ("dim_product", "column_exists", "brand"),
        ("dim_product", "column_type", "unit_price"),
        ("fact_transaction", "calendar", "date_id"),
        ("fact_transaction_item", "unique", "item_sk"),
        ("fact_transaction_item", "positive", "quantity"),
        ("fact_transaction_item", "not_null", "line_total"),
        ("fact_transaction_item", "reference", "product_sk"),
    }


def test_date_filter_prunes_month_partitions(loaded, run):
    fact = warehouse.FACT_TRANSACTION
    table_dir = Path(shutil.copytree(loaded.table(fact).path, run.table(fact).path))
    for file in set(table_dir.rglob("*.parquet")) - set(
        table_dir.rglob("month=202503/*.parquet")
    ):
        file.write_bytes(b"not Parquet")
    bounds = moment(date(2025, 3, 2)), moment(date(2025, 3, 30))
    expected = collect_sorted_rows(
        loaded.table(fact).read().filter(F.col("created_at").between(*bounds))
    )
    assert (
        expected
        and collect_sorted_rows(run.table(fact).read_between(*bounds)) == expected
    )
    assert run.table(fact).highest_id() == loaded.table(fact).read().count()


def test_incremental_load_resolves_existing_parents_and_retries_quarantined_rows(
    spark, run, next_run, tmp_path
):
    created = dict(created_at="2025-01-01")
    timestamps = created | dict(updated_at="2025-01-01")

    def make_order(transaction_id: int, customer_id: int, key: str) -> dict:
        ids = dict(
            transaction_id=transaction_id, transaction_key=key, customer_id=customer_id
        )
        return created | ids | dict(total_amount=1)

    line = dict(
        transaction_item_id=1, transaction_id=1, product_id=1, quantity=1, unit_price=1
    )
    initial_dir = write_tables(
        tmp_path / "first",
        raw_customers=[timestamps | dict(customer_id=1, customer_key="early")],
        raw_products=[
            timestamps
            | dict(product_id=1, product_key="p", product_name="P", unit_price=1)
        ],
        raw_transactions=[make_order(1, 2, "waits"), make_order(2, 1, "plain")],
        raw_transaction_items=[created | line | dict(line_total=1)],
    )
    incremental_dir = write_tables(
        tmp_path / "second",
        raw_customers=[timestamps | dict(customer_id=2, customer_key="late")],
        raw_transactions=[
            make_order(3, 1, "new"),
            make_order(4, 1, "plain"),
            make_order(2, 1, "plain"),
        ],
    )
    quarantined = []
    for batch_run, source_dir in ((run, initial_dir), (next_run, incremental_dir)):
        refresh(
            batch_run,
            SourceTables(spark, source_dir).entities(),
            DEFAULT_SETTINGS.calendar,
            "shop",
        )
        quarantined.append(
            [
                collect_sorted_rows(get_current_quarantine(batch_run, entity))
                for entity in staging.PARENT_ENTITIES
            ]
        )
    assert quarantined == [
        [[(1, "shop", "unknown_customer")], [(1, "shop", "unknown_transaction")]],
        [[(4, "shop", "duplicate_key")], []],
    ]
    orders = run.table(warehouse.FACT_TRANSACTION).read()
    assert collect_sorted_rows(orders, *orders.columns[:3]) == [
        (1, "plain", 1),
        (2, "new", 1),
        (3, "waits", 2),
    ]
    assert collect_sorted_rows(
        run.table(warehouse.FACT_TRANSACTION_ITEM).read(), "transaction_id"
    ) == [(3,)]


def test_star_schema_load_is_idempotent_across_failures_and_reruns(
    loaded, dataset, run, next_run
):
    for stage in (
        "stg_transaction",
        "dim_product",
        "fact_transaction",
        "quarantine/fact_transaction_item",
    ):
        with stop_at_rename(f"out/{stage}/"):
            refresh(run, dataset, DEFAULT_SETTINGS.calendar, "test")
    for rerun in (run, next_run):
        refresh(rerun, dataset, DEFAULT_SETTINGS.calendar, "test")
        assert collect_star_schema_rows(rerun) == collect_star_schema_rows(loaded)
    batch_counts = run.table(warehouse.STG_CUSTOMER).read().groupBy("batch_id").count()
    staged_count = loaded.table(warehouse.STG_CUSTOMER).read().count()
    assert collect_sorted_rows(batch_counts) == [
        (run.batch_id, staged_count),
        (next_run.batch_id, staged_count),
    ]


def test_ids_do_not_collide_across_source_systems(spark, run, next_run, tmp_path):
    created = dict(created_at="2025-01-01")
    for batch_run, source in ((run, "north"), (next_run, "south")):
        product = dict(
            product_id=1, product_key=source, product_name="Tin", unit_price=1
        )
        order = dict(transaction_id=1, transaction_key=source, total_amount=1)
        line = dict(transaction_item_id=1, transaction_id=1, product_id=1, quantity=1)
        source_dir = write_tables(
            tmp_path / source,
            raw_products=[product | created | dict(updated_at="2025-01-01")],
            raw_transactions=[order | created],
            raw_transaction_items=[line | created | dict(unit_price=1, line_total=1)],
        )
        refresh(
            batch_run,
            SourceTables(spark, source_dir).entities(),
            DEFAULT_SETTINGS.calendar,
            source,
        )
    lines = run.table(warehouse.FACT_TRANSACTION_ITEM).read()
    ids = collect_sorted_rows(
        lines, "transaction_item_id", "transaction_id", "product_id"
    )
    assert ids == [(1, 1, 1), (2, 2, 2)]


def test_catalog_registration_is_idempotent(spark, loaded):
    catalog = Catalog(loaded, "test_star", "test_staging")
    for _ in range(2):
        catalog.declare()
        for database, layouts in (
            (catalog.star, STAR_TABLES),
            (catalog.staging, STAGING_TABLES.values()),
        ):
            for layout in layouts:
                table_df = catalog.sql(f"SELECT * FROM {database}.{layout.name}")
                assert table_df.columns == layout.columns
                assert table_df.count() == loaded.table(layout).read().count()
    assert catalog.sql("SELECT count(*) FROM dim_date").first()[0] == 1096
    assert spark.catalog.currentDatabase() == "default"


def customers(spark, *versions: tuple):
    """Build a customer extract from (id, key, email, day of update) tuples."""
    rows = [
        dict(
            customer_id=customer_id,
            customer_key=key,
            email=email,
            created_at="2024-01-01",
            updated_at=f"2024-01-{day:02}",
        )
        for customer_id, key, email, day in versions
    ]
    return create_df(spark, extracts.CUSTOMERS, rows)


def test_upsert_keeps_latest_version_and_preserves_surrogate_key(spark, run, next_run):
    def load_batch(batch_run, *versions):
        return dimensions.load_customers(
            batch_run,
            staging.build_staging_rows("customers", customers(spark, *versions)),
        )

    initial_rows = collect_sorted_rows(
        load_batch(run, (1, "m", "m1", 5), (2, "s", "s1", 5), (3, "t", "t1", 5))
    )
    second_batch = [
        (4, "a", "a1", 1),
        (5, "m", None, 6),
        (6, "s", "stale", 4),
        (7, "t", "tie", 5),
        (8, "m", "x" * 256, 9),
    ]
    with stop_at_rename("out/dim_customer/"):
        load_batch(next_run, *second_batch)
    assert collect_sorted_rows(run.table(warehouse.DIM_CUSTOMER).read()) == initial_rows

    result = dimensions.with_last_change(load_batch(next_run, *second_batch), next_run)
    assert collect_sorted_rows(
        result, "customer_sk", "customer_key", "email", "last_change"
    ) == [
        (1, "m", None, "updated"),
        (2, "s", "s1", "unchanged"),
        (3, "t", "tie", "updated"),
        (4, "a", "a1", "inserted"),
    ]
    written = spark.read.parquet(run.table(warehouse.DIM_CUSTOMER).folders()[-1])
    assert collect_sorted_rows(written, "customer_key") == [("a",), ("m",), ("t",)]
    quarantine = spark.read.parquet(next_run.batch_path("quarantine/dim_customer"))
    assert collect_sorted_rows(quarantine, "source_id", "reason") == [
        (8, "too_long_email")
    ]


def test_insert_documents_rejects_duplicate_keys_and_emails(spark, run, next_run):
    first_batch = customers(spark, (5, "a", "a@example.com", 1))
    for _ in range(2):
        outcomes = insert_documents(run, "customers", first_batch, "test")
        assert collect_sorted_rows(outcomes, "outcome") == [("inserted",)]
    second_batch = first_batch.union(
        customers(spark, (1, "b", "a@example.com", 1), (2, "c", None, 1))
    )
    outcomes = insert_documents(next_run, "customers", second_batch, "test")
    assert dict(collect_sorted_rows(outcomes, "natural_key", "outcome")) == {
        "a": "duplicate_key",
        "b": "duplicate_email",
        "c": "inserted",
    }
    stored = run.table(warehouse.DOC_CUSTOMERS).read()
    assert collect_sorted_rows(stored, "customer_key", "source", "imported_at") == [
        ("a", "test", run.at),
        ("c", "test", next_run.at),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_stock_correction_applies_regardless_of_load_order(spark, run, next_run, order):
    stock_count = dict(
        product_id=0,
        location_id=0,
        count_date="2025-06-01",
        created_at="2025-06-01",
        quantity_reserved=4,
    )
    batches = [
        [
            stock_count
            | dict(inventory_id=2, quantity_on_hand=9, updated_at="2025-06-01")
        ],
        [
            stock_count
            | dict(inventory_id=1, quantity_on_hand=3, updated_at="2025-06-09")
        ],
    ]
    parent_ids = spark.range(1).selectExpr("id AS product_id", "id AS location_id")
    for batch_run, batch_index in zip((run, next_run), order):
        inventory = create_df(spark, extracts.INVENTORY, batches[batch_index])
        stored = facts.load_stock_counts(
            batch_run, inventory, parent_ids, parent_ids, DEFAULT_SETTINGS.calendar
        )
    assert collect_sorted_rows(
        stored, "inventory_id", "date_id", "quantity_available"
    ) == [(1, 20250601, -1)]


def test_calendar_extends_without_duplicates(spark, run):
    assert build_calendar_rows(
        spark, DateRange(date(2024, 1, 2), date(2024, 1, 1))
    ).isEmpty()
    load_calendar(run, DateRange(date(2023, 1, 1), date(2023, 1, 2)))
    extended = load_calendar(run, DateRange(date(2022, 12, 31), date(2023, 1, 2)))
    assert_rows(
        extended.select("date_id", "day_of_week", "week_of_year", "year", "is_weekend"),
        [
            (20221231, 6, 52, 2022, True),
            (20230101, 0, 52, 2023, True),
            (20230102, 1, 1, 2023, False),
        ],
    )


def test_existing_lineage_columns_are_preserved_when_overwrite_is_false(spark, run):
    df = create_df(spark, "batch_id string", [("own",)])
    assert collect_sorted_rows(
        staging.add_lineage_columns(df, run, "s", overwrite=False)
    ) == [("own", "s", run.at)]
    assert collect_sorted_rows(staging.add_lineage_columns(df, run, "s")) == [
        (run.batch_id, "s", run.at)
    ]
