"""Tests for selecting, validating, diffing and loading snapshot files, using synthetic data."""

from datetime import datetime

from tests.support import (
    MULTI_TASK_CONF,
    assert_rows,
    get_executed_plan,
    create_df,
    make_landing_rows,
    collect_sorted_rows,
)
from tillhouse.quality.snapshots import verify_snapshot_files
from tillhouse.schemas import warehouse
from tillhouse.schemas.extracts import ENTITIES, LANDED_FILES
from tillhouse.session import scoped_conf
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources.snapshots import (
    detect_product_changes,
    read_latest_records,
    get_snapshot_schema,
)
from tillhouse.warehouse.consolidation import consolidate_snapshots, read_stored_orders
from tillhouse.warehouse.snapshot_load import load_snapshots

NOON = "2024-01-01 12:00:00"


def snapshots(spark, files: dict[tuple, str], **extra_files: str):
    """Build a landing DataFrame from files keyed by source, entity and day of January 2025."""
    files_by_path = {
        f"snapshots/{source_name}_{entity}_202501{day:02}_000000.csv": text
        for (source_name, entity, day), text in files.items()
    }
    return create_df(
        spark, LANDED_FILES, make_landing_rows(files_by_path | extra_files)
    )


def test_reads_only_latest_snapshot_by_filename(spark):
    files = {
        (
            "a",
            "customers",
            2,
        ): f"is_active,customer_id,created_at,email\nTRUE,1,{NOON}, x \nyes,1.5,noon,\n",
        ("a", "customers", 1): "customer_id\n9\n",
        ("b", "customers", 2): "",
        ("b", "customers", 1): "customer_id\n9\n",
        ("c_d", "customers", 1): "customer_id\n9\n",
    }
    temp_files = {"snapshots/a_customers_20250103_000000.csv.tmp": "customer_id\n9\n"}
    latest_df = read_latest_records(snapshots(spark, files, **temp_files), "customers")
    assert_rows(
        latest_df.select(
            "source_name",
            "stamp",
            "customer_id",
            "email",
            "phone",
            "created_at",
            "is_active",
        ),
        [
            (
                "a",
                "20250102_000000",
                1,
                " x ",
                None,
                datetime.fromisoformat(NOON),
                True,
            ),
            ("a", "20250102_000000", None, None, None, None, None),
        ],
    )


def test_detects_product_changes_between_latest_two_snapshots(spark):
    files = {
        ("a", "products", 1): "product_key\nancient\n",
        (
            "a",
            "products",
            2,
        ): "product_key,unit_price,supplier\nsame,1,x\ntext,1.0,\ngone,n/a,\ntwice,5,\ntwice,6,\n",
        (
            "a",
            "products",
            3,
        ): "product_key,unit_price,brand\nsame,1,\ntext,1.00,B\nnew,,\ntwice,6,\n,7,\n",
        ("alone", "products", 1): "product_key\np\n",
        ("broken", "products", 1): "product_key\np\n",
        ("broken", "products", 2): "",
        ("emptied", "products", 1): "product_key\np\n",
        ("emptied", "products", 2): "product_key\n",
    }
    assert_rows(
        detect_product_changes(snapshots(spark, files)),
        [
            ("a", "text", "changed", "brand,unit_price", 1, 1),
            ("a", "gone", "removed", "", None, None),
            ("a", "new", "added", "", None, None),
            ("emptied", "p", "removed", "", None, None),
        ],
    )


def test_reports_schema_validation_results(spark):
    headers = {
        entity: ",".join(get_snapshot_schema(entity).columns) for entity in ENTITIES
    }
    files = {("good", entity, 1): f"{header}\n" for entity, header in headers.items()}
    drifted_csv = f"{headers['transaction_items']},z,A\nx,1,,1.5,1e3,free,,,x,x\n"
    files["good", "transaction_items", 2] = drifted_csv
    files["bad", "locations", 1] = (
        "Location_id,country,region,state,city,postal_code,created_at\n"
    )
    files["bad", "products", 1] = 'product_id\n"1\n'
    report_df = verify_snapshot_files(snapshots(spark, files))
    assert_rows(
        report_df,
        [
            *(
                ("good", entity, "read", 0, "", "", "", True, True)
                for entity in list(ENTITIES)[:4]
            ),
            (
                "good",
                "transaction_items",
                "read",
                1,
                "",
                "A,z",
                "discount_amount,transaction_item_id",
                True,
                True,
            ),
            (
                "bad",
                "locations",
                "read",
                0,
                "location_id,updated_at",
                "Location_id",
                "",
                False,
                False,
            ),
            ("bad", "products", "unreadable", None, None, None, None, False, False),
            *(
                ("bad", entity, "missing", None, None, None, None, False, False)
                for entity in ("customers", "transactions", "transaction_items")
            ),
        ],
    )


def make_snapshots(source_name: str, **overrides: str | None) -> dict[tuple, str]:
    """Build a valid set of snapshots with per-entity overrides; None omits the entity."""
    defaults = {
        "customers": (
            f"customer_id,customer_key,email,created_at,is_active\n1,{source_name}-c,,{NOON},maybe\n"
        ),
        "products": f"product_id,product_key,product_name,created_at\n1,{source_name}-p,Tin,{NOON}\n",
        "locations": f"location_id,city\n1,{source_name}-town\n",
        "transactions": (
            "transaction_id,transaction_key,customer_id,location_id\n"
            f"1,{source_name}-t,1,1\n1,{source_name}-t,9,9\n"
        ),
        "transaction_items": "transaction_id,product_id,quantity\n1,1,2\n",
    }
    return {
        (source_name, entity, 1): text
        for entity, text in (defaults | overrides).items()
        if text is not None
    }


def test_each_target_loads_atomically_per_source(spark, run):
    files = {
        **make_snapshots("a"),
        **make_snapshots(
            "b",
            customers=f"customer_key,email,created_at\nx,same,{NOON}\ny,same,{NOON}\n",
        ),
        **make_snapshots(
            "c",
            transactions="transaction_id,transaction_key,total_amount\n1,c-t,pending\n",
        ),
        **make_snapshots("d", products=None, customers="customer_key\nundated\n"),
        **make_snapshots(
            "e",
            products=f"product_id,product_key,created_at\n1,e-p,{NOON}\n",
            customers="",
        ),
    }
    for _ in range(2):
        results_df = load_snapshots(run, snapshots(spark, files))

    assert collect_sorted_rows(
        results_df.filter("status != 'success'"), "source_name", "target", "status"
    ) == [
        ("b", "doc_customers", "error"),
        ("c", "stg_transaction", "error"),
        ("d", "doc_customers", "error"),
        ("d", "doc_products", "missing"),
        ("d", "stg_product", "missing"),
        ("d", "stg_transaction_item", "error"),
        ("e", "doc_customers", "error"),
        ("e", "doc_products", "error"),
        ("e", "stg_customer", "error"),
        ("e", "stg_product", "error"),
    ]
    assert collect_sorted_rows(results_df.filter("all_success"), "source_name") == 6 * [
        ("a",)
    ]
    for table_spec in (
        *warehouse.STAGING_TABLES.values(),
        warehouse.DOC_CUSTOMERS,
        warehouse.DOC_PRODUCTS,
    ):
        inserted_counts_df = results_df.filter(
            f"target = '{table_spec.name}' AND inserted_records > 0"
        )
        stored_counts_df = run.table(table_spec).read().groupBy("source").count()
        assert collect_sorted_rows(stored_counts_df) == collect_sorted_rows(
            inserted_counts_df, "source_name", "inserted_records"
        )

    items_df = run.table(warehouse.STG_TRANSACTION_ITEM).read()
    assert collect_sorted_rows(items_df, "transaction_key", "product_key") == [
        (f"{source_name}-t", f"{source_name}-p") for source_name in "abce"
    ]
    transactions_df = run.table(warehouse.STG_TRANSACTION).read().filter("source = 'a'")
    assert_rows(
        transactions_df.select("customer_key", "city"),
        [("a-c", "a-town"), (None, None)],
    )


def test_next_run_inserts_only_new_document_keys(spark, run, next_run):
    load_snapshots(run, snapshots(spark, make_snapshots("a")))
    updated_files = make_snapshots(
        "a", customers=f"customer_key,created_at\na-c,{NOON}\nnew,{NOON}\n"
    )
    results_df = load_snapshots(next_run, snapshots(spark, updated_files)).filter(
        "target LIKE 'doc%'"
    )
    assert collect_sorted_rows(results_df, "status", "inserted_records") == [
        ("success", 0),
        ("success", 1),
    ]
    stored_df = run.table(warehouse.DOC_CUSTOMERS).read()
    assert collect_sorted_rows(stored_df, "customer_key") == [("a-c",), ("new",)]


def test_broadcasts_selected_filenames_without_hash_shuffle(spark):
    with scoped_conf(spark, MULTI_TASK_CONF):
        plan = get_executed_plan(
            read_latest_records(snapshots(spark, make_snapshots("a")), "customers")
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def make_full_snapshots(source_name: str, **records: list[dict]) -> dict[tuple, str]:
    """Build snapshots with every schema column, merging each record over valid defaults."""
    defaults = dict(
        created_at=NOON, updated_at=NOON, product_name="Tin", city=f"{source_name}-town"
    )
    defaults |= dict.fromkeys(
        ["unit_price", "total_amount", "quantity", "line_total"], 1
    )

    def render_entity_csv(entity: str) -> str:
        columns = get_snapshot_schema(entity).columns
        rows = (
            [(defaults | record).get(column, "") for column in columns]
            for record in records.get(entity, ())
        )
        return "".join(",".join(map(str, row)) + "\n" for row in (columns, *rows))

    return {(source_name, entity, 1): render_entity_csv(entity) for entity in ENTITIES}


def test_consolidates_into_one_star_schema_with_source_scoped_ids(spark, run, next_run):
    def make_transaction_record(transaction_id, transaction_key, **extra_fields):
        return dict(
            transaction_id=transaction_id,
            transaction_key=transaction_key,
            **extra_fields,
        )

    def make_item_record(item_id, transaction_id, product_id):
        return dict(
            transaction_item_id=item_id,
            transaction_id=transaction_id,
            product_id=product_id,
        )

    north_files = make_full_snapshots(
        "north",
        customers=[
            dict(customer_id=1, customer_key=key) for key in ("replaced", "ann")
        ],
        products=[
            dict(product_id=1, product_key="tea"),
            dict(product_id=2, product_key="mug"),
        ],
        locations=[dict(location_id=1)],
        transactions=[
            make_transaction_record(1, "both", customer_id=1, location_id=1),
            make_transaction_record(2, "x", is_return="?"),
        ],
        transaction_items=[
            make_item_record(1, 1, 1),
            make_item_record(2, 1, 2),
            make_item_record(3, 1, 1),
            make_item_record("", 1, 1),
        ],
    )
    south_files = make_full_snapshots(
        "south",
        customers=[dict(customer_id=1, customer_key="ann", updated_at="")],
        products=[dict(product_id=1, product_key="mug")],
        transactions=[
            make_transaction_record(1, "both"),
            make_transaction_record(2, "own"),
            make_transaction_record(3, "unsound buyer", customer_id=1),
        ],
        transaction_items=[make_item_record(1, 2, 1), make_item_record(9, 1, 1)],
    )
    for current_run in (run, next_run):
        consolidate_snapshots(
            current_run,
            snapshots(spark, north_files | south_files | make_snapshots("refused")),
            DEFAULT_SETTINGS.calendar,
        )
        assert collect_sorted_rows(read_stored_orders(current_run)) == [
            ("both", "north", "ann", None, "north-town", 20240101, 1, 3, "mug,tea"),
            ("own", "south", None, None, None, 20240101, 1, 1, "mug"),
        ]
    assert run.table(warehouse.DIM_PRODUCT).read().count() == 2
    quarantined_df = spark.read.parquet(
        run.step("shops").batch_path("quarantine/fact_transaction")
    )
    assert collect_sorted_rows(quarantined_df, "source", "reason") == [
        ("south", "duplicate_key"),
        ("south", "unknown_customer"),
    ]
