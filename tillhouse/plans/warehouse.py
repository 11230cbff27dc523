"""Jobs that load and query the warehouse.

``refresh_warehouse`` and ``refresh_inventory`` run the end-to-end pipeline. The ``load_`` jobs
backfill a single table, with one run per configured cutoff. Fact backfills do not validate their
parent tables, so each writes to its own directory under ``backfill``.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import rules
from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import broadcast_if_small, lookup, flag_matches
from tillhouse.plans import inputs
from tillhouse.plans.registry import quality_gate, job
from tillhouse.run import Run
from tillhouse.schemas.fields import ADDRESS_COLUMNS
from tillhouse.schemas.warehouse import DIM_LOCATION, DIM_PRODUCT
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables
from tillhouse.warehouse import consolidation, dimensions, facts, refresh, staging
from tillhouse.warehouse.calendar import load_calendar
from tillhouse.warehouse.mirror import mirror_extracts
from tillhouse.warehouse.reconciliation import reconcile
from tillhouse.warehouse.snapshot_load import load_snapshots

QUARTERLY_SALES_SQL = """
SELECT d.year, d.quarter, d.is_weekend,
       coalesce(l.country, 'unknown') AS country,
       coalesce(p.category, 'unknown') AS category,
       count(DISTINCT i.transaction_id) AS order_count,
       count(*) AS line_count,
       coalesce(sum(i.quantity), 0) AS units,
       CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(22, 2)) AS revenue
FROM fact_transaction t
JOIN dim_date d ON d.date_id = t.date_id
LEFT JOIN dim_location l ON l.location_id = t.location_id
JOIN fact_transaction_item i ON i.transaction_id = t.transaction_id
LEFT JOIN dim_product p ON p.product_id = i.product_id
GROUP BY ALL
"""


def _backfill(
    run: Run,
    settings: Settings,
    extract_df: DataFrame,
    load_batch: Callable[[Run, DataFrame], DataFrame],
) -> DataFrame:
    """Load an extract incrementally, one run per cutoff, and return the table's final state."""
    results = [
        load_batch(step, df)
        for step, df in run.increments(extract_df, settings.load_cutoffs)
    ]
    return results[-1]


def _with_product_and_address(run: Run, stock_df: DataFrame) -> DataFrame:
    for dimension in (DIM_PRODUCT, DIM_LOCATION):
        keys_df = (
            run.table(dimension)
            .read()
            .select(dimension.id_column, *dimension.merge_key)
        )
        stock_df = lookup(stock_df, keys_df, dimension.id_column)
    return stock_df


@job
def stage_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the full extract by natural key in one batch, and return its order headers."""
    dataset = SourceTables(spark, data_dir).entities()
    staged = staging.stage_dataset(settings.start_run(spark), dataset, settings.source)
    return staged["transactions"].drop(
        "received_at", "source_id", "source_customer_id", "source_location_id"
    )


@job
def stage_transaction_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage order lines with their order and product keys, and return the batch."""
    dataset = SourceTables(spark, data_dir).entities(
        "transaction_items", "transactions", "products"
    )
    staged_df = staging.stage(
        settings.start_run(spark), "transaction_items", dataset, settings.source
    )
    return staged_df.drop("created_at", "source_id", "source_transaction_id")


@quality_gate("all_success")
def load_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each shop's latest snapshots into staging and the collections, target by target."""
    return load_snapshots(
        settings.start_run(spark), inputs.snapshots(spark, data_dir, settings)
    )


@job
def refresh_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage, validate and load dimensions and facts, and return each table's control totals."""
    run = settings.start_run(spark)
    dataset = SourceTables(spark, data_dir).entities()
    refresh.refresh(run, dataset, settings.calendar, settings.source)
    return refresh.compute_control_totals(run)


@job
def refresh_from_deltas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the warehouse from deltas in arrival order, and report each run's changes."""
    run = settings.start_run(spark).step("delta")
    dataset = SourceTables(spark, data_dir).entities()
    reports = []
    for step, delta in refresh.split_into_deltas(run, dataset, settings.delta_cutoffs):
        refresh.refresh(step, delta, settings.calendar, settings.source)
        run_number = F.lit(len(reports) + 1).alias("run_number")
        reports.append(
            refresh.save_change_report(step).select(run_number, "*").drop("quarantined")
        )
    return union_batches(reports)


@job
def quarantine_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the warehouse, and reconcile extract rows as loaded or quarantined with a reason.

    Raises ``ReconciliationError`` if the stored rows do not reconcile with the extracts.
    """
    run = settings.start_run(spark)
    dataset = SourceTables(spark, data_dir).entities()
    refresh.refresh(run, dataset, settings.calendar, settings.source)
    return reconcile(run, dataset, settings.source)


@job
def consolidate_shops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load every shop's latest snapshots into one star schema, and return its orders."""
    run = settings.start_run(spark)
    consolidation.consolidate_snapshots(
        run, inputs.snapshots(spark, data_dir, settings), settings.calendar
    )
    return consolidation.read_stored_orders(run)


@job
def refresh_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge stock counts into the star schema, and return them by product key and address."""
    run = settings.start_run(spark)
    tables = SourceTables(spark, data_dir)
    parent_dfs = tables.entities("products", "locations")
    resolved_dfs = refresh.resolve_stock_count_ids(
        run, tables.inventory(), parent_dfs, settings.calendar
    )
    stock_df = facts.load_stock_counts(run, *resolved_dfs, settings.calendar)
    return _with_product_and_address(run, stock_df).select(
        "product_key",
        *ADDRESS_COLUMNS,
        "date_id",
        "quantity_on_hand",
        "quantity_available",
    )


@job
def build_dim_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the date dimension, extended to the latest date on which an order was received."""
    transactions_df = SourceTables(spark, data_dir).transactions()
    date_range = settings.calendar
    last_received_date = transactions_df.agg(F.to_date(F.max("received_at"))).first()[0]
    date_range = replace(
        date_range, last=max(date_range.last, last_received_date or date_range.last)
    )
    return load_calendar(settings.start_run(spark), date_range)


@job
def load_dim_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the customer extracts, and flag the last run's changes and any shared emails."""

    def load_batch(step: Run, batch_df: DataFrame) -> DataFrame:
        return dimensions.load_customers(
            step, staging.build_staging_rows("customers", batch_df)
        )

    run = settings.start_run(spark)
    dimension_df = _backfill(
        run, settings, SourceTables(spark, data_dir).customers(), load_batch
    )
    shared_emails_df = dimension_df.groupBy("email").count().filter("count > 1")
    report_df = dimensions.with_last_change(dimension_df, run)
    return flag_matches(report_df, shared_emails_df, "email", "email_shared").select(
        *report_df.columns, "email_shared"
    )


@job
def load_dim_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the product extracts, and flag the last run's changes."""

    def load_batch(step: Run, batch_df: DataFrame) -> DataFrame:
        return dimensions.load_products(
            step, staging.build_staging_rows("products", batch_df)
        )

    run = settings.start_run(spark)
    dimension_df = _backfill(
        run, settings, SourceTables(spark, data_dir).products(), load_batch
    )
    return dimensions.with_last_change(dimension_df, run)


@job
def load_dim_location(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the location extracts into one row per address, and show which run inserted each."""
    run = settings.start_run(spark)
    extract_df = SourceTables(spark, data_dir).locations()
    dimension_df = _backfill(run, settings, extract_df, dimensions.load_locations)
    run_number = F.split_part("inserted_batch", F.lit("-"), F.lit(2)).try_cast("int")
    return dimension_df.select(
        *ADDRESS_COLUMNS,
        F.col("location_id").alias("location_sk"),
        "created_at",
        "updated_at",
        F.nvl(run_number, F.lit(len(set(settings.load_cutoffs)) + 1)).alias(
            "first_run"
        ),
    )


@job
def load_fact_transaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load order headers incrementally, and return them joined to their dimensions."""
    run = settings.start_run(spark).within("backfill/orders")
    dataset = SourceTables(spark, data_dir).entities(
        "transactions", "customers", "locations"
    )
    staged_customers_df = staging.build_staging_rows("customers", dataset["customers"])
    customers_df, locations_df, _ = run_concurrently(
        spark,
        lambda: dimensions.load_customers(
            run, staged_customers_df, rules.not_null_rules(["customer_key"])
        ),
        lambda: dimensions.load_locations(run, dataset["locations"], checks={}),
        lambda: load_calendar(run, settings.calendar),
    )
    key_maps = staging.build_key_maps(dataset)
    location_ids = dimensions.map_location_ids(run, dataset["locations"])

    def load_batch(step: Run, batch_df: DataFrame) -> DataFrame:
        return facts.load_orders(
            step,
            staging.build_staging_rows("transactions", batch_df, key_maps),
            location_ids,
        )

    orders_df = _backfill(run, settings, dataset["transactions"], load_batch)
    orders_df = lookup(
        orders_df, customers_df.select("customer_id", "customer_key"), "customer_id"
    )
    orders_df = lookup(
        orders_df, locations_df.select("location_id", "country", "city"), "location_id"
    )
    return orders_df.selectExpr(
        "transaction_key",
        "transaction_id AS transaction_sk",
        "customer_key",
        "country",
        "city",
        "date_id",
        "transaction_time",
        "total_amount",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
        "payment_method",
        "channel",
        "is_return",
        "created_at",
    )


@job
def load_fact_transaction_item(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load order lines, and report each as loaded or with its rejection reason."""
    run = settings.start_run(spark).within("backfill/lines")
    dataset = SourceTables(spark, data_dir).entities(
        "transaction_items", "transactions", "products"
    )
    key_maps = staging.broadcast_small_lookups(staging.build_key_maps(dataset))
    staged = {
        name: staging.build_staging_rows(name, df, key_maps)
        for name, df in dataset.items()
    }
    products_df, orders_df = run_concurrently(
        spark,
        lambda: dimensions.load_products(
            run, staged["products"], rules.not_null_rules(["product_key"])
        ),
        lambda: facts.load_orders(
            run,
            staged["transactions"],
            checks=rules.not_null_rules(["transaction_key"]),
        ),
    )
    lines_df, rejected_df = facts.load_order_lines(
        run, staged["transaction_items"], only_loaded_headers=False
    )
    lines_df = lookup(
        lines_df,
        orders_df.select("transaction_id", "transaction_key"),
        "transaction_id",
    )
    product_keys_df = broadcast_if_small(
        products_df.select("product_id", "product_key")
    )
    lines_df = lookup(lines_df, product_keys_df, "product_id")
    return union_batches([lines_df, rejected_df]).selectExpr(
        "source_id AS transaction_item_id",
        "transaction_item_id AS item_sk",
        "transaction_key",
        "product_key",
        "quantity",
        "line_total",
        "coalesce(reason, 'loaded') AS outcome",
    )


@job
def load_fact_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert stock counts in batches so corrections take precedence, and derive available stock."""
    run = settings.start_run(spark).within("backfill/stock")
    tables = SourceTables(spark, data_dir)
    parent_dfs = tables.entities("products", "locations")
    counts_df, products_df, locations_df = refresh.resolve_stock_count_ids(
        run, tables.inventory(), parent_dfs, settings.calendar, validated=False
    )
    for step, batch_df in run.increments(
        counts_df, settings.load_cutoffs, by="updated_at"
    ):
        stock_df = facts.load_stock_counts(
            step, batch_df, products_df, locations_df, settings.calendar
        )
    return _with_product_and_address(run, stock_df).selectExpr(
        "inventory_id",
        "product_id AS product_sk",
        "location_id AS location_sk",
        "date_id",
        "product_key",
        *ADDRESS_COLUMNS,
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
        "reorder_quantity",
        "updated_at",
    )


@job
def warehouse_sql(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mirror the extracts into catalog tables, and query quarterly sales with Spark SQL."""
    entities = ("transaction_items", "transactions", "products", "locations")
    dataset = SourceTables(spark, data_dir).entities(*entities)
    catalog = mirror_extracts(settings.start_run(spark), dataset, settings.calendar)
    return catalog.sql(QUARTERLY_SALES_SQL)
