"""End-to-end pipeline that loads extracts into the star schema."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DateRange
from tillhouse.operators import rules
from tillhouse.operators.frames import with_labels, literal_rows, union_batches
from tillhouse.operators.joins import lookup
from tillhouse.quality.dataset import verify_dataset
from tillhouse.run import Run
from tillhouse.schemas import warehouse as star
from tillhouse.schemas.declare import TOTAL, Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import sized_for_sorting, run_concurrently, checkpoint_to_parquet
from tillhouse.sources.tables import Dataset
from tillhouse.warehouse import dimensions, facts, history
from tillhouse.warehouse.calendar import load_calendar
from tillhouse.warehouse.staging import (
    SOURCE_SYSTEM_COLUMN,
    build_key_maps,
    stage_for_loading,
    build_staging_rows,
)

VALIDATION_REPORT = "reports/validation"
# Tables loaded by a refresh, mapped to the amount column summed for reconciliation.
CONTROL_AMOUNT_COLUMNS = {
    star.DIM_CUSTOMER: None,
    star.DIM_PRODUCT: None,
    star.DIM_LOCATION: None,
    star.DIM_DATE: None,
    star.FACT_TRANSACTION: "total_amount",
    star.FACT_TRANSACTION_ITEM: "line_total",
}


def load_star_schema(
    run: Run, staged: Dataset, addresses_df: DataFrame, calendar: DateRange
) -> None:
    """Load the dimensions and then the facts.

    ``staged`` contains the four staged entities and the locations extract. ``addresses_df`` maps
    every location id that the orders may reference to its address.
    """
    run_concurrently(
        run.spark,
        lambda: dimensions.load_customers(run, staged["customers"]),
        lambda: dimensions.load_products(run, staged["products"]),
        lambda: dimensions.load_locations(run, staged["locations"]),
        lambda: load_calendar(run, calendar),
    )
    location_ids_df = dimensions.map_location_ids(
        run, addresses_df, F.col(SOURCE_SYSTEM_COLUMN).alias("source")
    )
    # Header rules run before foreign key checks, so an order rejected for a missing parent is otherwise valid.
    header_def = star.FACT_TRANSACTION.without("transaction_id")
    order_rules = (
        rules.required_rules(header_def)
        | rules.length_rules(header_def)
        | facts.build_order_rules()
    )
    facts.load_orders(run, staged["transactions"], location_ids_df, order_rules)
    facts.load_order_lines(run, staged["transaction_items"])


def refresh(run: Run, dataset: Dataset, calendar: DateRange, source: str) -> None:
    """Stage and validate the five entities, then load the dimensions followed by the facts.

    The dataset may be a full extract or a delta. Its ids are resolved against all data received
    from ``source`` so far, and rows whose parent is still missing are retried in later runs. The
    validation report evaluates the dataset in isolation.

    Invalid rows do not fail the pipeline; each step quarantines the rows it rejects. Every output
    is published atomically, so the same run can be restarted after an interruption at any point.
    """
    if history.is_refresh_complete(run):
        return
    tagged_dataset = {
        entity: df.withColumn(SOURCE_SYSTEM_COLUMN, F.lit(source))
        for entity, df in dataset.items()
    }
    with sized_for_sorting(run.spark):
        input_dataset = history.with_pending_rows(run, tagged_dataset)
        key_maps = history.update_key_maps(run, input_dataset)
        staged = stage_for_loading(run, input_dataset, key_maps)

        if not run.has_saved(VALIDATION_REPORT):
            tables = {ENTITIES[entity].name: df for entity, df in dataset.items()}
            run.save(VALIDATION_REPORT, verify_dataset(tables), "json")

        staged["locations"] = input_dataset["locations"]
        load_star_schema(run, staged, key_maps["locations"], calendar)
        history.save_pending_rows(run, input_dataset)


def split_into_deltas(
    run: Run, dataset: Dataset, cutoffs: Sequence[datetime]
) -> Iterator[tuple[Run, Dataset]]:
    """Split the dataset into deltas by arrival time at the given cutoffs.

    Order lines go in the same delta as their header, or in the last delta if they have none.
    """
    arrivals = dataset["transactions"].groupBy("transaction_id")
    arrivals = arrivals.agg(F.min("received_at").alias("received_at"))
    lines_df = checkpoint_to_parquet(
        lookup(dataset["transaction_items"], arrivals, "transaction_id")
    )
    timestamped_dataset = {**dataset, "transaction_items": lines_df}
    for increments in zip(
        *(run.increments(df, cutoffs) for df in timestamped_dataset.values())
    ):
        step_runs, delta_dfs = zip(*increments)
        delta = {
            name: df.select(*dataset[name].columns)
            for name, df in zip(timestamped_dataset, delta_dfs)
        }
        yield step_runs[0], delta


def save_change_report(run: Run) -> DataFrame:
    """Save each table's change counts and current totals for the refresh that just completed."""

    def flag_dimension_rows(table_def: Table) -> DataFrame:
        is_inserted = F.col("inserted_batch") == run.batch_id
        tracks_updates = "updated_batch" in table_def.columns
        is_updated = (
            F.col("updated_batch") == run.batch_id if tracks_updates else F.lit(False)
        )
        return (
            run.table(table_def)
            .read()
            .select(
                F.lit(True).alias("stored"),
                is_inserted.alias("inserted"),
                (is_updated & ~is_inserted).alias("updated"),
            )
        )

    def flag_fact_rows(table_def: Table, entity: str) -> DataFrame:
        table = run.table(table_def)
        stored_df = table.read().selectExpr(
            "true AS stored", f"{CONTROL_AMOUNT_COLUMNS[table_def]} AS amount"
        )
        inserted_df = table.read(run.batch_id).selectExpr("true AS inserted")
        quarantined_df = history.get_current_quarantine(run, entity).selectExpr(
            "true AS quarantined"
        )
        return union_batches([stored_df, inserted_df, quarantined_df])

    flags_df = union_batches(
        with_labels(
            (
                flag_dimension_rows(target)
                if target.merge_key
                else flag_fact_rows(target, entity)
            ),
            table_name=target.name,
        )
        for entity, target in star.TARGET_TABLES.items()
    )
    report_df = flags_df.groupBy("table_name").agg(
        F.count_if("stored").alias("row_count"),
        *(
            F.count_if(name).alias(name)
            for name in ("inserted", "updated", "quarantined")
        ),
        F.sum("amount").cast(TOTAL).alias("amount"),
    )
    table_names = [
        {"table_name": table_def.name} for table_def in star.TARGET_TABLES.values()
    ]
    report_df = lookup(
        literal_rows(run.spark, table_names, "table_name string"),
        report_df,
        "table_name",
    )
    return run.save(
        "reports/refresh", report_df.fillna(0, report_df.drop("amount").columns), "json"
    )


def resolve_stock_count_ids(
    run: Run,
    counts_df: DataFrame,
    dataset: Dataset,
    calendar: DateRange,
    *,
    validated: bool = True,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the stock count dimensions and return counts, products and locations with surrogate ids.

    Different source ids for the same product or address resolve to the same surrogate id. If
    ``validated`` is false, every non-null product key and every address is loaded.
    """
    staged_df = build_staging_rows("products", dataset["products"])
    product_rules = None if validated else rules.not_null_rules(["product_key"])
    products_df, _, _ = run_concurrently(
        run.spark,
        lambda: dimensions.load_products(run, staged_df, product_rules),
        lambda: dimensions.load_locations(
            run, dataset["locations"], None if validated else {}
        ),
        lambda: load_calendar(run, calendar),
    )
    location_ids_df = dimensions.map_location_ids(run, dataset["locations"])
    df = lookup(counts_df, build_key_maps(dataset)["products"], "product_id")
    df = df.withColumnsRenamed(
        {name: f"source_{name}" for name in ("product_id", "location_id")}
    )
    df = lookup(df, products_df.select("product_key", "product_id"), "product_key")
    return (
        lookup(df, location_ids_df, "source_location_id"),
        products_df,
        location_ids_df,
    )


def compute_control_totals(run: Run) -> DataFrame:
    """Return the row count of each star schema table and the total amount of each fact table."""

    def compute_table_totals(table_def: Table, amount_column: str | None) -> DataFrame:
        total_amount = (F.sum(amount_column) if amount_column else F.lit(None)).cast(
            TOTAL
        )
        totals_df = (
            run.table(table_def)
            .read()
            .agg(F.count("*").alias("row_count"), total_amount.alias("amount"))
        )
        return with_labels(totals_df, table_name=table_def.name)

    return union_batches(
        compute_table_totals(table_def, column)
        for table_def, column in CONTROL_AMOUNT_COLUMNS.items()
    )
