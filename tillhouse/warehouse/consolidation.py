"""Consolidate all shops' latest snapshots into one star schema, using shared Spark jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.functions.times import DateRange
from tillhouse.operators import rules
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.joins import lookup, matching
from tillhouse.quality.snapshots import verify_snapshots
from tillhouse.run import Run
from tillhouse.schemas import warehouse as star
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import checkpoint, map_concurrently, checkpoint_to_parquet
from tillhouse.sources.landing import build_conversion_rules
from tillhouse.sources.snapshots import (
    get_entity_records,
    read_latest_snapshot_blocks,
    get_snapshot_schema,
)
from tillhouse.sources.tables import Dataset
from tillhouse.warehouse.dimensions import build_dimension_rules
from tillhouse.warehouse.refresh import load_star_schema
from tillhouse.warehouse.staging import (
    SOURCE_SYSTEM_COLUMN,
    build_key_maps,
    stage_for_loading,
)


def _extract_valid_records(run: Run, blocks: DataFrame, entity: str) -> DataFrame:
    """Return the last valid record per shop and id, and quarantine the rest."""
    schema = get_snapshot_schema(entity)
    key_columns = [schema.id_column, SOURCE_SYSTEM_COLUMN]
    checks = build_conversion_rules(schema.fields) | rules.not_null_rules(
        [schema.id_column]
    )
    validated = rules.apply_rules(get_entity_records(blocks, entity), checks)
    last_record_numbers = (
        rules.filter_accepted(validated)
        .groupBy(*key_columns)
        .agg(F.max("record_number").alias("last"))
    )
    flagged = checkpoint_to_parquet(
        lookup(validated, last_record_numbers, key_columns)
        .withColumn(
            "reason",
            F.expr("nvl(reason, IF(record_number < last, 'repeated_id', NULL))"),
        )
        .withColumn("fields", F.expr("nvl2(reason, fields, NULL)"))
        .select(
            SOURCE_SYSTEM_COLUMN,
            "file_path",
            "record_number",
            "fields",
            "reason",
            *schema.columns,
        )
    )
    run.quarantine(f"snapshots/{entity}", flagged.drop(*schema.columns))
    return conform_to_schema(
        rules.filter_accepted(flagged), ENTITIES[entity], keep=[SOURCE_SYSTEM_COLUMN]
    )


def _build_valid_key_maps(dataset: Dataset) -> dict[str, DataFrame]:
    """Build key maps, keeping only dimension keys that have a valid row in the same shop."""
    key_maps = build_key_maps(dataset, [SOURCE_SYSTEM_COLUMN])
    for entity in ("customers", "products", "locations"):
        dimension = star.TARGET_TABLES[entity]
        key = F.struct(SOURCE_SYSTEM_COLUMN, *dimension.merge_key).alias("key")
        accepted = rules.filter_accepted(
            rules.apply_rules(dataset[entity], build_dimension_rules(dimension))
        )
        matched = matching(
            key_maps[entity].select("*", key), accepted.select(key).distinct(), "key"
        )
        key_maps[entity] = matched.drop("key")
    return key_maps


def consolidate_snapshots(run: Run, landing: DataFrame, calendar: DateRange) -> None:
    """Verify, stage and load each shop's latest snapshots, skipping shops that fail verification.

    Ids are scoped to their shop. An order that appears in several shops is loaded, with its lines,
    from the shop whose name sorts first.
    """
    run, blocks = run.step("shops"), checkpoint(read_latest_snapshot_blocks(landing))
    report = run.save("reports/snapshot_files", verify_snapshots(blocks), "json")
    blocks = matching(
        blocks,
        report.filter("source_passed").select(SOURCE_SYSTEM_COLUMN).distinct(),
        SOURCE_SYSTEM_COLUMN,
    )
    extracts = map_concurrently(
        run.spark, lambda entity: _extract_valid_records(run, blocks, entity), ENTITIES
    )
    dataset = dict(zip(ENTITIES, extracts))
    key_maps = _build_valid_key_maps(dataset)
    staged = stage_for_loading(run, dataset, key_maps)
    load_star_schema(
        run,
        {**staged, "locations": dataset["locations"]},
        key_maps["locations"],
        calendar,
    )


def read_stored_orders(run: Run) -> DataFrame:
    """Return each stored order with its shop, customer, location and product keys."""
    customers, products, locations, orders, lines = (
        run.table(schema).read() for schema in star.TARGET_TABLES.values()
    )
    baskets = (
        lookup(lines, products.select("product_id", "product_key"), "product_id")
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("lines"),
            F.sort_array(F.collect_set("product_key")).alias("keys"),
        )
    )
    orders = lookup(
        orders, customers.select("customer_id", "customer_key"), "customer_id"
    )
    orders = lookup(
        orders, locations.select("location_id", "country", "city"), "location_id"
    )
    return lookup(orders, baskets, "transaction_id").select(
        "transaction_key",
        F.col("source").alias(SOURCE_SYSTEM_COLUMN),
        "customer_key",
        "country",
        "city",
        "date_id",
        "total_amount",
        null_to_zero("lines").alias("line_count"),
        F.concat_ws(",", "keys").alias("product_keys"),
    )
