"""Load each shop's latest snapshot files into staging and the document collections.

All shops are loaded in the same Spark jobs. Loading a shop's file into a target is all-or-nothing,
so rows are validated before any target is written.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators import rules
from tillhouse.operators.frames import with_labels, literal_array, union_batches
from tillhouse.operators.joins import lookup, flag_matches, matching, anti_join
from tillhouse.operators.ranking import last_per_key
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.schemas.warehouse import STAGING_TABLES
from tillhouse.session import checkpoint, map_concurrently
from tillhouse.sources.landing import build_conversion_rules, summarize_files
from tillhouse.sources.snapshots import (
    get_entity_records,
    read_latest_snapshot_blocks,
    get_snapshot_schema,
)
from tillhouse.sources.tables import Dataset
from tillhouse.warehouse import collections, staging

SHOP_COLUMN = staging.SOURCE_SYSTEM_COLUMN


class _LoadTarget(NamedTuple):
    """A target table, its incoming rows from all shops, and the shops that failed validation."""

    entity: str
    layout: Table
    rows: DataFrame
    refused_shops: DataFrame


def _parse_entity_records(blocks_df: DataFrame, entity: str) -> DataFrame:
    """Parse an entity's records and flag those with a failed numeric or date/time conversion."""
    schema = get_snapshot_schema(entity)
    conversion_rules = build_conversion_rules(
        field for field in schema.fields if field.family != "boolean"
    )
    is_unconvertible = (
        rules.first_failure_reason(conversion_rules)
        .isNotNull()
        .alias("is_unconvertible")
    )
    return checkpoint(
        get_entity_records(blocks_df, entity).select(
            SHOP_COLUMN, "record_number", *schema.columns, is_unconvertible
        )
    )


def _build_key_map(records_df: DataFrame, entity: str) -> DataFrame:
    """Map each shop and id to a natural key. For duplicate ids, use the last record that has a key."""
    id_column = ENTITIES[entity].id_column
    key_columns = list(staging.NATURAL_KEYS[entity])
    keyed_df = records_df.select(
        id_column, SHOP_COLUMN, "record_number", *key_columns
    ).dropna(how="all", subset=key_columns)
    return last_per_key(keyed_df, [id_column, SHOP_COLUMN], ["record_number"]).drop(
        "record_number"
    )


def _build_staging_target(run: Run, entity: str, dataset: Dataset) -> _LoadTarget:
    table_def = STAGING_TABLES[entity]
    key_maps = {
        parent: _build_key_map(dataset[parent], parent)
        for parent in staging.PARENT_ENTITIES.get(entity, ())
    }
    df = staging.build_staging_rows(
        entity, dataset[entity], key_maps, scope=[SHOP_COLUMN]
    )
    incomplete_df = rules.filter_rejected(
        rules.apply_rules(df, rules.required_rules(table_def))
    )
    unconvertible_df = dataset[entity].filter("is_unconvertible")
    rejected_shops_df = incomplete_df.select(SHOP_COLUMN).union(
        unconvertible_df.select(SHOP_COLUMN)
    )
    return _LoadTarget(
        entity,
        table_def,
        staging.add_lineage_columns(df, run, F.col(SHOP_COLUMN)),
        rejected_shops_df,
    )


def _build_document_target(run: Run, entity: str, records_df: DataFrame) -> _LoadTarget:
    invalid_df = records_df.filter(
        F.col("is_unconvertible") | collections.is_missing_required_field(entity)
    )
    keys_df = records_df.unpivot(
        SHOP_COLUMN, collections.get_unique_columns(entity), "column", "value"
    ).dropna()
    duplicates_df = keys_df.groupBy(*keys_df.columns).count().filter("count > 1")
    documents_df = collections.build_document_rows(
        run, entity, records_df, F.col(SHOP_COLUMN)
    )
    rejected_shops_df = invalid_df.select(SHOP_COLUMN).union(
        duplicates_df.select(SHOP_COLUMN)
    )
    return _LoadTarget(
        entity, collections.DOCUMENT_TABLES[entity], documents_df, rejected_shops_df
    )


def _summarize_load_status(
    files_df: DataFrame, targets: list[_LoadTarget]
) -> DataFrame:
    routes = (
        {"target": target.layout.name, "entity": target.entity} for target in targets
    )
    routes = F.inline(literal_array(routes, "target string, entity string"))
    rejections_df = union_batches(
        with_labels(target.refused_shops, target=target.layout.name)
        for target in targets
    )
    shop_targets_df = lookup(
        files_df.select(SHOP_COLUMN).distinct().select(SHOP_COLUMN, routes),
        files_df,
        [SHOP_COLUMN, "entity"],
    )
    status = F.expr("""CASE
            WHEN file_path IS NULL THEN 'missing'
            WHEN error IS NOT NULL OR is_refused THEN 'error'
            ELSE 'success'
        END""")
    return flag_matches(
        shop_targets_df, rejections_df, [SHOP_COLUMN, "target"], "is_refused"
    ).select(
        SHOP_COLUMN,
        "target",
        "file_path",
        status.alias("status"),
        F.bool_and(status == "success")
        .over(Window.partitionBy(SHOP_COLUMN))
        .alias("all_success"),
    )


def load_snapshots(run: Run, landing_df: DataFrame) -> DataFrame:
    """Load the latest snapshots and return a status for each shop and target.

    Ids are local to a shop, so they are resolved against that shop's own files. The shop's name
    becomes the ``source`` of its rows. Documents whose key or email already exists in the
    collection from an earlier batch are skipped and not counted as inserted.
    """
    blocks_df = checkpoint(read_latest_snapshot_blocks(landing_df))
    parsed_dfs = map_concurrently(
        run.spark, lambda entity: _parse_entity_records(blocks_df, entity), ENTITIES
    )
    dataset = dict(zip(ENTITIES, parsed_dfs))
    targets = [
        *(_build_staging_target(run, entity, dataset) for entity in STAGING_TABLES),
        *(
            _build_document_target(run, entity, dataset[entity])
            for entity in collections.DOCUMENT_TABLES
        ),
    ]
    status_df = checkpoint(_summarize_load_status(summarize_files(blocks_df), targets))

    def write_target(target: _LoadTarget) -> DataFrame:
        table = run.table(target.layout)
        batch_id = run.step("snapshots").batch_id
        valid_shops_df = status_df.filter(F.col("target") == target.layout.name).filter(
            "status = 'success'"
        )
        df = matching(target.rows, valid_shops_df, SHOP_COLUMN)
        for column in (field.name for field in target.layout.fields if field.unique):
            df = anti_join(df, table.read().dropna(subset=column), column)
        table.append(df, batch_id)
        counts_df = (
            table.read(batch_id).groupBy(F.col("source").alias(SHOP_COLUMN)).count()
        )
        return with_labels(counts_df, target=target.layout.name)

    insert_counts_df = union_batches(map_concurrently(run.spark, write_target, targets))
    report_df = lookup(status_df, insert_counts_df, [SHOP_COLUMN, "target"]).select(
        *status_df.columns[:-1],
        null_to_zero("count").alias("inserted_records"),
        "all_success"
    )
    return run.save("reports/snapshot_load", report_df, "json")
