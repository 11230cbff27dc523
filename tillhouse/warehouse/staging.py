"""Stage extracts by mapping source ids to natural keys, which are consistent across source systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import conform_to_schema, with_labels, union_batches
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.rules import required_rules, apply_rules
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.schemas.fields import ADDRESS_COLUMNS
from tillhouse.schemas.warehouse import STAGING_TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import Dataset

# Column that identifies each row's source system in a multi-source extract.
SOURCE_SYSTEM_COLUMN = "source_name"
# Natural keys that identify each entity across systems, and the parents each child references.
NATURAL_KEYS = {
    "customers": ("customer_key",),
    "products": ("product_key",),
    "locations": ADDRESS_COLUMNS,
    "transactions": ("transaction_key",),
}
PARENT_ENTITIES = {
    "transactions": ("customers", "locations"),
    "transaction_items": ("transactions", "products"),
}
# Parent entities whose row count does not grow with sales volume.
LOOKUP_ENTITIES = ("products", "locations")
COLUMN_RENAMES = {
    "customers": {"created_at": "create_date", "updated_at": "update_date"},
    "transactions": {
        "created_at": "transaction_date",
        "customer_id": "source_customer_id",
        "location_id": "source_location_id",
    },
    "transaction_items": {"transaction_id": "source_transaction_id"},
}


def add_lineage_columns(
    df: DataFrame,
    run: Run,
    source: str | Column,
    time_column: str = "processed_at",
    *,
    overwrite: bool = True,
) -> DataFrame:
    """Add ``source``, ``batch_id`` and the run timestamp, replacing existing columns only if ``overwrite``."""
    lineage_columns = {
        "source": F.lit(source),
        "batch_id": F.lit(run.batch_id),
        time_column: run.time,
    }
    preserved_columns = () if overwrite else df.columns
    return df.withColumns(
        {
            name: value
            for name, value in lineage_columns.items()
            if name not in preserved_columns
        }
    )


def build_key_maps(dataset: Dataset, scope: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Map each id and ``scope`` to its natural key for every parent entity in the dataset.

    Only transactions are redelivered, so only they need deduplication.
    """
    key_maps = {
        entity: dataset[entity].select(ENTITIES[entity].id_column, *scope, *key_columns)
        for entity, key_columns in NATURAL_KEYS.items()
        if entity in dataset
    }
    if "transactions" in key_maps:
        key_maps["transactions"] = key_maps["transactions"].distinct()
    return key_maps


def broadcast_small_lookups(key_maps: Dataset) -> dict[str, DataFrame]:
    """Return the key maps with products and locations marked for broadcast if small enough."""
    return {
        entity: broadcast_if_small(keys_df) if entity in LOOKUP_ENTITIES else keys_df
        for entity, keys_df in key_maps.items()
    }


def build_staging_rows(
    entity: str,
    df: DataFrame,
    key_maps: Dataset | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Conform an extract to its staging schema, producing one output row per input row.

    ``key_maps`` has the format returned by ``build_key_maps``. A null or unmatched id yields a null
    natural key. For multi-source extracts, the ``scope`` columns are added to the join key and
    kept in the output.
    """
    for parent in PARENT_ENTITIES.get(entity, ()):
        if parent in (key_maps or {}):
            df = lookup(df, key_maps[parent], [ENTITIES[parent].id_column, *scope])
    renames = {
        ENTITIES[entity].id_column: "source_id",
        **COLUMN_RENAMES.get(entity, {}),
    }
    return conform_to_schema(
        df.withColumnsRenamed(renames), STAGING_TABLES[entity], keep=scope
    )


def stage(run: Run, entity: str, dataset: Dataset, source: str) -> DataFrame:
    """Append one entity to its staging table and return the batch.

    Rows missing a required key or name are quarantined. All other validation happens downstream.
    """
    table_def = STAGING_TABLES[entity]
    df = add_lineage_columns(
        build_staging_rows(entity, dataset[entity], build_key_maps(dataset)),
        run,
        source,
    )
    staged_df, _ = run.route(table_def, apply_rules(df, required_rules(table_def)))
    return staged_df


def _save_staging_report(run: Run) -> None:
    def count_staged_rows(table_def: Table) -> DataFrame:
        count_df = (
            run.table(table_def)
            .read(run.batch_id)
            .agg(F.count("*").alias("staged_rows"))
        )
        return with_labels(count_df, table_name=table_def.name)

    run.save(
        "reports/staging",
        union_batches(map(count_staged_rows, STAGING_TABLES.values())),
        "json",
    )


def stage_dataset(run: Run, dataset: Dataset, source: str) -> dict[str, DataFrame]:
    """Stage all four entities as one batch, report row counts and return the staged rows by entity."""
    batches = map_concurrently(
        run.spark, lambda entity: stage(run, entity, dataset, source), STAGING_TABLES
    )
    _save_staging_report(run)
    return dict(zip(STAGING_TABLES, batches))


def stage_for_loading(
    run: Run, dataset: Dataset, key_maps: Dataset
) -> dict[str, DataFrame]:
    """Like ``stage_dataset``, for rows that have ``SOURCE_SYSTEM_COLUMN`` and feed the star schema.

    Order lines with unresolved ids cannot be staged, but are returned with the staged rows so that
    the fact load can quarantine them with a more specific reason.
    """
    key_maps = broadcast_small_lookups(key_maps)

    def stage_entity(entity: str) -> DataFrame:
        table_def = STAGING_TABLES[entity]
        df = build_staging_rows(
            entity, dataset[entity], key_maps, [SOURCE_SYSTEM_COLUMN]
        )
        checked_df = apply_rules(
            add_lineage_columns(df, run, F.col(SOURCE_SYSTEM_COLUMN)),
            required_rules(table_def),
        )
        if entity == "transaction_items":
            return union_batches(
                run.route(table_def, checked_df, aside="unresolved")
            ).drop("reason")
        return run.route(table_def, checked_df)[0]

    batches = map_concurrently(run.spark, stage_entity, STAGING_TABLES)
    _save_staging_report(run)
    return dict(zip(STAGING_TABLES, batches))
