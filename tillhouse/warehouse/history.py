"""Persist state between refreshes so that incremental loads need not resend parent records.

Two things are stored for each source system: a mapping from every id it has sent to its natural
key, and the pending orders and lines that were rejected only because a parent is not yet loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join, skew_join
from tillhouse.operators.sieves import Sieve
from tillhouse.run import Run
from tillhouse.schemas.declare import Field, Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.schemas.warehouse import SOURCE_ID, TARGET_TABLES
from tillhouse.session import map_concurrently, checkpoint_to_parquet
from tillhouse.sources.tables import Dataset
from tillhouse.warehouse.staging import (
    NATURAL_KEYS,
    PARENT_ENTITIES,
    SOURCE_SYSTEM_COLUMN,
    build_key_maps,
)

_CHILD_BY_PARENT = {
    parent: child for child, parents in PARENT_ENTITIES.items() for parent in parents
}
_MISSING_PARENT_CONDITION = "startswith(reason, 'unknown_')"


def _source_key_columns(entity: str) -> tuple[str, str]:
    return ENTITIES[entity].id_column, SOURCE_SYSTEM_COLUMN


def _id_mapping_table(entity: str) -> Table:
    schema = ENTITIES[entity]
    fields = map(schema.field, (schema.id_column, *NATURAL_KEYS[entity]))
    return Table(
        f"source_ids/{entity}",
        (*fields, Field(SOURCE_SYSTEM_COLUMN)),
        _source_key_columns(entity),
    )


def _pending_table(entity: str) -> Table:
    fields = *ENTITIES[entity].fields, Field(SOURCE_SYSTEM_COLUMN), Field("reason")
    return Table(f"waiting/{entity}", fields, _source_key_columns(entity))


def _rejections_table(entity: str) -> Table:
    """Define a fact's quarantine table with only the source key and rejection reason columns."""
    fields = SOURCE_ID, Field("source"), Field("reason")
    return Table(f"quarantine/{TARGET_TABLES[entity].name}", fields)


def update_key_maps(run: Run, dataset: Dataset) -> dict[str, DataFrame]:
    """Upsert the dataset's id mappings and return key maps for all the ids its rows reference."""
    incoming_maps = build_key_maps(dataset, [SOURCE_SYSTEM_COLUMN])

    def upsert_key_map(entity: str) -> DataFrame:
        table = run.table(_id_mapping_table(entity))
        key_columns = _source_key_columns(entity)
        is_first_batch = not table.folders()
        table.upsert(incoming_maps[entity], run.batch_id)
        if is_first_batch:
            return table.read()
        referenced_ids = dataset[_CHILD_BY_PARENT[entity]].select(*key_columns).dropna()
        return checkpoint_to_parquet(table.rows_for(referenced_ids))

    return dict(
        zip(incoming_maps, map_concurrently(run.spark, upsert_key_map, incoming_maps))
    )


def with_pending_rows(run: Run, dataset: Dataset) -> dict[str, DataFrame]:
    """Add pending orders and lines to the dataset, excluding any that it resends."""

    def union_pending(entity: str) -> DataFrame:
        key_columns = _source_key_columns(entity)
        table = run.table(_pending_table(entity))
        pending = table.read().drop("reason")
        if table.folders():
            resent = Sieve.of(pending, key_columns).caught(
                dataset[entity].select(*key_columns)
            )
            pending = checkpoint_to_parquet(
                anti_join(pending, resent.distinct(), key_columns)
            )
        return dataset[entity].unionByName(pending)

    return {
        **dataset,
        **dict(
            zip(
                PARENT_ENTITIES,
                map_concurrently(run.spark, union_pending, PARENT_ENTITIES),
            )
        ),
    }


def save_pending_rows(run: Run, dataset: Dataset) -> None:
    """Finalize a refresh by saving the input rows that were quarantined for a missing parent."""

    def save_orphans(entity: str) -> None:
        key_columns = _source_key_columns(entity)
        rejections = run.table(_rejections_table(entity)).read(run.batch_id)
        orphans = (
            rejections.filter(_MISSING_PARENT_CONDITION)
            .toDF(*key_columns, "reason")
            .distinct()
        )
        candidates = Sieve.of(orphans, key_columns).caught(dataset[entity])
        pending = skew_join(candidates, orphans, key_columns).distinct()
        run.table(_pending_table(entity)).replace(pending, run.batch_id)

    map_concurrently(run.spark, save_orphans, PARENT_ENTITIES)


def is_refresh_complete(run: Run) -> bool:
    """Return whether this run's refresh has already completed."""
    return all(
        run.table(_pending_table(entity)).holds(run.batch_id)
        for entity in PARENT_ENTITIES
    )


def get_current_quarantine(run: Run, entity: str) -> DataFrame:
    """Return ``source_id``, ``source`` and ``reason`` for currently rejected orders or lines.

    Each batch's quarantine directory is a historical record of that batch. This returns the current
    state, which excludes rows that were pending on a missing parent and have since been loaded.
    """
    rejected = (
        run.table(_rejections_table(entity))
        .read()
        .filter(~F.expr(_MISSING_PARENT_CONDITION))
        .distinct()
    )
    pending = run.table(_pending_table(entity)).read()
    return rejected.union(pending.select(*_source_key_columns(entity), "reason"))
