"""Read the full snapshots that shops deliver as ``SOURCE_ENTITY_yyyyMMdd_HHmmss.csv``.

The timestamp in the file name determines the latest snapshot. Modification times are ignored
because copying a file changes them. If the latest snapshot is unreadable, there is no fallback to
an older one.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import is_number
from tillhouse.operators.joins import broadcast_if_small, matching
from tillhouse.operators.ranking import last_per_key, top_per_group
from tillhouse.schemas.declare import PRICE, Table
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.session import checkpoint
from tillhouse.sources.landing import (
    decode,
    explode_file_records,
    summarize_files,
    with_format,
    with_typed_fields,
)

SNAPSHOT_FOLDER = "snapshots"
TRACKED_PRODUCT_COLUMNS = (
    "product_name",
    "category",
    "brand",
    "unit_price",
    "cost_price",
    "is_active",
)


def get_snapshot_schema(entity: str) -> Table:
    """Return an entity's snapshot schema: its extract schema without ``received_at``."""
    return ENTITIES[entity].without("received_at")


def read_latest_snapshot_blocks(
    landing: DataFrame, entities: Collection[str] = ENTITIES, count: int = 1
) -> DataFrame:
    """Decode the latest ``count`` files per ``source_name`` and ``entity`` into record blocks.

    ``position`` is 1 for the latest file. Files are selected by name only, so older ones are never
    opened. The selected paths are broadcast when small enough, to avoid shuffling any file bytes
    stored in the landing table.
    """
    entity_regex = "|".join(map(re.escape, entities))
    pattern = (
        rf"^{SNAPSHOT_FOLDER}/([^_/]+)_({entity_regex})_([0-9]{{8}}_[0-9]{{6}})\.csv\z"
    )
    path = F.col("file_path")
    files = landing.filter(path.startswith(f"{SNAPSHOT_FOLDER}/") & path.rlike(pattern))
    groups = enumerate(("source_name", "entity", "stamp"), 1)
    parsed = files.select(
        path, *(F.regexp_extract(path, pattern, i).alias(c) for i, c in groups)
    )
    latest = top_per_group(parsed, ["source_name", "entity"], [F.desc("stamp")], count)
    selected = files.drop("modified_at").join(
        broadcast_if_small(checkpoint(latest)), "file_path"
    )
    return decode(with_format(selected, "csv"))


def get_entity_records(blocks: DataFrame, entity: str) -> DataFrame:
    """Return one entity's typed records from decoded snapshot blocks."""
    records = explode_file_records(blocks.filter(F.col("entity") == entity))
    return with_typed_fields(records, get_snapshot_schema(entity).fields)


def read_latest_records(landing: DataFrame, entity: str) -> DataFrame:
    """Read each shop's latest ``entity`` snapshot, including ``source_name`` and ``stamp``."""
    records = get_entity_records(read_latest_snapshot_blocks(landing, [entity]), entity)
    return records.select("source_name", "stamp", *get_snapshot_schema(entity).columns)


def detect_product_changes(
    landing: DataFrame, tracked_columns: Sequence[str] = TRACKED_PRODUCT_COLUMNS
) -> DataFrame:
    """Return the products added, removed or changed between each shop's two latest snapshots.

    Values are compared as strings. Shops are skipped unless both snapshots exist and are readable,
    since every product would otherwise appear added or removed.
    """
    blocks = checkpoint(read_latest_snapshot_blocks(landing, ["products"], count=2))
    file_counts = (
        summarize_files(blocks).filter("error IS NULL").groupBy("source_name").count()
    )
    records = explode_file_records(
        matching(blocks, file_counts.filter("count = 2"), "source_name")
    )

    raw_fields = F.col("fields")
    state = F.struct(
        *(raw_fields[c].alias(c) for c in {*tracked_columns, "unit_price"})
    )
    keys = ["source_name", "product_key"]
    products = records.withColumns(
        {"product_key": raw_fields["product_key"], "state": state}
    )
    products = products.select(*keys, "position", "record_number", "state").dropna(
        subset=keys
    )
    versions = (
        last_per_key(products, [*keys, "position"], ["record_number"])
        .groupBy(*keys)
        .agg(
            F.expr("max(state) FILTER (WHERE position = 2) AS old"),
            F.expr("max(state) FILTER (WHERE position = 1) AS new"),
        )
    )

    old, new = F.col("old"), F.col("new")
    diffs = (F.when(~old[c].eqNullSafe(new[c]), c) for c in sorted(tracked_columns))
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = F.when(
        change_type == "changed", F.concat_ws(",", *diffs)
    ).otherwise("")
    prices = {"old_price": old["unit_price"], "new_price": new["unit_price"]}
    return versions.select(
        *keys,
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        *(
            F.when(is_number(raw), raw.try_cast(PRICE)).alias(name)
            for name, raw in prices.items()
        ),
    ).filter("change_type != 'changed' OR changed_columns != ''")
