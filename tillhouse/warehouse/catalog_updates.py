"""Upsert flat product extracts into the nested product collection."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators import rules
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.joins import lookup, anti_join
from tillhouse.operators.ranking import last_per_key
from tillhouse.run import Run
from tillhouse.schemas.extracts import CATALOG

CATALOG_KEY = "product_key"
PRODUCT_CATALOG = replace(CATALOG, merge_key=(CATALOG_KEY,))
COPIED_FIELDS = (
    "product_name",
    "description",
    "category",
    "subcategory",
    "brand",
    "updated_at",
)
PRICE_TOLERANCE = 0.005


def _aggregate_updates(accepted: DataFrame, documents: DataFrame) -> DataFrame:
    """Aggregate rows newer than their document into the latest row and price changes per key."""
    stored = documents.selectExpr(
        CATALOG_KEY,
        "nvl(updated_at, created_at) AS as_of",
        "price.current_price AS stored_price",
    )
    versions = last_per_key(accepted, [CATALOG_KEY, "updated_at"], ["product_id"])
    updates = lookup(versions, stored, CATALOG_KEY).filter(
        "as_of IS NULL OR updated_at > as_of"
    )
    price = F.col("unit_price").cast("double")
    prev_price = F.lag(price).over(
        Window.partitionBy(CATALOG_KEY).orderBy("updated_at")
    )
    is_unchanged = (
        F.round(F.abs(price - F.nvl(prev_price, "stored_price")), 9) <= PRICE_TOLERANCE
    )
    price_change = F.struct(
        F.col("updated_at").alias("effective_date"), price.alias("price")
    )
    return (
        updates.withColumn(
            "change", F.when(~is_unchanged.eqNullSafe(True), price_change)
        )
        .groupBy(CATALOG_KEY)
        .agg(
            F.max_by(
                F.struct(*COPIED_FIELDS, price.alias("price")), "updated_at"
            ).alias("last"),
            F.min_by("created_at", "updated_at").alias("first_created_at"),
            F.sort_array(F.collect_list("change")).alias("changes"),
        )
    )


def _build_changed_documents(accepted: DataFrame, documents: DataFrame) -> DataFrame:
    changes_sql = "transform(changes, one -> struct(one.price, one.effective_date))"
    history_sql = f"IF(size(changes) = 0, price.history, nvl(price.history, array()) || {changes_sql})"
    price_sql = (
        f"struct(last.price AS current_price, price.currency, {history_sql} AS history)"
    )
    stored = documents.withColumn("outcome", F.lit("updated"))
    changed = lookup(
        _aggregate_updates(accepted, documents), stored, CATALOG_KEY
    ).withColumns(
        {
            **{name: F.col("last")[name] for name in COPIED_FIELDS},
            "price": F.expr(price_sql),
            "created_at": F.expr("nvl2(outcome, created_at, first_created_at)"),
            "outcome": F.expr("nvl(outcome, 'inserted')"),
        }
    )
    return conform_to_schema(changed, CATALOG, keep=["outcome"])


def update_catalog(run: Run, catalog: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert product rows into the collection and return it with each document's ``outcome``.

    The collection is seeded from ``catalog``. Rows are applied in ``updated_at`` order and only if
    newer than their document, so the update is idempotent. Each row sets the descriptive fields and
    current price, and price changes are appended to the history. Reviews and all other fields are
    preserved.
    """
    table = run.table(PRODUCT_CATALOG)
    table.upsert(
        anti_join(catalog, table.read(), CATALOG_KEY), run.step("catalog").batch_id
    )
    required = [CATALOG_KEY, "product_name", "unit_price", "created_at", "updated_at"]
    validated = rules.apply_rules(
        extract,
        rules.not_null_rules(required) | rules.non_negative_rules(["unit_price"]),
    )
    run.quarantine(PRODUCT_CATALOG.name, validated)
    accepted = rules.filter_accepted(validated)
    changed = run.save(
        "catalog_changes", _build_changed_documents(accepted, table.rows_for(accepted))
    )
    table.upsert(changed, run.batch_id)
    return lookup(
        table.read(), changed.select(CATALOG_KEY, "outcome"), CATALOG_KEY
    ).fillna("unchanged", "outcome")
