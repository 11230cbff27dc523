"""Merge extracts into the customer, product and location dimensions.

A merge unions incoming rows with the stored rows for the same keys, then aggregates by natural key.
This makes key comparison null-safe and allows partial aggregation before the shuffle. Only changed
rows are written, and they become visible to readers atomically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import rules
from tillhouse.operators.frames import conform_to_schema
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rules import Rules
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.schemas.fields import ADDRESS_COLUMNS
from tillhouse.schemas.warehouse import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.warehouse.surrogates import with_surrogate_ids

PRICE_COLUMNS = ("unit_price", "cost_price")


def build_dimension_rules(dimension: Table) -> Rules:
    """Build validation rules for required values, non-negative prices and string lengths."""
    schema = dimension.without(dimension.id_column)
    prices = [name for name in PRICE_COLUMNS if name in schema.columns]
    return (
        rules.required_rules(schema)
        | rules.non_negative_rules(prices)
        | rules.length_rules(schema)
    )


def _merge(
    run: Run,
    dimension: Table,
    df: DataFrame,
    checks: Rules | None,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge ``df`` into the dimension, aggregating each key's versions with ``agg_exprs``."""
    table = run.table(dimension)
    key = dimension.merge_key
    id_column = dimension.id_column
    validated = rules.apply_rules(
        df, build_dimension_rules(dimension) if checks is None else checks
    )

    def upsert_changes() -> None:
        if table.holds(run.batch_id):
            return
        batch_id = F.lit(run.batch_id)
        row_struct = F.struct(*dimension.columns)
        incoming = rules.filter_accepted(validated).drop(id_column)
        incoming = incoming.withColumns(
            {"inserted_batch": batch_id, "updated_batch": batch_id}
        )
        changed = (
            table.rows_for(incoming)
            .withColumn("before", row_struct)
            .unionByName(
                conform_to_schema(incoming, dimension), allowMissingColumns=True
            )
            .withColumn("is_stored", F.isnotnull(id_column))
            .groupBy(*key)
            .agg(
                F.max(id_column).alias(id_column),
                F.max_by("inserted_batch", "is_stored").alias("inserted_batch"),
                F.max("before").alias("before"),
                *agg_exprs,
            )
            .filter(~row_struct.eqNullSafe(F.col("before")))
            .drop("before")
        )
        if not table.folders():
            table.upsert(with_surrogate_ids(changed, 0, id_column, key), run.batch_id)
            return
        changed, (max_id,) = run_concurrently(
            run.spark,
            lambda: checkpoint(changed),
            table.read().agg(F.max(id_column)).first,
        )
        inserts = with_surrogate_ids(
            changed.filter(F.isnull(id_column)), max_id or 0, id_column, key
        )
        table.upsert(
            changed.dropna(subset=id_column).unionByName(inserts), run.batch_id
        )

    run_concurrently(
        run.spark, upsert_changes, lambda: run.quarantine(dimension.name, validated)
    )
    return table.read()


def _latest_version_columns(dimension: Table) -> list[Column]:
    """Build aggregates that select the latest version's attributes. Ties keep the stored row."""
    names = dimension.without(
        dimension.id_column, *dimension.merge_key, "inserted_batch"
    ).columns
    version = F.struct(*names).alias("version")
    latest = F.max(F.struct("updated_at", "source_id", "is_stored", version))["version"]
    return [latest[name].alias(name) for name in names]


def load_customers(
    run: Run, staged: DataFrame, checks: Rules | None = None
) -> DataFrame:
    """Merge staged customers and return the dimension. ``checks`` overrides the default rules."""
    df = staged.withColumnsRenamed(
        {"create_date": "created_at", "update_date": "updated_at"}
    )
    return _merge(run, DIM_CUSTOMER, df, checks, _latest_version_columns(DIM_CUSTOMER))


def load_products(
    run: Run, staged: DataFrame, checks: Rules | None = None
) -> DataFrame:
    """Merge staged products and return the dimension."""
    return _merge(
        run, DIM_PRODUCT, staged, checks, _latest_version_columns(DIM_PRODUCT)
    )


def load_locations(
    run: Run, extract: DataFrame, checks: Rules | None = None
) -> DataFrame:
    """Merge a location extract, using the address as the natural key, and return the dimension."""
    agg_exprs = [
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
    ]
    return _merge(run, DIM_LOCATION, extract, checks, agg_exprs)


def map_location_ids(run: Run, extract: DataFrame, *scope: Column) -> DataFrame:
    """Map ``source_location_id`` to ``location_id`` for addresses present in the dimension.

    The ``scope`` columns are retained for extracts that mix ids from several source systems.
    """
    address = F.struct(*ADDRESS_COLUMNS).alias("address")
    stored = run.table(DIM_LOCATION).read().select(address, "location_id")
    incoming = extract.select(
        address, F.col("location_id").alias("source_location_id"), *scope
    )
    return skew_join(incoming, stored, "address").drop("address")


def with_last_change(dimension: DataFrame, run: Run) -> DataFrame:
    """Format the customer or product dimension for display, with each row's change type in ``run``.

    The surrogate id is aliased to ``customer_sk`` or ``product_sk`` to distinguish it from the
    source id.
    """
    display_df = dimension.drop("source_id", "inserted_batch", "updated_batch")
    id_column, key, *attributes = display_df.columns
    change_type = (
        F.when(F.col("inserted_batch") == run.batch_id, "inserted")
        .when(F.col("updated_batch") == run.batch_id, "updated")
        .otherwise("unchanged")
    )
    surrogate_id = F.col(id_column).alias(id_column.replace("_id", "_sk"))
    return dimension.select(
        key, surrogate_id, *attributes, change_type.alias("last_change")
    )
