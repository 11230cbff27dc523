"""Load the fact tables. Dimensions are loaded first to preserve referential integrity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.stock import quantity_available
from tillhouse.functions.times import DateRange, date_id, time_of_day
from tillhouse.operators import rules
from tillhouse.operators.frames import conform_to_schema, empty_dataframe, union_batches
from tillhouse.operators.joins import (
    broadcast_if_small,
    lookup,
    flag_matches,
    matching,
    anti_join,
    range_predicates,
)
from tillhouse.operators.ranking import first_per_key, last_per_key
from tillhouse.operators.rules import Rules
from tillhouse.operators.sieves import Sieve
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.schemas.fields import ADDRESS_COLUMNS
from tillhouse.schemas.warehouse import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_TRANSACTION,
    FACT_TRANSACTION_ITEM,
)
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.warehouse.surrogates import with_surrogate_ids

_STAGING_AUDIT_COLUMNS = ("batch_id", "processed_at")
_ORDER_KEY = "transaction_key"
# When a batch has several headers for a key, the one that sorts first by these columns is loaded.
_PRECEDENCE_COLUMNS = ("source", "received_at", "source_id")


def build_order_rules() -> dict[str, Column]:
    """Build order validation rules. Customer and location are optional but must exist if set."""
    return rules.required_rules(FACT_TRANSACTION.without("transaction_id")) | {
        "date_outside_calendar": F.expr("NOT in_calendar"),
        "unknown_customer": F.expr(
            "source_customer_id IS NOT NULL AND customer_id IS NULL"
        ),
        "unknown_location": F.expr(
            "source_location_id IS NOT NULL AND location_id IS NULL"
        ),
    }


def build_line_rules() -> dict[str, Column]:
    """Build order line validation rules for required values, quantity, price and foreign keys."""
    required = rules.required_rules(
        FACT_TRANSACTION_ITEM.without("transaction_item_id")
    )
    return {
        "missing_value": rules.first_failure_reason(required).isNotNull(),
        "bad_quantity": F.expr("quantity <= 0"),
        "negative_price": F.expr("unit_price < 0"),
        "unknown_transaction": F.isnull("transaction_id"),
        "unknown_product": F.isnull("product_id"),
    }


def _append_fact_rows(
    run: Run, fact: Table, new_rows: DataFrame, order_by: Sequence[str]
) -> None:
    """Assign new surrogate ids to rows and append them to a fact table."""
    table = run.table(fact)
    if not table.holds(run.batch_id):
        df = conform_to_schema(new_rows, fact)
        df_with_ids = with_surrogate_ids(
            df, table.highest_id(), fact.id_column, order_by
        )
        table.append(df_with_ids, run.batch_id, record_highest_id=True)


def _header_identity(id_column: str) -> Column:
    """Build the composite key that identifies a single submission of an order."""
    return F.struct(_ORDER_KEY, "source", F.col(id_column).alias("id")).alias("header")


def _find_resubmissions(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Return accepted rows whose key is already used by another stored or incoming header."""
    candidates = union_batches([stored, accepted.withColumn("is_new", F.lit(True))])
    candidates = candidates.select(_ORDER_KEY, "is_new", *_PRECEDENCE_COLUMNS)
    first_headers = first_per_key(
        candidates, _ORDER_KEY, ["is_new", *_PRECEDENCE_COLUMNS]
    )
    incoming = accepted.select("*", _header_identity("source_id"))
    duplicates = anti_join(
        incoming, first_headers.select(_header_identity("source_id")), "header"
    )
    return duplicates.drop("header").withColumn("reason", F.lit("duplicate_key"))


def load_orders(
    run: Run,
    staged: DataFrame,
    location_ids: DataFrame | None = None,
    checks: Rules | None = None,
) -> DataFrame:
    """Append staged order headers to ``fact_transaction`` and return the table.

    The first accepted row to arrive for each key is loaded and never updated. Other headers with
    that key are quarantined as 'duplicate_key', while redeliveries of the loaded header are
    skipped. ``checks`` overrides the rules from ``build_order_rules``.
    """
    if location_ids is None:
        location_ids = empty_dataframe(
            run.spark, "source_location_id bigint, location_id bigint"
        )
    customer_ids = run.table(DIM_CUSTOMER).read().select("customer_key", "customer_id")

    df = staged.drop(*ADDRESS_COLUMNS, *_STAGING_AUDIT_COLUMNS)
    df = df.withColumnRenamed("transaction_date", "created_at")
    df = df.withColumn("date_id", date_id("created_at"))
    df = flag_matches(df, run.table(DIM_DATE).read(), "date_id", "in_calendar")
    df = lookup(
        df, broadcast_if_small(location_ids), location_ids.drop("location_id").columns
    )
    df = lookup(df, customer_ids, "customer_key")
    validated = checkpoint(
        rules.apply_rules(df, build_order_rules() if checks is None else checks)
    )

    table = run.table(FACT_TRANSACTION)
    accepted = rules.filter_accepted(validated)
    stored = table.read().select(_ORDER_KEY, "source", "source_id")
    if table.folders():
        stored = Sieve.of(accepted, _ORDER_KEY).caught(stored)
        stored = checkpoint(
            matching(stored, accepted.select(_ORDER_KEY).distinct(), _ORDER_KEY)
        )
    # To deduplicate, shuffle only headers whose key is repeated in the batch or already stored.
    duplicate_filter = Sieve.of_repeats(union_batches([accepted, stored]), _ORDER_KEY)
    candidates = checkpoint(duplicate_filter.caught(accepted))
    deduplicated = anti_join(
        first_per_key(candidates, _ORDER_KEY, _PRECEDENCE_COLUMNS), stored, _ORDER_KEY
    )
    new_orders = duplicate_filter.cleared(accepted).unionByName(deduplicated)
    new_orders = new_orders.withColumn("transaction_time", time_of_day("created_at"))
    flagged = validated.unionByName(_find_resubmissions(candidates, stored))
    run_concurrently(
        run.spark,
        lambda: _append_fact_rows(
            run, FACT_TRANSACTION, new_orders, ["created_at", _ORDER_KEY]
        ),
        lambda: run.quarantine(FACT_TRANSACTION.name, flagged),
    )
    return table.read()


def _with_order_id(
    lines: DataFrame, orders: DataFrame, only_loaded_headers: bool
) -> DataFrame:
    """Add ``transaction_id``. Stored keys are unique, so headers are compared after the join."""
    if not only_loaded_headers:
        return lookup(lines, orders.select(_ORDER_KEY, "transaction_id"), _ORDER_KEY)
    headers = orders.selectExpr(
        _ORDER_KEY, "transaction_id", "source AS _from", "source_id AS _id"
    )
    matched_id = F.expr(
        "IF(source <=> _from AND source_transaction_id = _id, transaction_id, NULL)"
    )
    joined = lookup(lines, headers, _ORDER_KEY)
    return joined.withColumn("transaction_id", matched_id).drop("_from", "_id")


def load_order_lines(
    run: Run, staged: DataFrame, *, only_loaded_headers: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Append staged order lines and return the fact table and this batch's quarantined rows.

    Redelivered lines are deduplicated, while identical lines with different ids are all kept. An
    order submitted twice has two headers, only one of which is loaded. With ``only_loaded_headers``
    the other header's lines are rejected to avoid double counting.
    """
    fact = FACT_TRANSACTION_ITEM
    # Source systems number their lines independently, so an id is only unique within its order.
    line_key = ["transaction_id", "source_id"]
    product_ids = run.table(DIM_PRODUCT).read().select("product_key", "product_id")
    orders, stored = run.table(FACT_TRANSACTION).read(), run.table(fact).read().select(
        *line_key
    )
    if run.table(fact).folders():
        in_line_range, in_order_range = range_predicates(
            staged, "source_id", "source_transaction_id"
        )
        stored = Sieve.of(staged, "source_id").caught(stored.filter(in_line_range))
        if only_loaded_headers:
            orders = orders.selectExpr(
                "*", "source_id AS source_transaction_id"
            ).filter(in_order_range)
        orders = Sieve.of(staged, _ORDER_KEY).caught(orders)

    df = _with_order_id(
        staged.drop(*_STAGING_AUDIT_COLUMNS), orders, only_loaded_headers
    )
    df = lookup(df, broadcast_if_small(product_ids), "product_key")
    validated = checkpoint(rules.apply_rules(df, build_line_rules()))

    def append_new_lines() -> None:
        # To deduplicate, shuffle only lines whose key is repeated in the batch or already stored.
        accepted = rules.filter_accepted(validated)
        duplicate_filter = Sieve.of_repeats(
            accepted.select(*line_key).union(stored), line_key
        )
        deduplicated = anti_join(
            duplicate_filter.caught(accepted).distinct(),
            duplicate_filter.caught(stored),
            line_key,
        )
        _append_fact_rows(
            run,
            fact,
            duplicate_filter.cleared(accepted).unionByName(deduplicated),
            line_key,
        )

    rejected = rules.filter_rejected(validated).distinct()
    _, quarantined = run_concurrently(
        run.spark, append_new_lines, lambda: run.quarantine(fact.name, rejected)
    )
    return run.table(fact).read(), quarantined


def load_stock_counts(
    run: Run,
    counts: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    calendar: DateRange,
) -> DataFrame:
    """Upsert stock counts into ``fact_inventory`` and return the table.

    ``products`` and ``locations`` contain the ids that a count may reference. The most recently
    updated count per product, location and day is kept, so batches may arrive out of order. Only
    the keys present in the batch are rewritten.
    """
    fact = FACT_INVENTORY
    table = run.table(FACT_INVENTORY)
    df = flag_matches(counts, products, "product_id", "has_product")
    df = flag_matches(df, locations, "location_id", "has_location")
    checks = {
        "unknown_product": ~F.col("has_product"),
        "unknown_location": ~F.col("has_location"),
        **rules.not_null_rules(["count_date"]),
        "date_outside_calendar": ~calendar.covers("count_date"),
        **rules.required_rules(fact),
    }
    validated = checkpoint(
        rules.apply_rules(df, checks).drop("has_product", "has_location")
    )

    derived = {
        "date_id": date_id("count_date"),
        "quantity_available": quantity_available(),
    }
    incoming = conform_to_schema(
        rules.filter_accepted(validated).withColumns(derived), fact
    )
    candidates = incoming.unionByName(table.rows_for(incoming))
    latest_counts = last_per_key(
        candidates, fact.merge_key, ["updated_at", "inventory_id"]
    )
    run_concurrently(
        run.spark,
        lambda: table.upsert(latest_counts, run.batch_id),
        lambda: run.quarantine(fact.name, validated),
    )
    return table.read()
