"""Reconcile extract row counts against the warehouse and quarantine tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import with_labels, union_batches
from tillhouse.operators.joins import lookup, matching
from tillhouse.run import Run
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.schemas.warehouse import FACT_TRANSACTION, STAGING_TABLES, TARGET_TABLES
from tillhouse.session import checkpoint
from tillhouse.sources.tables import Dataset

# Map column-specific rejection reasons to general outcome categories.
_OUTCOME_EXPR = """CASE
    WHEN reason IS NULL THEN 'loaded'
    WHEN startswith(reason, 'missing_') THEN 'missing_value'
    WHEN startswith(reason, 'negative_') THEN 'negative_price'
    WHEN startswith(reason, 'too_long_') THEN 'too_long'
    WHEN reason = 'date_outside_calendar' THEN 'outside_calendar'
    ELSE reason
END"""
_OUTCOME_COUNTS_EXPR = """stack(3,
    outcome, IF(outcome = 'loaded', nvl(stored, 0), ids),
    'merged', IF(outcome = 'loaded', ids - 1, 0),
    'redelivered', copies - ids
) AS (outcome, row_count)"""


class ReconciliationError(RuntimeError):
    """Raised when stored and quarantined row counts do not add up to the extract's row count."""


def _get_rejected_ids(run: Run, entity: str, source: str) -> DataFrame:
    if entity not in STAGING_TABLES:
        ddl = f"{ENTITIES[entity].id_column} bigint, reason string"
        return run.saved(f"quarantine/{TARGET_TABLES[entity].name}", ddl).toDF(
            "source_id", "reason"
        )
    ddl = "source_id bigint, source string, reason string"
    layers = (
        [TARGET_TABLES]
        if entity == "transaction_items"
        else [STAGING_TABLES, TARGET_TABLES]
    )
    rejected_df = union_batches(
        run.saved(f"quarantine/{layer[entity].name}", ddl) for layer in layers
    )
    return rejected_df.filter(F.col("source") == source).drop("source").distinct()


def _read_stored_rows(run: Run, entity: str, source: str) -> DataFrame:
    """Read the entity's target table. Facts are filtered by source system; dimensions are shared."""
    table_def = TARGET_TABLES[entity]
    orders_df = run.table(FACT_TRANSACTION).read().filter(F.col("source") == source)
    if table_def is FACT_TRANSACTION:
        return orders_df
    df = run.table(table_def).read()
    return (
        df
        if table_def.merge_key
        else matching(df, orders_df, FACT_TRANSACTION.id_column)
    )


def _count_by_key(
    source_df: DataFrame, stored_df: DataFrame, rejected_df: DataFrame, key: Column
) -> DataFrame:
    """Count a dimension's distinct source ids, source rows and stored rows by key and outcome."""
    by_id_df = source_df.groupBy("source_id", key).count()
    by_key_df = (
        lookup(by_id_df, rejected_df, "source_id")
        .groupBy("key", F.expr(_OUTCOME_EXPR).alias("outcome"))
        .agg(F.count("*").alias("ids"), F.sum("count").alias("copies"))
    )
    return lookup(
        by_key_df, stored_df.groupBy(key).agg(F.count("*").alias("stored")), "key"
    )


def _count_by_id(
    source_df: DataFrame, stored_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Like ``_count_by_key``, for facts. The id is the key, so one aggregation counts both sides."""
    combined_df = source_df.selectExpr("source_id", "true AS is_offered")
    combined_df = combined_df.union(stored_df.selectExpr("source_id", "false"))
    by_id_df = combined_df.groupBy("source_id").agg(
        F.expr("count_if(is_offered) AS copies"),
        F.expr("count_if(NOT is_offered) AS stored"),
    )
    with_reasons_df = lookup(by_id_df.filter("copies > 0"), rejected_df, "source_id")
    return with_reasons_df.selectExpr(
        f"{_OUTCOME_EXPR} AS outcome", "1L AS ids", "copies", "stored"
    )


def _count_outcomes(
    run: Run, entity: str, extract_df: DataFrame, source: str
) -> DataFrame:
    source_df = extract_df.withColumnRenamed(ENTITIES[entity].id_column, "source_id")
    input_dfs = (
        source_df,
        _read_stored_rows(run, entity, source),
        _get_rejected_ids(run, entity, source),
    )
    key = TARGET_TABLES[entity].merge_key
    counts_df = (
        _count_by_key(*input_dfs, F.struct(*key).alias("key"))
        if key
        else _count_by_id(*input_dfs)
    )
    outcomes_df = counts_df.selectExpr(_OUTCOME_COUNTS_EXPR)
    total_df = extract_df.agg(F.count("*").alias("extract_rows"))
    return with_labels(
        union_batches([outcomes_df, total_df]), table_name=ENTITIES[entity].name
    )


def reconcile(run: Run, dataset: Dataset, source: str) -> DataFrame:
    """Count the input rows of this run's refresh by table and outcome.

    Each row is 'loaded', 'merged' into another version of its key, 'redelivered', or rejected with
    a reason. Save the counts if they sum to each extract's row count; otherwise raise
    ``ReconciliationError``.
    """
    counts_df = checkpoint(
        union_batches(
            _count_outcomes(run, entity, df, source) for entity, df in dataset.items()
        )
        .groupBy("table_name", "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("extract_rows").alias("extract_rows"),
        )
        .withColumn(
            "extract_rows", F.max("extract_rows").over(Window.partitionBy("table_name"))
        )
    )
    totals_df = counts_df.groupBy("table_name", "extract_rows").agg(
        sum_or_zero("row_count").alias("n")
    )
    if mismatches := totals_df.filter("n != extract_rows").collect():
        messages = (
            f"{name}: {actual} of {expected} rows are accounted for"
            for name, expected, actual in mismatches
        )
        raise ReconciliationError("; ".join(messages))
    return run.save(
        "reports/quarantine_summary", counts_df.filter("row_count > 0"), "json"
    )
