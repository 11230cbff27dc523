"""Insert customers and products into document collections with unique constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import rules
from tillhouse.operators.joins import lookup
from tillhouse.run import Run
from tillhouse.schemas.documents import COLLECTIONS
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.schemas.warehouse import DOC_CUSTOMERS, DOC_PRODUCTS
from tillhouse.warehouse.staging import add_lineage_columns

DOCUMENT_TABLES = {"customers": DOC_CUSTOMERS, "products": DOC_PRODUCTS}


def get_unique_columns(collection: str) -> list[str]:
    """Return the natural key, followed by any other columns with a unique constraint."""
    return [field.name for field in DOCUMENT_TABLES[collection].fields if field.unique]


def is_missing_required_field(collection: str) -> Column:
    """Return a predicate for rows missing a field required by the collection's schema."""
    required = (
        name
        for name, field in COLLECTIONS[collection].members.items()
        if field.required
    )
    return rules.first_failure_reason(rules.not_null_rules(required)).isNotNull()


def build_document_rows(
    run: Run, collection: str, extract: DataFrame, source: str | Column
) -> DataFrame:
    """Rename the extract's id column to ``source_id`` and add lineage columns."""
    df = extract.withColumnRenamed(ENTITIES[collection].id_column, "source_id")
    return add_lineage_columns(df, run, source, "imported_at")


def _reject_unique_violations(
    validated: DataFrame, stored: DataFrame, column: str, reason: str
) -> DataFrame:
    """Flag duplicates in ``column``, preferring a stored document, then the lowest accepted id."""
    incoming = rules.filter_accepted(validated).select(column, "source_id")
    candidates = incoming.unionByName(stored.select(column), allowMissingColumns=True)
    unique_values = (
        candidates.dropna(subset=column)
        .groupBy(column)
        .agg(
            F.min("source_id").alias("owner"),
            F.bool_or(F.isnull("source_id")).alias("is_taken"),
        )
    )
    reason_expr = F.coalesce(
        "reason", F.when(F.expr("is_taken OR owner != source_id"), reason)
    )
    return (
        lookup(validated, unique_values, column)
        .withColumn("reason", reason_expr)
        .drop("owner", "is_taken")
    )


def insert_documents(
    run: Run, collection: str, extract: DataFrame, source: str
) -> DataFrame:
    """Insert an extract into its collection and return each row's ``outcome``.

    The outcome is 'invalid', 'duplicate_key', 'duplicate_email' or 'inserted', evaluated in that
    order. Rows that are not inserted are quarantined.
    """
    schema = DOCUMENT_TABLES[collection]
    key, *other_unique_columns = get_unique_columns(collection)
    stored = run.table(schema).read()

    df = build_document_rows(run, collection, extract, source)
    validated = rules.apply_rules(
        df, {"invalid": is_missing_required_field(collection)}
    )
    validated = _reject_unique_violations(validated, stored, key, "duplicate_key")
    for column in other_unique_columns:
        validated = _reject_unique_violations(
            validated, stored, column, f"duplicate_{column}"
        )

    inserted, quarantined = run.route(schema, validated)
    return inserted.unionByName(quarantined, allowMissingColumns=True).select(
        F.lit(collection).alias("collection_name"),
        "source_id",
        F.col(key).alias("natural_key"),
        "created_at",
        F.coalesce("reason", F.lit("inserted")).alias("outcome"),
    )
