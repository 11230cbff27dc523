"""Validate a dataset against its declared schemas and report whether it passes.

An error fails both its entity and the run. A warning is only reported.
"""

import logging
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.distinct import distinct_counts
from tillhouse.operators.frames import with_labels, union_batches
from tillhouse.operators.joins import anti_join
from tillhouse.schemas import extracts
from tillhouse.schemas.declare import NUMERIC_FAMILIES, Field, Table, type_family
from tillhouse.session import checkpoint, map_concurrently

log = logging.getLogger(__name__)

WARNING_CHECKS = ("extra_column", "type_family", "non_negative")
# A sale's location is optional, so this foreign key is only checked in the orphan report.
OPTIONAL_PARENTS = (extracts.LOCATIONS.name,)
POSITIVE_COLUMNS = {extracts.TRANSACTION_ITEMS.name: ("quantity",)}
NON_NEGATIVE_COLUMNS = {
    extracts.TRANSACTIONS.name: (
        "total_amount",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
    )
}
_COMPATIBLE_FAMILIES = {
    "integer": NUMERIC_FAMILIES,
    "decimal": NUMERIC_FAMILIES,
    "timestamp": ("timestamp", "text"),
}
_FINDING_KEY = ["entity", "check_name", "column_name"]


class _Check(NamedTuple):
    """A column check. ``offending`` is a SQL aggregate that counts the entity's violations."""

    name: str
    column: str
    offending: str


def _schema_checks(df: DataFrame, table: Table) -> Iterator[_Check]:
    """Yield a failing check for each missing, undeclared or incompatibly typed column."""
    actual_families = {name: type_family(type_name) for name, type_name in df.dtypes}
    for field in table.fields:
        if field.name not in actual_families:
            yield _Check("missing_column", field.name, "1")
        elif actual_families[field.name] not in _COMPATIBLE_FAMILIES.get(
            field.family, (field.family,)
        ):
            yield _Check("type_family", field.name, "1")
    for name in actual_families.keys() - set(table.columns):
        yield _Check("extra_column", name, "1")


def _needs_parent(field: Field) -> bool:
    return field.parent is not None and field.parent not in OPTIONAL_PARENTS


def _row_checks(table: Table) -> Iterator[_Check]:
    """Yield row-level checks. Those that need a shuffle default to 0 and are counted separately."""
    for field in table.fields:
        name = field.name
        numeric_expr = f"try_cast({field.name} AS DOUBLE)"
        if field.required:
            yield _Check("not_null", name, f"count_if({name} IS NULL)")
        if field.unique:
            yield _Check("unique", name, "0")
        if _needs_parent(field):
            yield _Check("reference", name, "0")
        if name in POSITIVE_COLUMNS.get(table.name, ()):
            yield _Check("positive", name, f"count_if({numeric_expr} <= 0)")
        if name in NON_NEGATIVE_COLUMNS.get(table.name, ()):
            yield _Check("non_negative", name, f"count_if({numeric_expr} < 0)")


def _scan(entity: str, df: DataFrame, checks: list[_Check]) -> DataFrame:
    """Evaluate all of an entity's checks in one pass."""
    check_names, columns, count_exprs = zip(*checks)
    findings = F.arrays_zip(
        F.lit(list(check_names)),
        F.lit(list(columns)),
        F.expr(f"array({', '.join(count_exprs)})"),
    )
    totals_df = df.agg(F.count("*").alias("record_count"), findings.alias("findings"))
    exploded_findings = F.inline("findings").alias(
        "check_name", "column_name", "offending"
    )
    return with_labels(
        totals_df.select("record_count", exploded_findings), entity=entity
    )


def _count_duplicates(df: DataFrame, table: Table) -> Iterator[DataFrame]:
    unique_columns = [field.name for field in table.fields if field.unique]
    if unique_columns:
        counts_df = distinct_counts({table.name: df.select(*unique_columns)})
        yield counts_df.selectExpr(
            "table_name AS entity",
            "'unique' AS check_name",
            "column_name",
            "row_count - null_count - distinct_count AS offending",
        )


def _count_orphans(
    df: DataFrame, table: Table, dataset: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Count orphan rows per foreign key, pre-aggregating by ID before the anti join.

    If the parent table or its ID column is missing, every row is an orphan.
    """
    for field in filter(_needs_parent, table.fields):
        counts_df = df.groupBy(
            F.col(field.name).try_cast(field.type).alias("id")
        ).count()
        parent_df = dataset.get(field.parent)
        id_column = extracts.SOURCE_SCHEMAS[field.parent].id_column
        if parent_df is not None and id_column in parent_df.columns:
            parent_ids_df = parent_df.select(
                F.col(id_column).try_cast(field.type).alias("id")
            ).distinct()
            counts_df = anti_join(counts_df, parent_ids_df, "id")
        labels = dict(zip(_FINDING_KEY, (table.name, "reference", field.name)))
        yield with_labels(counts_df.selectExpr("sum(count) AS offending"), **labels)


def _run_checks(entity: str, dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Run an entity's checks. Each check that shuffles is a separate job so it can use all cores."""
    df = dataset[entity]
    declared_schema = extracts.SOURCE_SCHEMAS[entity]
    present_schema = declared_schema.without(
        *set(declared_schema.columns) - set(df.columns)
    )
    findings_df = _scan(
        entity, df, [*_schema_checks(df, declared_schema), *_row_checks(present_schema)]
    )
    orphan_counts = map_concurrently(
        df.sparkSession, checkpoint, _count_orphans(df, present_schema, dataset)
    )
    return union_batches(
        [findings_df, *_count_duplicates(df, present_schema), *orphan_counts]
    )


def verify_dataset(dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per entity, check and column, with violation counts and pass/fail flags.

    ``dataset`` maps table names to DataFrames; tables without a declared schema are skipped.
    Schema checks come first and only report mismatches. Row-level checks then cover the columns
    that are present.
    """
    entities = [entity for entity in dataset if entity in extracts.SOURCE_SCHEMAS]
    for entity in sorted(dataset.keys() - entities):
        log.warning("Skipping %s, which has no declared schema.", entity)
    if not entities:
        raise ValueError("None of the tables has a declared schema.")
    spark = dataset[entities[0]].sparkSession
    findings = map_concurrently(
        spark, lambda entity: _run_checks(entity, dataset), entities
    )

    severity = F.when(F.col("check_name").isin(*WARNING_CHECKS), "warning").otherwise(
        "error"
    )
    report_df = checkpoint(
        union_batches(findings)
        .groupBy(*_FINDING_KEY)
        .agg(
            severity.alias("severity"),
            F.sum("offending").alias("offending"),
            F.max("record_count").alias("record_count"),
        )
    )
    # Safe to collect: the report has one row per declared check, regardless of data volume.
    errors_df = report_df.filter("severity = 'error' AND offending > 0")
    failed_entities = sorted({finding.entity for finding in errors_df.collect()})
    return report_df.withColumns(
        {
            "entity_passed": ~F.col("entity").isin(failed_entities),
            "run_passed": F.lit(not failed_entities),
        }
    )
