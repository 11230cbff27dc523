"""Report orphan rows and duplicate keys so they can be fixed at the source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DateRange
from tillhouse.operators.frames import with_labels
from tillhouse.operators.joins import flag_matches
from tillhouse.schemas import extracts
from tillhouse.schemas.declare import Table

# Columns whose values must fall within the date dimension.
CALENDAR_COLUMNS = {
    extracts.TRANSACTIONS.name: ("created_at",),
    extracts.INVENTORY.name: ("count_date",),
}


def orphan_rows(
    dataset: Mapping[str, DataFrame], child: Table, calendar: DateRange
) -> DataFrame:
    """Return one row per ``child`` ID and column with a null or unmatched foreign key or date."""
    foreign_keys = {field.name: field.parent for field in child.fields if field.parent}
    date_columns = CALENDAR_COLUMNS.get(child.name, ())
    df = dataset[child.name].withColumns(
        {f"{name}_known": calendar.covers(name) for name in date_columns}
    )
    for column, parent in foreign_keys.items():
        ids_df = dataset[parent].select(
            F.col(extracts.SOURCE_SCHEMAS[parent].id_column).alias(column)
        )
        df = flag_matches(df, ids_df, column, f"{column}_known")

    checked_columns = [*foreign_keys, *date_columns]
    reason_exprs = (
        f"CASE WHEN {name} IS NULL THEN 'null' WHEN NOT {name}_known THEN 'unknown' END AS {name}"
        for name in checked_columns
    )
    orphans_df = (
        df.selectExpr(f"{child.id_column} AS child_id", *reason_exprs)
        .unpivot("child_id", checked_columns, "column_name", "reason")
        .dropna(subset="reason")
        .groupBy("column_name", "child_id", "reason")
        .agg(F.count("*").alias("copies"))
    )
    return with_labels(orphans_df, child_table=child.name)


def duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per duplicated value in each column declared unique.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 when the rows conflict.
    """
    keys = [field.name for field in table.fields if field.unique]
    versions_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    duplicates_df = (
        versions_df.selectExpr(
            "copies", *(f"CAST({name} AS STRING) AS {name}" for name in keys)
        )
        .unpivot("copies", keys, "column_name", "key_value")
        .dropna(subset="key_value")
        .groupBy("column_name", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )
    return with_labels(duplicates_df, table_name=table.name)
