"""Row-level validation rules, each mapping a rejection reason to its failure condition."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas.declare import Table

type Rules = Mapping[str, Column]


def not_null_rules(columns: Iterable[str]) -> dict[str, Column]:
    """Build rules that reject nulls in the given columns."""
    return {f"missing_{name}": F.isnull(name) for name in columns}


def non_negative_rules(columns: Iterable[str]) -> dict[str, Column]:
    """Build rules that reject negative values in the given columns."""
    return {f"negative_{name}": F.expr(f"{name} < 0") for name in columns}


def required_rules(table: Table) -> dict[str, Column]:
    """Build rules that reject nulls in the table's required fields."""
    return not_null_rules(field.name for field in table.fields if field.required)


def length_rules(table: Table) -> dict[str, Column]:
    """Build rules that reject strings exceeding their field's maximum length in code points."""
    return {
        f"too_long_{field.name}": F.expr(f"length({field.name}) > {field.max_length}")
        for field in table.fields
        if field.max_length
    }


def first_failure_reason(rules: Rules) -> Column:
    """Return the rejection reason of the first failed rule, or null if none fails."""
    reasons = (F.when(condition, reason) for reason, condition in rules.items())
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for rows that pass every rule."""
    return df.withColumn("reason", first_failure_reason(rules))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("reason IS NULL").drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reason``."""
    return validated_df.filter("reason IS NOT NULL")
