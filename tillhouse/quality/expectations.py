"""Check an extract against expected row counts and value ranges to detect a bad delivery."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import moment
from tillhouse.operators.frames import conform_to_schema, with_labels, union_batches
from tillhouse.schemas.declare import PRICE, TIMESTAMP, Field, Table
from tillhouse.session import checkpoint

_REPORT = Table(
    "expectations",
    (
        Field("check_name"),
        Field("actual_count", "bigint"),
        Field("min_price", PRICE),
        Field("max_price", PRICE),
        Field("earliest", TIMESTAMP),
        Field("latest", TIMESTAMP),
        Field("passed", "boolean"),
    ),
)


@dataclass(frozen=True)
class Expectations:
    """Expected row counts and inclusive bounds. Counts may deviate by the larger tolerance."""

    row_counts: Mapping[str, int] = field(
        default_factory=lambda: {"customers": 1500, "products": 500, "locations": 390}
    )
    tolerance_share: Decimal = Decimal("0.05")
    tolerance_rows: int = 5
    min_price: Decimal = Decimal("5.00")
    max_price: Decimal = Decimal("500.00")
    earliest_sale: datetime = datetime(2024, 1, 1)
    latest_sale: datetime = datetime(2025, 12, 31)


def _check_row_count(
    df: DataFrame, expected_count: int, expectations: Expectations
) -> DataFrame:
    tolerance = max(
        expectations.tolerance_rows, expectations.tolerance_share * expected_count
    )
    passed = F.abs(F.count("*") - expected_count) <= F.lit(tolerance)
    return df.agg(F.count("*").alias("actual_count"), passed.alias("passed"))


def _check_range(
    df: DataFrame,
    column: str,
    lower_bound: Column,
    upper_bound: Column,
    aliases: tuple[str, str],
) -> DataFrame:
    """Check that a column is within bounds. An empty or all-null column fails as unverifiable."""
    passed = (
        (F.count(column) > 0)
        & (F.min(column) >= lower_bound)
        & (F.max(column) <= upper_bound)
    )
    return df.agg(F.min(column), F.max(column), passed).toDF(*aliases, "passed")


def verify_expectations(
    dataset: Mapping[str, DataFrame], expectations: Expectations
) -> DataFrame:
    """Return one row per expectation, with the observed values and whether it passed.

    ``dataset`` maps entity names to DataFrames.
    """
    checks = {
        f"num_{entity}": _check_row_count(dataset[entity], expected_count, expectations)
        for entity, expected_count in expectations.row_counts.items()
    }
    checks["price_range"] = _check_range(
        dataset["products"],
        "unit_price",
        F.lit(expectations.min_price),
        F.lit(expectations.max_price),
        ("min_price", "max_price"),
    )
    checks["transaction_date_range"] = _check_range(
        dataset["transactions"],
        "created_at",
        moment(expectations.earliest_sale),
        moment(expectations.latest_sale),
        ("earliest", "latest"),
    )
    results_df = union_batches(
        with_labels(df, check_name=name) for name, df in checks.items()
    )
    report_df = checkpoint(conform_to_schema(results_df, _REPORT))
    return report_df.withColumn(
        "all_passed", F.lit(report_df.filter("NOT passed").isEmpty())
    )
