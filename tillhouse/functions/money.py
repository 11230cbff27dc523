"""Sum and ratio expressions. Monetary amounts remain exact decimals until a ratio is computed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.schemas.declare import TOTAL


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(col))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts with ``sum_or_zero`` and cast to the decimal type shared by all totals."""
    return sum_or_zero(amount).cast(TOTAL)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts or counts, returning a double, or null if the denominator is zero.

    Both operands are scaled to whole cents first. Doubles represent those exactly, so equivalent
    fractions produce identical results and tie when ranked.
    """
    scaled_numerator, scaled_denominator = (
        (as_column(col) * 100).cast("double") for col in (numerator, denominator)
    )
    return F.try_divide(scaled_numerator, scaled_denominator)


def is_finite(col: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above every other double."""
    return F.abs(col) < float("inf")
