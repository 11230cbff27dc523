"""Derived inventory metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantity_available() -> Column:
    """Return on-hand minus reserved quantity. May be negative; null if either input is null."""
    return F.col("quantity_on_hand").cast("bigint") - F.col("quantity_reserved")
