"""Deduplication, filtering and ranking helpers shared across reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.times import DateRange
from tillhouse.operators.joins import Keys
from tillhouse.operators.ranking import number_rows

TOP_N = 10


def deduplicate_orders(transactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transactions, keeping the id and ``columns``.

    Redelivered rows are exact duplicates, so only the selected columns need to be shuffled.
    """
    return transactions.select("transaction_id", *columns).distinct()


def deduplicate_order_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order lines, keeping the id and ``columns``."""
    return items.select("transaction_item_id", *columns).distinct()


def get_sold_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Return distinct order lines with a positive quantity, including product id and quantity."""
    return deduplicate_order_lines(
        items.filter("quantity > 0"), "product_id", "quantity", *columns
    )


def deduplicate_page_views(views: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate page views, keeping the id and ``columns``."""
    return views.select("view_id", *columns).distinct()


def get_customer_orders(
    transactions: DataFrame, date_range: DateRange, *columns: str
) -> DataFrame:
    """Return distinct orders placed within ``date_range`` that have a non-null customer id."""
    eligible_orders = transactions.filter(
        F.isnotnull("customer_id") & date_range.covers("created_at")
    )
    return deduplicate_orders(
        eligible_orders, "customer_id", "created_at", "total_amount", *columns
    )


def add_ranking(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    partition_by: Keys = (),
) -> DataFrame:
    """Add a 1-based row number as ``rank_col`` and a ``top_ten`` flag."""
    ranked = number_rows(df, order_by, rank_col, partition_by)
    return ranked.withColumns(
        {rank_col: F.col(rank_col).cast("int"), "top_ten": F.col(rank_col) <= TOP_N}
    )
