"""Order pricing, reconciliation and cleaning."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.common import (
    deduplicate_order_lines,
    deduplicate_orders,
    get_sold_lines,
)
from tillhouse.functions.money import sum_money, null_to_zero
from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import time_fields
from tillhouse.operators.joins import lookup, matching, skew_join
from tillhouse.schemas.declare import AMOUNT, TOTAL


def compute_basket_sizes(items: DataFrame) -> DataFrame:
    """Count the lines (not units) in each order that has at least one line."""
    lines = items.dropna(subset="transaction_id")
    return lines.groupBy("transaction_id").agg(F.count("*").alias("line_count"))


def compute_line_amounts(
    lines: DataFrame, discount_rate: Decimal, tax_rate: Decimal
) -> DataFrame:
    """Compute each line's discount, total and tax from its ``unit_price`` and ``quantity``.

    Tax applies to the discounted total. Amounts are rounded half-up to cents on each line.
    """
    gross = F.col("unit_price") * F.col("quantity")
    discount = F.round(gross * F.lit(discount_rate), 2).cast(TOTAL)
    total = (gross - discount).cast(TOTAL)
    tax = F.round(total * F.lit(tax_rate), 2).cast(TOTAL)
    return lines.withColumns(
        {"discount_amount": discount, "line_total": total, "tax_amount": tax}
    )


def join_list_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Join sold order lines to current product prices, excluding null and negative prices."""
    prices = products.filter("unit_price >= 0").select("product_id", "unit_price")
    lines = get_sold_lines(items.dropna(subset="transaction_id"), "transaction_id")
    return skew_join(lines, prices, "product_id")


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Sum line amounts per order. The total is net of discounts and excludes tax and shipping."""
    return lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        sum_money("line_total").alias("total_amount"),
        sum_money("discount_amount").alias("discount_amount"),
        sum_money("tax_amount").alias("tax_amount"),
    )


def reconcile_orders(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no header, no lines, or a header-to-line mismatch of at least a cent."""
    amount_types = ("total", "discount", "tax")
    amount_columns = [f"{amount_type}_amount" for amount_type in amount_types]
    headers = deduplicate_orders(transactions, *amount_columns)
    lines = deduplicate_order_lines(
        items.dropna(subset="transaction_id").withColumnRenamed(
            "line_total", "total_amount"
        ),
        "transaction_id",
        *amount_columns,
    )
    # Negate line amounts so that a consistent order sums to zero after the union with headers.
    negated_lines = lines.withColumns(
        {name: F.negative(name) for name in amount_columns}
    )
    line_count = F.count("transaction_item_id")
    differences = {
        f"{amount_type}_difference": sum_money(f"{amount_type}_amount")
        for amount_type in amount_types
    }
    discrepancy_type = (
        F.when(line_count == F.count("*"), "no_header")
        .when(line_count == 0, "no_lines")
        .when(F.greatest(*map(F.abs, differences.values())) > 0, "mismatch")
    )
    return (
        negated_lines.unionByName(headers, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            discrepancy_type.alias("problem"),
            line_count.alias("line_count"),
            *(difference.alias(name) for name, difference in differences.items()),
        )
        .dropna(subset="problem")
    )


def clean_transactions(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate orders, normalize labels, fill nulls and add date and time fields.

    A missing total is imputed from the order's lines. Only those orders' lines are deduplicated.
    """
    label_columns = ("payment_method", "channel")
    adjustment_columns = ("discount_amount", "tax_amount", "shipping_amount")
    orders = deduplicate_orders(
        transactions,
        *label_columns,
        "total_amount",
        *adjustment_columns,
        "is_return",
        "created_at",
    )
    orders_missing_total = deduplicate_orders(
        transactions.filter("total_amount IS NULL")
    )
    line_sums = (
        deduplicate_order_lines(
            matching(items, orders_missing_total, "transaction_id"),
            "transaction_id",
            "line_total",
        )
        .groupBy("transaction_id")
        .agg(F.sum("line_total").alias("line_sum"))
    )
    return lookup(orders, line_sums, "transaction_id").select(
        "transaction_id",
        *(normalize_label(name).alias(name) for name in label_columns),
        F.coalesce("total_amount", "line_sum").cast(TOTAL).alias("total_amount"),
        F.isnotnull("line_sum").alias("total_imputed"),
        *(null_to_zero(name).cast(AMOUNT).alias(name) for name in adjustment_columns),
        F.coalesce("is_return", F.lit(False)).alias("is_return"),
        *(value.alias(name) for name, value in time_fields("created_at").items()),
    )
