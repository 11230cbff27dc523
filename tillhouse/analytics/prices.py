"""Compare paid prices with list prices and estimate price elasticity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.common import deduplicate_order_lines, get_sold_lines
from tillhouse.functions.money import is_finite, safe_ratio
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.schemas.declare import AMOUNT

MIN_PRICE_VARIATION = 1e-9


def build_price_periods(catalog: DataFrame) -> DataFrame:
    """Convert price histories to validity periods from ``effective_date`` until ``replaced_at``.

    Each history array is sorted within its row, so no shuffle is needed. When entries share a
    date, only the last is kept; the others produce zero-length periods and are filtered out.
    """

    def to_sortable_entry(entry: Column, index: Column) -> Column:
        effective_date = entry["effective_date"]
        price = entry["price"]
        sortable_entry = F.struct(
            effective_date.alias("since"), index.alias("index"), price.alias("price")
        )
        return F.when(effective_date.isNotNull() & is_finite(price), sortable_entry)

    history = F.sort_array(
        F.array_compact(F.transform("price.history", to_sortable_entry))
    )
    adjacent_pairs_expr = "arrays_zip(history, slice(history, 2, size(history)))"
    return (
        catalog.select("product_key", history.alias("history"))
        .selectExpr(
            "product_key", f"inline({adjacent_pairs_expr}) AS (entry, successor)"
        )
        .selectExpr(
            "product_key",
            "entry.since AS effective_date",
            "successor.since AS replaced_at",
            f"try_cast(entry.price AS {AMOUNT}) AS list_price",
        )
        .filter("replaced_at IS DISTINCT FROM effective_date")
    )


def price_at_sale(
    items: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join each order line to the list price in effect at the time of sale.

    The as-of join is an equi-join on the product key with a range condition. Unlike a window
    partitioned by product, the join can be split across tasks when sales are skewed to one product.
    """
    lines = deduplicate_order_lines(items, "product_id", "unit_price", "created_at")
    lines = lookup(lines, products.select("product_id", "product_key"), "product_id")
    periods = build_price_periods(catalog).withColumnRenamed(
        "product_key", "listed_key"
    )
    join_condition = F.expr(
        "product_key = listed_key AND created_at >= effective_date"
        " AND (replaced_at IS NULL OR created_at < replaced_at)"
    )
    return lines.join(periods, join_condition, "left").select(
        "transaction_item_id",
        "product_key",
        "unit_price",
        "effective_date",
        "list_price",
        F.expr("unit_price - list_price").try_cast(AMOUNT).alias("price_difference"),
    )


def price_elasticity(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log monthly units on log mean price.

    Each product is centered on its own means (product fixed effects), so the slope reflects price
    changes rather than price differences between products. It is null if prices never changed.
    """
    lines = get_sold_lines(
        items.filter("unit_price > 0"), "unit_price", "created_at"
    ).dropna()
    revenue = F.sum(F.col("quantity") * F.col("unit_price"))
    observations = lines.groupBy("product_id", F.trunc("created_at", "month")).agg(
        F.log(safe_ratio(revenue, F.sum("quantity"))).alias("x"),
        F.log(F.sum("quantity")).alias("y"),
    )
    product_stats = observations.groupBy("product_id").agg(
        F.count("*").alias("months"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_sxx("y", "x").alias("xx"),
    )
    categories = products.select("product_id", "category").dropna()
    slope = F.when(
        F.sum("xx") >= MIN_PRICE_VARIATION, F.try_divide(F.sum("xy"), F.sum("xx"))
    )
    return (
        skew_join(product_stats.filter("months >= 2"), categories, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("months").alias("observation_count"),
            slope.alias("elasticity"),
        )
    )
