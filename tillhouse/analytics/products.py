"""Product sales and profitability metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.common import (
    TOP_N,
    deduplicate_page_views,
    add_ranking,
    get_sold_lines,
)
from tillhouse.functions.money import sum_money, safe_ratio, sum_or_zero
from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.operators.ranking import counts_below, top_per_group
from tillhouse.schemas.declare import TOTAL
from tillhouse.session import checkpoint

GROUPING_COLUMNS = ("category", "brand")
MIN_SALES_FOR_MARGIN = 5


def aggregate_product_sales(items: DataFrame) -> DataFrame:
    """Aggregate line count, units sold and revenue by product ID."""
    return (
        items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("times_sold"),
            sum_or_zero("quantity").alias("units_sold"),
            sum_money("line_total").alias("total_revenue"),
        )
    )


def product_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's sales, attributes and profit at the current cost price.

    Lines are aggregated before the join, so best sellers do not skew it. Product IDs with no match
    in ``products`` are retained.
    """
    attributes = products.select(
        "product_id", "product_name", *GROUPING_COLUMNS, "unit_price", "cost_price"
    )
    cost = (F.col("units_sold") * F.col("cost_price")).cast(TOTAL)
    profit = (F.col("total_revenue") - cost).cast(TOTAL)
    return lookup(aggregate_product_sales(items), attributes, "product_id").select(
        *attributes.columns,
        "times_sold",
        "units_sold",
        "total_revenue",
        cost.alias("total_cost"),
        profit.alias("total_profit"),
        safe_ratio(profit, "total_revenue").alias("profit_margin"),
    )


def _unpivot_groupings(df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot category and brand into ``dimension`` and ``name`` columns, dropping null names."""
    return df.unpivot(
        list(id_columns), list(GROUPING_COLUMNS), "dimension", "name"
    ).dropna(subset="name")


def compute_group_performance(performance: DataFrame) -> DataFrame:
    """Rank categories and brands by revenue, from the output of ``product_performance``."""
    totals = (
        _unpivot_groupings(performance, ["times_sold", "units_sold", "total_revenue"])
        .groupBy("dimension", "name")
        .agg(
            F.sum("times_sold").alias("times_sold"),
            F.sum("units_sold").alias("units_sold"),
            sum_money("total_revenue").alias("total_revenue"),
        )
    )
    return add_ranking(
        totals, [F.desc("total_revenue"), "name"], "revenue_rank", "dimension"
    )


def get_largest_groups(products: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top ``limit`` categories and top ``limit`` brands by product row count."""
    counts = _unpivot_groupings(products).groupBy("dimension", "name").count()
    top_groups = top_per_group(counts, "dimension", [F.desc("count"), "name"], limit)
    return top_groups.selectExpr(
        "dimension", "position", "name", "count AS product_count"
    )


def filter_to_largest_categories(products: DataFrame, limit: int = 5) -> DataFrame:
    """Filter products to the top ``limit`` categories by product count."""
    counts = products.dropna(subset="category").groupBy("category").count()
    top_categories = counts.orderBy(F.desc("count"), "category").limit(limit)
    return products.join(F.broadcast(top_categories), "category", "left_semi")


def top_products(performance: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top products by revenue and by profit margin.

    The margin ranking requires at least ``MIN_SALES_FOR_MARGIN`` sales to exclude small samples.
    """
    is_margin_eligible = F.expr(
        f"times_sold >= {MIN_SALES_FOR_MARGIN} AND profit_margin IS NOT NULL"
    )
    rankings = F.array_compact(
        F.array(F.lit("revenue"), F.when(is_margin_eligible, "margin"))
    )
    candidates = performance.withColumn("ranking", F.explode(rankings))
    sort_order = [
        F.expr("IF(ranking = 'revenue', total_revenue, NULL)").desc(),
        F.expr("IF(ranking = 'margin', profit_margin, NULL)").desc(),
        "product_id",
    ]
    return top_per_group(candidates, "ranking", sort_order, limit).select(
        "ranking",
        "position",
        "product_id",
        "product_name",
        "category",
        "times_sold",
        "total_revenue",
        "total_profit",
        "profit_margin",
    )


def _current(column: str) -> Column:
    """Return an aggregate that selects ``column`` from the most recently updated product version."""
    return F.max_by(column, "version").alias(column)


def product_features(
    products: DataFrame, items: DataFrame, views: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build sales, page view, review and popularity features for each product key.

    Sales are summed across all product IDs that share the key.
    """
    keyed_products = products.dropna(subset="product_key")
    sales = aggregate_product_sales(get_sold_lines(items, "line_total"))
    ratings = catalog.select("product_key", F.explode("reviews.rating").alias("rating"))
    version = F.struct("updated_at", "product_id").alias("version")
    feature_sources = [
        keyed_products.select("product_key", "category", "cost_price", version),
        skew_join(
            sales, keyed_products.select("product_id", "product_key"), "product_id"
        ),
        deduplicate_page_views(views, "product_key"),
        ratings.filter("rating BETWEEN 1 AND 5"),
    ]
    features = checkpoint(
        union_batches(feature_sources)
        .groupBy("product_key")
        .agg(
            F.count("version").alias("versions"),
            _current("category"),
            _current("cost_price"),
            sum_or_zero("units_sold").alias("units_sold"),
            sum_money("total_revenue").alias("revenue"),
            F.count("view_id").alias("view_count"),
            F.count("rating").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
        )
        .filter("versions > 0")
        # Wrap the category in a struct to make the join key null-safe.
        .withColumns(
            {"shelf": F.struct("category"), "standing": F.negative("units_sold")}
        )
    )
    rank_offsets = counts_below(features, "shelf", "standing")
    return lookup(features, rank_offsets, ["standing", "shelf"]).select(
        "product_key",
        "category",
        "units_sold",
        "revenue",
        F.expr("revenue - units_sold * cost_price").cast(TOTAL).alias("profit"),
        "view_count",
        "review_count",
        "avg_rating",
        (F.col("below") + 1).alias("popularity_rank"),
    )
