"""Daily demand, seasonal features and inventory reorder reporting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.common import get_sold_lines
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.stock import quantity_available
from tillhouse.functions.times import DateRange, day_of_week, is_weekend
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.operators.ranking import last_per_key

WEEKLY_LAG_DAYS = 7
# Exactly 52 weeks, so each day is compared with the same weekday in the previous year.
YEARLY_LAG_DAYS = 364
TRAILING_DAYS = 28
RECENT_DAYS = 30


def compute_daily_demand(
    items: DataFrame, products: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute ``units`` sold per category and ``sale_date``, filling days without sales with 0.

    Gaps are filled using a per-category map of date to units, bounded in size by ``date_range``.
    """
    daily_product_units = (
        get_sold_lines(items.filter(date_range.covers("created_at")), "created_at")
        .groupBy("product_id", F.to_date("created_at").alias("sale_date"))
        .agg(F.sum("quantity").alias("units"))
    )
    categories = products.select("product_id", "category").dropna()
    return (
        skew_join(daily_product_units, categories, "product_id")
        .groupBy("category", "sale_date")
        .agg(F.sum("units").alias("units"))
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("sale_date", "units"))).alias(
                "sold"
            )
        )
        .select("category", "sold", F.explode(date_range.days()).alias("sale_date"))
        .select(
            "category",
            "sale_date",
            null_to_zero(F.expr("sold[sale_date]")).alias("units"),
        )
    )


def add_seasonal_features(demand: DataFrame) -> DataFrame:
    """Add lags, a trailing mean and calendar features to the output of ``compute_daily_demand``.

    None of the features use future data.
    """
    category_window = Window.partitionBy("category").orderBy("sale_date")
    trailing_window = category_window.rowsBetween(-TRAILING_DAYS, -1)
    has_full_window = F.count("units").over(trailing_window) == TRAILING_DAYS
    return demand.withColumns(
        {
            **{
                f"units_lag_{lag}": F.lag("units", lag).over(category_window)
                for lag in (WEEKLY_LAG_DAYS, YEARLY_LAG_DAYS)
            },
            f"mean_prior_{TRAILING_DAYS}": F.when(
                has_full_window, F.avg("units").over(trailing_window)
            ),
            "day_of_week": day_of_week("sale_date"),
            "month_number": F.month("sale_date"),
            "is_weekend": is_weekend("sale_date"),
        }
    )


def reorder_report(inventory: DataFrame, items: DataFrame, as_of: date) -> DataFrame:
    """Return product-location pairs whose latest available stock is at or below the reorder point.

    Order lines have no location, so recent demand is summed per product across all locations.
    """
    stock_key = ["product_id", "location_id"]
    stock_counts = inventory.dropna(
        subset=[*stock_key, "count_date", "quantity_on_hand"]
    ).drop("created_at")
    low_stock = (
        last_per_key(
            stock_counts, stock_key, ["count_date", "updated_at", "inventory_id"]
        )
        .withColumn("quantity_available", quantity_available())
        .filter("quantity_available <= reorder_point")
    )
    lookback_range = DateRange(
        as_of - timedelta(days=RECENT_DAYS), as_of - timedelta(days=1)
    )
    recent_sales = get_sold_lines(items.filter(lookback_range.covers("created_at")))
    demand = recent_sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return lookup(low_stock, demand, "product_id").select(
        *stock_key,
        "count_date",
        "quantity_available",
        "reorder_point",
        "reorder_quantity",
        null_to_zero("units").alias(f"units_last_{RECENT_DAYS}_days"),
    )
