"""Month-end inventory valuation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money
from tillhouse.functions.text import null_to_unknown
from tillhouse.functions.times import DateRange
from tillhouse.operators.joins import lookup

_INVENTORY_KEY = ("product_id", "location_id")


def inventory_valuation(
    inventory_counts: DataFrame, products: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute units on hand and their cost per category at each month end within ``date_range``.

    Each inventory count is forward-filled until the next one, regardless of age. Only the latest
    count of each month is kept, so the window processes at most one row per product, location and
    month, however often inventory is counted.
    """
    first_month = F.trunc(F.lit(date_range.first), "month")
    last_month = F.add_months(
        F.trunc(F.date_add(F.lit(date_range.last), 1), "month"), -1
    )
    recency_key = F.struct("count_date", "updated_at", "inventory_id")
    next_count_month = F.lead("month").over(
        Window.partitionBy(*_INVENTORY_KEY).orderBy("month")
    )
    inventory_periods = (
        inventory_counts.dropna(
            subset=[*_INVENTORY_KEY, "count_date", "quantity_on_hand"]
        )
        .groupBy(
            *_INVENTORY_KEY,
            F.greatest(F.trunc("count_date", "month"), first_month).alias("month")
        )
        .agg(F.max_by("quantity_on_hand", recency_key).alias("units"))
        .filter(F.col("month") <= last_month)
        .withColumn("through", F.nvl(F.add_months(next_count_month, -1), last_month))
    )
    return (
        lookup(
            inventory_periods,
            products.select("product_id", "category", "cost_price"),
            "product_id",
        )
        .withColumn(
            "later", F.expr("explode(sequence(0, int(months_between(through, month))))")
        )
        .groupBy(
            F.last_day(F.add_months("month", "later")).alias("month_end"),
            null_to_unknown("category").alias("category"),
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("units").alias("units_on_hand"),
            sum_money(F.col("units") * F.col("cost_price")).alias("stock_value"),
            F.count_if(F.isnull("cost_price")).alias("unpriced_pairs"),
        )
    )
