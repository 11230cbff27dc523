"""Sales aggregations by location and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.common import deduplicate_orders, add_ranking
from tillhouse.functions.money import sum_money, safe_ratio
from tillhouse.functions.text import null_to_unknown
from tillhouse.functions.times import WEEKDAYS, month_label
from tillhouse.operators.frames import literal_rows, union_batches
from tillhouse.operators.joins import lookup, skew_join
from tillhouse.schemas.declare import TOTAL
from tillhouse.schemas.fields import ADDRESS_COLUMNS

CUBE_DIMENSIONS = ("month", "country", "channel")


def with_address(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Join address columns on ``location_id``, dropping rows with no matching location."""
    return skew_join(
        sales, locations.select("location_id", *ADDRESS_COLUMNS), "location_id"
    )


def aggregate_sales_by_location(
    transactions: DataFrame, locations: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate transaction count and sales by the address columns in ``group_columns``.

    Transactions are pre-aggregated by location before the join. Rows with an unmatched location
    or a null grouping column are dropped.
    """
    location_totals = transactions.groupBy("location_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("sales")
    )
    return (
        with_address(location_totals, locations)
        .dropna(subset=list(group_columns))
        .groupBy(*group_columns)
        .agg(
            F.sum("orders").alias("transaction_count"),
            sum_money("sales").alias("total_sales"),
        )
    )


def country_sales(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank all countries by total sales and include their average transaction value."""
    totals = aggregate_sales_by_location(transactions, locations, ["country"])
    totals = totals.withColumn(
        "avg_transaction_value", safe_ratio("total_sales", "transaction_count")
    )
    return add_ranking(totals, [F.desc("total_sales"), "country"], "sales_rank")


def state_sales(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank all states by total sales.

    The grouping key includes the country because state codes are not globally unique.
    """
    group_columns = ["country", "state"]
    totals = aggregate_sales_by_location(transactions, locations, group_columns)
    return add_ranking(totals, [F.desc("total_sales"), *group_columns], "sales_rank")


def aggregate_sales_over_time(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction count and sales by date, month, weekday and hour in a single scan.

    All four grains are rolled up from hourly totals. Weekdays with no sales are still included.
    """
    hourly_totals = (
        transactions.dropna(subset="created_at")
        .groupBy(
            F.to_date("created_at").alias("day"), F.hour("created_at").alias("hour")
        )
        .agg(F.count("*").alias("orders"), sum_money("total_amount").alias("sales"))
    )
    grains_expr = """stack(4,
        'date', string(day), unix_date(day),
        'month', date_format(day, 'yyyy-MM'), unix_date(trunc(day, 'month')),
        'weekday', date_format(day, 'EEEE'), weekday(day),
        'hour', lpad(string(hour), 2, '0'), hour
    ) AS (grain, period, ordinal)"""
    all_weekdays = literal_rows(
        transactions.sparkSession,
        [
            {"grain": "weekday", "period": day, "ordinal": index}
            for index, day in enumerate(WEEKDAYS)
        ],
        "grain string, period string, ordinal int",
    )
    grain_window = Window.partitionBy("grain").orderBy("ordinal")
    return (
        union_batches(
            [hourly_totals.selectExpr(grains_expr, "orders", "sales"), all_weekdays]
        )
        .groupBy("grain", "period", "ordinal")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("sales").cast(TOTAL).alias("total_sales"),
        )
        .withColumn("position", F.row_number().over(grain_window))
        .selectExpr(
            "grain", "period", "position", "orders AS transaction_count", "total_sales"
        )
    )


def build_sales_cube(transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Build a cube of dashboard metrics by month, country and channel, labeling subtotals 'ALL'."""
    orders = deduplicate_orders(
        transactions,
        "customer_id",
        "location_id",
        "channel",
        "total_amount",
        "is_return",
        "created_at",
    )
    orders = lookup(orders, locations.select("location_id", "country"), "location_id")
    orders = orders.withColumn("month", month_label("created_at"))
    return (
        orders.withColumns({name: null_to_unknown(name) for name in CUBE_DIMENSIONS})
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_money("total_amount").alias("total_sales"),
            F.count_if("is_return").alias("returns"),
        )
        .select(
            "level",
            *(F.coalesce(name, F.lit("ALL")).alias(name) for name in CUBE_DIMENSIONS),
            "order_count",
            "customer_count",
            "total_sales",
            safe_ratio("total_sales", "order_count").alias("avg_order_value"),
            (F.col("returns") / F.col("order_count")).alias("return_rate"),
        )
    )
