"""Build and load the date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.times import DateRange
from tillhouse.operators.frames import conform_to_schema
from tillhouse.run import Run
from tillhouse.schemas.warehouse import DIM_DATE


def build_calendar_rows(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build one row per day. The week is the ISO week, but the year is the calendar year."""
    day = F.col("full_date")
    dates = spark.range(1, numPartitions=1).select(
        F.explode(date_range.days()).alias("full_date")
    )
    attributes = {
        "date_id": times.date_id(day),
        "day_of_week": times.day_of_week(day),
        "day_name": times.weekday_name(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": F.weekofyear(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": times.is_weekend(day),
    }
    return conform_to_schema(dates.withColumns(attributes), DIM_DATE)


def load_calendar(run: Run, date_range: DateRange) -> DataFrame:
    """Append missing dates to ``dim_date`` and return the full table."""
    table = run.table(DIM_DATE)
    new_days = build_calendar_rows(run.spark, date_range).join(
        table.read(), "date_id", "left_anti"
    )
    table.append(new_days, f"{date_range.first:%Y%m%d}-{date_range.last:%Y%m%d}")
    return table.read()
