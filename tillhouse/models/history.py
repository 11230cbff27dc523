"""Point-in-time buyer features as of a cutoff, with outcomes from the following quarter."""

import calendar
from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money
from tillhouse.functions.times import days_before, moment
from tillhouse.operators.frames import literal_rows, union_batches
from tillhouse.session import checkpoint

QUARTER_MONTHS = 3
HALF_LIFE_DAYS = 120
PREDICTORS = ("order_count", "recency_days", "tenure_days", "momentum")


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def quarter_before(day: date) -> date:
    """Return the date three months before ``day``."""
    return add_months(day, -QUARTER_MONTHS)


def buyer_history(orders: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Return one row of features and outcomes per customer with an order before ``cutoff``.

    ``momentum`` is an exponentially decayed order count. ``later_orders`` and ``later_spend`` cover
    the period from the cutoff until ``end``; no other column uses data past the cutoff.
    """
    age = days_before("created_at", cutoff)
    amount = F.col("total_amount")
    is_past = age > 0
    past_age = F.when(is_past, age)
    return (
        orders.filter(F.col("created_at") < moment(end))
        .groupBy("customer_id")
        .agg(
            F.count(past_age).alias("order_count"),
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            F.sum(F.pow(0.5, past_age / HALF_LIFE_DAYS)).alias("momentum"),
            F.count_if(past_age <= (cutoff - quarter_before(cutoff)).days).alias(
                "recent_orders"
            ),
            sum_money(F.when(is_past, amount)).alias("past_spend"),
            F.count_if(~is_past).alias("later_orders"),
            sum_money(F.when(~is_past, amount)).alias("later_spend"),
        )
        .filter("order_count > 0")
    )


def training_history(orders: DataFrame, cutoff: date) -> DataFrame:
    """Build the training set as of one quarter before ``cutoff``, so outcomes are fully observed.

    Two synthetic buyers, one retained and one churned, act as a weak prior. They keep the fit
    well-defined when the order history is too short to contain both outcomes.
    """
    synthetic_rows = [
        {**dict.fromkeys(PREDICTORS, 1), "later_orders": outcome} for outcome in (0, 1)
    ]
    schema = ", ".join(f"{name} int" for name in synthetic_rows[0])
    prior = literal_rows(orders.sparkSession, synthetic_rows, schema)
    return checkpoint(
        union_batches([buyer_history(orders, quarter_before(cutoff), cutoff), prior])
    )


def feature_stages() -> list[Transformer]:
    """Return pipeline stages that log-transform the predictors and assemble ``features``."""
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in PREDICTORS)
    return [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in PREDICTORS], outputCol="features"
        ),
    ]
