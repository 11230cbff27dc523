"""Daily demand forecasting by category.

A forecast is the category's recent level multiplied by a day-of-week factor and a seasonal factor
from the same weeks last year. A single category's daily sales are too noisy to estimate these
factors, so both are pooled across all categories.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.demand import WEEKLY_LAG_DAYS, YEARLY_LAG_DAYS
from tillhouse.models.store import save_metrics
from tillhouse.run import Run
from tillhouse.session import checkpoint

LEVEL_DAYS = 26 * WEEKLY_LAG_DAYS
# Clamp the seasonal factor to limit the effect of an outlier day last year.
SEASON_BOUNDS = (0.5, 2.0)


def _weekday_factors(history: DataFrame, horizon: int) -> list[float]:
    """Return the seasonally adjusted level multiplier for each weekday, starting with Monday."""
    means = history.selectExpr(
        f"avg(units) FILTER (WHERE age BETWEEN {YEARLY_LAG_DAYS - horizon + 1} AND {YEARLY_LAG_DAYS})",
        f"avg(units) FILTER (WHERE age BETWEEN {YEARLY_LAG_DAYS + 1} AND {YEARLY_LAG_DAYS + LEVEL_DAYS})",
        "avg(units)",
        *(
            f"avg(units) FILTER (WHERE weekday(sale_date) = {day})"
            for day in range(WEEKLY_LAG_DAYS)
        ),
    ).first()
    prior_year_mean, prior_year_level, overall_mean, *weekday_means = means
    low, high = SEASON_BOUNDS
    seasonality = (
        min(max(prior_year_mean / prior_year_level, low), high)
        if prior_year_level
        else 1.0
    )
    return [
        seasonality
        * (mean / overall_mean if overall_mean and mean is not None else 1.0)
        for mean in weekday_means
    ]


def forecast_demand(demand: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days from the ``compute_daily_demand`` rows before ``start_date``.

    The seasonal naive baseline repeats the last observed week. Actual units are null for dates
    missing from ``demand``.
    """
    demand = checkpoint(
        demand.withColumn("age", F.datediff(F.lit(start_date), "sale_date"))
    )
    history = demand.filter("age > 0")
    factors = F.lit(_weekday_factors(history, horizon))
    last_week_expr = (
        f"collect_list((-age, units)) FILTER (WHERE age <= {WEEKLY_LAG_DAYS})"
    )
    return (
        history.groupBy("category")
        .agg(
            F.sum("units").alias("sold"),
            F.expr(f"avg(units) FILTER (WHERE age <= {LEVEL_DAYS}) AS level"),
            F.expr(f"sort_array({last_week_expr}).units AS last_week"),
        )
        .filter("sold > 0")
        .withColumn("ahead", F.explode(F.expr(f"sequence(0, {horizon - 1})")))
        .withColumn("sale_date", F.date_add(F.lit(start_date), "ahead"))
        .join(demand.filter("age <= 0"), ["category", "sale_date"], "left")
        .select(
            "category",
            F.col("sale_date").alias("forecast_date"),
            (F.col("level") * factors[F.weekday("sale_date")]).alias("forecast_units"),
            F.get("last_week", F.col("ahead") % WEEKLY_LAG_DAYS).alias(
                "baseline_units"
            ),
            F.col("units").alias("actual_units"),
        )
    )


def backtest(run: Run, demand: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Forecast a historical period, and save the forecast with model and baseline errors."""
    forecast = run.save("demand_forecast", forecast_demand(demand, start_date, horizon))
    errors = forecast.selectExpr(
        "sum(pow(forecast_units - actual_units, 2))",
        "sum(pow(baseline_units - actual_units, 2))",
    ).first()
    save_metrics(run, "demand_forecast", {"summed_squared_error": tuple(errors)})
    return forecast
