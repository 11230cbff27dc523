"""Customer lifetime value: an existing buyer's expected spend over the next quarter and year.

Spend is the expected order count times the expected order value. Order counts come from a Poisson
regression. Order value is the buyer's average, shrunk towards the global average for buyers with
few orders. Later quarters decay at the rate observed in existing buyers' orders.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_ratio
from tillhouse.models.history import buyer_history, feature_stages, training_history
from tillhouse.models.store import load_or_fit, save_metrics
from tillhouse.run import Run
from tillhouse.session import checkpoint

QUARTERS_PER_YEAR = 4
# Prior weight of the global average order value, as an equivalent number of the buyer's orders.
PRIOR_ORDERS = 3
# At this many orders in the last quarter, a buyer's observed order rate and the regression get
# equal weight. Blending them avoids extrapolating the regression far beyond its training data.
CREDIBLE_ORDERS = 50


def _fit_value_transformer(history: DataFrame) -> SQLTransformer:
    """Fit a transformer that converts expected orders to spend, with fitted constants inlined."""
    avg_order_value, retention_rate = history.agg(
        safe_ratio(F.sum("past_spend"), F.sum("order_count")),
        safe_ratio(F.sum("later_orders"), F.sum("recent_orders")),
    ).first()
    year_factor = sum(
        min(retention_rate or 1.0, 1.0) ** quarter
        for quarter in range(QUARTERS_PER_YEAR)
    )
    prior_spend = PRIOR_ORDERS * (avg_order_value or 0.0)
    value_expr = f"greatest((double(past_spend) + {prior_spend!r}D) / (order_count + {PRIOR_ORDERS}), 0)"
    weight_expr = f"(recent_orders / (recent_orders + {CREDIBLE_ORDERS}))"
    orders_expr = (
        f"({weight_expr} * recent_orders + (1 - {weight_expr}) * expected_orders)"
    )
    return SQLTransformer(statement=f"""SELECT *,
            {orders_expr} * {value_expr} AS predicted_spend,
            {orders_expr} * {value_expr} * {year_factor!r}D AS predicted_year_value
        FROM __THIS__""")


def fit_lifetime_value(orders: DataFrame, cutoff: date) -> PipelineModel:
    """Fit the lifetime value model on outcomes from the quarter before ``cutoff``.

    High-volume accounts are down-weighted so that a shared guest account does not dominate the fit.
    """
    history = training_history(orders, cutoff).withColumn(
        "weight", F.expr("1 / (1 + momentum / 20)")
    )
    regression = GeneralizedLinearRegression(
        family="poisson",
        regParam=0.001,
        labelCol="later_orders",
        weightCol="weight",
        predictionCol="expected_orders",
    )
    return Pipeline(
        stages=[*feature_stages(), regression, _fit_value_transformer(history)]
    ).fit(history)


def _evaluate(scored: DataFrame) -> dict[str, tuple]:
    """Return MAE and the predicted-to-actual spend ratio. The baseline predicts the actual mean."""
    actual = F.col("actual_spend").cast("double")
    predicted = F.col("predicted_spend")
    mean_spend = scored.agg(F.avg(actual)).first()[0] or 0.0
    mae, baseline_mae, spend_ratio = scored.agg(
        F.avg(F.abs(predicted - actual)),
        F.avg(F.abs(actual - mean_spend)),
        F.try_divide(F.sum(predicted), F.sum(actual)),
    ).first()
    return {
        "mean_absolute_error": (mae, baseline_mae),
        "share_of_actual_total": (spend_ratio, 1.0),
    }


def lifetime_value(run: Run, orders: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Predict each buyer's value as of ``cutoff``, with their actual spend up to ``end``."""
    model = load_or_fit(
        run, "lifetime_value", lambda: fit_lifetime_value(orders, cutoff)
    )
    scored = checkpoint(
        model.transform(buyer_history(orders, cutoff, end)).selectExpr(
            "customer_id",
            "past_spend",
            "later_spend AS actual_spend",
            "predicted_spend",
            "predicted_year_value",
        )
    )
    save_metrics(run, "lifetime_value", _evaluate(scored))
    return scored
