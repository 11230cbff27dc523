"""Churn model: the probability that an existing buyer makes no purchase in the next quarter."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.history import buyer_history, feature_stages, training_history
from tillhouse.models.store import load_or_fit, save_metrics
from tillhouse.run import Run
from tillhouse.session import checkpoint


def fit_churn(orders: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on churn labels from the quarter before ``cutoff``."""
    history = training_history(orders, cutoff).withColumn(
        "label", F.expr("double(later_orders = 0)")
    )
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[*feature_stages(), regression]).fit(history)


def _evaluate(scored: DataFrame) -> dict[str, tuple]:
    """Return ROC AUC and MSE for the model and a baseline that predicts the actual churn rate."""
    predictions = scored.selectExpr(
        "churn_probability AS risk", "double(churned) AS label"
    )
    errors = predictions.selectExpr("avg(pow(risk - label, 2))", "var_pop(label)")
    mse, baseline_mse = errors.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        "area_under_roc": (
            evaluator.evaluate(predictions) if baseline_mse else None,
            0.5,
        ),
        "mean_squared_error": (mse, baseline_mse),
    }


def score_churn_risk(run: Run, orders: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Score each buyer's churn risk as of ``cutoff``, with the actual outcome up to ``end``."""
    model = load_or_fit(run, "churn", lambda: fit_churn(orders, cutoff))
    scored = checkpoint(
        model.transform(buyer_history(orders, cutoff, end)).select(
            "customer_id",
            "order_count",
            "recency_days",
            vector_to_array("probability")[1].alias("churn_probability"),
            (F.col("later_orders") == 0).alias("churned"),
        )
    )
    save_metrics(run, "churn", _evaluate(scored))
    return scored
