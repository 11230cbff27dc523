"""Persistence of fitted models and their evaluation metrics for each run."""

from collections.abc import Callable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillhouse.operators.frames import literal_rows
from tillhouse.run import Run
from tillhouse.sinks.files import publish_atomically


def load_or_fit(
    run: Run, model_name: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load this run's model, fitting and saving it first if it does not exist.

    The model is always reloaded from storage, so scores are guaranteed to come from the saved copy.
    """
    path = run.batch_path(f"models/{model_name}/model")
    publish_atomically(run.spark, path, lambda staging_path: fit().save(staging_path))
    return PipelineModel.load(path)


def save_metrics(
    run: Run, model_name: str, metrics: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Save a model's holdout metrics alongside the baseline values."""
    rows = [
        {"metric": metric, "model": model_value, "baseline": baseline_value}
        for metric, (model_value, baseline_value) in metrics.items()
    ]
    metrics_df = literal_rows(
        run.spark, rows, "metric string, model double, baseline double"
    )
    return run.save(f"models/{model_name}/quality", metrics_df, "json")
