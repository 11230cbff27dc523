"""Test that models beat their baselines on held-out sales, without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.awkward import EdgeCaseTableGenerator
from tests.support import (
    MULTI_TASK_CONF,
    assert_rows,
    collect_sorted_rows,
    fetch_duckdb_rows,
    read_parquet_rows,
    write_tables,
)
from tillhouse.models.recommender import PRIOR_PURCHASES
from tillhouse.plans import models
from tillhouse.session import scoped_conf

CUTOFF = datetime(2025, 10, 1)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=6).tables()
    )


def copy_tables_before_cutoff(folder: str, cutoff: datetime, target_dir) -> str:
    """Copy the product and sales tables, keeping only sales before ``cutoff``."""
    sales = {
        name: [
            row
            for row in read_parquet_rows(folder, name)
            if (row["created_at"] or cutoff) < cutoff
        ]
        for name in ("raw_transactions", "raw_transaction_items")
    }
    return write_tables(
        target_dir / "past",
        raw_products=read_parquet_rows(folder, "raw_products"),
        **sales,
    )


def get_model_metrics(run, model_name: str) -> dict[str, tuple]:
    metrics_df = run.spark.read.json(run.batch_path(f"models/{model_name}/quality"))
    return {row.metric: (row.model, row.baseline) for row in metrics_df.collect()}


def test_clusters_are_compact_deterministic_and_match_saved_model(
    spark, folder, settings, run
):
    result_df = models.customer_clusters(spark, folder, settings)
    customers_pdf = result_df.toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "order_count", "total_spend"]]
        .astype(float)
        .clip(0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers_pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[customers_pdf.index, customers_pdf.cluster].sum()
        <= 0.35 * points.size
    )
    assert (distances.argmin(axis=1) == customers_pdf.cluster).mean() >= 0.95

    saved_model = PipelineModel.load(run.batch_path("models/clusters/model"))
    assert_rows(
        saved_model.transform(result_df.drop("cluster")).select(*result_df.columns),
        collect_sorted_rows(result_df),
    )
    with scoped_conf(spark, {**MULTI_TASK_CONF, "spark.sql.shuffle.partitions": "7"}):
        assert_rows(
            models.customer_clusters(spark, folder), collect_sorted_rows(result_df)
        )


def test_churn_risk(spark, folder, settings, run, tmp_path):
    result_df = models.churn_risk(spark, folder, settings)
    scored_pdf = result_df.toPandas()
    risk = scored_pdf.churn_probability
    churned = scored_pdf.churned
    auc = (risk.rank()[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    errors = ((risk - churned) ** 2).mean(), churned.var(ddof=0)
    assert auc >= 0.75 and errors[0] < errors[1]
    assert get_model_metrics(run, "churn") == {
        "area_under_roc": pytest.approx((auc, 0.5), abs=0.001),
        "mean_squared_error": pytest.approx(errors),
    }
    no_holdout_df = models.churn_risk(
        spark, copy_tables_before_cutoff(folder, CUTOFF, tmp_path)
    )
    assert_rows(
        no_holdout_df.drop("churned"), collect_sorted_rows(result_df.drop("churned"))
    )


def test_lifetime_value(spark, folder, settings, run, tmp_path):
    result_df = models.customer_lifetime_value(spark, folder, settings)
    scored_pdf = result_df.toPandas()
    predicted = scored_pdf.predicted_spend
    actual = scored_pdf.actual_spend.astype(float)
    errors = (predicted - actual).abs().mean(), (actual - actual.mean()).abs().mean()
    assert predicted.rank().corr(actual.rank()) >= 0.35 and errors[0] < errors[1]
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.35)
    assert get_model_metrics(run, "lifetime_value")[
        "mean_absolute_error"
    ] == pytest.approx(errors)
    no_holdout_df = models.customer_lifetime_value(
        spark, copy_tables_before_cutoff(folder, CUTOFF, tmp_path)
    )
    assert_rows(
        no_holdout_df.drop("actual_spend"),
        collect_sorted_rows(result_df.drop("actual_spend")),
    )


def test_lifetime_value_handles_high_volume_guest_account(spark, folder, tmp_path):
    orders = [
        row | {"customer_id": 0} if row["transaction_id"] % 3 == 0 else row
        for row in read_parquet_rows(folder, "raw_transactions")
    ]
    scored_df = models.customer_lifetime_value(
        spark, write_tables(tmp_path, raw_transactions=orders)
    )
    guest = scored_df.where("customer_id = 0").first()
    assert guest.predicted_spend == pytest.approx(float(guest.actual_spend), rel=0.35)


def test_demand_forecast(spark, folder, settings, run, tmp_path):
    result_df = models.demand_forecast(spark, folder, settings)
    daily_pdf = result_df.toPandas()
    errors = [
        ((daily_pdf[column] - daily_pdf.actual_units) ** 2).sum()
        for column in ("forecast_units", "baseline_units")
    ]
    assert errors[0] < errors[1]
    assert daily_pdf.forecast_units.sum() == pytest.approx(
        daily_pdf.actual_units.sum(), rel=0.25
    )
    assert get_model_metrics(run, "demand_forecast")[
        "summed_squared_error"
    ] == pytest.approx(errors)

    expected = fetch_duckdb_rows(
        folder,
        """SELECT category, day,
                  coalesce(sum(quantity) FILTER (sold = DATE '2025-11-27' + ahead % 7), 0),
                  coalesce(sum(quantity) FILTER (sold = day), 0)
           FROM (SELECT DISTINCT *, created_at::DATE AS sold FROM raw_transaction_items)
           JOIN raw_products USING (product_id),
                (SELECT range::INT AS ahead, DATE '2025-12-04' + ahead AS day FROM range(28))
           WHERE quantity > 0 AND category IS NOT NULL
           GROUP BY ALL HAVING bool_or(sold BETWEEN '2024-01-01' AND '2025-12-03')""",
    )
    assert_rows(result_df.drop("forecast_units"), expected)
    no_holdout_df = models.demand_forecast(
        spark, copy_tables_before_cutoff(folder, datetime(2025, 12, 4), tmp_path)
    )
    assert_rows(
        no_holdout_df.drop("actual_units"),
        collect_sorted_rows(result_df.drop("actual_units")),
    )


def split_purchases_at_cutoff(folder: str) -> tuple[dict, dict, dict]:
    """Return each customer's products before and on/after the cutoff, plus product categories."""
    purchases = fetch_duckdb_rows(
        folder,
        """SELECT customer_id, product_id, t.created_at, coalesce(lower(trim(category)), 'unknown')
           FROM raw_transaction_items JOIN raw_transactions t USING (transaction_id)
           JOIN raw_products USING (product_id)
           WHERE quantity > 0 AND customer_id IS NOT NULL AND year(t.created_at) IN (2024, 2025)""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    categories = {}
    for customer, product, purchased_at, categories[product] in purchases:
        (train if purchased_at < CUTOFF else holdout)[customer].add(product)
    return train, holdout, categories


def collect_lists_by_customer(df) -> dict[int, list]:
    rows_by_customer = defaultdict(list)
    for row in df.orderBy("position").collect():
        rows_by_customer[row.customer_id].append(row)
    return rows_by_customer


def test_recommendations_match_exact_top_k_and_beat_baseline(
    spark, folder, settings, run
):
    recommendations = collect_lists_by_customer(
        models.product_recommendations(spark, folder, settings)
    )
    train, holdout, categories = split_purchases_at_cutoff(folder)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    category_totals = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    total_purchases = buyer_counts.total()

    hits = []
    for customer, products in train.items():
        affinity = Counter(categories[product] for product in products)
        candidates = [product for product in best_sellers if product not in products]
        scores = (
            buyer_counts[p]
            * (
                affinity[categories[p]] / category_totals[categories[p]]
                + PRIOR_PURCHASES / total_purchases
            )
            for p in candidates
        )
        assert [row.score for row in recommendations[customer]] == pytest.approx(
            sorted(scores, reverse=True)[:10]
        )
        if new_products := holdout[customer] - products:
            top_k_sets = (
                {row.product_id for row in recommendations[customer]},
                set(candidates[:10]),
            )
            hits.append([bool(new_products & top_k) for top_k in top_k_sets])
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert len(hits) >= 200 and model_hit_rate > baseline_hit_rate
    assert get_model_metrics(run, "recommender") == {
        "hit_rate": pytest.approx((model_hit_rate, baseline_hit_rate))
    }


def test_recommends_fewer_than_k_only_when_candidates_are_exhausted(spark, awkward):
    recommendations = collect_lists_by_customer(
        models.product_recommendations(spark, awkward)
    )
    train, _, _ = split_purchases_at_cutoff(awkward)
    for customer, products in train.items():
        candidates = set.union(*train.values()) - products
        assert len(
            {row.product_id for row in recommendations[customer]} & candidates
        ) == min(10, len(candidates))
        assert [row.position for row in recommendations[customer]] == list(
            range(1, min(10, len(candidates)) + 1)
        )


@pytest.mark.parametrize(
    ("job", "is_sound"),
    [
        (models.customer_clusters, "cluster BETWEEN 0 AND 4"),
        (models.churn_risk, "churn_probability BETWEEN 0 AND 1"),
        (
            models.customer_lifetime_value,
            "predicted_spend >= 0 AND predicted_year_value BETWEEN predicted_spend AND 1e300",
        ),
        (models.demand_forecast, "forecast_units BETWEEN 0 AND 1e300"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_handle_edge_case_and_minimal_tables(
    spark, awkward, tmp_path, job, is_sound
):
    minimal_dir = write_tables(
        tmp_path,
        raw_transactions=[
            dict(transaction_id=1, customer_id=1, created_at="2025-09-30")
        ],
        raw_transaction_items=[
            dict(
                transaction_item_id=1, product_id=1, quantity=1, created_at="2024-01-01"
            )
        ],
        raw_products=[dict(product_id=1, category="Tools")],
    )
    for input_dir in (awkward, minimal_dir):
        assert set(collect_sorted_rows(job(spark, input_dir).selectExpr(is_sound))) == {
            (True,)
        }
