"""Product recommendations that exclude products the customer has already purchased.

A product's score is the customer's affinity for its category multiplied by the product's share of
that category's buyers. Affinity is the customer's category distribution, smoothed with the global
distribution.

Candidate generation avoids a customer-product cross join. Within a category, products rank the
same for every customer, and across categories the customer has not purchased from, they rank by
overall popularity. Scoring only the top products from the customer's own categories and from the
overall ranking therefore gives the exact result.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.common import get_customer_orders
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.text import normalize_label
from tillhouse.functions.times import DateRange, moment
from tillhouse.models.store import save_metrics
from tillhouse.operators.frames import with_labels, union_batches
from tillhouse.operators.joins import lookup, matching, skew_join
from tillhouse.operators.ranking import number_rows, top_per_group
from tillhouse.run import Run
from tillhouse.session import checkpoint, run_concurrently

# Smoothing weight of the global category distribution, as a pseudo-count of purchases.
PRIOR_PURCHASES = 5
# Key of the overall ranking. Normalized categories are lowercase, so it cannot collide with one.
OVERALL = "ALL"
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


class Recommender(NamedTuple):
    """A fitted recommender.

    ``charts`` ranks products by buyer count, and ``tastes`` counts the products each customer has
    purchased. Both are computed per ``chart``, which is either a category or ``OVERALL``.
    """

    charts: DataFrame
    tastes: DataFrame


def first_purchases(
    transactions: DataFrame,
    items: DataFrame,
    products: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Return each customer's first purchase time for each known product, with its category."""
    line_items = items.filter("quantity > 0").select("transaction_id", "product_id")
    purchases = skew_join(
        line_items, get_customer_orders(transactions, date_range), "transaction_id"
    )
    earliest_purchases = purchases.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.min("created_at").alias("first_bought")
    )
    categories = products.select(
        "product_id", normalize_label("category").alias("category")
    )
    return skew_join(earliest_purchases, categories, "product_id")


def fit_recommender(purchases: DataFrame) -> Recommender:
    """Aggregate ``first_purchases`` into product rankings and per-customer purchase counts."""
    exploded = purchases.withColumn(
        "chart", F.explode(F.array("category", F.lit(OVERALL)))
    )
    buyer_counts = exploded.groupBy("chart", "product_id").agg(
        F.count("*").alias("buyers")
    )
    return Recommender(
        charts=number_rows(
            buyer_counts, [F.desc("buyers"), "product_id"], "rank", "chart"
        ),
        tastes=exploded.groupBy("customer_id", "chart").agg(
            F.count("*").alias("owned")
        ),
    )


def _generate_candidates(model: Recommender, limit: int) -> DataFrame:
    """Select enough top products per customer and ranking to include ``limit`` unpurchased ones."""
    ranks = model.tastes.withColumn(
        "rank", F.explode(F.expr(f"sequence(1, owned + {limit})"))
    )
    return skew_join(ranks, model.charts, ["rank", "chart"])


def _top_unpurchased(
    candidates: DataFrame, score: Column, purchases: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased candidates.

    A single aggregation takes each product's highest score and excludes purchased products.
    """
    unpurchased = (
        union_batches(
            [
                candidates.select(*_CUSTOMER_PRODUCT_KEY, score.alias("score")),
                purchases.select(*_CUSTOMER_PRODUCT_KEY),
            ]
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(F.expr("IF(count(score) = count(*), max(score), NULL) AS score"))
        .dropna(subset="score")
    )
    top_products = top_per_group(
        unpurchased, "customer_id", [F.desc("score"), "product_id"], limit
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def recommend(model: Recommender, purchases: DataFrame, limit: int) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased products, with position and score."""
    buyer_totals = model.charts.groupBy("chart").agg(
        F.sum("buyers").alias("chart_buyers")
    )
    overall_buyers = buyer_totals.agg(F.max("chart_buyers")).first()[0] or 1
    # A product that is not a candidate from its category ranks below `limit` others in that
    # category, so it is safe for the overall ranking to score it with the global prior alone.
    affinity = F.when(F.col("chart") != OVERALL, F.col("owned") / F.col("chart_buyers"))
    score = F.col("buyers") * (
        null_to_zero(affinity) + PRIOR_PURCHASES / overall_buyers
    )
    purchase_counts = lookup(model.tastes, buyer_totals, "chart")

    # Each ranking yields `limit` unpurchased products scoring at least as high as its last
    # candidate. Lower scores cannot make the top `limit`, so filter them out before the shuffle.
    last_ranks = purchase_counts.withColumn("rank", F.col("owned") + limit)
    last_candidates = skew_join(last_ranks, model.charts, ["rank", "chart"])
    score_thresholds = last_candidates.groupBy("customer_id").agg(
        F.max(score).alias("floor")
    )
    candidates = _generate_candidates(
        model._replace(tastes=lookup(purchase_counts, score_thresholds, "customer_id")),
        limit,
    )
    return _top_unpurchased(
        candidates.filter(score >= null_to_zero("floor")), score, purchases, limit
    )


def recommend_best_sellers(
    model: Recommender, purchases: DataFrame, limit: int
) -> DataFrame:
    """Return the popularity baseline: each customer's unpurchased products with the most buyers."""
    overall_model = model._replace(
        tastes=model.tastes.filter(F.col("chart") == OVERALL)
    )
    return _top_unpurchased(
        _generate_candidates(overall_model, limit), F.col("buyers"), purchases, limit
    )


def _hit_rates(
    recommendations_by_model: dict[str, DataFrame], test_df: DataFrame
) -> tuple:
    """Return, per model, the fraction of test customers who purchased a recommended product."""
    recommendations = union_batches(
        with_labels(df.select(*_CUSTOMER_PRODUCT_KEY), list=name)
        for name, df in recommendations_by_model.items()
    )
    by_customer = skew_join(
        test_df, recommendations, _CUSTOMER_PRODUCT_KEY, "left"
    ).groupBy("customer_id")
    hits = by_customer.agg(
        *(
            F.expr(f"int(bool_or(list <=> '{name}')) AS {name}")
            for name in recommendations_by_model
        )
    )
    return tuple(hits.agg(*map(F.avg, recommendations_by_model)).first())


def product_recommendations(
    run: Run, purchases: DataFrame, cutoff: date, limit: int = 10
) -> DataFrame:
    """Train on ``first_purchases`` before ``cutoff``, recommend, and evaluate on the rest."""
    purchases = checkpoint(purchases)
    is_train = F.col("first_bought") < moment(cutoff)
    train_df = purchases.filter(is_train)
    fitted = fit_recommender(train_df)
    model = Recommender(
        *run_concurrently(
            run.spark,
            lambda: run.save("models/recommender/charts", fitted.charts),
            lambda: run.save("models/recommender/tastes", fitted.tastes),
        )
    )
    recommendations = run.save("recommendations", recommend(model, train_df, limit))

    train_customers = model.tastes.filter(F.col("chart") == OVERALL)
    test_df = matching(purchases.filter(~is_train), train_customers, "customer_id")
    test_customers = matching(
        train_customers, test_df.select("customer_id").distinct(), "customer_id"
    )
    baseline = recommend_best_sellers(
        model._replace(tastes=test_customers), train_df, limit
    )
    recommendations_by_model = {"model": recommendations, "baseline": baseline}
    save_metrics(
        run, "recommender", {"hit_rate": _hit_rates(recommendations_by_model, test_df)}
    )
    return recommendations
