"""Recency, frequency and monetary (RFM) segmentation."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_purchase_totals
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.times import days_before
from tillhouse.operators.distributions import summarise, value_counts
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.profiles import QUANTILE_ACCURACY
from tillhouse.schemas.declare import TOTAL
from tillhouse.session import checkpoint

# Inclusive upper bin edges and segment labels for each RFM dimension.
RECENCY_EDGES = (30, 60, 90, 180)
FREQUENCY_EDGES = (1, 5, 10, 20)
SPEND_QUANTILES = (Decimal("0.2"), Decimal("0.4"), Decimal("0.6"), Decimal("0.8"))
SEGMENT_LABELS = {
    "recency": ("1-30 days", "31-60 days", "61-90 days", "91-180 days", "181+ days"),
    "frequency": (
        "1 transaction",
        "2-5 transactions",
        "6-10 transactions",
        "11-20 transactions",
        "21+ transactions",
    ),
    "monetary": ("Bottom 20%", "20-40%", "40-60%", "60-80%", "Top 20%"),
}


def bucketize(column: str, edges: Sequence, labels: Sequence) -> Column:
    """Map values to bucket labels by inclusive upper edge, using the last label above all edges.

    Null and non-positive values map to null. Bucketing by value keeps ties in the same bucket.
    """
    value = F.col(column)
    bucket_cases = (
        F.when(value <= F.lit(edge), label) for edge, label in zip(edges, labels)
    )
    return F.when(value > 0, F.coalesce(*bucket_cases, F.lit(labels[-1])))


def assign_rfm_segments(transactions: DataFrame, as_of: date) -> DataFrame:
    """Assign RFM segments to each buyer, bucketing spend by exact quintiles across all buyers."""
    buyers = checkpoint(
        compute_purchase_totals(transactions).select(
            "customer_id",
            days_before("last_purchase", as_of).alias("recency_days"),
            "transaction_count",
            "total_spend",
        )
    )
    quintiles = {
        f"edge{index}": probability for index, probability in enumerate(SPEND_QUANTILES)
    }
    spend_stats = summarise(value_counts(buyers, {"spend": "total_spend"}), quintiles)
    spend_edges = spend_stats.select(*quintiles).first() or ()
    return buyers.withColumns(
        {
            "recency_segment": bucketize(
                "recency_days", RECENCY_EDGES, SEGMENT_LABELS["recency"]
            ),
            "frequency_segment": bucketize(
                "transaction_count", FREQUENCY_EDGES, SEGMENT_LABELS["frequency"]
            ),
            "monetary_segment": bucketize(
                "total_spend", spend_edges, SEGMENT_LABELS["monetary"]
            ),
        }
    )


def compute_rfm_distribution(segments: DataFrame) -> DataFrame:
    """Count buyers in each of the 15 segments from ``assign_rfm_segments``, including empty ones."""
    all_segments = literal_rows(
        segments.sparkSession,
        [
            {"dimension": dimension, "segment": label, "position": position}
            for dimension, labels in SEGMENT_LABELS.items()
            for position, label in enumerate(labels, 1)
        ],
        "dimension string, segment string, position int",
    )
    counts = (
        segments.select(
            *(F.col(f"{name}_segment").alias(name) for name in SEGMENT_LABELS)
        )
        .unpivot([], list(SEGMENT_LABELS), "dimension", "segment")
        .groupBy("dimension", "segment")
        .count()
    )
    # Safe to broadcast: at most one row per label, plus one per dimension for null segments.
    return all_segments.join(
        F.broadcast(counts), ["dimension", "segment"], "left"
    ).select(*all_segments.columns, null_to_zero("count").alias("customer_count"))


def assign_approx_spend_segments(transactions: DataFrame) -> DataFrame:
    """Assign monetary segments using approximate quintiles, which avoids sorting the buyers.

    The quantile sketch depends on task completion order, so the edges are collected once and then
    applied as literals.
    """
    buyers = checkpoint(
        compute_purchase_totals(transactions).select("customer_id", "total_spend")
    )
    probabilities = [float(probability) for probability in SPEND_QUANTILES]
    quintiles = F.percentile_approx("total_spend", probabilities, QUANTILE_ACCURACY)
    edges = buyers.agg(quintiles).first()[0] or []
    return buyers.withColumns(
        {
            "monetary_segment": bucketize(
                "total_spend", edges, SEGMENT_LABELS["monetary"]
            ),
            "upper_edge": bucketize("total_spend", edges, [*edges, None]).cast(TOTAL),
        }
    )
