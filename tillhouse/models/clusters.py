"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_purchase_totals
from tillhouse.functions.times import days_before
from tillhouse.models.store import load_or_fit
from tillhouse.run import Run
from tillhouse.session import checkpoint

MEASURES = ("recency_days", "order_count", "total_spend")
CELLS_PER_STDDEV = 20
# K-means initialisation samples each partition, so fixed partitioning gives the same segments on
# any Spark cluster.
TRAINING_PARTITIONS = 4
SEED = 7


def _fit_scaler(buyers: DataFrame) -> SQLTransformer:
    """Fit a transformer that standardises each measure's log to zero mean and unit variance."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in MEASURES]
    stats = buyers.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    scaled_exprs = (
        f"coalesce(try_divide({expr} - {mean:.9f}D, {stddev:.9f}D), 0) AS scaled_{name}"
        for name, expr, (mean, stddev) in zip(MEASURES, log_exprs, stats)
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )


def fit_clusters(buyers: DataFrame, num_clusters: int) -> PipelineModel:
    """Fit the scaler and the k-means model.

    Buyers are first binned into a fine grid, and k-means runs on the cells weighted by buyer count.
    The grid size, and therefore the cost per iteration, does not grow with the number of buyers.
    """
    scaler = _fit_scaler(buyers)
    feature_cols = [f"scaled_{name}" for name in MEASURES]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    binned_cols = {
        name: F.round(F.col(name) * CELLS_PER_STDDEV) / CELLS_PER_STDDEV
        for name in feature_cols
    }
    cells = (
        scaler.transform(buyers).withColumns(binned_cols).groupBy(*feature_cols).count()
    )
    cells = checkpoint(
        cells.repartition(TRAINING_PARTITIONS, *feature_cols).sortWithinPartitions(
            *feature_cols
        )
    )
    if cells.count() == 1:
        # Spark's k-means fails on a single point.
        single_cluster = SQLTransformer(
            statement="SELECT *, 0 AS cluster FROM __THIS__"
        )
        return PipelineModel([scaler, single_cluster])
    kmeans = KMeans(
        k=num_clusters,
        seed=SEED,
        maxIter=50,
        tol=0.01,
        weightCol="count",
        predictionCol="cluster",
    )
    return PipelineModel([scaler, assembler, kmeans.fit(assembler.transform(cells))])


def cluster_customers(
    run: Run, orders: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Assign each buyer to a segment, and save the model and a profile of each segment."""
    buyers = checkpoint(
        compute_purchase_totals(orders).select(
            "customer_id",
            days_before("last_purchase", as_of).alias("recency_days"),
            F.col("transaction_count").alias("order_count"),
            "total_spend",
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster", F.lit(0))
    model = load_or_fit(run, "clusters", lambda: fit_clusters(buyers, num_clusters))
    assignments = model.transform(buyers).select(*buyers.columns, "cluster")
    means = (F.avg(name).cast("double").alias(f"mean_{name}") for name in MEASURES)
    profile = assignments.groupBy("cluster").agg(
        F.count("*").alias("customer_count"), *means
    )
    run.save("models/clusters/profile", profile)
    return assignments
