"""Test the physical plans that jobs execute and how joins handle key skew."""

import ast
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import tillhouse
from tests.support import get_executed_plan
from tillhouse.operators import joins
from tillhouse.operators.ranking import running_total, top_per_group
from tillhouse.plans import customers, documents, products
from tillhouse.session import scoped_conf

ROW_COUNT = 300_000
# Scale the adaptive query execution (AQE) size thresholds down to match the test data.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have key 0."""
    with scoped_conf(spark, LOW_THRESHOLD_CONF):
        yield spark.range(0, ROW_COUNT, 1, 16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "id"
        )


def get_max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_lookup_splits_skewed_key_between_aggregations(skewed):
    totals_df = skewed.groupBy("key").count()
    joined_df = (
        joins.lookup(skewed, totals_df, "key").groupBy("key", "id").agg(F.max("count"))
    )
    baseline_df = (
        skewed.join(totals_df, "key", "left").groupBy("key", "id").agg(F.max("count"))
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert (
        get_max_partition_rows(joined_df)
        < ROW_COUNT / 10
        < ROW_COUNT / 3
        <= get_max_partition_rows(baseline_df.where("`max(count)` > 0"))
    )


def test_running_total_distributes_single_group_across_partitions(skewed):
    totals_df = running_total(
        skewed.where("key = 0"), "key", ["id"], F.col("id"), "total"
    )
    assert get_max_partition_rows(totals_df.where("total >= 0")) < ROW_COUNT / 3 / 4


def test_top_per_group_limits_rows_before_shuffle(skewed):
    plan = get_executed_plan(top_per_group(skewed, "key", ["id"], 5))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, samples):
    folder = str(samples / "sf0.001")
    with scoped_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        performance_plan = get_executed_plan(
            products.product_performance(spark, folder)
        )
        cohorts_plan = get_executed_plan(customers.cohort_retention(spark, folder))
        addresses_plan = get_executed_plan(documents.customer_addresses(spark, folder))
    assert (
        ": struct<product_id:bigint,quantity:int,line_total:decimal(12,2)>"
        in performance_plan
    )
    assert "GreaterThanOrEqual(created_at,2024-01-01T00:00)" in cohorts_plan
    assert "EqualTo(collection_name,customers)" in addresses_plan
    assert addresses_plan.count("parseJson") == 1


def test_library_avoids_forbidden_apis_and_overwrite_mode():
    forbidden_apis = {
        "localCheckpoint",
        "crossJoin",
        "toPandas",
        "udf",
        "delete",
        "rmtree",
        "unlink",
    }
    for source_path in Path(tillhouse.__file__).parent.rglob("*.py"):
        for node in ast.walk(ast.parse(source_path.read_text())):
            assert getattr(node, "attr", None) not in forbidden_apis, source_path
            assert not (
                isinstance(node, ast.Constant) and node.value == "overwrite"
            ), source_path
