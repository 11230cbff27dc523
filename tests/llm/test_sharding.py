"""Test the Feistel permutation and that shards are balanced, contiguous and deterministic."""

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    MULTI_TASK_CONF,
    assert_rows,
    assert_same_rows,
    collect_sorted_rows,
)
from tillhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tillhouse.session import scoped_conf

ROWS = with_edge_case_rows(["same"] * 50 + [f"text {number}" for number in range(100)])
SHARDED_COLUMNS = "doc_id", "text", "shard", "slot"


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.inverse(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_consecutive_ids_are_uniformly_distributed_over_large_range(spark):
    size = 30_000_000_007
    position = FeistelPermutation(size).forward(F.col("id")).alias("position")
    permuted_df = spark.range(10_000).select("id", position)
    bucket_counts = (
        permuted_df.groupBy(F.expr(f"position * 10 DIV {size}")).count().collect()
    )
    assert len(bucket_counts) == 10 and all(
        880 < count < 1120 for _, count in bucket_counts
    )
    assert abs(permuted_df.corr("id", "position")) < 0.04


def test_assigns_unique_contiguous_slots(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, ROWS))
    sharded_df = assign_shards(docs.withColumn("shard", F.lit("old")), 16)
    rows = collect_sorted_rows(sharded_df, *SHARDED_COLUMNS)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows([row[:2] for row in rows], ROWS)
    assert sorted(16 * slot + shard for *_, shard, slot in rows) == list(
        range(len(ROWS))
    )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    expected = collect_sorted_rows(
        assign_shards(create_corpus_df(spark, ROWS)), *SHARDED_COLUMNS
    )
    with scoped_conf(spark, MULTI_TASK_CONF):
        assert_rows(
            assign_shards(create_corpus_df(spark, ROWS[::-1]).repartition(7)), expected
        )
    assert (
        collect_sorted_rows(
            assign_shards(create_corpus_df(spark, ROWS), seed=1), *SHARDED_COLUMNS
        )
        != expected
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    with scoped_conf(spark, MULTI_TASK_CONF):
        write_shards(create_corpus_df(spark, ROWS), str(tmp_path / "shards"), shards=3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(ROWS[shard::3])))


def test_handles_empty_input(spark):
    assert_rows(assign_shards(create_corpus_df(spark, [])), [])
