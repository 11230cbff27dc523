"""Test that key prefilters have no false negatives and avoid full shuffles for small batches."""

import pytest

from tests.support import MULTI_TASK_CONF, assert_rows, create_df
from tillhouse.operators import sieves
from tillhouse.schemas.declare import Field, Table
from tillhouse.session import scoped_conf
from tillhouse.sinks import tables

BALANCES = Table(
    "balances", (Field("id", "bigint"), Field("value", "int")), merge_key=("id",)
)


@pytest.mark.parametrize("words", [1, sieves.WORDS])
def test_prefilter_has_no_false_negatives_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieves, "WORDS", words)
    ids = [(None,), *((i,) for i in range(-200, 200))]
    df = create_df(spark, "id bigint", ids)
    key_filter = sieves.Sieve.of(create_df(spark, "id int", ids[::20]), "id")
    assert set(map(tuple, key_filter.caught(df).collect())) >= set(ids[::20])
    assert_rows(key_filter.caught(df).union(key_filter.cleared(df)), ids)


def test_small_batch_prefilters_stored_rows_before_join(spark, run, monkeypatch):
    table = run.table(BALANCES)
    join_input_counts = []
    original_matching = tables.matching
    table.upsert(spark.range(5000).selectExpr("id", "0 AS value"), "1")
    table.upsert(spark.range(0, 5000, 2).selectExpr("id", "1 AS value"), "2")

    def matching_spy(df, *args):
        join_input_counts.append(df.count())
        return original_matching(df, *args)

    monkeypatch.setattr(tables, "matching", matching_spy)
    with scoped_conf(spark, MULTI_TASK_CONF):
        assert_rows(table.rows_for(spark.range(4998, 5002)), [(4998, 1), (4999, 0)])
    assert max(join_input_counts) < 10
