"""Test that loads avoid unnecessary shuffles of full rows."""

import re

import pytest

from tests.support import (
    MULTI_TASK_CONF,
    create_df,
    recorded_plans,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.operators import rules
from tillhouse.plans import warehouse as jobs
from tillhouse.schemas import warehouse
from tillhouse.session import scoped_conf
from tillhouse.warehouse import dimensions, facts, refresh

LINE_DEFAULTS = dict(quantity=1, unit_price=1, line_total=1, created_at="2025-01-01")


def load_orders(run, keys: dict[int, str]):
    rows = [
        dict(source_id=source_id, transaction_key=key)
        for source_id, key in keys.items()
    ]
    staged_df = create_df(run.spark, warehouse.STG_TRANSACTION, rows)
    return facts.load_orders(
        run, staged_df, checks=rules.not_null_rules(["transaction_key"])
    )


def test_full_row_deduplication_applies_only_to_duplicate_lines(
    spark, run, next_run, monkeypatch
):
    load_orders(run, {1: "T"})
    dimensions.load_products(run, create_df(spark, warehouse.STG_PRODUCT, [("P",)]), {})
    line = LINE_DEFAULTS | dict(
        transaction_key="T", source_transaction_id=1, product_key="P"
    )
    dataframe_cls = type(spark.range(0))
    input_counts = []
    original_distinct = dataframe_cls.distinct

    def spy_distinct(df):
        if "line_total" in df.columns:
            input_counts.append(df.count())
        return original_distinct(df)

    def load_lines(current_run, source_ids):
        orphan_line = line | dict(source_id=-1, source_transaction_id=2)
        rows = [
            orphan_line,
            orphan_line,
            *(line | dict(source_id=i) for i in source_ids),
        ]
        return facts.load_order_lines(
            current_run, create_df(spark, warehouse.STG_TRANSACTION_ITEM, rows)
        )

    monkeypatch.setattr(dataframe_cls, "distinct", spy_distinct)
    load_lines(run, [*range(1, 501), 7, 7])
    lines_df, quarantined_df = load_lines(next_run, [500, 501, 502, 502])
    ids = sorted(collect_sorted_rows(lines_df, "transaction_item_id", "source_id"))
    assert ids == [(i, i) for i in range(1, 503)]
    assert collect_sorted_rows(quarantined_df, "source_id", "reason") == [
        (-1, "unknown_transaction")
    ]
    assert max(input_counts) < 10


def test_header_deduplication_applies_only_to_duplicate_keys(
    run, next_run, monkeypatch
):
    input_counts = []
    original_first_per_key = facts.first_per_key

    def spy_first_per_key(df, *args):
        input_counts.append(df.count())
        return original_first_per_key(df, *args)

    monkeypatch.setattr(facts, "first_per_key", spy_first_per_key)
    keys = {source_id: f"T{source_id}" for source_id in range(500)}
    load_orders(run, keys | {600: "T7"})
    orders_df = load_orders(next_run, {8: "T8", 601: "T9", 602: "new"})
    assert sorted(collect_sorted_rows(orders_df, "source_id", "transaction_key")) == [
        *keys.items(),
        (602, "new"),
    ]
    for current_run, rejected_id in ((run, 600), (next_run, 601)):
        quarantined_df = current_run.saved(
            "quarantine/fact_transaction", "source_id bigint, reason string"
        )
        assert collect_sorted_rows(quarantined_df) == [(rejected_id, "duplicate_key")]
    assert max(input_counts) < 10


@pytest.mark.parametrize("chosen, used", [(None, "16m"), ("100m", "100m")])
def test_refresh_sets_advisory_partition_size_and_restores_conf(
    spark, tmp_path, monkeypatch, chosen, used
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def raise_with_conf_value(*args):
        raise InterruptedError(spark.conf.get(conf_key, None))

    monkeypatch.setattr(refresh, "stage_for_loading", raise_with_conf_value)
    with scoped_conf(spark, {conf_key: chosen} if chosen else {}):
        with pytest.raises(InterruptedError, match=used):
            jobs.refresh_warehouse(spark, write_tables(tmp_path))
        assert spark.conf.get(conf_key, None) == chosen


def test_join_with_small_catalog_does_not_shuffle_lines(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_products=[(1, "P")],
        raw_transactions=[(1, "T")],
        raw_transaction_items=[
            LINE_DEFAULTS | dict(transaction_item_id=5, transaction_id=1, product_id=1)
        ],
    )
    with scoped_conf(spark, MULTI_TASK_CONF), recorded_plans(spark) as plans:
        lines = collect_sorted_rows(jobs.load_fact_transaction_item(spark, folder))
    assert lines == [(5, 1, "T", "P", 1, 1, "loaded")]
    assert not re.search(r"SortMergeJoin \[product_(id|key)#", "".join(plans))
