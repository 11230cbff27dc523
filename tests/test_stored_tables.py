"""Test that batch writes are idempotent and tables stay readable after an interrupted write."""

import pytest
from pyspark.errors import PySparkException

from tests.support import create_df, collect_sorted_rows, stop_at_rename
from tillhouse.schemas.declare import Field, Table
from tillhouse.sinks import tables

EVENTS = Table("events", (Field("key"), Field("value", "int")))
BALANCES = Table("balances", EVENTS.fields, merge_key=("key",))


def test_append_is_idempotent_per_batch_id(spark, run):
    table = run.table(EVENTS)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, value in (("1", 1), ("2", 2), ("1", 9)):
        table.append(create_df(spark, EVENTS, [("a", value)]), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.read("2")) == [("a", 2)]


def test_failed_write_commits_no_rows(spark, run):
    table = run.table(EVENTS)
    failing_df = spark.range(0, 40, 1, 4).selectExpr(
        "IF(id = 39, raise_error('cut'), 'a') AS key"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "1")
    assert not table.holds("1") and table.read().isEmpty()


def test_upserts_are_merged_and_compacted(spark, run, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 2)
    table, expected = run.table(BALANCES), {}
    for batch_number in range(5):
        changes = {"always": batch_number, f"only{batch_number}": None}
        table.upsert(create_df(spark, BALANCES, changes.items()), str(batch_number))
        table.upsert(create_df(spark, BALANCES, [("always", -1)]), "0")
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(spark.read.parquet(table.location())) == sorted(
        expected.items()
    )


def test_version_numbering_continues_after_old_versions_are_deleted(spark, run):
    table = run.table(BALANCES)
    create_df(spark, BALANCES, [("a", 1)]).write.parquet(
        f"{table.path}/000000040-full-40"
    )
    table.upsert(create_df(spark, BALANCES, [("a", 2)]), "41")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    "cut_at", ["_screened", "out/events/batch", "quarantine/events"]
)
def test_routing_recovers_from_failure_at_each_step(spark, run, cut_at):
    validated_df = create_df(
        spark,
        f"{EVENTS.ddl}, reason string",
        [("a", 1, None), ("b", 2, "odd"), (None, 3, "keyless")],
    )
    with stop_at_rename(cut_at):
        run.route(EVENTS, validated_df)
    assert collect_sorted_rows(run.table(EVENTS).read()) in ([], [("a", 1)])
    accepted_df, quarantined_df = run.route(EVENTS, validated_df)
    assert (
        collect_sorted_rows(accepted_df)
        == collect_sorted_rows(run.table(EVENTS).read())
        == [("a", 1)]
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("b", 2, "odd"),
        (None, 3, "keyless"),
    ]
