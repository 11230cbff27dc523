"""Tests for running all source connectors from a single entry point."""

import hashlib
from dataclasses import replace

import pytest

from tests.support import create_df, collect_sorted_rows
from tillhouse.ingest.acquisition import RUN_LOG, run_connectors


def test_retry_reruns_only_failed_source(spark, run):
    calls = []

    def make_connector(name: str):
        def extract():
            calls.append(name)
            if calls.count("flaky") == 1 and name == "flaky":
                raise ConnectionError("unplugged")
            return create_df(spark, "source_name string", [(name,)])

        return extract

    connectors = {("file", name): make_connector(name) for name in ("flaky", "steady")}
    with pytest.raises(ConnectionError):
        run_connectors(run, connectors)
    assert collect_sorted_rows(run.table(RUN_LOG).read(), "source_name") == [
        ("steady",)
    ]
    assert collect_sorted_rows(run_connectors(run, connectors), "source_name") == [
        ("flaky",),
        ("steady",),
    ]
    assert sorted(calls) == ["flaky", "flaky", "steady"]
