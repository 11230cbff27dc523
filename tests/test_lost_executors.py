"""Test that jobs return the same rows when an executor's shuffle output is lost mid-run."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tests.support import MULTI_TASK_CONF, assert_rows, fetch_duckdb_rows
from tillhouse.plans import JOBS, equivalent_sql
from tillhouse.session import scoped_conf

# Back off exponentially between injected failures so that jobs finish even on a slow machine.
INITIAL_DELAY_SECONDS = 0.3
BACKOFF_FACTOR = 1.15


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        delay = INITIAL_DELAY_SECONDS
        while not stop_event.wait(delay := delay * BACKOFF_FACTOR):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["load_fact_transaction", "customer_features", "stream_customer_totals"]
)
def test_ids_ranks_and_totals_are_correct_after_executor_loss(spark, samples, name):
    folder = samples / "sf0.001"
    expected = fetch_duckdb_rows(folder, equivalent_sql()[name])
    with scoped_conf(spark, MULTI_TASK_CONF), losing_shuffle_output(spark):
        assert_rows(JOBS[name].function(spark, str(folder)), expected)
