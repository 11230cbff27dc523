"""Every job with an equivalent SQL query returns the same rows as that query in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import EdgeCaseTableGenerator
from tests.support import (
    MULTI_TASK_CONF,
    assert_same_rows,
    recorded_plans,
    collect_sorted_rows,
    run_duckdb_query,
    write_tables,
)
from tillhouse.plans import JOBS, equivalent_sql
from tillhouse.session import scoped_conf

STATEMENTS = equivalent_sql()
# Matches joins without a join key, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:specifiedwindowframe|[^,]+ (?:ASC|DESC) )"
)


class JobResults:
    """Results of the named jobs for one data directory. Jobs run concurrently to save time."""

    def __init__(self, spark, data_dir, names) -> None:
        def run_job(name: str) -> tuple[list, list]:
            result_df = JOBS[name].function(spark, str(data_dir))
            return result_df.columns, collect_sorted_rows(result_df)

        self.folder = data_dir
        names_slowest_first = sorted(
            names, key=lambda name: not name.startswith("refresh")
        )
        with ThreadPoolExecutor(6) as pool:
            self.outcomes = {
                name: pool.submit(run_job, name) for name in names_slowest_first
            }

    def assert_sound(self, name: str) -> None:
        """Assert that the job succeeded and its columns and rows match its SQL equivalent, if any."""
        columns, rows = self.outcomes[name].result()
        if name in STATEMENTS:
            expected_columns, expected_rows = run_duckdb_query(
                self.folder, STATEMENTS[name]
            )
            assert columns == expected_columns
            assert_same_rows(rows, expected_rows)


@pytest.fixture(scope="module")
def on_samples(spark, samples) -> tuple[JobResults, list[str]]:
    with recorded_plans(spark) as plans:
        results = JobResults(spark, samples / "sf0.01", JOBS)
    return results, plans


@pytest.fixture(scope="module")
def on_awkward(spark, tmp_path_factory) -> JobResults:
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).tables()
    )
    with scoped_conf(
        spark, {**MULTI_TASK_CONF, "spark.sql.session.timeZone": "America/New_York"}
    ):
        return JobResults(spark, data_dir, STATEMENTS)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory) -> JobResults:
    return JobResults(spark, write_tables(tmp_path_factory.mktemp("empty")), JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_on_sample_tables(on_samples, name):
    on_samples[0].assert_sound(name)


def test_no_job_has_an_unscalable_plan(on_samples):
    _, plans = on_samples
    assert len(plans) > len(JOBS) and not UNSCALABLE_PLAN_PATTERN.findall(
        "".join(plans)
    )


def test_detects_unscalable_plans(spark):
    numbers_df = spark.range(3)
    for query_df in (
        numbers_df.crossJoin(numbers_df),
        numbers_df.selectExpr("rank() OVER (ORDER BY id)"),
    ):
        with recorded_plans(spark) as plans:
            query_df.collect()
        assert UNSCALABLE_PLAN_PATTERN.search("".join(plans))


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_edge_case_tables_with_multiple_tasks_and_non_utc_time_zone(
    on_awkward, name
):
    on_awkward.assert_sound(name)


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(on_empty, name):
    on_empty.assert_sound(name)
