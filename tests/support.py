"""Helpers for building small test tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import filesystem
from tillhouse.schemas import extracts
from tillhouse.schemas.declare import Table

# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
MULTI_TASK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    """Coerce ISO strings to dates or timestamps, and numbers or strings to decimals, by type."""
    if value is None:
        return None
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        assert value.keys() <= {field.name for field in data_type}
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value


def create_arrow_table(ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or positional rows. Omitted values are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [_coerce_value(row, pa.struct(schema)) for row in records], schema
    )


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in extracts.SOURCE_SCHEMAS.items():
        parquet.write_table(
            create_arrow_table(schema.ddl, tables.pop(name, [])),
            data_dir / f"{name}.parquet",
        )
    assert not tables
    return str(data_dir)


def make_landing_rows(files: Mapping[str, bytes | str]) -> list[tuple]:
    """Build landing table rows with modification times one minute apart, in input order."""
    return [
        (
            path,
            data.encode() if isinstance(data, str) else data,
            datetime(2025, 1, 1, *divmod(i, 60)),
        )
        for i, (path, data) in enumerate(files.items())
    ]


def read_parquet_rows(data_dir: Path | str, name: str) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over views of the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in extracts.SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_duckdb_rows(data_dir: Path | str, query: str) -> list[tuple]:
    return run_duckdb_query(data_dir, query)[1]


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float values first so floating-point error does not reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(_normalize_value(value))
        for value in values
    ]


def _normalize_value(value: object) -> object:
    is_number = isinstance(value, Decimal | int) and not isinstance(value, bool)
    return Decimal(value).normalize() + 0 if is_number else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert_same_rows(df.collect(), expected)


@contextmanager
def stop_at_rename(pattern: str) -> Iterator[None]:
    """Inject a failure before a move to a path matching `pattern` and expect the block to raise."""
    original_move = filesystem.move

    def failing_move(spark: SparkSession, source: str, target: str) -> None:
        if re.search(pattern, target):
            raise InterruptedError("stopped by the test")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "move", failing_move)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    previous_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
