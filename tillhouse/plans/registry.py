"""Registry of the jobs exposed by the CLI, and the SQL equivalents of their results."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillhouse.settings import Settings


@dataclass(frozen=True)
class Job:
    """A registered job. ``verdict`` names a boolean result column that must be true to pass."""

    function: Callable[..., DataFrame]
    verdict: str | None = None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.function).splitlines()[0]

    def run(self, spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
        """Run the job, passing ``settings`` only if its function accepts them."""
        accepts_settings = "settings" in inspect.signature(self.function).parameters
        return self.function(spark, data_dir, *([settings] if accepts_settings else []))

    def passed(self, result_df: DataFrame) -> bool:
        """Return True if the job has no ``verdict`` column or no row in which it is false."""
        return self.verdict is None or result_df.filter(f"NOT {self.verdict}").isEmpty()


JOBS: dict[str, Job] = {}


def job[F: Callable[..., DataFrame]](function: F) -> F:
    """Register a function as a job under its own name."""
    JOBS[function.__name__] = Job(function)
    return function


def quality_gate[F: Callable[..., DataFrame]](verdict_column: str) -> Callable[[F], F]:
    """Register a data quality job whose ``verdict_column`` determines the exit status."""

    def register(function: F) -> F:
        JOBS[function.__name__] = Job(function, verdict_column)
        return function

    return register


def equivalent_sql() -> dict[str, str]:
    """Map job names to DuckDB SQL that reproduces their results under the default settings."""
    sql_files = sorted(
        files(__package__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
