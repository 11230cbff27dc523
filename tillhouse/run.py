"""Run context: a job's output location and the batch that its writes belong to."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.functions.times import moment
from tillhouse.operators.rules import filter_rejected
from tillhouse.schemas.declare import Table
from tillhouse.sinks.files import write_if_absent
from tillhouse.sinks.tables import AppendTable, KeyedTable
from tillhouse.sources.files import Schema, scan_export


@dataclass(frozen=True)
class Run:
    """The output directory and timestamp of a job run.

    The timestamp determines the batch ID. Rerunning with the same directory and timestamp is an
    idempotent retry that writes only missing outputs. A new timestamp starts a new batch.
    """

    spark: SparkSession
    root: str
    at: datetime
    steps: tuple[str, ...] = ()

    @property
    def batch_id(self) -> str:
        return "-".join([f"{self.at:%Y%m%d%H%M%S}", *self.steps])

    def step(self, name: str | int) -> "Run":
        """Return a sub-run with its own batch ID, for writing to one table several times."""
        return replace(self, steps=(*self.steps, str(name)))

    @property
    def time(self) -> Column:
        """The run timestamp as a column."""
        return moment(self.at)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str) -> str:
        """Return this batch's directory for the named output."""
        return f"{self.root}/{name}/batch-{self.batch_id}"

    def within(self, name: str) -> "Run":
        """Return the same batch in a subdirectory, to isolate its tables from the warehouse."""
        return replace(self, root=self.path(name))

    def table(self, table_def: Table) -> AppendTable | KeyedTable:
        """Return the stored table for this definition. It reads as empty until the first write."""
        table_cls = KeyedTable if table_def.merge_key else AppendTable
        return table_cls(self.spark, self.path(table_def.name), table_def)

    def has_saved(self, name: str) -> bool:
        """Return whether the output has already been published for this batch."""
        return filesystem.exists(self.spark, self.batch_path(name))

    def save(self, name: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Write the output for this batch if it does not exist, and return the stored data."""
        write_if_absent(df, self.batch_path(name), file_format)
        return self.saved(name, df.schema, file_format)

    def saved(
        self, name: str, schema: Schema, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the named output for this batch."""
        return scan_export(self.spark, self.batch_path(name), file_format, schema)

    def quarantine(self, name: str, validated_df: DataFrame) -> DataFrame:
        """Write rejected rows (those with a ``reason``) to quarantine and return them."""
        return self.save(f"quarantine/{name}", filter_rejected(validated_df))

    def route(
        self, table_def: Table, validated_df: DataFrame, aside: str = "quarantine"
    ) -> tuple[DataFrame, DataFrame]:
        """Append valid rows (no ``reason``) to the table and write rejected rows under ``aside``.

        Returns the batch's valid and rejected rows, read back from storage.
        """
        table = self.table(table_def)
        rejected_name = f"{aside}/{table_def.name}"
        table.append_screened(
            validated_df, self.batch_id, self.batch_path(rejected_name)
        )
        return table.read(self.batch_id), self.saved(
            rejected_name, f"{table_def.ddl}, reason string"
        )

    def increments(
        self, df: DataFrame, cutoffs: Sequence[datetime], by: str = "received_at"
    ) -> Iterator[tuple["Run", DataFrame]]:
        """Yield incremental batches: a numbered step per cutoff, then this run for the rest."""
        arrival_time = F.col(by)
        for step_number, cutoff in enumerate(sorted(set(cutoffs)), 1):
            yield self.step(step_number), df.filter(arrival_time < moment(cutoff))
            df = df.filter((arrival_time >= moment(cutoff)) | arrival_time.isNull())
        yield self, df
