"""Backfill the streaming jobs' tables by replaying historical data in arrival order."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import filesystem
from tillhouse.operators.frames import literal_array, union_batches
from tillhouse.operators.joins import anti_join
from tillhouse.run import Run
from tillhouse.schemas.declare import TIMESTAMP, Table
from tillhouse.session import map_concurrently
from tillhouse.sinks.files import write_if_absent
from tillhouse.sinks.tables import AppendTable
from tillhouse.streaming.queries import drain_and_stop, read_parquet_stream


class Replay:
    """Split tables into roughly equal batches by arrival time and deliver them one at a time.

    Each batch is staged as a folder of files and then renamed into the stream's input folder, so it
    appears atomically. Rows with the same arrival time go in the same batch. Replays that share a
    name stage only rows whose ID has not been staged before, so a growing table can be replayed
    incrementally.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        tables: Mapping[Table, DataFrame],
        num_batches: int,
        arrival: str = "received_at",
    ) -> None:
        self._spark = run.spark
        self._folders = {
            table: run.path(f"replay/{name}/{table.name}") for table in tables
        }
        unstaged = {table: self._uncut(table, df) for table, df in tables.items()}
        self._cut(unstaged, num_batches, arrival)

    def _names(self, subfolder: str) -> set[str]:
        """List the entry names in ``subfolder`` across all tables."""
        folders = (f"{folder}/{subfolder}" for folder in self._folders.values())
        return {
            name
            for folder in folders
            for name in filesystem.list_names(self._spark, folder)
        }

    def _uncut(self, table: Table, df: DataFrame) -> DataFrame:
        existing = AppendTable(self._spark, self._folders[table], table).read()
        return anti_join(
            df, existing.select(table.id_column).distinct(), table.id_column
        )

    def _cut(
        self, tables: Mapping[Table, DataFrame], num_batches: int, arrival: str
    ) -> None:
        replay_id = max(map(int, self._names("held")), default=0) + 1
        arrival_times = union_batches(df.select(arrival) for df in tables.values())
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        bounds = (
            arrival_times.agg(F.percentile_approx(arrival, quantiles)).first()[0] or []
        )[:-1]
        bounds_array = literal_array(
            ({"at": bound} for bound in bounds), f"at {TIMESTAMP}"
        )
        batch_index = F.size(
            F.filter(bounds_array["at"], lambda bound: F.col(arrival) > bound)
        )

        def stage_table(table: Table) -> None:
            batched = tables[table].withColumn("delivery", batch_index)
            write_if_absent(
                batched,
                f"{self._folders[table]}/held/{replay_id}",
                partition_by=["delivery"],
            )

        map_concurrently(self._spark, stage_table, tables)

    def stream(self, table: Table) -> DataFrame:
        """Return a streaming DataFrame over the table's delivered batches."""
        return read_parquet_stream(
            self._spark, f"{self._folders[table]}/arrived", table
        )

    def _deliver(self, replay_id: int, batch_index: int) -> None:
        """Move one batch per table into its input folder, unless empty or already delivered."""
        for folder in self._folders.values():
            staged = f"{folder}/held/{replay_id}/delivery={batch_index}"
            if filesystem.exists(self._spark, staged):
                filesystem.move(
                    self._spark, staged, f"{folder}/arrived/{replay_id}-{batch_index}"
                )

    def play(
        self, queries: Sequence[StreamingQuery], batch_limit: int | None = None
    ) -> None:
        """Deliver the staged batches in order, draining ``queries`` after each, then stop them.

        If ``batch_limit`` is set, only batches with a lower index are delivered.
        """
        staged = sorted(
            (int(replay_id), int(name.removeprefix("delivery=")))
            for replay_id in self._names("held")
            for name in self._names(f"held/{replay_id}")
        )
        selected = (
            batch for batch in staged if batch_limit is None or batch[1] < batch_limit
        )
        drain_and_stop(queries, (partial(self._deliver, *batch) for batch in selected))
