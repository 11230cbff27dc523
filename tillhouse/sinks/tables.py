"""Parquet tables written in batches identified by a batch ID.

Each batch is published atomically as one directory, so an interrupted write leaves the previous
table state readable and writes are idempotent per batch. Concurrent writers are not supported.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.functions.times import month_id
from tillhouse.operators.frames import (
    conform_to_schema,
    with_labels,
    empty_dataframe,
    union_batches,
)
from tillhouse.operators.joins import matching, anti_join
from tillhouse.operators.ranking import last_per_key
from tillhouse.operators.sieves import Sieve
from tillhouse.schemas.declare import Table
from tillhouse.sinks.files import publish_atomically, write_if_absent

MAX_CHANGE_FOLDERS = 16
_ACCEPTED_NAME = "accepted"
_MAX_ID_PREFIX = "_highest-id-"


@dataclass(frozen=True)
class StoredTable:
    """A directory of Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    layout: Table

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        filesystem.make_directory(self.spark, self.path)

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.layout.ddl).parquet(
            folder, recursiveFileLookup=True
        )


class AppendTable(StoredTable):
    """An append-only table with one directory per batch."""

    def _folder(self, batch_id: str) -> str:
        return f"{self.path}/batch-{batch_id}"

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has been published."""
        return filesystem.exists(self.spark, self._folder(batch_id))

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read one batch, or all published batches if ``batch_id`` is omitted."""
        if batch_id is not None:
            return self._scan(self._folder(batch_id))
        return (
            self._scan(self.path)
            if self.exists()
            else empty_dataframe(self.spark, self.layout.ddl)
        )

    def read_between(self, first: Column, last: Column) -> DataFrame:
        """Read rows between two constant timestamps (inclusive), pruning other month partitions."""
        df = self.read().filter(F.col(self.layout.dated_by).between(first, last))
        if not self.exists():
            return df
        month = F.regexp_extract(
            "_metadata.file_path", "/month=([0-9]+)/[^/]+$", 1
        ).try_cast("int")
        return df.filter(
            F.nvl(month.between(month_id(first), month_id(last)), F.lit(True))
        )

    def folders(self) -> list[str]:
        """Return the table's batch directories."""
        return [
            f"{self.path}/{name}"
            for name in filesystem.list_names(self.spark, self.path)
        ]

    def highest_id(self) -> int:
        """Return the maximum ID, or 0 if empty. Only scans batches without a max ID marker."""

        def get_batch_max_id(folder: str) -> int:
            marker_ids = filesystem.list_marker_suffixes(
                self.spark, folder, _MAX_ID_PREFIX
            )
            return int(marker_ids[0]) if marker_ids else self._highest_id_in(folder)

        return max(map(get_batch_max_id, self.folders()), default=0)

    def _highest_id_in(self, folder: str) -> int:
        return self._scan(folder).agg(F.max(self.layout.id_column)).first()[0] or 0

    def location(self) -> str:
        """Return a directory containing exactly the table's rows, for external readers."""
        self.create()
        return self.path

    def append(
        self, rows: DataFrame, batch_id: str, *, record_highest_id: bool = False
    ) -> None:
        """Conform ``rows`` to the table schema and append them, unless the batch already exists."""

        def write_batch(staging_path: str) -> None:
            date_column = self.layout.dated_by
            partition_columns = {"month": month_id(date_column)} if date_column else {}
            writer = (
                conform_to_schema(rows, self.layout)
                .withColumns(partition_columns)
                .write
            )
            writer.partitionBy(*partition_columns).parquet(staging_path)
            if record_highest_id:
                marker = f"{_MAX_ID_PREFIX}{self._highest_id_in(staging_path)}"
                filesystem.make_directory(self.spark, f"{staging_path}/{marker}")

        publish_atomically(self.spark, self._folder(batch_id), write_batch)

    def append_screened(
        self, validated_df: DataFrame, batch_id: str, quarantine_path: str
    ) -> None:
        """Append rows with a null ``reason`` and publish rejected rows to ``quarantine_path``.

        A single write partitions the rows by reason, then the directories are renamed into place,
        so the input is computed and written only once regardless of its size.
        """
        if self.holds(batch_id) and filesystem.exists(self.spark, quarantine_path):
            return
        staging_path = f"{self.path}/_screened-{batch_id}"
        df = conform_to_schema(validated_df, self.layout, keep=["reason"])
        df = df.withColumn("reason", F.coalesce("reason", F.lit(_ACCEPTED_NAME)))
        write_if_absent(df, staging_path, partition_by=["reason"])
        if not self.holds(batch_id):
            filesystem.make_directory(
                self.spark, f"{staging_path}/reason={_ACCEPTED_NAME}"
            )
            filesystem.move(
                self.spark,
                f"{staging_path}/reason={_ACCEPTED_NAME}",
                self._folder(batch_id),
            )
        filesystem.move(self.spark, staging_path, quarantine_path)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``merge_key``.

    Version directories are named ``NUMBER-KIND-BATCH``. A ``full`` version is a complete snapshot.
    A ``changes`` version contains only its batch's upserts, so a small batch does not rewrite a
    large table. Versions older than the latest snapshot are never read again.
    """

    def _versions(self) -> list[str]:
        return filesystem.list_names(self.spark, self.path)

    def _current(self) -> tuple[str | None, list[str]]:
        """Return the latest snapshot version and all subsequent change versions."""
        snapshot, changes = None, []
        for name in self._versions():
            if name.split("-")[1] == "full":
                snapshot, changes = name, []
            else:
                changes.append(name)
        return snapshot, changes

    def _next_number(self) -> int:
        return (
            max((int(name.split("-")[0]) for name in self._versions()), default=-1) + 1
        )

    def _next_folder(self, kind: str, batch_id: str) -> str:
        return f"{self.path}/{self._next_number():09d}-{kind}-{batch_id}"

    def _write(self, rows: DataFrame, kind: str, batch_id: str) -> None:
        if not self.holds(batch_id):
            write_if_absent(
                conform_to_schema(rows, self.layout), self._next_folder(kind, batch_id)
            )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Add the merge key as a struct column for null-safe joins."""
        return rows.withColumn("_key", F.struct(*self.layout.merge_key))

    def _overlay(self, rows: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = anti_join(self._keyed(rows), self._keyed(updates_df), "_key")
        return updates_df.unionByName(unchanged_df.drop("_key"))

    def folders(self) -> list[str]:
        """Return the directories that make up the current table state."""
        snapshot, changes = self._current()
        return [f"{self.path}/{name}" for name in (snapshot, *changes) if name]

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows whose merge keys appear in ``batch_df``.

        Each version is prefiltered at scan time, so a small batch does not shuffle a large table.
        """
        if not self.folders():
            return self.read()
        keys_df = self._keyed(batch_df).select("_key").distinct()
        key_filter = Sieve.of(keys_df.select("_key.*"), self.layout.merge_key)
        candidates_df = self._read(lambda folder: key_filter.caught(self._scan(folder)))
        return matching(self._keyed(candidates_df), keys_df, "_key").drop("_key")

    def holds(self, batch_id: str) -> bool:
        """Return whether the batch has been published."""
        return any(name.split("-", 2)[2] == batch_id for name in self._versions())

    def read(self) -> DataFrame:
        """Return the current row for each merge key."""
        return self._read(self._scan)

    def _read(self, scan: Callable[[str], DataFrame]) -> DataFrame:
        snapshot, changes = self._current()
        snapshot_df = (
            scan(f"{self.path}/{snapshot}")
            if snapshot
            else empty_dataframe(self.spark, self.layout.ddl)
        )
        if not changes:
            return snapshot_df
        changes_df = union_batches(
            with_labels(scan(f"{self.path}/{name}"), version=name) for name in changes
        )
        latest_df = last_per_key(changes_df, self.layout.merge_key, ["version"])
        return self._overlay(snapshot_df, latest_df.select(*self.layout.columns))

    def location(self) -> str:
        """Return a directory containing exactly the current rows, compacting any changes first."""
        snapshot, changes = self._current()
        if changes:
            self.compact()
        elif not snapshot:
            filesystem.make_directory(self.spark, self._next_folder("full", "empty"))
        return f"{self.path}/{self._current()[0]}"

    def replace(self, rows: DataFrame, batch_id: str) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, "full", batch_id)

    def upsert(self, updates_df: DataFrame, batch_id: str) -> None:
        """Insert or update rows, which must have distinct keys."""
        if len(self._current()[1]) >= MAX_CHANGE_FOLDERS:
            self.compact()
        self._write(updates_df, "changes" if self.folders() else "full", batch_id)

    def compact(self) -> None:
        """Merge all changes into a new snapshot to reduce read cost."""
        self.replace(self.read(), f"compaction{self._next_number()}")
