"""List the files in a landing zone and parse them into typed records.

A landing table has one row per file, with its relative ``file_path``, its ``modified_at``, and
either its ``file_bytes`` or a ``file_uri`` that executors can open.
"""

import json
import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.functions.convert import convert, with_decimal_point
from tillhouse.operators.flat_map import flat_map, flat_map_batches
from tillhouse.operators.frames import (
    conform_to_schema,
    literal_rows,
    ensure_parallelism,
)
from tillhouse.schemas.declare import TIMESTAMP, Field
from tillhouse.schemas.extracts import LANDED_FILES
from tillhouse.session import checkpoint
from tillhouse.sources.decoding import (
    BLOCK_SCHEMA,
    READERS,
    ReadOptions,
    open_file,
    read_blocks,
)

LANDING_TABLE = replace(LANDED_FILES, fields=(*LANDED_FILES.fields, Field("file_uri")))
CONTENT_COLUMNS = ("file_bytes", "file_uri")
TYPED_FORMATS = ("parquet", "feather")
_ENTRY_SCHEMA = f"file_path string, modified_at {TIMESTAMP}, file_uri string"


@dataclass(frozen=True)
class FileSpec:
    """A single file, or the files in a folder that match a glob ``pattern`` (``*`` and ``?``).

    ``format`` defaults to the file extension, falling back to CSV if that is not recognized.
    ``options`` accepts any ``ReadOptions`` field.
    """

    path: str
    pattern: str | None = None
    recursive: bool = False
    format: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format is not None and self.format not in READERS:
            raise ValueError(
                f"Unsupported format {self.format!r}; use one of {list(READERS)}."
            )
        ReadOptions.of(self.options)

    @property
    def _prefix(self) -> str:
        return f"{self.path.rstrip('/')}/" if self.path else ""

    def holds(self) -> Column:
        """Return a predicate that is true if ``file_path`` is this file or under this folder."""
        path = F.col("file_path")
        return (
            path == self.path if self.pattern is None else path.startswith(self._prefix)
        )

    def matches(self) -> Column:
        """Return a predicate that is true if ``file_path`` matches the path and pattern."""
        if self.pattern is None:
            return self.holds()
        name_regex = (
            re.escape(self.pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        )
        subfolder_regex = "(?:.*/)?" if self.recursive else ""
        path_regex = rf"(?s)^{re.escape(self._prefix)}{subfolder_regex}{name_regex}\z"
        return self.holds() & F.col("file_path").rlike(path_regex)


def _list_entries(root_uri: str, recursive: bool, path: str) -> Iterator[dict]:
    """Yield the file or folder contents at ``path`` under the root. Only files have a URI."""
    arrow_fs, root = fs.FileSystem.from_uri(root_uri)
    entries = arrow_fs.get_file_info([posixpath.join(root, path).rstrip("/")])
    if entries[0].type == fs.FileType.Directory:
        entries = arrow_fs.get_file_info(
            fs.FileSelector(entries[0].path, recursive=recursive)
        )
    for entry in entries:
        rel_path = entry.path.removeprefix(f"{root}/")
        if entry.is_file:
            uri = f"{root_uri}/{quote(rel_path)}"
            modified_at = entry.mtime.replace(tzinfo=None)
            yield {"file_path": rel_path, "modified_at": modified_at, "file_uri": uri}
        elif entry.type == fs.FileType.Directory:
            yield {"file_path": rel_path}


def read_landing_folder(
    spark: SparkSession, folder: str, paths: Iterable[str] = ("",)
) -> DataFrame:
    """List the files at or under ``paths`` in ``folder`` as a landing table, without opening them.

    Listing runs on the executors in two passes: the paths, then their subfolders. Unlike Spark's
    built-in listing, it includes empty files and names that start with a dot or an underscore.
    """
    root = filesystem.as_uri(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism

    def list_paths(df: DataFrame, recursive: bool) -> DataFrame:
        list_fn = partial(_list_entries, root, recursive)
        return flat_map(df.repartition(parallelism), list_fn, ["path"], _ENTRY_SCHEMA)

    paths_df = literal_rows(spark, [{"path": path} for path in paths], "path string")
    top_level = checkpoint(list_paths(paths_df, recursive=False))
    nested = list_paths(
        top_level.filter("file_uri IS NULL").selectExpr("file_path AS path"),
        recursive=True,
    )
    files = (
        top_level.union(nested).dropna(subset="file_uri").dropDuplicates(["file_path"])
    )
    return checkpoint(conform_to_schema(files, LANDING_TABLE).repartition(parallelism))


def with_content_columns(files: DataFrame) -> DataFrame:
    """Add ``file_bytes`` and ``file_uri`` as null columns if they are missing."""
    missing = (
        LANDING_TABLE.field(name)
        for name in CONTENT_COLUMNS
        if name not in files.columns
    )
    return files.withColumns({f.name: F.lit(None).cast(f.type) for f in missing})


def with_format(files: DataFrame, file_format: str, **options: str) -> DataFrame:
    """Set the ``format`` and ``options`` columns for files selected without a ``FileSpec``."""
    return files.withColumns(
        {"format": F.lit(file_format), "options": F.lit(json.dumps(options))}
    )


def select_files(landing: DataFrame, specs: Sequence[FileSpec]) -> DataFrame:
    """Return each matching file once, with the format and options of the first spec it matches."""
    extension = F.lower(F.regexp_extract("file_path", r"\.([^./]*)\z", 1))
    inferred_format = F.when(extension.isin(*READERS), extension).otherwise("csv")
    matches_any = F.lit(False)
    file_format = inferred_format
    options = F.lit("{}")
    for spec in reversed(specs):
        matches = spec.matches()
        matches_any |= matches
        spec_format = F.lit(spec.format) if spec.format else inferred_format
        file_format = F.when(matches, spec_format).otherwise(file_format)
        options = F.when(matches, json.dumps(dict(spec.options))).otherwise(options)
    return landing.filter(matches_any).withColumns(
        {"format": file_format, "options": options}
    )


def find_missing_paths(landing: DataFrame, specs: Sequence[FileSpec]) -> list[str]:
    """Return the spec paths missing from the landing table, without reading file contents."""
    if not specs:
        return []
    exists_flags = landing.agg(*(F.bool_or(spec.holds()) for spec in specs)).first()
    return [spec.path for spec, exists in zip(specs, exists_flags) if not exists]


def decode(files: DataFrame, *, keep_malformed: bool = False) -> DataFrame:
    """Decode files into record blocks for ``summarize_files`` and ``explode_file_records``.

    A malformed record fails its entire file, unless the file is CSV and ``keep_malformed`` is set.
    """

    def read_file(
        data: bytes, uri: str, reader: str, options: str
    ) -> Iterator[pa.RecordBatch]:
        opener = partial(open_file, data, uri)
        return read_blocks(
            opener, reader, ReadOptions.of(json.loads(options)), keep_malformed
        )

    notation = F.from_json("options", "decimal_mark string, subseconds boolean")
    input_df = files.withColumns({"reader": F.col("format"), "notation": notation})
    input_columns = [*CONTENT_COLUMNS, "reader", "options"]
    return flat_map_batches(
        with_content_columns(input_df), read_file, input_columns, BLOCK_SCHEMA
    )


def summarize_files(blocks: DataFrame) -> DataFrame:
    """Return one row per file, with its ``columns`` and ``record_count``, or its ``error``."""
    return blocks.filter("first_record = 0").drop("first_record", "records")


def explode_file_records(blocks: DataFrame) -> DataFrame:
    """Return one row per record in the readable files, with a 1-based ``record_number``.

    ``fields`` maps each column in the source file to its string value, or to null.
    """
    passthrough = blocks.drop(
        "error", "columns", "record_count", "first_record", "records"
    ).columns
    return blocks.selectExpr("*", "posexplode(records) AS (index, record)").selectExpr(
        *passthrough,
        "first_record + index + 1 AS record_number",
        "map_from_arrays(columns, record) AS fields",
    )


def with_typed_fields(records: DataFrame, schema_fields: Iterable[Field]) -> DataFrame:
    """Add a typed column per schema field. Missing, empty and unconvertible values become null."""
    subseconds = F.col("format").isin(*TYPED_FORMATS) | F.col("notation.subseconds")

    def cast_field(schema_field: Field) -> Column:
        raw_value = F.col("fields")[schema_field.name]
        if schema_field.family == "decimal":
            raw_value = with_decimal_point(raw_value, F.col("notation.decimal_mark"))
        return convert(raw_value, schema_field.type, subseconds)

    return records.withColumns({f.name: cast_field(f) for f in schema_fields})


def build_conversion_rules(schema_fields: Iterable[Field]) -> dict[str, Column]:
    """Build validation rules that flag values ``with_typed_fields`` could not convert."""
    return {
        f"unconvertible_{name}": F.expr(
            f"fields['{name}'] IS NOT NULL AND {name} IS NULL"
        )
        for name in (f.name for f in schema_fields if f.family != "text")
    }


def scan_files(
    landing: DataFrame, specs: Sequence[FileSpec], schema_fields: Sequence[Field]
) -> DataFrame:
    """Return all readable records in the matching files, cast to the schema by column name."""
    blocks = decode(
        ensure_parallelism(select_files(landing, specs)), keep_malformed=True
    )
    return with_typed_fields(explode_file_records(blocks), schema_fields)
