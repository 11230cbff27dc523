"""Strict readers that parse individual landed files on Spark executors.

Spark's built-in readers replace invalid bytes, tolerate unclosed quotes and apply one schema to all
files. Ingestion must report corrupt files and respect each file's header, so these readers parse
each file separately as a stream of Arrow arrays. Values remain strings; type casting is left to
Spark expressions.
"""

import codecs
import csv
import io
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from decimal import Decimal
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather, fs, parquet

from tillhouse.operators.parsed_json import (
    compact_json,
    replace_lone_surrogates,
    refuse_constant,
)

RECORDS_PER_BLOCK = 8192
BLOCK_SCHEMA = (
    "error string, columns array<string>, record_count bigint,"
    " first_record bigint, records array<array<string>>"
)
MAX_HELD_BYTES = 2**28

_RECORD_TYPE = pa.list_(pa.string())
_CORRUPT_FILE_ERRORS = (
    ValueError,
    OSError,
    OverflowError,
    RecursionError,
    csv.Error,
    pa.ArrowException,
)

# Each reader yields tuples of (column names seen so far, next chunk of records).
Chunks = Iterator[tuple[list[str], pa.ListArray]]


@dataclass(frozen=True)
class ReadOptions:
    """Options for parsing a source's files.

    ``encoding`` applies to CSV and JSON; the next six options apply only to CSV. ``names`` overrides
    the header. If neither is present, columns are numbered from 0. ``decimal_mark`` and
    ``subseconds`` control which number and timestamp formats are accepted during type casting.
    """

    encoding: str = "utf-8-sig"
    sep: str = ","
    quote: str = '"'
    skip_lines: int = 0
    header: bool = True
    names: Sequence[str] = ()
    null_values: Sequence[str] = ("",)
    decimal_mark: str = "."
    subseconds: bool = False

    @classmethod
    def of(cls, options: Mapping[str, object]) -> "ReadOptions":
        """Build options from a mapping, raising an error for unknown names or invalid values."""
        defaults = {field.name: field.default for field in fields(cls)}
        for name, value in options.items():
            if name not in defaults:
                raise ValueError(
                    f"Unknown read option {name!r}; use any of {list(defaults)}."
                )
            expected_type = (
                list | tuple
                if isinstance(defaults[name], tuple)
                else type(defaults[name])
            )
            requires_single_char = name in ("sep", "quote", "decimal_mark")
            if (
                not isinstance(value, expected_type)
                or requires_single_char
                and len(value) != 1
            ):
                raise ValueError(f"The read option {name} cannot be {value!r}.")
        codecs.lookup(options.get("encoding", cls.encoding))
        return cls(**options)


def open_file(data: bytes | None, uri: str | None) -> pa.NativeFile:
    """Open a landed file from ``uri``, or from its inline bytes if ``uri`` is None."""
    if uri is None:
        return pa.BufferReader(data or b"")
    arrow_fs, path = fs.FileSystem.from_uri(uri)
    return arrow_fs.open_input_file(path)


def _as_text(value: object) -> str | None:
    match value:
        case None:
            return None
        case str():
            return replace_lone_surrogates(value)
        case bool():
            return str(value).lower()
        case Decimal():
            return f"{value:f}" if abs(value.adjusted()) < 400 else str(value)
        case list() | dict():
            return compact_json(value)
    return str(value)


def _gather_records(
    values: pa.Array, indices: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Build records from a matrix of indices into ``values``, one record per matrix row."""
    flat_indices = pa.array(
        indices.ravel(), mask=None if null_mask is None else null_mask.ravel()
    )
    offsets = np.arange(len(indices) + 1, dtype=np.int32) * indices.shape[1]
    return pa.ListArray.from_arrays(offsets, values.take(flat_indices))


def _pad_or_truncate(records: pa.ListArray, width: int) -> pa.ListArray:
    """Truncate or null-pad each record to ``width`` values."""
    offsets = records.offsets.to_numpy()
    if (np.diff(offsets) == width).all():
        return records
    indices = offsets[:-1, None] + np.arange(width)
    return _gather_records(records.values, indices, indices >= offsets[1:, None])


def _iter_csv_rows(
    file: pa.NativeFile, options: ReadOptions, lenient: bool
) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    stream = io.TextIOWrapper(
        file, options.encoding, "replace" if lenient else "strict", newline=""
    )
    # Append a blank line as a sentinel: it parses as an empty row unless a quote is unclosed.
    lines = chain(islice(stream, options.skip_lines, None), ["\n"])
    previous_row = []
    for row in csv.reader(lines, delimiter=options.sep, quotechar=options.quote):
        if previous_row:
            yield previous_row
        previous_row = row
    if previous_row and not lenient:
        raise ValueError("a quote is never closed")
    if previous_row:
        yield [*previous_row[:-1], ""]


def _read_csv(file: pa.NativeFile, options: ReadOptions, lenient: bool) -> Chunks:
    rows = _iter_csv_rows(file, options, lenient)
    null_markers = pa.array(options.null_values, pa.string())
    header = next(rows, []) if options.header else []
    names = list(options.names) or header
    yield names, pa.array([], _RECORD_TYPE)
    for chunk in batched(rows, RECORDS_PER_BLOCK):
        names = names or [str(i) for i in range(len(chunk[0]))]
        if (max_fields := max(map(len, chunk))) > len(names) and not lenient:
            raise ValueError(
                f"a record has {max_fields} fields for {len(names)} columns"
            )
        records = pa.array(chunk, _RECORD_TYPE)
        values = pc.if_else(
            pc.is_in(records.values, null_markers), None, records.values
        )
        yield names, pa.ListArray.from_arrays(records.offsets, values)


def _read_json(file: pa.NativeFile, options: ReadOptions, lenient: bool) -> Chunks:
    parse = json.JSONDecoder(parse_float=Decimal, parse_constant=refuse_constant).decode
    lines = filter(str.strip, io.TextIOWrapper(file, options.encoding, newline="\n"))
    head = list(islice(lines, 1))
    is_array = "".join(head).lstrip().startswith("[")
    lines = chain(head, lines)
    names = {}
    for chunk in batched(
        parse("".join(lines)) if is_array else map(parse, lines), RECORDS_PER_BLOCK
    ):
        if not all(isinstance(record, dict) for record in chunk):
            raise ValueError("a record is not a JSON object")
        names |= dict.fromkeys(chain.from_iterable(chunk))
        records = [list(map(_as_text, map(record.get, names))) for record in chunk]
        yield [replace_lone_surrogates(name) for name in names], pa.array(
            records, _RECORD_TYPE
        )


def _cast_column_to_string(column: pa.Array) -> pa.Array:
    data_type = column.type
    if pa.types.is_dictionary(data_type):
        return _cast_column_to_string(column.dictionary_decode())
    if pa.types.is_timestamp(data_type):
        formatted = column.cast(pa.timestamp("us"), safe=False).cast(pa.string())
        return pc.replace_substring(formatted, ".000000", "")
    if pa.types.is_floating(data_type):
        column = pc.if_else(pc.is_nan(column), None, column)
    try:
        strings = column.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(map(_as_text, column.to_pylist()), pa.string())
    if pa.types.is_floating(data_type) or pa.types.is_decimal(data_type):
        # Arrow formats very large and very small numbers in scientific notation.
        has_exponent = pc.or_(
            *(pc.match_substring(strings, char) for char in "eE")
        ).fill_null(False)
        fixed_point = [
            _as_text(Decimal(text)) for text in strings.filter(has_exponent).to_pylist()
        ]
        return pc.replace_with_mask(
            strings, has_exponent, pa.array(fixed_point, pa.string())
        )
    return strings


def _read_record_batches(names: list[str], batches: Iterator[pa.RecordBatch]) -> Chunks:
    yield names, pa.array([], _RECORD_TYPE)
    for batch in batches:
        batch.validate(full=True)
        values = pa.chunked_array(
            map(_cast_column_to_string, batch.columns), pa.string()
        ).combine_chunks()
        yield names, _gather_records(
            values, np.arange(len(values)).reshape(len(names), len(batch)).T
        )


def _read_parquet(file: pa.NativeFile, options: ReadOptions, lenient: bool) -> Chunks:
    parquet_file = parquet.ParquetFile(file)
    batches = parquet_file.iter_batches(RECORDS_PER_BLOCK, use_threads=False)
    return _read_record_batches(parquet_file.schema_arrow.names, batches)


def _read_feather(file: pa.NativeFile, options: ReadOptions, lenient: bool) -> Chunks:
    table = feather.read_table(file, use_threads=False)
    return _read_record_batches(
        table.column_names, iter(table.to_batches(RECORDS_PER_BLOCK))
    )


READERS = {
    "csv": _read_csv,
    "json": _read_json,
    "parquet": _read_parquet,
    "feather": _read_feather,
}


def _build_block(
    first_record: int,
    columns: list[str] | None = None,
    count: int | None = None,
    records: pa.ListArray | None = None,
    error: str | None = None,
) -> pa.RecordBatch:
    metadata_types = pa.string(), _RECORD_TYPE, pa.int64(), pa.int64()
    metadata_arrays = map(
        pa.array, ([error], [columns], [count], [first_record]), metadata_types
    )
    records_array = pa.nulls(1, pa.list_(_RECORD_TYPE))
    if records is not None:
        records_array = pa.ListArray.from_arrays(
            [0, len(records)], _pad_or_truncate(records, len(columns))
        )
    names = [field_ddl.split()[0] for field_ddl in BLOCK_SCHEMA.split(",")]
    return pa.record_batch([*metadata_arrays, records_array], names)


def read_blocks(
    opener: Callable[[], pa.NativeFile],
    file_format: str,
    options: ReadOptions,
    lenient: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a file's records in blocks, or a single ``error`` block if any part is corrupt.

    A block with ``first_record`` 0 is always emitted. Records are buffered until the whole file is
    validated. If they exceed ``MAX_HELD_BYTES``, the buffer is discarded and the file is read again.

    In ``lenient`` mode, every CSV record is kept. Fields beyond the header and a final field with
    an unclosed quote are discarded, and undecodable bytes are replaced with U+FFFD.
    """

    def read_chunks() -> Chunks:
        with opener() as file:
            if not file.size():
                raise ValueError("the file is empty")
            yield from READERS[file_format](file, options, lenient)

    header, buffered_chunks, count, size_bytes = [], [], 0, 0
    try:
        for header, records in read_chunks():
            count, size_bytes = count + len(records), size_bytes + records.nbytes
            buffered_chunks = (
                [*buffered_chunks, records] if size_bytes <= MAX_HELD_BYTES else []
            )
    except _CORRUPT_FILE_ERRORS as exc:
        yield _build_block(
            0, error=replace_lone_surrogates(f"{type(exc).__name__}: {exc}")
        )
        return
    # Suffix duplicate column names with their index; the first occurrence keeps its name.
    columns = [
        name if header.index(name) == i else f"{name}#{i}"
        for i, name in enumerate(header)
    ]
    if not count:
        yield _build_block(0, columns, 0, pa.array([], _RECORD_TYPE))
    record_offset = 0
    for records in filter(
        len, buffered_chunks or (records for _, records in read_chunks())
    ):
        yield _build_block(record_offset, columns, count, records)
        record_offset += len(records)
