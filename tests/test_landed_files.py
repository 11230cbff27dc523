"""Test reading landed files. The corrupt files used here are synthetic."""

import io
from datetime import datetime

import pyarrow as pa
import pytest
from pyarrow import feather, parquet

from tests.support import create_df, make_landing_rows, collect_sorted_rows
from tillhouse.schemas.declare import Table
from tillhouse.schemas.extracts import LANDED_FILES
from tillhouse.sources import decoding
from tillhouse.sources.decoding import RECORDS_PER_BLOCK, ReadOptions, read_blocks
from tillhouse.sources.landing import FileSpec, select_files

INBOX_SPECS = [FileSpec("inbox", "*.*")]


def serialize_table(write_fn, **columns) -> bytes:
    sink = io.BytesIO()
    write_fn(pa.table(columns), sink)
    return sink.getvalue()


def read_block_rows(
    data: bytes, file_format: str = "csv", lenient: bool = False, **options
) -> list[dict]:
    blocks = read_blocks(
        lambda: pa.BufferReader(data), file_format, ReadOptions(**options), lenient
    )
    return [row for block in blocks for row in block.to_pylist()]


def create_landing_df(spark, files):
    return create_df(spark, LANDED_FILES, make_landing_rows(files))


@pytest.mark.parametrize(
    ("file_format", "data", "records"),
    [
        ("csv", b"a,b\n", []),
        ("csv", b"a,b\r\n\r\n1,\r\n1\r\n", [["1", None], ["1", None]]),
        ("csv", b'\xef\xbb\xbfa,b\n"x,""y""\r\nz", \\ ', [['x,"y"\r\nz', " \\ "]]),
        (
            "json",
            b' [{"a": 1.50}, {"b": [1, "\\u00e9"]}]',
            [["1.50", None], [None, '[1,"é"]']],
        ),
        (
            "json",
            b'{"a": true, "b": ""}\r\n\n{"a": 1e2}',
            [["true", ""], ["100", None]],
        ),
        ("json", '{"a": "x\u2028y", "b": null}'.encode(), [["x\u2028y", None]]),
        (
            "parquet",
            serialize_table(parquet.write_table, a=[0.1, None], b=["", "x"]),
            [["0.1", ""], [None, "x"]],
        ),
        (
            "feather",
            serialize_table(feather.write_feather, a=[False], b=[7]),
            [["false", "7"]],
        ),
        ("csv", b'a,b\n"Deluxe" pan,12"', [["Deluxe pan", '12"']]),
        (
            "parquet",
            serialize_table(
                parquet.write_table, a=[float("nan"), 1e-7], b=[["x"], None]
            ),
            [[None, '["x"]'], ["0.0000001", None]],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_valid_files_decode_to_strings(file_format, data, records):
    [block] = read_block_rows(data, file_format)
    assert (block["columns"], block["records"]) == (["a", "b"], records)


@pytest.mark.parametrize(
    ("file_format", "data"),
    [
        ("csv", b""),
        ("csv", b"a\nt\xe9l\n"),
        ("csv", b'a\n"open\n'),
        ("csv", b"a,b\n1,2,\n"),
        ("json", b'[{"a": 1}'),
        ("json", b'{"a": 1}\n{"a":'),
        ("json", b'{"a": NaN}'),
        ("json", b"[1]"),
        ("parquet", serialize_table(parquet.write_table, a=[1])[:-9]),
        ("feather", b"a,b\n1,2\n"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_files_return_error_and_no_records(file_format, data):
    [block] = read_block_rows(data, file_format)
    assert block["error"] and block["records"] is None


def test_specs_select_files_formats_and_options(spark):
    paths = [
        "inbox/a.CSV",
        "inbox/b.x.Json",
        "inbox/c.dat",
        "inbox/bare",
        "inbox/old/d.csv",
    ]
    files_df = create_landing_df(
        spark, dict.fromkeys([*paths, "inbox2/e.csv", "deep/a/b1.zip", "one+.txt"], "x")
    )
    specs = [
        FileSpec("inbox/c.dat", format="json"),
        *INBOX_SPECS,
        FileSpec("deep", "b?.zip", recursive=True),
        FileSpec("one+.txt", options={"sep": "|"}),
    ]
    assert collect_sorted_rows(
        select_files(files_df, specs), "file_path", "format", "options"
    ) == [
        ("deep/a/b1.zip", "csv", "{}"),
        ("inbox/a.CSV", "csv", "{}"),
        ("inbox/b.x.Json", "json", "{}"),
        ("inbox/c.dat", "json", "{}"),
        ("one+.txt", "csv", '{"sep": "|"}'),
    ]
    with pytest.raises(ValueError, match="Unsupported format"):
        FileSpec("model.pkl", format="pickle")


@pytest.mark.parametrize(
    ("held_bytes", "readings"), [(decoding.MAX_HELD_BYTES, 1), (100, 2)]
)
def test_file_is_read_twice_only_when_it_exceeds_buffer_limit(
    monkeypatch, held_bytes, readings
):
    monkeypatch.setattr(decoding, "MAX_HELD_BYTES", held_bytes)
    data = b'{"a": 1}\n' * RECORDS_PER_BLOCK + b'{"b": 2}'
    readers = [pa.BufferReader(data) for _ in range(readings)]
    blocks = read_blocks(readers.pop, "json", ReadOptions(), lenient=False)
    first, last = (block.to_pylist()[0] for block in blocks)
    assert not readers and first["records"] == RECORDS_PER_BLOCK * [["1", None]]
    assert (last["first_record"], last["records"]) == (RECORDS_PER_BLOCK, [[None, "2"]])


def test_lenient_mode_keeps_malformed_records():
    [block] = read_block_rows(b'a,b\n1,2,\n\xff\n3,"cut', lenient=True)
    assert block["records"] == [["1", "2"], ["\ufffd", None], ["3", None]]


@pytest.mark.parametrize(
    "options", [{"nrows": 5}, {"header": "no"}, {"sep": "||"}, {"names": "a"}]
)
def test_rejects_unsupported_read_options(options):
    with pytest.raises(ValueError, match="read option"):
        FileSpec("a.csv", options=options)


POS_EXPORTS = {
    "inbox/full.csv": (
        "note,transaction_key,transaction_date,postal_code,total_amount,discount_amount,is_return\n"
        "x,kept,2024-02-29 23:59:59,00501,1.005,,TRUE\n"
        "x,,2024-01-01 00:00:00,,1,,\n"
        "x,no such day,2023-02-29 00:00:00,,1,,\n"
        "x,fraction,2024-01-01 00:00:00.5,,1,,\n"
        'x,comma,,,"1,5",,\n'
        "x,exponent,,,1e2,,\n"
        "x,padded,,, 1,,\n"
        "x,too large,,,9999999999.995,,\n"
        "x,flag,,,1,,yes\n"
    ),
    "inbox/short.txt": "transaction_key\ndefaults\ndefaults\n",
    "inbox/lines.json": (
        '{"transaction_key": "with", "is_return": true}\n{"transaction_key": "without"}'
    ),
    "inbox/typed.parquet": serialize_table(
        parquet.write_table,
        transaction_key=["typed"],
        transaction_date=[datetime(2024, 1, 1, 0, 0, 0, 5)],
    ),
    "inbox/ragged.csv": "transaction_key\nlost\n1,2\n",
}
