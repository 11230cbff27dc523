"""Round-trip tests for file and database exports."""

import gzip
import json
from datetime import datetime

import pytest

from tests.awkward import EDGE_CASE_STRINGS, EdgeCaseTableGenerator
from tests.support import assert_rows, create_df, collect_sorted_rows, write_tables
from tillhouse.formats import FORMAT_OPTIONS
from tillhouse.schemas.extracts import ENTITIES
from tillhouse.sinks.snapshots import write_snapshot
from tillhouse.sources import jdbc
from tillhouse.sources.files import scan_csv, scan_export, scan_json

EXPORT_SCHEMA = (
    "text string, n bigint, at timestamp_ntz, amount decimal(12,2), last string"
)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=2).tables()
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_snapshot_round_trips_and_is_written_once_per_timestamp(
    spark, tmp_path, file_format
):
    texts = (
        *EDGE_CASE_STRINGS,
        None,
        '"',
        '""',
        "\r",
        "\n",
        "#x",
        "\\N",
        "a\0b",
        "\\",
        '\\"',
        ' "a" ',
    )
    timestamps = (
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(1500, 1, 1, 0, 0, 0, 1),
        datetime.max,
    )
    rows = [
        (text, n, timestamps[n % len(timestamps)], n - 5, text)
        for n, text in enumerate(texts)
    ]
    output_dir = str(tmp_path)
    for day, snapshot_rows in ((2, rows), (1, rows[:1]), (2, rows[:2])):
        write_snapshot(
            {"notes": create_df(spark, EXPORT_SCHEMA, snapshot_rows)},
            output_dir,
            "shop",
            datetime(2025, 1, day),
            [file_format],
        )
    assert_rows(
        scan_export(spark, str(max(tmp_path.iterdir())), file_format, EXPORT_SCHEMA),
        rows,
    )


def test_unsupported_format_raises_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="Unsupported format"):
        write_snapshot(
            {"n": spark.range(1)},
            str(tmp_path),
            "shop",
            datetime(2025, 1, 1),
            ["csv", "xml"],
        )
    assert not list(tmp_path.iterdir())


def test_file_scans_support_reader_options_and_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'code;note\n007;"é;""x""\ny"\n'.encode("ISO-8859-1")
    )
    (tmp_path / "a.json").write_text('[\n{"n": 1},\n{"n": 2}]')
    options = {"sep": ";", "encoding": "ISO-8859-1"}
    csv_df = scan_csv(
        spark, str(tmp_path / "a.csv"), "code string, note string", **options
    )
    assert collect_sorted_rows(csv_df) == [("007", 'é;"x"\ny')]
    assert collect_sorted_rows(
        scan_json(spark, str(tmp_path / "a.json"), arrays=True)
    ) == [(1,), (2,)]


def test_jdbc_append_is_idempotent_and_partitioned_reads_return_all_rows(
    spark, tmp_path
):
    database = jdbc.create_embedded_database(spark, str(tmp_path / "database"))
    rows = [(n, None if n % 5 == 0 else n * n - 50) for n in range(20)]

    def append_batch(batch):
        return jdbc.append_new_rows(
            create_df(spark, "id bigint, part int", batch), database, "t", "id"
        )

    for batch, expected_insert_count in ((rows[:12], 12), (rows[8:], 8), (rows, 0)):
        jdbc.create_table(
            create_df(spark, "id bigint, part int", []), database, "t", "id"
        )
        assert append_batch(batch) == expected_insert_count
    with pytest.raises(ValueError, match="repeated"):
        append_batch([(99, 1), (99, 2)])
    for connections in (1, 3, 7):
        read_config = jdbc.Database(database.url, connections=connections)
        assert_rows(jdbc.read_table(spark, read_config, "t", "part"), rows)
    assert_rows(
        jdbc.read_query(spark, database, 'SELECT * FROM t WHERE "id" < 4', "id"),
        rows[:4],
    )
