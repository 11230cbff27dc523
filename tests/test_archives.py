"""Tests for archive extraction. The corrupt and malicious archives are synthetic."""

import io
import warnings
import zipfile
from decimal import Decimal
from pathlib import Path

from tests.support import assert_rows, create_df, make_landing_rows, collect_sorted_rows
from tillhouse.ingest.archives import extract_archives
from tillhouse.schemas.extracts import LANDED_FILES
from tillhouse.settings import DEFAULT_SETTINGS


def make_zip_bytes(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def run_archive_extract(run, files):
    return extract_archives(
        run,
        "zips",
        create_df(run.spark, LANDED_FILES, make_landing_rows(files)),
        DEFAULT_SETTINGS.archives,
    )


def test_reports_status_of_every_member(spark, run):
    sales_csv = 'total_amount\n1.50\n1.50\n-0.25\n"12,50"\n12345678901\nunknown\n'
    valid_zip = make_zip_bytes(
        ("data/", ""),
        ("data/SALES.CSV", "replaced"),
        ("data/SALES.CSV", sales_csv),
        ("bare.csv", "a\n"),
        ("blank.csv", ""),
        ("latin.csv", b"a\n\xe9\n"),
        ("notes.md", "hello"),
    )
    files = {
        "archives/good.zip": valid_zip,
        "archives/2024/cut.zip": valid_zip[:100],
        "archives/empty.zip": make_zip_bytes(),
        "archives/flipped.zip": make_zip_bytes(("a.csv", "a\n1234\n")).replace(
            b"1234", b"4321"
        ),
        "archives/other.tar": valid_zip,
    }
    members_df, metadata_df = run_archive_extract(run, files)
    assert_rows(
        members_df,
        [
            (
                "archives/good.zip",
                "data/SALES.CSV",
                len(sales_csv),
                "read",
                6,
                Decimal("2.75"),
            ),
            ("archives/good.zip", "bare.csv", 2, "read", 0, 0),
            ("archives/good.zip", "blank.csv", 0, "failed", None, None),
            ("archives/good.zip", "latin.csv", 4, "failed", None, None),
            ("archives/good.zip", "notes.md", 5, "copied", None, None),
            ("archives/2024/cut.zip", "", None, "failed", None, None),
            ("archives/flipped.zip", "a.csv", 7, "failed", None, None),
        ],
    )
    summary = collect_sorted_rows(metadata_df, "status", "input_count", "record_count")
    assert summary == [("completed_with_errors", 4, 6)]
    records_df = spark.read.parquet(run.batch_path("sources/zips/records"))
    assert collect_sorted_rows(records_df, "archive_path", "member_name") == 6 * [
        ("archives/good.zip", "data/SALES.CSV")
    ]


def test_extraction_prevents_path_traversal(run, tmp_path):
    names = [
        "plain/a.txt",
        "../../up.txt",
        str(tmp_path / "absolute.txt"),
        "plain",
        "n" * 300,
    ]
    files = {
        "archives/a.zip": make_zip_bytes(*((name, name) for name in names)),
        "archives/A.zip": make_zip_bytes(("b.gz", "b")),
    }
    run_archive_extract(run, files)
    archive_dirs = Path(run.batch_path("sources/zips/members"), "files").iterdir()
    extracted_contents = [
        {file.read_text() for file in archive_dir.rglob("*") if file.is_file()}
        for archive_dir in archive_dirs
    ]
    assert sorted(extracted_contents, key=len) == [{"b"}, set(names)]
    assert [file.parts[-2:] for file in tmp_path.rglob("*.txt")] == [("plain", "a.txt")]
