"""ZIP archive extraction on Spark executors."""

import hashlib
import lzma
import posixpath
import shutil
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.functions.text import to_path_segment
from tillhouse.operators.flat_map import flat_map
from tillhouse.operators.frames import ensure_parallelism
from tillhouse.sinks.files import publish_atomically
from tillhouse.sources.decoding import open_file
from tillhouse.sources.landing import CONTENT_COLUMNS, with_content_columns

_MEMBER_SCHEMA = "member_name string, size_bytes bigint, unpacked_uri string"
_READ_BUFFER_BYTES = 2**20
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_MAX_SEGMENT_BYTES = 200


def _safe_member_path(name: str, directories: set[str]) -> str:
    """Return the member's path, hashing names that are too long or risk traversal or collision."""
    is_safe = name not in directories and all(
        segment not in ("", ".", "..") and len(segment.encode()) <= _MAX_SEGMENT_BYTES
        for segment in name.replace("\\", "/").split("/")
    )
    return name if is_safe else f"renamed-{hashlib.sha256(name.encode()).hexdigest()}"


def _is_valid_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> bool:
    """Return whether the member decompresses and passes its CRC check."""
    try:
        with archive.open(entry) as member:
            while member.read(_READ_BUFFER_BYTES):
                pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def _extract_member(archive: zipfile.ZipFile, entry: zipfile.ZipInfo, uri: str) -> None:
    arrow_fs, path = fs.FileSystem.from_uri(uri)
    arrow_fs.create_dir(posixpath.dirname(path))
    with archive.open(entry) as member, arrow_fs.open_output_stream(
        path, compression=None
    ) as file:
        shutil.copyfileobj(member, file, _READ_BUFFER_BYTES)


def _extract_archive(
    pending_uri: str, final_uri: str, folder: str, data: bytes | None, uri: str | None
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(open_file(data, uri))
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"member_name": ""}
        return
    entries = {
        info.filename: info
        for info in archive.infolist()
        if not info.filename.endswith("/")
    }
    directories = {
        name[:i] for name in entries for i, char in enumerate(name) if char == "/"
    }
    for name, entry in entries.items():
        member = {"member_name": name, "size_bytes": entry.file_size}
        if _is_valid_member(archive, entry):
            path = quote(f"files/{folder}/{_safe_member_path(name, directories)}")
            _extract_member(archive, entry, f"{pending_uri}/{path}")
            member["unpacked_uri"] = f"{final_uri}/{path}"
        yield member


def unpack(archives_df: DataFrame, destination: str) -> DataFrame:
    """Extract the archives in a landing table and return one row per member.

    Each archive is extracted to its own directory under ``destination/files``. Members are streamed,
    so they need not fit in memory, and task retries are idempotent. If member names are duplicated,
    the last entry is used. ``file_uri`` is null for a corrupt member. An archive that cannot be
    opened produces one row with a null ``file_uri`` and an empty ``member_name``.
    """
    spark = archives_df.sparkSession
    input_columns = ["folder", *CONTENT_COLUMNS]
    input_df = with_content_columns(archives_df).select(
        F.col("file_path").alias("archive_path"),
        to_path_segment("file_path").alias("folder"),
        *CONTENT_COLUMNS,
    )

    def write_members(staging_path: str) -> None:
        uris = (filesystem.as_uri(spark, path) for path in (staging_path, destination))
        extract = partial(_extract_archive, *uris)
        members_df = flat_map(
            ensure_parallelism(input_df),
            extract,
            input_columns,
            _MEMBER_SCHEMA,
            drop=input_columns,
        )
        members_df.write.parquet(f"{staging_path}/listing")

    publish_atomically(spark, destination, write_members)
    manifest_df = spark.read.parquet(f"{destination}/listing")
    return manifest_df.withColumnRenamed("unpacked_uri", "file_uri")
