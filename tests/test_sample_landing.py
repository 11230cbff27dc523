"""Compare file ingestion jobs with Python reference implementations on the sample landing area."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyarrow import feather, parquet

from tests.support import assert_rows, read_parquet_rows
from tillhouse.plans import JOBS
from tillhouse.schemas.extracts import ENTITIES

PARSERS = {
    "text": str,
    "integer": int,
    "decimal": lambda text: Decimal(text) if abs(Decimal(text)) < 10**10 else None,
    "timestamp": datetime.fromisoformat,
    "boolean": lambda text: {"true": True, "false": False}[text.lower()],
}


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def job(spark, folder):
    return lambda name: JOBS[name].function(spark, folder)


@pytest.fixture(scope="module")
def files(folder):
    """Return a function that lists (match, bytes, modified time) for paths matching a regex."""
    rows = sorted(
        tuple(row.values()) for row in read_parquet_rows(folder, "landed_files")
    )
    return lambda pattern: [
        (match, *rest) for path, *rest in rows if (match := re.fullmatch(pattern, path))
    ]


@pytest.fixture(scope="module")
def snapshots(files) -> dict[str, dict[str, list]]:
    """Return each snapshot's (path, timestamp, records) by shop and entity, oldest first."""
    snapshots_by_shop = defaultdict(lambda: defaultdict(list))
    for match, data, _ in files(r"snapshots/([^_]+)_(\D+)_(\d{8}_\d{6})\.csv"):
        snapshots_by_shop[match[1]][match[2]].append(
            (match[0], match[3], parse_file_records("csv", data))
        )
    return snapshots_by_shop


def parse_file_records(
    extension: str, data: bytes, encoding="utf-8", delimiter=","
) -> list[dict] | None:
    """Parse a file into records that each include every column, or return None if it is corrupt."""
    try:
        if extension in ("parquet", "feather"):
            reader = parquet if extension == "parquet" else feather
            return reader.read_table(io.BytesIO(data), use_threads=False).to_pylist()
        text = data.decode(encoding)
        if extension == "json":
            records = json.loads(
                text if text[0] == "[" else f"[{text.strip().replace('\n', ',')}]"
            )
            return [dict.fromkeys(set().union(*records)) | record for record in records]
        header, *rows = csv.reader(
            io.StringIO(text, newline=""), strict=True, delimiter=delimiter
        )
        padded_rows = (row + (len(header) - len(row)) * [""] for row in rows if row)
        return [
            {name: value or None for name, value in zip(header, row, strict=True)}
            for row in padded_rows
        ]
    except (ValueError, IndexError, csv.Error):
        return None


def try_cast_value(value: object, type_family: str) -> object:
    try:
        return None if value is None else PARSERS[type_family](str(value))
    except (ValueError, KeyError, ArithmeticError):
        return None


def is_castable(record: dict, type_families: dict[str, str]) -> bool:
    return all(
        record.get(name) is None or try_cast_value(record[name], family) is not None
        for name, family in type_families.items()
    )


def test_snapshot_statuses_and_counts(job, snapshots):
    def get_expected_outcome(versions: list) -> tuple:
        records = versions[-1][2] if versions else None
        return (
            ("read", len(records))
            if records is not None
            else (
                "unreadable" if versions else "missing",
                None,
            )
        )

    assert_rows(
        job("verify_snapshot_files").select(
            "source_name", "entity", "status", "record_count"
        ),
        [
            (shop, entity, *get_expected_outcome(snapshots[shop][entity]))
            for shop in snapshots
            for entity in ENTITIES
        ],
    )


def can_load(target: str, entity: str, latest_records: dict[str, list | None]) -> bool:
    records = latest_records[entity]
    key_column = f"{entity[:-1]}_key"
    enforced_types = {
        field.name: field.family
        for field in ENTITIES[entity].fields
        if field.family != "boolean"
    }
    if records is None or not all(
        is_castable(record, enforced_types) for record in records
    ):
        return False
    if entity == "transaction_items":
        return all(
            {record.get(f"{parent}_id") for record in records}
            <= {
                r.get(f"{parent}_id")
                for r in latest_records.get(f"{parent}s") or ()
                if r.get(f"{parent}_key")
            }
            - {None}
            for parent in ("transaction", "product")
        )
    required_columns = (
        [key_column, "product_name"] if entity == "products" else [key_column]
    )
    if target.startswith("doc"):
        required_columns.append("created_at")
        unique_key_values = [
            (name, r[name])
            for r in records
            for name in (key_column, "email")
            if r.get(name)
        ]
        if len(unique_key_values) > len(set(unique_key_values)):
            return False
    return all(record.get(name) for record in records for name in required_columns)


def test_snapshot_load(job, snapshots):
    targets = {
        f"stg_{entity[:-1]}": entity for entity in ENTITIES if entity != "locations"
    }
    targets |= {"doc_customers": "customers", "doc_products": "products"}
    expected = []
    for shop, entities in snapshots.items():
        latest_records = {
            entity: versions[-1][2] for entity, versions in entities.items() if versions
        }
        for target, entity in targets.items():
            if entity not in latest_records:
                expected.append((shop, target, None, "missing", 0))
                continue
            is_loadable = can_load(target, entity, latest_records)
            outcome = (
                ("success", len(latest_records[entity]))
                if is_loadable
                else ("error", 0)
            )
            expected.append((shop, target, entities[entity][-1][0], *outcome))
    assert_rows(job("load_snapshot").drop("all_success"), expected)


def flatten_json_leaves(value: object, path: tuple = ()) -> list[tuple]:
    if isinstance(value, dict):
        return [
            leaf
            for name, child in value.items()
            for leaf in flatten_json_leaves(child, (*path, name))
        ]
    value_type = {
        str: "string",
        bool: "boolean",
        list: "list",
        type(None): "null",
    }.get(type(value), "number")
    compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    text = compact_json if value_type in ("boolean", "list") else value
    return [
        (
            ".".join(path),
            value_type,
            *((None, float(value)) if value_type == "number" else (text, None)),
        )
    ]
