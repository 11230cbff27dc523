"""Test that feeds assembled by Spark match a client that paginates sequentially.

All responses, including the malformed ones, are synthetic.
"""

import csv
import json
import random
from collections import defaultdict
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from tests.support import (
    MULTI_TASK_CONF,
    assert_rows,
    create_df,
    collect_sorted_rows,
    read_parquet_rows,
    write_tables,
)
from tillhouse.ingest.feeds import extract_offset_and_page_feeds, flatten_records
from tillhouse.operators.flatten import flatten_columns
from tillhouse.plans import documents
from tillhouse.schemas.extracts import API_RESPONSES
from tillhouse.session import scoped_conf
from tillhouse.sources.envelopes import Envelope, explode_records


def make_response_log(*requests: tuple) -> list[tuple]:
    """Build log rows from (source, paging, limit, token, body[, attempt, status]) tuples."""
    rows = []
    for response_id, (source, paging, limit, token, body, *rest) in enumerate(requests):
        text = body if isinstance(body, str | None) else json.dumps(body)
        outcome = rest or (1, 200)
        rows.append(
            (
                response_id,
                source,
                "items",
                paging,
                limit,
                token,
                *outcome,
                text,
                datetime(2025, 1, 1),
            )
        )
    return rows


def generate_response_log(seed: int) -> list[tuple]:
    rng, requests = random.Random(seed), []
    for feed in range(150):
        paging, limit = rng.choice(["offset", "page", "cursor"]), rng.choice(
            [1, 2, 2, 3, 0]
        )
        num_pages = rng.choice([1, 2, 3, 4, 8, 9, 17])
        for page in range(num_pages + 1):
            token = {
                "offset": page * limit,
                "page": page + 1,
                "cursor": f"c{page}" if page else "",
            }[paging]
            records = [
                {"n": n}
                for n in range(limit if page < num_pages and rng.random() < 0.95 else 0)
            ]
            meta = {
                "next_cursor": (
                    f"c{page + 1}"
                    if page < num_pages
                    else rng.choice([None, "", "c1", "x"])
                )
            }
            if rng.random() < 0.15:
                meta["total"] = rng.choice([num_pages * limit, 3, 0, 99, "5", 2.5])
            body = (
                records
                if paging != "cursor" and rng.random() < 0.3
                else {
                    "data": records,
                    "meta": meta,
                }
            )
            requests.append((f"s{feed}", paging, limit, str(token), body))
            if rng.random() < 0.2:
                retry_body = rng.choice(
                    [None, '{"data": [', "7", {}, {"data": 1}, body]
                )
                outcome = rng.choice([(1, 500), (5, 200), (4, 200)])
                requests.append(
                    (
                        f"s{feed}",
                        paging,
                        limit,
                        rng.choice(["", "0"]) + str(token),
                        retry_body,
                        *outcome,
                    )
                )
    rng.shuffle(requests)
    return make_response_log(*requests)


def group_responses_by_feed(folder, paging_modes, *feed_columns) -> dict[tuple, dict]:
    feeds = defaultdict(dict)
    for row in sorted(
        read_parquet_rows(folder, "api_responses"), key=lambda row: row["response_id"]
    ):
        if row["paging"] in paging_modes:
            responses = feeds[tuple(row[column] for column in feed_columns)]
            if row["http_status"] == 200 and row["attempt"] <= 4:
                try:
                    body = json.loads(row["body"] or "")
                except ValueError:
                    body = None
                responses.setdefault(row["page_token"], (row["response_id"], body))
    return feeds


def record_count(body: list | dict) -> int:
    records = body if isinstance(body, list) else body.get("data")
    return len(records) if isinstance(records, list) else 0


def simulate_page_pagination(responses: dict, paging: str, limit: int) -> tuple:
    total, num_records = None, 0
    for page in count():
        _, body = responses.get(
            str(page * limit if paging == "offset" else page + 1), (None, None)
        )
        if not isinstance(body, list | dict):
            return "error", page, 0
        num_records += record_count(body)
        reported_total = (
            body.get("meta", {}).get("total") if isinstance(body, dict) else None
        )
        if total is None and isinstance(reported_total, int):
            total = reported_total
        if (
            record_count(body) != limit
            if total is None
            else (page + 1) * limit >= total
        ):
            return "completed", page + 1, num_records


def simulate_cursor_pagination(responses: dict) -> list[tuple]:
    token, pages = "", {}
    while token not in pages and isinstance(
        responses.get(token, (None, None))[1], dict
    ):
        response_id, body = responses[token]
        pages[token] = (len(pages) + 1, response_id, record_count(body))
        token = body.get("meta", {}).get("next_cursor") or None
    status = "completed" if token is None else "loop" if token in pages else "error"
    return [(*page, status) for page in pages.values()]


@pytest.fixture(params=["sample", "random"])
def folder(request, spark, samples, tmp_path):
    if request.param == "sample":
        yield str(samples / "sf0.1")
    else:
        with scoped_conf(spark, MULTI_TASK_CONF):
            yield write_tables(
                tmp_path / "tables", api_responses=generate_response_log(seed=3)
            )


def read_csv_tables(folder: str) -> dict[str, list[dict]]:
    """Read CSV records without Spark, grouped by top-level subdirectory."""
    tables = defaultdict(list)
    for path in Path(folder).rglob("part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            tables[path.relative_to(folder).parts[0]] += csv.DictReader(csv_file)
    return {name: sorted(records, key=str) for name, records in tables.items()}


def test_writes_each_completed_feed_to_csv_with_its_own_schema(spark, run):
    log = make_response_log(
        ("wide", "page", 2, "1", [{"a": 'x,"y"\nz'}, {"a": 1, "b": {"c": [True]}}]),
        ("wide", "page", 2, "2", [{"late": None}]),
        ("narrow", "offset", 5, "0", {"data": [{"z": None}, {"z": 2}]}),
        ("broken", "offset", 1, "0", [{"never": "written"}]),
    )
    metadata_df = extract_offset_and_page_feeds(
        run, create_df(spark, API_RESPONSES, log), Envelope()
    )
    assert collect_sorted_rows(
        metadata_df, "source_name", "status", "record_count", "columns"
    ) == [
        ("broken", "error", 0, None),
        ("narrow", "completed", 2, ["z"]),
        ("wide", "completed", 3, ["a", "b", "late"]),
    ]
    assert read_csv_tables(run.batch_path("feeds/counted/records")) == {
        "table=narrow+items+offset+5": [{"z": ""}, {"z": "2"}],
        "table=wide+items+page+2": [
            {"a": "", "b": "", "late": ""},
            {"a": "1", "b": '{"c":[true]}', "late": ""},
            {"a": 'x,"y"\nz', "b": "", "late": ""},
        ],
    }


def test_envelope_paths_are_configurable(spark):
    body = {
        "result": {"rows": ["a", "b"]},
        "count": 2.0,
        "links": {"next": "n"},
        "data": ["other"],
    }
    responses_df = create_df(
        spark, API_RESPONSES, make_response_log(("s", "cursor", 2, "", body))
    )
    records_df = explode_records(
        responses_df, Envelope("result.rows", "count", "links.next")
    )
    result_df = records_df.selectExpr(
        "position", "string(record)", "total", "string(cursor)"
    )
    assert collect_sorted_rows(result_df) == [(0, "a", 2, "n"), (1, "b", 2, "n")]


def test_flatten_records_extracts_all_leaf_fields(spark, run):
    deep_json = '{"d":' * 40 + "1" + "}" * 40
    mixed_json = '{"a.b":1, "a": {"b":"1", "B":false, "e":{}}, "l": ["\\u00e9", {"z": 1, "y": null}]}'
    log = make_response_log(
        (
            "s",
            "page",
            9,
            "1",
            f'[{mixed_json}, "no object", {{"n": null, "x": 2.5e1}}]',
        ),
        ("s", "page", 9, "2", f'{{"data": [{deep_json}]}}'),
        ("s", "page", 9, "3", '[{"cut": "off"'),
        ("s", "page", 9, "4", [{"refused": 1}], 1, 500),
    )
    assert_rows(
        flatten_records(run, create_df(spark, API_RESPONSES, log), Envelope()),
        [
            (0, 0, "a.b", "string", "1", None),
            (0, 0, "a.B", "boolean", "false", None),
            (0, 0, "l", "list", '["é",{"z":1,"y":null}]', None),
            (0, 2, "n", "null", None, None),
            (0, 2, "x", "number", None, 25.0),
            (1, 0, ".".join("d" * 40), "number", None, 1.0),
        ],
    )
    [wide_records] = read_csv_tables(run.batch_path("feeds/flattened")).values()
    assert [(record["a.b"], record["x"], len(record)) for record in wide_records] == [
        ("", "25", 6),
        ("", "", 6),
        ("1", "", 6),
    ]


def test_typed_columns_flatten_to_dotted_names(spark):
    nested_df = create_df(
        spark, "a struct<b:int,c:struct<d:string>>, l array<int>", [({"b": 1}, [1, 2])]
    )
    assert flatten_columns(nested_df).first().asDict() == {
        "a.b": 1,
        "a.c.d": None,
        "l": "[1,2]",
    }


def test_flatten_catalog_preserves_nested_values(spark, samples):
    folder = samples / "sf0.01"
    rows_by_key = {
        row.product_key: row
        for row in documents.flatten_catalog(spark, str(folder)).collect()
    }
    for product in read_parquet_rows(folder, "product_catalog"):
        row, price = rows_by_key.pop(product["product_key"]), product["price"] or {}
        assert row["price.current_price"] == price.get("current_price")
        assert json.loads(row.images or "null") == product["images"]
        assert len(json.loads(row["price.history"] or "[]")) == len(
            price.get("history") or []
        )
    assert not rows_by_key
