"""Tests for document validation. The malformed documents are synthetic."""

import json
import random
import re
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, create_df, collect_sorted_rows, read_parquet_rows
from tillhouse.functions.json_values import with_parsed_json
from tillhouse.operators.parsed_json import parse_or_none
from tillhouse.quality.documents import ingest_documents, validate
from tillhouse.schemas.documents import COLLECTIONS, PRODUCT, Shape
from tillhouse.schemas.extracts import DOCUMENTS

VALID_TIMESTAMP = "2024-02-29T23:59:59Z"
MINIMAL_PRODUCT = {
    "product_key": "P",
    "product_name": "Tin",
    "created_at": VALID_TIMESTAMP,
}
REVIEW = {"user_id": "C", "rating": 5, "review_date": VALID_TIMESTAMP}
REPLACEMENTS = (
    None,
    True,
    0,
    3,
    3.0,
    4.5,
    2**31,
    "3",
    "",
    "both",
    VALID_TIMESTAMP,
    "2023-02-29T00:00:00Z",
    [],
    [None],
    {},
)


def is_date(value: object) -> bool:
    try:
        datetime.fromisoformat(value)
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value))
    except (TypeError, ValueError):
        return False


def iter_schema_violations(
    value: object, schema: Shape, path: tuple = ()
) -> Iterator[str]:
    """Recursively validate a parsed value, yielding the path of each schema violation."""
    is_number = type(value) in (int, float)
    min_value, max_value = schema.bounds or (0, 0)
    is_valid_by_type = {
        "string": isinstance(value, str)
        and (not schema.choices or value in schema.choices),
        "boolean": isinstance(value, bool),
        "number": is_number,
        "int": is_number and value % 1 == 0 and min_value <= value <= max_value,
        "date": is_date(value),
        "object": isinstance(value, dict),
        "array": isinstance(value, list),
    }
    if not is_valid_by_type[schema.kind]:
        yield ".".join(path) or "$"
        return
    for element in value if schema.element else ():
        yield from iter_schema_violations(element, schema.element, path)
    for name, field_schema in schema.members.items():
        if name in value or field_schema.required:
            yield from iter_schema_violations(
                value.get(name), field_schema, (*path, name)
            )


def get_expected_violations(body: str | None, schema: Shape) -> str:
    try:
        return ",".join(
            sorted(set(iter_schema_violations(json.loads(body or ""), schema)))
        )
    except ValueError:
        return "$"


def corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.06:
        return rng.choice(REPLACEMENTS)
    if isinstance(value, dict):
        return {
            name: corrupt_value(field_value, rng)
            for name, field_value in value.items()
            if rng.random() > 0.04
        }
    return (
        [corrupt_value(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


@pytest.mark.parametrize("collection", COLLECTIONS)
def test_results_match_reference_validator(spark, samples, run, collection):
    schema = COLLECTIONS[collection]
    rng = random.Random(5)
    sample_rows = read_parquet_rows(samples / "sf0.1", "raw_documents")
    bodies = [
        row["body"] for row in sample_rows if row["collection_name"] == collection
    ]
    bodies += [
        json.dumps(corrupt_value(json.loads(body), rng))
        for body in bodies
        if not get_expected_violations(body, schema)
    ]
    expected_violations = [get_expected_violations(body, schema) for body in bodies]

    documents_df = create_df(
        spark, DOCUMENTS, [(i, collection, body) for i, body in enumerate(bodies)]
    )
    results_df = ingest_documents(run, documents_df, collection)
    assert_rows(
        results_df,
        [
            (i, collection, not paths, paths)
            for i, paths in enumerate(expected_violations)
        ],
    )
    valid_df = spark.read.parquet(run.batch_path(f"collections/{collection}"))
    assert valid_df.count() == expected_violations.count("")
    quarantine_df = spark.read.parquet(
        run.batch_path(f"quarantine/collections/{collection}")
    )
    assert_rows(
        quarantine_df,
        [(i, bodies[i], paths) for i, paths in enumerate(expected_violations) if paths],
    )


def test_reports_invalid_field_paths(spark):
    valid_json = json.dumps(MINIMAL_PRODUCT)
    cases = {
        json.dumps(
            MINIMAL_PRODUCT | {"unlisted": None, "reviews": [REVIEW | {"rating": 5.0}]}
        ): "",
        valid_json.replace('"P"', '7, "product_key": "P"'): "",
        json.dumps(
            MINIMAL_PRODUCT | {"product_key": 7, "brand": None}
        ): "brand,product_key",
        json.dumps(
            MINIMAL_PRODUCT | {"reviews": 2 * [REVIEW | {"rating": 6}] + ["text"]}
        ): "reviews,reviews.rating",
        json.dumps(
            MINIMAL_PRODUCT | {"price": [{"history": 1}], "images": ["a", 1]}
        ): "images,price",
        json.dumps(MINIMAL_PRODUCT | {"price": {"history": [{"price": "1"}]}}): (
            "price.current,price.history.effective_date,price.history.price"
        ),
        json.dumps(
            MINIMAL_PRODUCT | {"created_at": f"{VALID_TIMESTAMP}\n", "Updated_At": 1}
        ): "created_at",
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                f"[{valid_json}]",
                valid_json[:-1],
                f"{valid_json}}}",
                f"{valid_json} x",
            ],
            "$",
        ),
    }
    validated_df = validate(
        create_df(spark, "body string", [(body,) for body in cases]), PRODUCT
    )
    assert dict(collect_sorted_rows(validated_df, "body", "violations")) == cases


def test_valid_documents_are_stored_with_typed_columns(spark, run):
    body = MINIMAL_PRODUCT | {
        "attributes": {"eco": True},
        "price": {"current": 2},
        "reviews": [REVIEW],
    }
    ingest_documents(
        run,
        create_df(spark, DOCUMENTS, [(1, "products", json.dumps(body))]),
        "products",
    )
    stored_row = spark.read.parquet(run.batch_path("collections/products")).first()
    assert (stored_row.attributes, stored_row.price.current, stored_row.brand) == (
        '{"eco":true}',
        2.0,
        None,
    )
    assert (
        stored_row.created_at
        == stored_row.reviews[0].review_date
        == datetime(2024, 2, 29, 23, 59, 59)
    )


def test_parser_matches_python_on_truncated_and_spliced_json(spark):
    rng = random.Random(0)
    valid_bodies = [
        json.dumps(MINIMAL_PRODUCT),
        '{"data":[{"key":"k"}],"n":[1,true]}',
        '[{"a":{}},"b"]',
        '"s"',
    ]
    suffixes = [
        "",
        " ",
        "}",
        "]",
        ",1",
        ',"email":5',
        ',"meta":{"total":99}',
        ',"x"]',
        '"',
        *valid_bodies,
    ]
    bodies = [body + suffix for body in valid_bodies for suffix in suffixes]
    for left, right in (rng.choices(valid_bodies, k=2) for _ in range(3000)):
        bodies.append(
            left[: rng.randrange(len(left) + 1)]
            + right[rng.randrange(len(right) + 1) :]
        )
    parsed_df = with_parsed_json(
        create_df(spark, "n int, body string", enumerate(bodies)), "body", "value"
    )
    serialized_rows = parsed_df.selectExpr("n", "to_json(value)").collect()
    actual = {i: parse_or_none(text) for i, text in serialized_rows}
    assert actual == dict(enumerate(map(parse_or_none, bodies)))


def test_duplicate_json_keys_keep_last_value(spark):
    bodies_df = create_df(spark, "body string", [('{"a":1,"b":{"c":1,"c":2},"a":3}',)])
    parsed_df = with_parsed_json(bodies_df, "body", "value")
    assert_rows(parsed_df.selectExpr("to_json(value)"), [('{"a":3,"b":{"c":2}}',)])


def test_nonstandard_json_parses_to_null(spark):
    bodies = [
        "{'a':1}",
        '{"a":NaN}',
        "[Infinity]",
        "{a:1}",
        "[01]",
        "[1,]",
        "/**/1",
        '"\t"',
        None,
    ]
    parsed_df = with_parsed_json(
        create_df(spark, "n int, body string", enumerate(bodies)), "body", "value"
    )
    assert_rows(parsed_df.filter("value IS NOT NULL").select("n"), [])


def test_oversized_document_raises_instead_of_being_marked_invalid(spark):
    body_expr = (
        """'{"product_key":"' || repeat('x', 21000000 + int(id)) || '"}' AS body"""
    )
    with pytest.raises(PySparkException, match="too large to parse"):
        validate(spark.range(1).selectExpr(body_expr), PRODUCT).select(
            "valid"
        ).collect()
