"""Parsing of JSON response envelopes from paginated APIs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    as_array,
    as_whole_number,
    get_json_field,
    with_parsed_json,
)

HTTP_OK = 200


@dataclass(frozen=True)
class Envelope:
    """Dot-separated paths into a response body. A top-level array is used as the record list."""

    records_path: str = "data"
    total_path: str = "meta.total"
    cursor_path: str = "meta.next_cursor"


def filter_successful(responses_df: DataFrame) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return responses_df.filter(F.col("http_status") == HTTP_OK)


def parse_envelopes(responses_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Replace ``body`` with ``total`` and the variants ``document``, ``records`` and ``cursor``.

    Each column is null if the body is malformed or the corresponding field is missing.
    """
    records = as_array(get_json_field("document", envelope.records_path))
    return with_parsed_json(responses_df, "body", "document").withColumns(
        {
            "records": F.coalesce(as_array("document"), records),
            "total": as_whole_number(get_json_field("document", envelope.total_path)),
            "cursor": get_json_field("document", envelope.cursor_path),
        }
    )


def explode_records(responses_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Return one row per ``record`` (a variant) with its zero-based ``position`` in the page."""
    pages_df = parse_envelopes(responses_df, envelope).drop("document")
    return pages_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (position, record)"
    )


def explode_records_as_text(responses_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Like ``explode_records``, but return each record as a string map in ``fields``.

    Nested values remain JSON strings, and a non-object record is stored under the key 'value'.
    Strings are extracted directly from the body, which is much cheaper than serializing a variant.
    """
    records_json = F.get_json_object("body", f"$.{envelope.records_path}".rstrip("."))
    records = F.from_json(F.coalesce(records_json, "body"), "array<string>")
    fields = F.expr(
        "coalesce(from_json(record, 'map<string,string>'), map('value', record))"
    )
    exploded_df = responses_df.select(
        "*", F.posexplode(records).alias("position", "record")
    )
    return exploded_df.withColumn("fields", fields).drop("body", "record")
