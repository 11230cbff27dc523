"""Flattening of nested records into dot-separated field names."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillhouse.functions import quoted
from tillhouse.operators.flat_map import flat_map
from tillhouse.operators.parsed_json import (
    compact_json,
    replace_lone_surrogates,
    get_by_path,
    parse_or_none,
)


def flatten_columns(df: DataFrame) -> DataFrame:
    """Flatten struct fields into ``outer.inner`` columns and serialize arrays and maps to JSON."""

    def flatten_field(
        name: str, column: Column, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from flatten_field(
                    f"{name}.{child.name}", column[child.name], child.dataType
                )
        else:
            is_collection = isinstance(data_type, ArrayType | MapType)
            yield (F.to_json(column) if is_collection else column).alias(name)

    root_fields = (
        (field.name, F.col(quoted(field.name)), field.dataType) for field in df.schema
    )
    return df.select(
        *(leaf for root_field in root_fields for leaf in flatten_field(*root_field))
    )


def _kind_and_text(value: object) -> tuple[str, str | None]:
    match value:
        case str():
            return "string", replace_lone_surrogates(value)
        case bool():
            return "boolean", str(value).lower()
        case int() | float():
            return "number", str(value).removesuffix(".0")
        case list():
            return "list", compact_json(value)
    return "null", None


def _flatten_record(record: dict) -> dict[str, object]:
    """Flatten a record to dotted keys in document order, keeping the last value for duplicates."""
    flattened = {}
    stack = list(reversed(record.items()))
    while stack:
        name, value = stack.pop()
        if isinstance(value, dict):
            stack += (
                (f"{name}.{key}", child) for key, child in reversed(value.items())
            )
        else:
            flattened[replace_lone_surrogates(name)] = value
    return flattened


def json_leaves(df: DataFrame, json_col: str, records_path: str) -> DataFrame:
    """Return one row per record in ``json_col``, with its ``position`` and flattened ``leaves``.

    Records are the objects in a top-level array or in the array at ``records_path``. Each leaf has
    a dotted ``field`` name, a type (``kind``) and a string value (``text``). Parsing runs in Python
    because the schema is not known in advance, and Spark expressions can neither recurse to
    arbitrary depth nor access key order.
    """

    def parse_records(text: str | None) -> Iterator[dict]:
        parsed = parse_or_none(text)
        records = (
            parsed if isinstance(parsed, list) else get_by_path(parsed, records_path)
        )
        for position, record in enumerate(records if isinstance(records, list) else ()):
            if isinstance(record, dict):
                leaves = [
                    (name, *_kind_and_text(value))
                    for name, value in _flatten_record(record).items()
                ]
                yield {"position": position, "leaves": leaves}

    output_ddl = (
        "position int, leaves array<struct<field string, kind string, text string>>"
    )
    return flat_map(
        df, parse_records, [json_col], output_ddl, drop=[json_col], batch_rows=2000
    )
