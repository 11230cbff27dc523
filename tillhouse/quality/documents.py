"""Validate raw JSON documents against the nested schemas of their collections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_values
from tillhouse.functions.convert import UTC_STAMP_PATTERN
from tillhouse.operators.frames import ensure_parallelism
from tillhouse.run import Run
from tillhouse.schemas.declare import TIMESTAMP
from tillhouse.schemas.documents import COLLECTIONS, Shape, required
from tillhouse.session import checkpoint, run_concurrently

ROOT_PATH = "$"
_SCALAR_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "number": "double",
    "int": "int",
    "date": TIMESTAMP,
}


def stored_type(shape: Shape) -> str:
    """Return the Spark type for ``shape``. Objects without declared fields are JSON strings."""
    if shape.kind == "array":
        return f"array<{stored_type(shape.element)}>"
    if shape.kind == "object":
        fields_ddl = ",".join(
            f"{name}:{stored_type(child)}" for name, child in shape.members.items()
        )
        return f"struct<{fields_ddl}>" if fields_ddl else "string"
    return _SCALAR_TYPES[shape.kind]


def _matches_shape(value: Column, shape: Shape) -> Column:
    """Check a value's type and range without recursing. A mismatch gives false or null."""
    match shape.kind:
        case "object":
            return json_values.is_object(value)
        case "array":
            return F.isnotnull(json_values.as_array(value))
        case "int":
            return json_values.as_whole_number(value).between(*shape.bounds)
        case "date":
            text = json_values.as_string(value)
            return text.rlike(UTC_STAMP_PATTERN) & F.isnotnull(text.try_cast(TIMESTAMP))
        case "string" if shape.choices:
            return json_values.as_string(value).isin(*shape.choices)
    return json_values.is_kind(value, shape.kind)


def _nested_violations(value: Column, shape: Shape, path: str) -> Column:
    """Return the invalid paths nested in a value whose own type is correct."""
    if shape.element:
        elements = json_values.as_array(value)
        violations = [
            F.transform(
                elements, lambda element: _violations(element, shape.element, path)
            )
        ]
    else:
        violations = [
            _violations(
                json_values.get_json_field(value, name),
                child,
                f"{path}.{name}" if path else name,
            )
            for name, child in shape.members.items()
        ]
    return F.concat_ws(",", *violations)


def _violations(value: Column, shape: Shape, path: str) -> Column:
    """Return the comma-separated invalid paths at or below ``value``; null or '' if none."""
    nested_paths = (
        _nested_violations(value, shape, path)
        if shape.members or shape.element
        else None
    )
    result = F.when(_matches_shape(value, shape), nested_paths)
    current_path = path or ROOT_PATH
    return (
        result.otherwise(current_path)
        if shape.required
        else result.when(F.isnotnull(value), current_path)
    )


def validate(df: DataFrame, shape: Shape) -> DataFrame:
    """Validate the JSON in ``body``, adding the parsed ``document``, ``violations`` and ``valid``.

    Violations are the sorted, distinct dotted paths of missing, mistyped or disallowed values,
    without array indices. Nothing nested under a mistyped value is reported.
    """
    parsed_df = json_values.with_parsed_json(
        df.withColumn("text", F.col("body")), "text", "document"
    )
    paths = F.split(_violations(F.col("document"), required(shape), ""), ",")
    violations = F.array_join(F.sort_array(F.array_except(paths, F.lit([""]))), ",")
    validated_df = parsed_df.withColumn("violations", violations)
    return validated_df.withColumn("valid", F.col("violations") == "")


def ingest_documents(run: Run, documents_df: DataFrame, collection: str) -> DataFrame:
    """Save a collection's valid documents as typed rows and quarantine the rest.

    Returns the validation result for each document.
    """
    shape = COLLECTIONS[collection]
    collection_df = documents_df.filter(F.col("collection_name") == collection)
    validated_df = checkpoint(
        validate(ensure_parallelism(collection_df.select("doc_id", "body")), shape)
    )
    valid_df = validated_df.filter("valid").select(
        "doc_id", F.col("document").cast(stored_type(shape))
    )
    invalid_df = validated_df.filter("NOT valid").selectExpr(
        "doc_id", "body", "violations AS reason"
    )
    run_concurrently(
        run.spark,
        lambda: run.save(
            f"collections/{collection}", valid_df.select("doc_id", "document.*")
        ),
        lambda: run.quarantine(f"collections/{collection}", invalid_df),
    )
    return validated_df.select(
        "doc_id", F.lit(collection).alias("collection_name"), "valid", "violations"
    )
