"""Strictly typed accessors for JSON stored as Spark variants.

A variant cast coerces the number 7 to '7' and the string '7' to 7. These accessors do not coerce:
they return null for a mismatched JSON type, just as they do for a missing value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

# Above this size Spark's parser may reject valid JSON without reporting size as the cause.
MAX_VALIDATED_BYTES = 16 * 2**20


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Replace ``input_col`` with the parsed ``output_col``, null unless it is a single JSON value.

    Spark ignores anything after the first value. To detect trailing content, the input is wrapped
    in a two-element array ending in its own hash, a sentinel the input cannot forge. Unparseable
    input larger than ``MAX_VALIDATED_BYTES`` fails the query, since it may still be valid JSON.

    Unpacking the array in a generator blocks predicate pushdown, which would make each downstream
    filter parse the input again. The session is configured to allow duplicate keys, as JSON does;
    the last value is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.sha1(input_col)
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), input_col, F.lit(',"'), sentinel, F.lit('"]'))
    )
    parse_result = F.struct(
        wrapped_json.try_cast("array<variant>").alias("_parts"),
        sentinel.alias("_seal"),
        F.octet_length(input_col).alias("_bytes"),
    )
    value_sql = f"""CASE
        WHEN size(_parts) = 2 AND try_cast(get(_parts, 1) AS STRING) = _seal THEN get(_parts, 0)
        WHEN _bytes > {MAX_VALIDATED_BYTES}
            THEN raise_error('JSON of ' || _bytes || ' bytes is malformed or too large to parse')
    END"""
    return (
        df.select(*df.drop(input_col).columns, F.inline_outer(F.array(parse_result)))
        .withColumn(output_col, F.expr(value_sql))
        .drop("_parts", "_seal", "_bytes")
    )


def get_json_field(value: ColumnOrName, dotted_path: str) -> Column:
    """Return the variant at a dotted field path, or the value itself if the path is empty."""
    if not dotted_path:
        return as_column(value)
    return F.try_variant_get(value, f"$.{dotted_path}", "variant")


def is_object(value: ColumnOrName) -> Column:
    """Return whether the value is a JSON object, without inspecting its fields."""
    return as_column(value).try_cast("struct<>").isNotNull()


def as_array(value: ColumnOrName) -> Column:
    """Return a JSON array as an array of variants, or null for other types."""
    return as_column(value).try_cast("array<variant>")


def is_kind(value: Column, json_type: str) -> Column:
    """Return whether the value has the given JSON type: 'string', 'boolean' or 'number'."""
    variant_type = F.schema_of_variant(value)
    return (
        variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        if json_type == "number"
        else variant_type == json_type.upper()
    )


def as_string(value: Column) -> Column:
    """Return a decoded JSON string, or null for other types."""
    return F.when(is_kind(value, "string"), value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for other types."""
    return F.when(is_kind(value, "boolean"), value.cast("boolean"))


def as_whole_number(value: Column) -> Column:
    """Return an integer-valued JSON number in any notation as a bigint, or null otherwise."""
    is_integer = is_kind(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.when(is_integer, value.try_cast("bigint"))
