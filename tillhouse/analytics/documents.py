"""Extract and search nested data in customer documents and the product catalog."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    as_array,
    as_boolean,
    as_string,
    is_object,
    get_json_field,
    with_parsed_json,
)
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.text import extract_whole_words
from tillhouse.operators.ranking import number_rows
from tillhouse.session import checkpoint


def _parse_customer_documents(documents: DataFrame) -> DataFrame:
    """Parse customer documents and keep those that are JSON objects, without validating them."""
    raw_documents = documents.filter("collection_name = 'customers'").select(
        "doc_id", "body"
    )
    return with_parsed_json(raw_documents, "body", "document").filter(
        is_object("document")
    )


def _get_string_field(column: str, path: str) -> Column:
    return as_string(get_json_field(column, path))


def extract_customer_addresses(documents: DataFrame) -> DataFrame:
    """Explode customer documents into one row per address, with its zero-based array position."""
    addresses = F.posexplode(as_array(get_json_field("document", "addresses"))).alias(
        "position", "address"
    )
    return (
        _parse_customer_documents(documents)
        .withColumn("customer_key", _get_string_field("document", "customer_key"))
        .select("doc_id", "customer_key", addresses)
        .filter(is_object("address"))
        .select(
            "doc_id",
            "position",
            "customer_key",
            _get_string_field("address", "type").alias("address_type"),
            _get_string_field("address", "city").alias("city"),
            _get_string_field("address", "country").alias("country"),
            as_boolean(get_json_field("address", "is_default")).alias("is_default"),
        )
    )


def favorite_categories(documents: DataFrame) -> DataFrame:
    """Return each customer document's display name and comma-separated favorite categories."""
    categories = as_array(get_json_field("document", "preferences.favorite_categories"))
    return (
        _parse_customer_documents(documents)
        .withColumn("names", F.array_compact(F.transform(categories, as_string)))
        .select(
            "doc_id",
            _get_string_field("document", "customer_key").alias("customer_key"),
            F.concat_ws(
                " ",
                _get_string_field("document", "first_name"),
                _get_string_field("document", "last_name"),
            ).alias("display_name"),
            F.concat_ws(", ", "names").alias("favorite_categories"),
            null_to_zero(F.array_size("names")).alias("category_count"),
        )
    )


def build_review_preview(
    catalog: DataFrame, max_reviews: int = 2, max_chars: int = 50
) -> DataFrame:
    """Return a truncated preview of each product's first ``max_reviews`` reviews.

    A product without reviews gets a single row with ``review_number`` 0.
    """
    exploded_reviews = F.posexplode_outer(F.slice("reviews", 1, max_reviews)).alias(
        "index", "review"
    )
    return catalog.select(
        "product_key", "product_name", "price.current_price", exploded_reviews
    ).select(
        "product_key",
        null_to_zero(F.col("index") + 1).alias("review_number"),
        "product_name",
        "current_price",
        "review.rating",
        F.substring("review.review_text", 1, max_chars).alias("review_preview"),
    )


def search_products(catalog: DataFrame, search_words: Collection[str]) -> DataFrame:
    """Return all products whose name or description contains a search word.

    Results are ranked by the number of distinct words matched, then by total occurrences.
    """
    word_matches = extract_whole_words(
        F.concat_ws(" ", "product_name", "description"), search_words
    )
    match_counts = catalog.withColumn("found", word_matches).selectExpr(
        "product_key",
        "product_name",
        "size(array_distinct(found)) AS matched_words",
        "bigint(size(found)) AS hits",
    )
    sort_order = [F.desc("matched_words"), F.desc("hits"), "product_key"]
    return number_rows(
        checkpoint(match_counts.filter("hits > 0")), sort_order, "search_rank"
    )
