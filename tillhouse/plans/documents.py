"""Jobs that validate, load and query the document collections."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import documents
from tillhouse.operators.flatten import flatten_columns
from tillhouse.operators.frames import union_batches
from tillhouse.plans.registry import job
from tillhouse.quality.documents import ingest_documents
from tillhouse.session import map_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables
from tillhouse.warehouse.catalog_updates import update_catalog
from tillhouse.warehouse.collections import DOCUMENT_TABLES, insert_documents


def _ingest_collections(
    spark: SparkSession, data_dir: str, settings: Settings, *collections: str
) -> DataFrame:
    run = settings.start_run(spark)
    raw_df = SourceTables(spark, data_dir).documents()
    validation_dfs = map_concurrently(
        spark, lambda name: ingest_documents(run, raw_df, name), collections
    )
    return union_batches(validation_dfs)


@job
def validate_product_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate raw product documents, store the valid ones, and report every invalid field."""
    return _ingest_collections(spark, data_dir, settings, "products").drop(
        "collection_name"
    )


@job
def validate_customer_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate raw customer documents, store the valid ones, and report every invalid field."""
    return _ingest_collections(spark, data_dir, settings, "customers").drop(
        "collection_name"
    )


@job
def validate_activity_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate raw page views and carts, store the valid ones, and report every invalid field."""
    return _ingest_collections(spark, data_dir, settings, "browsing_history", "carts")


@job
def load_documents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Insert the customer and product extracts into collections with unique keys and emails."""
    run = settings.start_run(spark)
    extracts = SourceTables(spark, data_dir).entities(*DOCUMENT_TABLES)

    def load_collection(collection: str) -> DataFrame:
        return insert_documents(run, collection, extracts[collection], settings.source)

    return union_batches(map_concurrently(spark, load_collection, extracts))


@job
def update_product_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the product extracts into the nested catalog, appending to each price history."""
    run = settings.start_run(spark)
    tables = SourceTables(spark, data_dir)
    return update_catalog(run, tables.catalog(), tables.products()).selectExpr(
        "product_key",
        "outcome",
        "product_name",
        "category",
        "brand",
        "price.current_price",
        "updated_at",
        "nvl(array_size(price.history), 0) AS history_length",
        "array_max(price.history.effective_date) AS last_effective_date",
        "nvl(array_size(reviews), 0) AS review_count",
    )


@job
def customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every address in the customer documents."""
    return documents.extract_customer_addresses(
        SourceTables(spark, data_dir).documents()
    )


@job
def favorite_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer document's name and favorite categories as a line of text."""
    return documents.favorite_categories(SourceTables(spark, data_dir).documents())


@job
def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested catalog into columns with dot-separated names, suitable for CSV export."""
    return flatten_columns(SourceTables(spark, data_dir).catalog())


@job
def product_review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog product with its price and excerpts of its first two reviews."""
    return documents.build_review_preview(SourceTables(spark, data_dir).catalog())


@job
def product_text_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank catalog products by relevance to the configured search terms."""
    return documents.search_products(
        SourceTables(spark, data_dir).catalog(), settings.search_words
    )
