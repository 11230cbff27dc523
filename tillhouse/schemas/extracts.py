"""Schemas of the raw source tables delivered by the shops and services.

Constraints define a valid row. Extracts are not assumed to satisfy them.
"""

from tillhouse.schemas import fields
from tillhouse.schemas.declare import PRICE, TIMESTAMP, Field, Table
from tillhouse.schemas.fields import (
    CREATED_AT,
    RECEIVED_AT,
    UPDATED_AT,
    natural_key,
    id_field,
)

CUSTOMERS = Table(
    "raw_customers", (id_field("customer_id"), *fields.CUSTOMER_FIELDS, RECEIVED_AT)
)
PRODUCTS = Table(
    "raw_products", (id_field("product_id"), *fields.PRODUCT_FIELDS, RECEIVED_AT)
)
LOCATIONS = Table(
    "raw_locations",
    (
        id_field("location_id"),
        *fields.ADDRESS_FIELDS,
        CREATED_AT,
        UPDATED_AT,
        RECEIVED_AT,
    ),
)
TRANSACTIONS = Table(
    "raw_transactions",
    (
        id_field("transaction_id"),
        natural_key("transaction_key"),
        Field("customer_id", "bigint", parent=CUSTOMERS.name),
        Field("location_id", "bigint", parent=LOCATIONS.name),
        *fields.ORDER_FIELDS,
        fields.IS_RETURN,
        CREATED_AT,
        RECEIVED_AT,
    ),
)
TRANSACTION_ITEMS = Table(
    "raw_transaction_items",
    (
        id_field("transaction_item_id"),
        Field("transaction_id", "bigint", parent=TRANSACTIONS.name),
        Field("product_id", "bigint", parent=PRODUCTS.name),
        *fields.LINE_ITEM_FIELDS,
        CREATED_AT,
    ),
)
INVENTORY = Table(
    "raw_inventory",
    (
        id_field("inventory_id"),
        Field("product_id", "bigint", parent=PRODUCTS.name),
        Field("location_id", "bigint", parent=LOCATIONS.name),
        Field("count_date", "date"),
        *fields.STOCK_LEVEL_FIELDS,
        CREATED_AT,
        UPDATED_AT,
    ),
)
VIEWS = Table(
    "browsing_history",
    (
        id_field("view_id"),
        Field("customer_key", required=True),
        Field("product_key", required=True),
        Field("viewed_at", TIMESTAMP, required=True),
        Field("session_id"),
        Field("device"),
        Field("os"),
        Field("browser"),
        Field("ip_address"),
        Field("referer"),
        Field("time_spent_seconds", "int"),
        Field("actions", f"array<struct<action_type:string,action_at:{TIMESTAMP}>>"),
        RECEIVED_AT,
    ),
)
CARTS = Table(
    "carts",
    (
        Field("cart_id", required=True, unique=True),
        Field("customer_key", required=True),
        Field("session_id"),
        Field("status", required=True),
        Field(
            "cart_items",
            "array<struct<product_key:string,quantity:int,price_at_add:double,"
            f"added_at:{TIMESTAMP}>>",
        ),
        CREATED_AT,
        Field("last_activity", TIMESTAMP),
        Field(
            "conversion_info",
            f"struct<converted_at:{TIMESTAMP},transaction_key:string>",
        ),
    ),
)
CATALOG = Table(
    "product_catalog",
    (
        natural_key("product_key"),
        Field("product_name", required=True),
        Field("description"),
        Field("category"),
        Field("subcategory"),
        Field("brand"),
        Field("attributes"),
        Field("images", "array<string>"),
        Field(
            "price",
            "struct<current_price:double,currency:string,"
            f"history:array<struct<price:double,effective_date:{TIMESTAMP}>>>",
        ),
        Field("inventory", "struct<quantity:int,warehouse_location:string>"),
        Field(
            "reviews",
            "array<struct<user_id:string,rating:int,review_text:string,"
            f"review_date:{TIMESTAMP},helpful_votes:int>>",
        ),
        CREATED_AT,
        Field("updated_at", TIMESTAMP),
    ),
)
DOCUMENTS = Table(
    "raw_documents",
    (
        id_field("doc_id"),
        Field("collection_name", required=True),
        Field("body"),
        RECEIVED_AT,
    ),
)
API_RESPONSES = Table(
    "api_responses",
    (
        id_field("response_id"),
        Field("source_name", required=True),
        Field("endpoint", required=True),
        Field("paging", required=True),
        Field("page_limit", "int", required=True),
        Field("page_token", required=True),
        Field("attempt", "int", required=True),
        Field("http_status", "int", required=True),
        Field("body"),
        Field("fetched_at", TIMESTAMP, required=True),
    ),
)
LANDED_FILES = Table(
    "landed_files",
    (
        Field("file_path", required=True, unique=True),
        Field("file_bytes", "binary", required=True),
        Field("modified_at", TIMESTAMP, required=True),
    ),
)
PRICE_LIST = Table(
    "price_list",
    (
        Field("product_key"),
        Field("product_name"),
        Field("description"),
        Field("supplier"),
        Field("article_code"),
        Field("cost_price", PRICE),
    ),
)

# The five entities in a shop's dataset, keyed by the names used in snapshot files.
ENTITIES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "locations": LOCATIONS,
    "transactions": TRANSACTIONS,
    "transaction_items": TRANSACTION_ITEMS,
}
BUSINESS_TABLES = (*ENTITIES.values(), INVENTORY, VIEWS, CARTS, CATALOG, DOCUMENTS)
SOURCE_SCHEMAS = {
    table.name: table for table in (*BUSINESS_TABLES, API_RESPONSES, LANDED_FILES)
}
