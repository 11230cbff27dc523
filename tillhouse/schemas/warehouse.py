"""Table definitions for staging, the star schema and the flat document collections."""

from collections.abc import Iterable
from dataclasses import replace

from tillhouse.schemas import fields
from tillhouse.schemas.declare import AMOUNT, TIMESTAMP, Field, Table
from tillhouse.schemas.fields import CREATED_AT, UPDATED_AT, natural_key, id_field

# The row's ID in its source system, used as a tiebreaker and for lineage back to the extract.
SOURCE_ID = Field("source_id", "bigint")
SOURCE_BATCH_FIELDS = (Field("source", max_length=50), Field("batch_id", max_length=50))
LINEAGE_FIELDS = (*SOURCE_BATCH_FIELDS, Field("processed_at", TIMESTAMP))
INSERTED_BATCH = Field("inserted_batch")
UPDATED_BATCH = Field("updated_batch")


def _build_staging_table(
    name: str, required_columns: set[str], data_fields: Iterable[Field]
) -> Table:
    """Define a staging table for raw rows: no defaults or uniqueness, and few required fields."""
    relaxed_fields = (
        replace(
            field, required=field.name in required_columns, unique=False, default=None
        )
        for field in data_fields
    )
    return Table(name, (*relaxed_fields, SOURCE_ID, *LINEAGE_FIELDS))


STG_CUSTOMER = _build_staging_table(
    "stg_customer",
    {"customer_key"},
    (
        natural_key("customer_key"),
        Field("first_name", max_length=100),
        Field("last_name", max_length=100),
        Field("email", max_length=255),
        Field("phone", max_length=50),
        Field("address_line1", max_length=255),
        Field("address_line2", max_length=255),
        Field("city", max_length=100),
        Field("state", max_length=100),
        Field("postal_code", max_length=20),
        Field("country", max_length=100),
        Field("create_date", TIMESTAMP),
        Field("update_date", TIMESTAMP),
        fields.IS_ACTIVE,
    ),
)
STG_PRODUCT = _build_staging_table(
    "stg_product",
    {"product_key", "product_name"},
    (*fields.PRODUCT_FIELDS, Field("attributes")),
)
STG_TRANSACTION = _build_staging_table(
    "stg_transaction",
    {"transaction_key"},
    (
        natural_key("transaction_key"),
        Field("transaction_date", TIMESTAMP),
        natural_key("customer_key"),
        *fields.ADDRESS_FIELDS,
        *fields.ORDER_FIELDS,
        fields.IS_RETURN,
        fields.RECEIVED_AT,
        Field("source_customer_id", "bigint"),
        Field("source_location_id", "bigint"),
    ),
)
STG_TRANSACTION_ITEM = _build_staging_table(
    "stg_transaction_item",
    {"transaction_key", "product_key"},
    (
        natural_key("transaction_key"),
        natural_key("product_key"),
        *fields.LINE_ITEM_FIELDS,
        CREATED_AT,
        Field("source_transaction_id", "bigint"),
    ),
)
STG_TILL_SALE = Table(
    "stg_till_sale",
    (
        Field("file_path"),
        Field("transaction_key", required=True),
        Field("transaction_date", TIMESTAMP),
        Field("customer_key"),
        Field("postal_code"),
        Field("total_amount", AMOUNT),
        Field("discount_amount", AMOUNT, default=0),
        Field("channel"),
        fields.IS_RETURN,
        *LINEAGE_FIELDS,
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        id_field("customer_id"),
        *fields.CUSTOMER_FIELDS,
        SOURCE_ID,
        INSERTED_BATCH,
        UPDATED_BATCH,
    ),
    merge_key=("customer_key",),
)
DIM_PRODUCT = Table(
    "dim_product",
    (
        id_field("product_id"),
        *fields.PRODUCT_FIELDS,
        SOURCE_ID,
        INSERTED_BATCH,
        UPDATED_BATCH,
    ),
    merge_key=("product_key",),
)
DIM_LOCATION = Table(
    "dim_location",
    (
        id_field("location_id"),
        *fields.ADDRESS_FIELDS,
        CREATED_AT,
        UPDATED_AT,
        INSERTED_BATCH,
    ),
    merge_key=fields.ADDRESS_COLUMNS,
)
DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", "int", required=True, unique=True),
        Field("full_date", "date", required=True),
        Field("day_of_week", "int", required=True),
        Field("day_name", required=True, max_length=10),
        Field("day_of_month", "int", required=True),
        Field("day_of_year", "int", required=True),
        Field("week_of_year", "int", required=True),
        Field("month_number", "int", required=True),
        Field("month_name", required=True, max_length=10),
        Field("quarter", "int", required=True),
        Field("year", "int", required=True),
        Field("is_weekend", "boolean", required=True),
        Field("is_holiday", "boolean", required=True, default=False),
        Field("holiday_name", max_length=100),
    ),
)
FACT_TRANSACTION = Table(
    "fact_transaction",
    (
        id_field("transaction_id"),
        natural_key("transaction_key"),
        Field("customer_id", "bigint", parent=DIM_CUSTOMER.name),
        Field("date_id", "int", parent=DIM_DATE.name),
        Field("location_id", "bigint", parent=DIM_LOCATION.name),
        *fields.ORDER_FIELDS,
        Field("transaction_time"),
        fields.IS_RETURN,
        CREATED_AT,
        Field("source"),
        SOURCE_ID,
    ),
    dated_by=CREATED_AT.name,
)
FACT_TRANSACTION_ITEM = Table(
    "fact_transaction_item",
    (
        id_field("transaction_item_id"),
        Field("transaction_id", "bigint", parent=FACT_TRANSACTION.name),
        Field("product_id", "bigint", parent=DIM_PRODUCT.name),
        *fields.LINE_ITEM_FIELDS,
        CREATED_AT,
        SOURCE_ID,
    ),
    dated_by=CREATED_AT.name,
)
FACT_INVENTORY = Table(
    "fact_inventory",
    (
        id_field("inventory_id"),
        Field("product_id", "bigint", parent=DIM_PRODUCT.name),
        Field("date_id", "int", parent=DIM_DATE.name),
        Field("location_id", "bigint", parent=DIM_LOCATION.name),
        *fields.STOCK_LEVEL_FIELDS,
        Field("quantity_available", "bigint"),
        CREATED_AT,
        UPDATED_AT,
    ),
    merge_key=("product_id", "location_id", "date_id"),
)

IMPORTED_AT = Field("imported_at", TIMESTAMP)
DOC_CUSTOMERS = Table(
    "doc_customers",
    (SOURCE_ID, *fields.CUSTOMER_FIELDS, *SOURCE_BATCH_FIELDS, IMPORTED_AT),
)
DOC_PRODUCTS = Table(
    "doc_products",
    (SOURCE_ID, *fields.PRODUCT_FIELDS, *SOURCE_BATCH_FIELDS, IMPORTED_AT),
)

STAGING_TABLES = {
    "customers": STG_CUSTOMER,
    "products": STG_PRODUCT,
    "transactions": STG_TRANSACTION,
    "transaction_items": STG_TRANSACTION_ITEM,
}
# The target dimension or fact table for each entity.
TARGET_TABLES = {
    "customers": DIM_CUSTOMER,
    "products": DIM_PRODUCT,
    "locations": DIM_LOCATION,
    "transactions": FACT_TRANSACTION,
    "transaction_items": FACT_TRANSACTION_ITEM,
}
STAR_TABLES = (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_LOCATION,
    DIM_DATE,
    FACT_TRANSACTION,
    FACT_TRANSACTION_ITEM,
    FACT_INVENTORY,
)
