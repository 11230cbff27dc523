"""Field definitions shared by the source extracts, staging tables and star schema."""

from tillhouse.schemas.declare import AMOUNT, PRICE, TIMESTAMP, Field


def id_field(name: str) -> Field:
    """Define a system-assigned numeric primary key."""
    return Field(name, "bigint", required=True, unique=True)


def natural_key(name: str) -> Field:
    """Define a natural key that identifies a customer, product or order across systems."""
    return Field(name, required=True, unique=True, max_length=50)


CREATED_AT = Field("created_at", TIMESTAMP, required=True)
UPDATED_AT = Field("updated_at", TIMESTAMP, required=True)
RECEIVED_AT = Field("received_at", TIMESTAMP)
IS_ACTIVE = Field("is_active", "boolean", default=True)
IS_RETURN = Field("is_return", "boolean", default=False)

CUSTOMER_FIELDS = (
    natural_key("customer_key"),
    Field("first_name", max_length=100),
    Field("last_name", max_length=100),
    Field("email", unique=True, max_length=255),
    Field("phone", max_length=20),
    CREATED_AT,
    UPDATED_AT,
    IS_ACTIVE,
)
PRODUCT_FIELDS = (
    natural_key("product_key"),
    Field("product_name", required=True, max_length=255),
    Field("description"),
    Field("category", max_length=100),
    Field("subcategory", max_length=100),
    Field("brand", max_length=100),
    Field("supplier", max_length=100),
    Field("unit_price", PRICE, required=True),
    Field("cost_price", PRICE),
    CREATED_AT,
    UPDATED_AT,
    IS_ACTIVE,
)
ADDRESS_FIELDS = (
    Field("country", max_length=100),
    Field("region", max_length=100),
    Field("state", max_length=100),
    Field("city", max_length=100),
    Field("postal_code", max_length=20),
)
ADDRESS_COLUMNS = tuple(field.name for field in ADDRESS_FIELDS)
ORDER_FIELDS = (
    Field("total_amount", AMOUNT, required=True),
    Field("discount_amount", AMOUNT, default=0),
    Field("tax_amount", AMOUNT, default=0),
    Field("shipping_amount", AMOUNT, default=0),
    Field("payment_method", max_length=50),
    Field("channel", max_length=50),
)
LINE_ITEM_FIELDS = (
    Field("quantity", "int", required=True),
    Field("unit_price", PRICE, required=True),
    Field("discount_amount", PRICE, default=0),
    Field("tax_amount", PRICE, default=0),
    Field("line_total", AMOUNT, required=True),
)
STOCK_LEVEL_FIELDS = (
    Field("quantity_on_hand", "int", required=True),
    Field("quantity_reserved", "int", default=0),
    Field("reorder_point", "int"),
    Field("reorder_quantity", "int"),
)
