"""Nested schemas for the four document collections. Additional fields are allowed."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Shape:
    """The schema of a JSON value: its type and constraints."""

    kind: str
    required: bool = False
    choices: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    members: Mapping[str, "Shape"] = field(default_factory=dict)
    element: "Shape | None" = None


TEXT = Shape("string")
FLAG = Shape("boolean")
NUMBER = Shape("number")
INT = Shape("int", bounds=(-(2**31), 2**31 - 1))
DATE = Shape("date")


def required(schema: Shape) -> Shape:
    """Return a copy of the schema marked as required in its parent object."""
    return replace(schema, required=True)


def one_of(*choices: str) -> Shape:
    """Return a string enum schema that allows only the given values."""
    return replace(TEXT, choices=choices)


def record(**members: Shape) -> Shape:
    """Return an object schema with the given members."""
    return Shape("object", members=members)


def list_of(element: Shape) -> Shape:
    """Return an array schema with the given element schema."""
    return Shape("array", element=element)


PRODUCT = record(
    product_key=required(TEXT),
    product_name=required(TEXT),
    description=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    attributes=record(),
    images=list_of(TEXT),
    price=record(
        current=required(NUMBER),
        currency=TEXT,
        history=list_of(record(price=required(NUMBER), effective_date=required(DATE))),
    ),
    inventory=record(quantity=INT, warehouse_location=TEXT),
    reviews=list_of(
        record(
            user_id=required(TEXT),
            rating=required(replace(INT, bounds=(1, 5))),
            review_text=TEXT,
            review_date=required(DATE),
            helpful_votes=INT,
        )
    ),
    created_at=required(DATE),
    updated_at=DATE,
    source=TEXT,
)
CUSTOMER = record(
    customer_key=required(TEXT),
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    contact=record(phone=TEXT, alternative_email=TEXT),
    addresses=list_of(
        record(
            type=required(one_of("billing", "shipping", "both")),
            is_default=FLAG,
            address_line1=required(TEXT),
            address_line2=TEXT,
            city=required(TEXT),
            state=TEXT,
            postal_code=TEXT,
            country=required(TEXT),
        )
    ),
    preferences=record(
        communication_preferences=record(email_subscribed=FLAG, sms_subscribed=FLAG),
        favorite_categories=list_of(TEXT),
    ),
    demographics=record(birth_date=DATE, gender=TEXT, income_bracket=TEXT),
    profile=record(profile_picture=TEXT, bio=TEXT),
    created_at=required(DATE),
    updated_at=DATE,
    source=TEXT,
    is_active=FLAG,
)
PAGE_VIEW = record(
    customer_key=required(TEXT),
    product_key=required(TEXT),
    timestamp=required(DATE),
    session_id=TEXT,
    device=TEXT,
    os=TEXT,
    browser=TEXT,
    ip_address=TEXT,
    referer=TEXT,
    time_spent_seconds=INT,
    actions=list_of(
        record(
            action_type=one_of(
                "view",
                "add_to_cart",
                "add_to_wishlist",
                "remove_from_cart",
                "start_checkout",
            ),
            timestamp=DATE,
        )
    ),
)
CART = record(
    cart_id=required(TEXT),
    customer_key=required(TEXT),
    session_id=TEXT,
    status=required(one_of("active", "abandoned", "converted", "merged")),
    items=list_of(
        record(
            product_key=required(TEXT),
            quantity=required(INT),
            price_at_add=NUMBER,
            added_at=required(DATE),
        )
    ),
    created_at=required(DATE),
    last_activity=DATE,
    conversion_info=record(converted_at=DATE, transaction_key=TEXT),
)

COLLECTIONS = {
    "products": PRODUCT,
    "customers": CUSTOMER,
    "browsing_history": PAGE_VIEW,
    "carts": CART,
}
