"""Generate random source tables from small pools of edge-case values.

All data is synthetic. The pools are deliberately small so that ties, duplicate keys and boundary
values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta

from tillhouse.schemas import extracts
from tillhouse.schemas.declare import Field, Table

EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "web",
        "Web",
        " web ",
        "in-store",
        "In  - Store",
        "unknown",
        "ALL",
        "007",
        "null",
    ),
    *(
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "a,b",
        "a|b",
        "it's",
        "tab\t",
    ),
    *(
        "É",
        "é",
        "é",
        "İ",
        "～",
        "😀",
        "x" * 20,
        "x" * 21,
        "😀" * 50,
        "y" * 51,
        "z" * 101,
    ),
)
SEARCH_TEXTS = (
    "Bamboo lantern",
    "BAMBOO-bamboo",
    "bamboos",
    "ébamboo",
    "𝐀bamboo",
    "waterproof_2",
    "",
)
AMOUNTS = (
    "0",
    "0.01",
    "-0.01",
    "0.05",
    "5.00",
    "19.99",
    "19.99",
    "-7.50",
    "500.00",
    "99999999.99",
)
COUNTS = (-2, 0, 1, 1, 1, 2, 3, 5, 40)
FLOATS = (
    2.675,
    1.005,
    0.0,
    -3.5,
    19.99,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
)
TIMESTAMPS = (
    *("2000-01-01", "2023-01-01", "2024-01-01", "2024-02-29 12:00", "2024-03-10 02:30"),
    *(
        "2024-11-03 01:30",
        "2025-01-01",
        "2025-10-01",
        "2025-12-02",
        "2025-12-25",
        "2026-01-01",
    ),
)
MICROSECOND = timedelta(microseconds=1)
TIME_INCREMENTS = tuple(
    timedelta(minutes=minutes) + jitter
    for minutes in (0, 0, 30, 60, 90)
    for jitter in (timedelta(0), timedelta(0), MICROSECOND, -MICROSECOND)
)
DAY = timedelta(days=1)
DELAYS = (
    timedelta(0),
    timedelta(hours=3),
    DAY,
    DAY,
    DAY + MICROSECOND,
    -MICROSECOND,
    90 * DAY,
)
JSON_VALUES = (
    "CUS-1",
    "",
    " é😀\n",
    7,
    7.0,
    7.5,
    True,
    None,
    [],
    ["a", 1, None, "a"],
    {},
    {"a": 1},
)
TABLE_ROW_COUNTS = {
    extracts.CUSTOMERS: 80,
    extracts.PRODUCTS: 40,
    extracts.LOCATIONS: 30,
    extracts.TRANSACTIONS: 500,
    extracts.TRANSACTION_ITEMS: 2500,
    extracts.INVENTORY: 400,
    extracts.VIEWS: 700,
    extracts.CARTS: 120,
    extracts.CATALOG: 25,
    extracts.DOCUMENTS: 150,
    extracts.API_RESPONSES: 100,
}


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self) -> datetime:
        return datetime.fromisoformat(self.pick(TIMESTAMPS)) + self.pick(
            TIME_INCREMENTS
        )

    def sometimes(self, value: object) -> object:
        return None if self.random.random() < 0.08 else value

    def few(self, factory) -> list:
        return [self.sometimes(factory()) for _ in range(self.random.randrange(5))]

    def skewed(self, size: int) -> int:
        """Return a random integer in ``[0, size + 3)``, heavily skewed toward low values."""
        return int(self.random.random() ** 3 * (size + 3))

    def nested(self, name: str) -> object:
        def generate_nullable_timestamp() -> object:
            return self.sometimes(self.moment())

        actions = ("view", "add_to_cart", "start_checkout", "ADD_TO_CART", None)
        factories = {
            "actions": lambda: {
                "action_type": self.pick(actions),
                "action_at": generate_nullable_timestamp(),
            },
            "cart_items": lambda: {
                "quantity": self.pick(COUNTS),
                "price_at_add": self.pick(FLOATS),
            },
            "reviews": lambda: {
                "rating": self.pick(COUNTS),
                "review_text": self.pick(EDGE_CASE_STRINGS) * 2,
            },
            "history": lambda: {
                "price": self.pick(FLOATS),
                "effective_date": generate_nullable_timestamp(),
            },
        }
        if name == "price":
            return {
                "current_price": self.pick((1.5, None)),
                "history": self.nested("history"),
            }
        if name == "conversion_info":
            return {"transaction_key": self.sometimes(f"K{self.skewed(500)}")}
        return self.few(factories[name]) if name in factories else None

    def body(self) -> str:
        def generate_object(*keys: str) -> dict:
            return {
                key: self.pick(JSON_VALUES)
                for key in keys
                if self.random.random() < 0.8
            }

        def generate_records(*keys: str) -> object:
            records = [
                self.pick((generate_object(*keys), *JSON_VALUES[-2:], 7))
                for _ in range(3)
            ]
            return self.pick((records, records, self.pick(JSON_VALUES)))

        document = generate_object("customer_key", "first_name", "last_name") | {
            "addresses": generate_records("type", "city", "country", "is_default"),
            "preferences": self.pick((generate_object("favorite_categories"), "none")),
            "data": generate_records("key", "name"),
            "meta": generate_object("total", "next_cursor"),
        }
        text = json.dumps(document, ensure_ascii=self.pick((True, False)))
        invalid_bodies = (
            text[:-1],
            f"{text} x",
            f"{text}{text}",
            "",
            "null",
            json.dumps(document["data"]),
        )
        return text if self.random.random() < 0.7 else self.pick(invalid_bodies)

    def value(self, field: Field) -> object:
        name = field.name
        if field.parent:
            return self.skewed(TABLE_ROW_COUNTS[extracts.SOURCE_SCHEMAS[field.parent]])
        if name.endswith("_key") or name == "session_id":
            return f"K{self.skewed(500 if name == 'transaction_key' else 25)}"
        values_by_name = {
            "status": ("active", "abandoned", "converted", "Active"),
            "collection_name": ("customers", "customers", "carts"),
            "http_status": (200, 200, 200, 500),
            "description": SEARCH_TEXTS,
            "quantity_on_hand": (*COUNTS, -(2**31), 2**31 - 1),
        }
        values_by_family = {
            "text": EDGE_CASE_STRINGS,
            "decimal": AMOUNTS,
            "integer": COUNTS,
            "boolean": (True, False),
        }
        if name == "body":
            return self.body()
        if name in values_by_name or field.family in values_by_family:
            return self.pick(values_by_name.get(name) or values_by_family[field.family])
        if field.family == "timestamp":
            return self.moment().date() if field.type == "date" else self.moment()
        return self.nested(name)

    def row(self, table: Table, row_id: int) -> dict:
        enforce_not_null = table not in (
            *extracts.ENTITIES.values(),
            extracts.INVENTORY,
        )
        row = {
            field.name: (
                value if enforce_not_null and field.required else self.sometimes(value)
            )
            for field in table.fields
            for value in [self.value(field)]
        }
        row[table.id_column] = (
            row_id if table.fields[0].family == "integer" else f"K{row_id}"
        )
        if "received_at" in row:
            event_time = row.get("viewed_at") or row.get("created_at") or self.moment()
            row["received_at"] = event_time + self.pick(DELAYS)
        return row

    def tables(self) -> dict[str, list[dict]]:
        tables = {}
        for table, row_count in TABLE_ROW_COUNTS.items():
            rows = [self.row(table, row_id) for row_id in range(row_count)]
            if table in (
                extracts.TRANSACTIONS,
                extracts.TRANSACTION_ITEMS,
                extracts.VIEWS,
            ):
                rows += [
                    rows[self.skewed(row_count - 3)] for _ in range(row_count // 4)
                ]
            self.random.shuffle(rows)
            tables[table.name] = rows
        return tables
