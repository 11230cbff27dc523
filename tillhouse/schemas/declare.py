"""Types for defining table schemas. One definition drives reading, validation and loading."""

from dataclasses import dataclass, replace

TIMESTAMP = "timestamp_ntz"
PRICE = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
TOTAL = "decimal(22,2)"

_FAMILIES = {
    "tinyint": "integer",
    "smallint": "integer",
    "int": "integer",
    "bigint": "integer",
    "decimal": "decimal",
    "float": "decimal",
    "double": "decimal",
    "string": "text",
    "boolean": "boolean",
    "date": "timestamp",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
}
NUMERIC_FAMILIES = ("integer", "decimal")


def type_family(type_name: str) -> str:
    """Map a Spark type name to integer, decimal, text, boolean, timestamp or other."""
    return _FAMILIES.get(type_name.split("(")[0], "other")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` applies only when the column is missing from the input; it never replaces a null.
    ``parent`` makes this column a foreign key to the first column of the named table.
    """

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: bool | int | None = None
    parent: str | None = None

    @property
    def family(self) -> str:
        return type_family(self.type)


@dataclass(frozen=True)
class Table:
    """A table definition: a name and an ordered list of fields.

    ``merge_key`` is set for tables that are loaded by upsert. An append-only table is
    partitioned by the month of its ``dated_by`` column, if set.
    """

    name: str
    fields: tuple[Field, ...]
    merge_key: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The name of the first column, which identifies a row."""
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def without(self, *names: str) -> "Table":
        """Return a copy of this definition without the named fields."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in names)
        )
