"""Read source tables from a folder that has one ``NAME.parquet`` file or subfolder per table."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import filesystem
from tillhouse.schemas import extracts
from tillhouse.schemas.declare import Table
from tillhouse.session import map_concurrently

# Extracts keyed by entity name, such as "customers" or "transaction_items".
type Dataset = Mapping[str, DataFrame]


@dataclass(frozen=True)
class SourceTables:
    """Lazy access to the source tables using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table.name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for validation and profiling."""
        return self.spark.read.parquet(self.path(name))

    def all_as_stored(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Read several tables with their inferred schemas, keyed by table name."""
        names = [table.name for table in tables]
        return dict(zip(names, map_concurrently(self.spark, self.as_stored, names)))

    def by_name(self, *tables: Table) -> dict[str, DataFrame]:
        """Read several tables with their declared schemas, keyed by table name."""
        return {table.name: self.read(table) for table in tables}

    def entities(self, *names: str) -> Dataset:
        """Read the given entities (all by default), keyed by entity name."""
        return {
            name: self.read(extracts.ENTITIES[name])
            for name in names or extracts.ENTITIES
        }

    def present_entities(self) -> Dataset:
        """Read the entities that exist in the folder, keyed by entity name."""
        return {
            name: self.read(table)
            for name, table in extracts.ENTITIES.items()
            if filesystem.exists(self.spark, self.path(table.name))
        }

    def customers(self) -> DataFrame:
        return self.read(extracts.CUSTOMERS)

    def products(self) -> DataFrame:
        return self.read(extracts.PRODUCTS)

    def locations(self) -> DataFrame:
        return self.read(extracts.LOCATIONS)

    def transactions(self) -> DataFrame:
        return self.read(extracts.TRANSACTIONS)

    def items(self) -> DataFrame:
        return self.read(extracts.TRANSACTION_ITEMS)

    def inventory(self) -> DataFrame:
        return self.read(extracts.INVENTORY)

    def views(self) -> DataFrame:
        return self.read(extracts.VIEWS)

    def carts(self) -> DataFrame:
        return self.read(extracts.CARTS)

    def catalog(self) -> DataFrame:
        return self.read(extracts.CATALOG)

    def documents(self) -> DataFrame:
        return self.read(extracts.DOCUMENTS)
