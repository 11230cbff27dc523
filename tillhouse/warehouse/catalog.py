"""Register stored tables in the Spark catalog so that analysts can query them in SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse import filesystem
from tillhouse.functions import quoted
from tillhouse.run import Run
from tillhouse.schemas.declare import Table
from tillhouse.schemas.warehouse import STAGING_TABLES, STAR_TABLES


@dataclass(frozen=True)
class Catalog:
    """Exposes an output directory's star schema and staging tables as two databases."""

    run: Run
    star: str = "retail"
    staging: str = "staging"

    def _location(self, path: str) -> str:
        """Return the fully qualified path as an escaped SQL string literal."""
        qualified_path = filesystem.qualify_path(self.run.spark, path)
        return "'" + qualified_path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def _declare(self, database: str, schema: Table) -> None:
        name = f"{quoted(database)}.{schema.name}"
        location = self._location(self.run.table(schema).location())
        if self.run.spark.catalog.tableExists(name):
            self.run.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.run.spark.sql(
                f"CREATE TABLE {name} ({schema.ddl}) USING parquet"
                f" OPTIONS (recursiveFileLookup true) LOCATION {location}"
            )

    def declare(self) -> None:
        """Register all tables, or update their locations after a load.

        The tables are external, so registering or dropping them does not modify any data.
        """
        for database, schemas in (
            (self.star, STAR_TABLES),
            (self.staging, STAGING_TABLES.values()),
        ):
            location = self._location(self.run.path(f"databases/{database}"))
            self.run.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
            )
            for schema in schemas:
                self._declare(database, schema)

    def sql(self, statement: str) -> DataFrame:
        """Execute a SQL statement. Star schema table names may be unqualified."""
        catalog = self.run.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.star)
        try:
            return self.run.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(previous_database)
