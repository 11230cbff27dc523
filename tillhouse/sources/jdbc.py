"""Relational database access through Spark's JDBC data source."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tillhouse.session import is_local_mode

MAX_UPLOADS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark JDBC options, e.g. ``user`` and ``password``.

    ``connections`` limits how many tasks access the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return spark.read.format("jdbc").options(**{**defaults, **self.options})

    def writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        defaults = {
            "url": self.url,
            "batchsize": 10_000,
            "numPartitions": self.connections,
        }
        return df.write.format("jdbc").options(
            **{**defaults, **self.options}, dbtable=table
        )

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        dialects = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def execute(self, spark: SparkSession, statement: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            return connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()


def create_embedded_database(spark: SparkSession, folder: str) -> Database:
    """Configure a new embedded Derby database in ``folder`` for local trial runs.

    It runs in-process, needs no server and opens no port. Other processes cannot connect to it,
    so cluster runs require an external database.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "Executors cannot reach an embedded database; configure a database."
        )
    java_system = spark._jvm.java.lang.System
    java_system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Derby interprets a path starting with two slashes as a server address.
    path = re.sub(r"^file:(//[^/]*)?", "", folder)
    return Database(f"jdbc:derby:{path};create=true")


def read_query(
    spark: SparkSession, database: Database, query: str, partition_column: str
) -> DataFrame:
    """Read a query's result over parallel connections, range-partitioned by ``partition_column``.

    The first and last ranges are unbounded and the first includes nulls, so no rows are missed.
    """
    quoted_column = database.quote(spark, partition_column)
    subquery = f"({query}) selected"
    bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {subquery}"
    lower_bound, upper_bound = database.reader(spark).load(query=bounds_query).first()
    reader = database.reader(spark)
    if lower_bound is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=database.connections,
        )
    return reader.load(dbtable=subquery)


def read_table(
    spark: SparkSession, database: Database, table: str, partition_column: str
) -> DataFrame:
    """Read an entire table in parallel using ``read_query``."""
    return read_query(spark, database, f"SELECT * FROM {table}", partition_column)


def create_table(
    template_df: DataFrame, database: Database, table: str, key: str
) -> None:
    """Create an empty table with the schema of ``template_df`` and a unique ``key``, if absent."""
    spark = template_df.sparkSession
    try:
        database.writer(template_df.limit(0), table).save(mode="error")
    except AnalysisException as exc:
        if "already exists" not in str(exc):
            raise
    else:
        quoted_key = database.quote(spark, key)
        database.execute(
            spark, f"CREATE UNIQUE INDEX {table}_key ON {table} ({quoted_key})"
        )


def append_new_rows(df: DataFrame, database: Database, table: str, key: str) -> int:
    """Atomically insert rows with new keys into an existing table indexed on ``key``.

    Tasks commit independently, so a task retried after its commit would insert duplicates. Rows
    are therefore written to a staging table unique to this call, which is checked for duplicate
    keys, copied to the target in one transaction and dropped. Returns the number of rows inserted.
    """
    spark = df.sparkSession
    columns = ", ".join(database.quote(spark, name) for name in df.columns)
    key = database.quote(spark, key)
    for _ in range(MAX_UPLOADS):
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        database.writer(df.limit(0), staging_table).save(mode="error")
        try:
            database.writer(df, staging_table).save(mode="append")
            duplicate_count_query = f"SELECT COUNT(*) - COUNT(DISTINCT {key}) AS surplus FROM {staging_table}"
            if not database.reader(spark).load(query=duplicate_count_query).first()[0]:
                is_new = f"NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = u.{key})"
                new_rows_query = (
                    f"SELECT {columns} FROM {staging_table} u WHERE {is_new}"
                )
                return database.execute(
                    spark, f"INSERT INTO {table} ({columns}) {new_rows_query}"
                )
        finally:
            database.execute(spark, f"DROP TABLE {staging_table}")
    raise ValueError(f"The rows for {table} have null or repeated values in {key}.")
