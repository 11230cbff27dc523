"""Column expressions shared by the jobs. All of them are built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in ``select`` and SQL."""
    return "`" + name.replace("`", "``") + "`"
