"""Atomic, exactly-once publishing of output directories.

Output is written to a hidden directory and renamed on completion. An existing output directory is
therefore complete, a retry is a no-op, and nothing ever needs to be overwritten or deleted.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import filesystem
from tillhouse.formats import get_compression_options, get_format_options


def publish_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn`` on a hidden directory and rename it to ``path``, unless ``path`` exists."""
    if filesystem.exists(spark, path):
        return
    temp_path = posixpath.join(posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}")
    write_fn(temp_path)
    filesystem.move(spark, temp_path, path)


def write_if_absent(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write ``df`` as CSV with a header, JSON Lines or Parquet, unless ``path`` exists."""
    options = get_format_options(file_format) | get_compression_options(
        file_format, compression
    )
    writer = df.write.format(file_format).options(**options)
    publish_atomically(df.sparkSession, path, writer.partitionBy(*partition_by).save)
