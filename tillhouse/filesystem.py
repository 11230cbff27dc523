"""Directory operations on the Hadoop file system configured for the Spark session."""

import posixpath
from urllib.parse import quote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a URI, percent-encoded so PyArrow can open it inside a task."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return quote(fs.makeQualified(hadoop_path).toUri().toString(), safe="%/:@").rstrip(
        "/"
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` visible to Spark readers, or [] if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_marker_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the names in ``folder`` that start with ``prefix``, with the prefix removed."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    return [
        status.getPath().getName()[len(prefix) :]
        for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    make_directory(spark, posixpath.dirname(target))
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")
