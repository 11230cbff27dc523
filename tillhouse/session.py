"""Spark session defaults, checkpointing to shared storage, and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SORTED_PARTITION_SIZE = "16m"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory. A cluster must configure one explicitly,
    because a node-local directory would not be accessible from the other nodes.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path inside the shared directory."""
    return f"{get_shared_dir(spark)}/tillhouse-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, as a checkpoint for iterative self-joins.

    A regular checkpoint inherits its plan's size estimate, and a join's estimate is the product of
    its inputs' estimates. After a dozen iterations that number has millions of digits and query
    planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_narrow_to_parquet(rows: DataFrame) -> DataFrame:
    """Apply ``checkpoint_to_parquet`` to a narrow aggregate, coalesced to one file per core.

    Shuffle partitions are sized for wide rows, so one file per partition would create small files.
    """
    return checkpoint_to_parquet(
        rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    )


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], arguments: Iterable[T]
) -> list[R]:
    """Call ``action`` on each argument concurrently, so independent Spark jobs share the cluster.

    Waits for all calls to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg)
            for arg in arguments
        ]
    return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def scoped_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sized_for_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the AQE advisory partition size, unless the session already sets it.

    Spark sizes a task by its compressed input. Rows that are sorted for a join, widened and sorted
    again for a partitioned write use more than ten times that size in memory.
    """
    if spark.conf.get(PARTITION_SIZE_KEY, None) is not None:
        yield
        return
    spark.conf.set(PARTITION_SIZE_KEY, SORTED_PARTITION_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(PARTITION_SIZE_KEY)
