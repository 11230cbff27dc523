"""Extraction metadata recorded for each source and run."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.run import Run


class ExtractResult(NamedTuple):
    """Extraction output: ``details`` has one row per input and ``metadata`` one row per source."""

    details: DataFrame
    metadata: DataFrame


def with_batch_metadata(sources_df: DataFrame, run: Run) -> DataFrame:
    """Add the run timestamp and a batch ID that is unique per ``source_name`` and run."""
    batch_id = F.md5(F.concat("source_name", F.lit(f"_{run.batch_id}")))
    return sources_df.withColumns({"extraction_date": run.time, "batch_id": batch_id})


def build_source_metadata(totals_df: DataFrame, run: Run) -> DataFrame:
    """Add batch metadata and a status derived from ``input_count`` and ``failed_count``."""
    status = F.expr("""CASE
            WHEN input_count = 0 THEN 'warning'
            WHEN failed_count > 0 THEN 'completed_with_errors'
            ELSE 'completed'
        END""")
    return with_batch_metadata(totals_df.withColumn("status", status), run)
