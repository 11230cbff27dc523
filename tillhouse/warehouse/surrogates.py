"""Surrogate id generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import number_rows


def with_surrogate_ids(
    new_df: DataFrame, max_id: int, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to ``new_df``, starting after ``max_id``, the highest id in use.

    ``order_by`` must uniquely identify each row so that ids are deterministic across retries.
    The output is sorted, which enables file skipping in later scans.
    """
    numbered_df = number_rows(new_df, order_by, id_column)
    return numbered_df.withColumn(id_column, F.col(id_column) + max_id)
