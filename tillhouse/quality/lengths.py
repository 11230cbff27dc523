"""Find strings that exceed their warehouse column's maximum length. Values are never truncated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import with_labels
from tillhouse.operators.rules import first_failure_reason, length_rules
from tillhouse.run import Run
from tillhouse.schemas.declare import Field, Table
from tillhouse.schemas.warehouse import STAGING_TABLES
from tillhouse.sinks.files import write_if_absent

_STAGING_LIMITS = {
    field.name: field.max_length
    for table in STAGING_TABLES.values()
    for field in table.fields
}


def find_length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per ID and column over its length limit, flagging whether it fits staging."""

    def build_stack_args(field: Field) -> str:
        length = f"length({field.name})"
        staging_limit = _STAGING_LIMITS.get(field.name, field.max_length)
        return (
            f"'{field.name}', {length}, {field.max_length}, {length} <= {staging_limit}"
        )

    stack_args = [build_stack_args(field) for field in table.fields if field.max_length]
    lengths_df = df.filter(
        first_failure_reason(length_rules(table)).isNotNull()
    ).selectExpr(
        f"{table.id_column} AS row_id",
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
        " AS (column_name, actual_length, max_length, fits_staging)",
    )
    return with_labels(
        lengths_df.filter("actual_length > max_length").distinct(),
        table_name=table.name,
    )


def write_by_length_outcome(run: Run, df: DataFrame, table: Table) -> None:
    """Write rows unchanged to the ``outcome=accepted`` and ``outcome=rejected`` partitions."""
    outcome = F.when(
        first_failure_reason(length_rules(table)).isNull(), "accepted"
    ).otherwise("rejected")
    path = run.batch_path(f"value_fit/{table.name}")
    write_if_absent(df.withColumn("outcome", outcome), path, partition_by=["outcome"])
