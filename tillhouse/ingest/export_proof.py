"""Control totals for verifying that an exported table round-trips unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import quoted
from tillhouse.functions.money import sum_money, sum_or_zero
from tillhouse.operators.profiles import columns_by_family
from tillhouse.schemas.declare import TOTAL

CONTROL_AMOUNT_COLUMNS = {
    "products": "unit_price",
    "transactions": "total_amount",
    "transaction_items": "line_total",
}


def compute_control_totals(df: DataFrame, entity: str) -> DataFrame:
    """Return one row of control totals that detect lost rows, nulls, characters or precision."""
    null_exprs = (f"int({quoted(name)} IS NULL)" for name in df.columns)
    length_exprs = (
        f"coalesce(length({quoted(name)}), 0L)"
        for name in columns_by_family(df, ["text"])
    )
    amount = (
        sum_money(CONTROL_AMOUNT_COLUMNS[entity])
        if entity in CONTROL_AMOUNT_COLUMNS
        else F.lit(None)
    )
    return df.agg(
        F.count("*").alias("row_count"),
        sum_or_zero(F.expr(" + ".join(null_exprs))).alias("null_cells"),
        sum_or_zero(F.expr(" + ".join(["0L", *length_exprs]))).alias("text_chars"),
        amount.cast(TOTAL).alias("amount"),
        F.max("created_at").alias("latest_created"),
    )
