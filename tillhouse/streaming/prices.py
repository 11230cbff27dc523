"""Streaming job that maintains cost prices from supplier price lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import rules
from tillhouse.operators.frames import (
    conform_to_schema,
    ensure_parallelism,
    union_batches,
)
from tillhouse.run import Run
from tillhouse.schemas.declare import PRICE, TIMESTAMP, Field, Table
from tillhouse.schemas.extracts import PRICE_LIST
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources import landing
from tillhouse.sources.landing import FileSpec
from tillhouse.streaming.queries import start_query

SUPPLIER_PRICES = Table(
    "supplier_prices",
    (
        Field("product_key", required=True),
        Field("cost_price", PRICE, required=True),
        Field("file_path"),
        Field("modified_at", TIMESTAMP),
        Field("record_count", "bigint", default=1),
    ),
    merge_key=("product_key",),
)
REJECTED_PRICES = Table(
    "quarantine/supplier_prices",
    (
        Field("file_path"),
        Field("record_number", "bigint"),
        Field("fields", "map<string,string>"),
        Field("reason"),
    ),
)


def _validate_offers(blocks: DataFrame) -> DataFrame:
    records = landing.with_typed_fields(
        landing.explode_file_records(blocks), PRICE_LIST.fields
    )
    validation_rules = {
        **landing.build_conversion_rules(PRICE_LIST.fields),
        **rules.required_rules(SUPPLIER_PRICES),
        "negative_cost_price": F.expr("try_cast(fields['cost_price'] AS DOUBLE) < 0"),
    }
    return rules.apply_rules(records, validation_rules)


def _get_latest_offers(offers: DataFrame) -> DataFrame:
    """Return the lowest price in each product's latest price list.

    The result can be re-aggregated with new offers, so arrival order does not matter.
    """
    latest = F.max(
        F.struct("modified_at", "file_path", F.negative("cost_price").alias("saving"))
    )
    return offers.groupBy("product_key").agg(
        F.negative(latest["saving"]).alias("cost_price"),
        latest["file_path"].alias("file_path"),
        latest["modified_at"].alias("modified_at"),
        F.sum("record_count").alias("record_count"),
    )


def start_supplier_prices(
    run: Run, files: DataFrame, specs: Sequence[FileSpec]
) -> list[StreamingQuery]:
    """Maintain ``supplier_prices`` from a stream of landed files, which may arrive out of order.

    Unreadable files and records without a key or a valid price are quarantined.
    """
    target = run.table(SUPPLIER_PRICES)
    quarantine = run.table(REJECTED_PRICES)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        blocks = checkpoint(
            landing.decode(ensure_parallelism(batch_df), keep_malformed=True)
        )
        validated = _validate_offers(blocks)
        offers = conform_to_schema(rules.filter_accepted(validated), SUPPLIER_PRICES)
        existing = target.rows_for(offers)
        file_summaries = landing.summarize_files(blocks).withColumnRenamed(
            "error", "reason"
        )
        run_concurrently(
            run.spark,
            lambda: target.upsert(
                _get_latest_offers(offers.unionByName(existing)), batch_id
            ),
            lambda: quarantine.append(
                rules.filter_rejected(union_batches([validated, file_summaries])),
                batch_id,
            ),
        )

    return [
        start_query(
            run, SUPPLIER_PRICES.name, landing.select_files(files, specs), process_batch
        )
    ]
