"""Extract downloaded archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import convert
from tillhouse.functions.money import sum_money, null_to_zero, sum_or_zero
from tillhouse.ingest.metadata import ExtractResult, build_source_metadata
from tillhouse.operators.frames import with_labels, ensure_parallelism
from tillhouse.operators.joins import lookup
from tillhouse.run import Run
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.archives import unpack
from tillhouse.sources.landing import (
    FileSpec,
    decode,
    explode_file_records,
    summarize_files,
    select_files,
    with_format,
)

_MEMBER_KEY = ["archive_path", "member_name"]
# Ten integer digits, matching the order total. Amounts are only rounded after summing.
_CONTROL_AMOUNT_TYPE = "decimal(18,8)"


def _build_member_manifest(members_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return each member's status, plus the record count and control total for CSV members."""
    amount = convert(F.col("fields")["total_amount"], _CONTROL_AMOUNT_TYPE)
    totals_df = (
        explode_file_records(blocks_df)
        .groupBy(*_MEMBER_KEY)
        .agg(sum_money(amount).alias("amount"))
    )
    file_stats_df = lookup(
        summarize_files(blocks_df).select(*_MEMBER_KEY, "error", "record_count"),
        totals_df,
        _MEMBER_KEY,
    )
    status = F.expr("""CASE
            WHEN is_damaged OR error IS NOT NULL THEN 'failed'
            WHEN record_count IS NOT NULL THEN 'read'
            ELSE 'copied'
        END""")
    entries_df = members_df.select(
        *_MEMBER_KEY, "size_bytes", F.isnull("file_uri").alias("is_damaged")
    )
    return lookup(entries_df, file_stats_df, _MEMBER_KEY).select(
        *_MEMBER_KEY,
        "size_bytes",
        status.alias("status"),
        "record_count",
        F.when(status == "read", null_to_zero("amount")).alias("total_amount"),
    )


def extract_archives(
    run: Run, source_name: str, landing_df: DataFrame, specs: Sequence[FileSpec]
) -> ExtractResult:
    """Unpack a source's archives and save the records from their CSV members.

    A corrupt archive or member is marked as failed and does not stop the others.
    """
    archives_df = select_files(landing_df, specs)
    output_dir = run.batch_path(f"sources/{source_name}/members")
    members_df, archive_count = run_concurrently(
        run.spark, lambda: unpack(archives_df, output_dir), archives_df.count
    )
    csv_members_df = members_df.filter(F.lower("member_name").endswith(".csv")).dropna(
        subset="file_uri"
    )
    blocks_df = checkpoint(
        decode(
            with_format(ensure_parallelism(csv_members_df.drop("size_bytes")), "csv")
        )
    )

    records_df = explode_file_records(blocks_df).drop("format", "notation")
    manifest_df, _ = run_concurrently(
        run.spark,
        lambda: run.save(
            f"sources/{source_name}/manifest",
            _build_member_manifest(members_df, blocks_df),
        ),
        lambda: run.save(f"sources/{source_name}/records", records_df),
    )
    totals_df = manifest_df.agg(
        F.lit(archive_count).cast("bigint").alias("input_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        sum_or_zero("record_count").alias("record_count"),
    )
    metadata_df = build_source_metadata(
        with_labels(totals_df, source_name=source_name), run
    )
    return ExtractResult(
        manifest_df, run.save(f"sources/{source_name}/metadata", metadata_df, "json")
    )
