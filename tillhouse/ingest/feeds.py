"""Extract API feeds from a response log. Only completed feeds produce records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, sum_or_zero
from tillhouse.functions.text import to_path_segment
from tillhouse.ingest.metadata import build_source_metadata, with_batch_metadata
from tillhouse.operators.flatten import json_leaves
from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import lookup
from tillhouse.run import Run
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sinks.files import write_if_absent
from tillhouse.sinks.grouped_csv import write_csv_per_group
from tillhouse.sources.envelopes import Envelope, filter_successful
from tillhouse.sources.feeds import (
    COUNTED_FEED_KEY,
    MAX_ATTEMPTS,
    get_completed_feed_records,
    resolve_counted_feeds,
    resolve_cursor_feeds,
)


def extract_offset_and_page_feeds(
    run: Run,
    responses_df: DataFrame,
    envelope: Envelope,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Save each completed offset- or page-based feed as CSV, and return metadata for all feeds."""
    outcomes_df, pages_df = resolve_counted_feeds(responses_df, envelope, max_attempts)
    records_df = checkpoint(
        get_completed_feed_records(responses_df, pages_df, envelope)
    )
    layouts_df = write_csv_per_group(
        records_df, COUNTED_FEED_KEY, run.batch_path("feeds/counted/records")
    )
    metadata_df = lookup(outcomes_df.drop("total"), layouts_df, COUNTED_FEED_KEY)
    metadata_df = with_batch_metadata(
        metadata_df.withColumn("record_count", null_to_zero("record_count")), run
    )
    return run.save("feeds/counted/metadata", metadata_df, "json")


def extract_cursor_feeds(
    run: Run,
    responses_df: DataFrame,
    envelope: Envelope,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Save each completed cursor feed's records, and return the numbered pages of all feeds."""
    pages_df = resolve_cursor_feeds(responses_df, envelope, max_attempts).pages
    run.save(
        "feeds/cursor/records",
        get_completed_feed_records(responses_df, pages_df, envelope),
    )
    return pages_df


def extract_services(
    run: Run,
    responses_df: DataFrame,
    envelope: Envelope,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Save all completed feeds, partitioned by source, and return metadata for each source.

    An endpoint counts as failed if any of its feeds is incomplete, or if it has no feeds.
    """
    feed_results = run_concurrently(
        run.spark,
        lambda: resolve_counted_feeds(responses_df, envelope, max_attempts),
        lambda: resolve_cursor_feeds(responses_df, envelope, max_attempts),
    )
    pages_df = checkpoint(union_batches(result.pages for result in feed_results))
    records_df = get_completed_feed_records(responses_df, pages_df, envelope)
    rebalanced_df = records_df.withColumn(
        "source", to_path_segment("source_name")
    ).hint("rebalance", "source")
    write_if_absent(
        rebalanced_df, run.batch_path("services/records"), partition_by=["source"]
    )

    endpoint_key = ["source_name", "endpoint"]
    endpoint_dfs = [
        responses_df.select(*endpoint_key),
        pages_df.filter("status = 'completed'").select(*endpoint_key, "record_count"),
        *(result.outcomes.select(*endpoint_key, "status") for result in feed_results),
    ]
    totals_df = (
        union_batches(endpoint_dfs)
        .groupBy(*endpoint_key)
        .agg(
            F.expr("bool_and(status = 'completed') AS is_whole"),
            F.sum("record_count").alias("n"),
        )
        .groupBy("source_name")
        .agg(
            F.count("*").alias("input_count"),
            F.expr("count_if(is_whole IS NOT TRUE) AS failed_count"),
            sum_or_zero("n").alias("record_count"),
        )
    )
    return build_source_metadata(totals_df, run)


def flatten_records(run: Run, responses_df: DataFrame, envelope: Envelope) -> DataFrame:
    """Save a wide table per endpoint with a column per field path, and return the leaf values."""
    bodies_df = filter_successful(responses_df).select(
        "endpoint", "response_id", "body"
    )
    records_df = checkpoint(json_leaves(bodies_df, "body", envelope.records_path))
    wide_df = records_df.selectExpr(
        "* EXCEPT (leaves)", "map_from_arrays(leaves.field, leaves.text) fields"
    )
    write_csv_per_group(wide_df, ["endpoint"], run.batch_path("feeds/flattened"))
    return records_df.select("response_id", "position", F.inline("leaves")).selectExpr(
        "* EXCEPT (text)",
        "IF(kind = 'number', NULL, text) AS text_value",
        "IF(kind = 'number', double(text), NULL) AS number_value",
    )
