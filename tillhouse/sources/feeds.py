"""Reconstruct paginated feeds of any length from a response log, processing all feeds together.

A client would paginate through each feed sequentially. This module derives the same result with
aggregations and joins, so a feed is never collected into a single task.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import is_object
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.chains import chain_positions
from tillhouse.operators.joins import lookup, anti_join, skew_join
from tillhouse.operators.ranking import first_per_key
from tillhouse.session import checkpoint
from tillhouse.sources.envelopes import (
    Envelope,
    parse_envelopes,
    filter_successful,
    explode_records_as_text,
)

MAX_ATTEMPTS = 4
COUNTED_PAGING_MODES = ("offset", "page", "single")
CURSOR_FEED_KEY = ["source_name", "endpoint"]
COUNTED_FEED_KEY = [*CURSOR_FEED_KEY, "paging", "page_limit"]


class FeedResults(NamedTuple):
    """``outcomes`` has a ``status`` for each feed. ``pages`` has the valid pages that were read,
    each with its feed key, ``page_number``, ``response_id``, ``record_count`` and feed status.
    """

    outcomes: DataFrame
    pages: DataFrame


def _parse_first_successful_responses(
    responses_df: DataFrame, feed_key: list[str], envelope: Envelope, max_attempts: int
) -> DataFrame:
    """Extract metadata from each request's first successful response without shuffling bodies."""
    successful_df = filter_successful(responses_df).filter(
        F.col("attempt") <= max_attempts
    )
    metadata_df = parse_envelopes(successful_df, envelope).select(
        *feed_key,
        "page_token",
        "response_id",
        "total",
        is_object("document").alias("is_object"),
        F.isnotnull("records").alias("has_records"),
        null_to_zero(F.array_size("records")).cast("bigint").alias("record_count"),
        empty_to_null(F.col("cursor").cast("string")).alias("next_token"),
    )
    return first_per_key(metadata_df, [*feed_key, "page_token"], ["response_id"])


def _assign_page_numbers(metadata_df: DataFrame) -> DataFrame:
    """Keep responses with a valid body and page token, and add a one-based ``page_number``."""
    token_sql = "try_cast(page_token AS BIGINT)"
    page_number = F.expr(f"""CASE
            WHEN paging = 'single' THEN IF(page_token = '', 1, NULL)
            WHEN string({token_sql}) != page_token THEN NULL
            WHEN paging = 'page' THEN {token_sql}
            WHEN {token_sql} % page_limit = 0 THEN try_add({token_sql} DIV page_limit, 1)
        END""")
    valid_df = metadata_df.filter("is_object OR has_records")
    numbered_df = valid_df.withColumn("page_number", page_number).filter(
        "page_number >= 1"
    )
    return numbered_df.select(
        *COUNTED_FEED_KEY, "page_number", "response_id", "record_count", "total"
    )


def resolve_counted_feeds(
    responses_df: DataFrame, envelope: Envelope, max_attempts: int = MAX_ATTEMPTS
) -> FeedResults:
    """Resolve feeds that use offset pagination, page-number pagination or no pagination.

    Once a feed reports a total, that first total determines its last page. Until then, the feed
    ends at a page whose record count differs from the page limit. The status is 'completed' if no
    page is missing up to the last page, and 'error' otherwise. Outcomes also include
    ``pages_read`` and the effective ``total``.
    """
    feed_key = COUNTED_FEED_KEY
    responses_df = responses_df.filter(
        F.col("paging").isin(*COUNTED_PAGING_MODES) & (F.col("page_limit") > 0)
    )
    pages_df = checkpoint(
        _assign_page_numbers(
            _parse_first_successful_responses(
                responses_df, feed_key, envelope, max_attempts
            )
        )
    )

    first_totals_df = first_per_key(
        pages_df.selectExpr(*feed_key, "page_number AS since", "total").dropna(),
        feed_key,
        ["since"],
    )
    is_last_page = F.expr("""CASE
            WHEN paging = 'single' THEN true
            WHEN page_number >= since THEN try_multiply(page_number, page_limit) >= total
            ELSE record_count != page_limit
        END""")
    end_pages_df = lookup(pages_df.drop("total"), first_totals_df, feed_key).select(
        *feed_key,
        "since",
        "total",
        F.when(is_last_page, F.col("page_number")).alias("end"),
    )
    first_pages_df = responses_df.selectExpr(*feed_key, "1L AS page_number").distinct()
    expected_pages_df = first_pages_df.union(
        pages_df.selectExpr(*feed_key, "try_add(page_number, 1)")
    )
    gaps_df = anti_join(expected_pages_df, pages_df, ["page_number", *feed_key])
    outcomes_df = checkpoint(
        end_pages_df.unionByName(
            gaps_df.withColumnRenamed("page_number", "gap"), allowMissingColumns=True
        )
        .groupBy(*feed_key)
        .agg(
            F.expr("IF(min(end) < min(gap), 'completed', 'error') AS status"),
            F.expr("least(min(end), min(gap) - 1) AS pages_read"),
            F.expr("IF(min(since) < min(gap), min(total), NULL) AS total"),
        )
    )
    visited_df = lookup(pages_df.drop("total"), outcomes_df, feed_key).filter(
        "page_number <= pages_read"
    )
    return FeedResults(outcomes_df, visited_df.drop("pages_read", "total"))


def resolve_cursor_feeds(
    responses_df: DataFrame, envelope: Envelope, max_attempts: int = MAX_ATTEMPTS
) -> FeedResults:
    """Resolve feeds that use cursor pagination, starting from the empty page token.

    The status is 'completed' if a page has no next cursor, 'loop' if a cursor points to an
    earlier page, and 'error' if a cursor points to a missing or invalid page.
    """
    feed_key = CURSOR_FEED_KEY
    responses_df = responses_df.filter("paging = 'cursor'")
    valid_df = checkpoint(
        _parse_first_successful_responses(
            responses_df, feed_key, envelope, max_attempts
        ).filter("is_object")
    )
    successors_df = valid_df.selectExpr(
        *feed_key, "page_token AS next_token", "response_id AS successor"
    )
    linked_df = lookup(valid_df, successors_df, ["next_token", *feed_key])
    positions_df = chain_positions(
        linked_df.selectExpr(
            "response_id AS node", "successor", "page_token = '' AS is_start"
        )
    )
    visited_df = checkpoint(
        linked_df.join(positions_df.toDF("response_id", "page_number"), "response_id")
    )

    final_status = F.when(F.isnull("next_token"), "completed").when(
        F.isnotnull("successor"), "loop"
    )
    statuses_df = visited_df.groupBy(*feed_key).agg(
        F.max_by(final_status, "page_number").alias("status")
    )
    outcomes_df = lookup(
        responses_df.select(*feed_key).distinct(), statuses_df, feed_key
    ).fillna({"status": "error"})
    pages_df = visited_df.select(
        *feed_key, "page_number", "response_id", "record_count"
    )
    return FeedResults(
        outcomes_df, lookup(pages_df, statuses_df, feed_key).fillna({"status": "error"})
    )


def get_completed_feed_records(
    responses_df: DataFrame, pages_df: DataFrame, envelope: Envelope
) -> DataFrame:
    """Return completed feeds' records: feed key, ``page_number``, ``position`` and ``fields``."""
    completed_pages_df = pages_df.filter("status = 'completed'").drop(
        "status", "record_count"
    )
    bodies_df = skew_join(
        responses_df.select("response_id", "body"), completed_pages_df, "response_id"
    )
    return explode_records_as_text(bodies_df.drop("response_id"), envelope)
