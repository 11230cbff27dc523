"""Fetch paginated APIs on executors and record the results in a response log.

The log uses the ``api_responses`` schema, so live and recorded responses share the same processing
in ``tillhouse.sources.feeds``. Fetching runs in passes. The first requests one page per endpoint,
and each later pass uses the log to determine which pages to request in parallel.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.flat_map import flat_map
from tillhouse.operators.frames import conform_to_schema, empty_dataframe
from tillhouse.run import Run
from tillhouse.schemas.extracts import API_RESPONSES
from tillhouse.sources.envelopes import Envelope
from tillhouse.sources.feeds import resolve_counted_feeds
from tillhouse.sources.services import EndpointClient, Service, Transport, http_get

# Response ID offset between passes. It exceeds any ID one pass can generate, avoiding collisions.
IDS_PER_PASS = 2**52

type PageRanges = Mapping[tuple[str, str], range]


class _FetchTask(NamedTuple):
    """The endpoint client and page range assigned to one Spark task."""

    connection: EndpointClient
    pages: range


def _plan_fetch_tasks(
    services: Mapping[str, Service], pending_pages: PageRanges, transport: Transport
) -> list[_FetchTask]:
    """Distribute the pending pages round-robin across each endpoint's connections.

    Tasks for the same service share its rate limit: with n tasks, each uses every n-th request
    slot.
    """
    assignments = [
        (name, endpoint, pages[offset :: services[name].connections])
        for (name, endpoint), pages in pending_pages.items()
        for offset in range(min(services[name].connections, len(pages)))
    ]
    task_counts = Counter(name for name, _, _ in assignments)
    next_slot = Counter()
    tasks = []
    for name, endpoint, pages in assignments:
        client = EndpointClient(
            services[name], endpoint, transport, next_slot[name], task_counts[name]
        )
        tasks.append(_FetchTask(client, pages))
        next_slot[name] += 1
    return tasks


def _run_fetch_tasks(
    spark: SparkSession, tasks: Sequence[_FetchTask], cursor_path: str
) -> DataFrame:
    def fetch_pages(task_index: int) -> Iterator[dict]:
        client, pages = tasks[task_index]
        if client.service.paging == "cursor":
            return client.follow_cursors(cursor_path)
        return client.read_pages(pages)

    task_ids_df = spark.range(len(tasks), numPartitions=len(tasks))
    return flat_map(
        task_ids_df, fetch_pages, ["id"], API_RESPONSES.without("response_id").ddl
    )


def _get_pending_pages(
    outcomes_df: DataFrame, requested_pages: PageRanges
) -> PageRanges:
    """Return the next page range for each unfinished feed whose requested pages all succeeded.

    If the feed reports a total, all remaining pages are requested. Otherwise it prefetches half
    as many pages as it has read so far, which limits both the pass count and wasted requests.
    """
    pending_pages = {}
    for feed in outcomes_df.filter("status = 'error'").collect():
        key = (feed.source_name, feed.endpoint)
        next_page = feed.pages_read + 1
        if key in requested_pages and requested_pages[key].stop == next_page:
            prefetch_end = next_page + feed.pages_read // 2
            last_page = (
                prefetch_end
                if feed.total is None
                else math.ceil(feed.total / feed.page_limit)
            )
            pending_pages[key] = range(next_page, last_page + 1)
    return pending_pages


def fetch_responses(
    run: Run,
    services: Sequence[Service],
    envelope: Envelope,
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch all endpoints of ``services`` and return a log of every request attempt.

    Each pass is persisted before the next is planned, so saved pages are not fetched again after
    executor loss or a retry of the run. Planning handles one row per configured endpoint.
    """
    services_by_name = {service.name: service for service in services}
    pending_pages = {
        (service.name, endpoint): range(1, 2)
        for service in services
        for endpoint in service.endpoints
    }
    log_df = empty_dataframe(run.spark, API_RESPONSES.ddl)
    pass_index = 0
    max_attempts = 1 + max((service.retries for service in services), default=0)
    while pending_pages:
        fetched_df = _run_fetch_tasks(
            run.spark,
            _plan_fetch_tasks(services_by_name, pending_pages, transport),
            envelope.cursor_path,
        )
        response_id = F.monotonically_increasing_id() + pass_index * IDS_PER_PASS
        responses_df = conform_to_schema(
            fetched_df.withColumn("response_id", response_id), API_RESPONSES
        )
        log_df = log_df.union(run.save(f"responses/pass{pass_index}", responses_df))
        outcomes_df = resolve_counted_feeds(log_df, envelope, max_attempts).outcomes
        pending_pages = _get_pending_pages(outcomes_df, pending_pages)
        pass_index = pass_index + 1
    return log_df
