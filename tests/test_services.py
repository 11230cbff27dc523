"""Tests for API ingestion using a fake HTTP transport.

All URLs and credentials are dummy values.
"""

import io
import json
import urllib.request
from itertools import pairwise
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.support import collect_sorted_rows
from tillhouse.ingest.feeds import extract_services
from tillhouse.ingest.fetching import fetch_responses
from tillhouse.settings import Settings
from tillhouse.sources.envelopes import Envelope
from tillhouse.sources.services import NO_RESPONSE_STATUS, Auth, Service, http_get

RECORDS_PER_ENDPOINT = 23


def make_fake_transport():
    """Return a transport serving 23 records per endpoint. The URL path selects the failure mode."""
    failed_requests = []

    def get(url, headers):
        path = urlsplit(url).path
        query = dict(parse_qsl(urlsplit(url).query))
        limit = int(query.get("limit", RECORDS_PER_ENDPOINT))
        offset = int(
            query.get("offset")
            or query.get("cursor")
            or (int(query.get("page", 1)) - 1) * limit
        )
        if headers.get("Authorization") != "Bearer made-up":
            return 403, None
        if offset == 10 and (
            path == "/down" or path == "/busy" and len(failed_requests) < 3
        ):
            failed_requests.append(url)
            return (503 if path == "/down" else 429), None
        records = [
            {"n": i} for i in range(offset, min(offset + limit, RECORDS_PER_ENDPOINT))
        ]
        cursor = str(offset + limit) if offset + limit < RECORDS_PER_ENDPOINT else None
        envelope = {
            "data": records,
            "meta": {"total": RECORDS_PER_ENDPOINT, "next_cursor": cursor},
        }
        return 200, json.dumps(records if path == "/bare" else envelope)

    return get


def service(name: str, path: str, **options) -> Service:
    fast_defaults = {
        "requests_per_second": 1000,
        "backoff_seconds": 0,
        "page_limit": 5,
        "connections": 2,
    }
    options = {"auth": Auth("bearer", "made-up"), **fast_defaults, **options}
    return Service(name, "https://shop.example/", {"items": path}, **options)


def test_all_pagination_modes_with_retries(run):
    services = [
        service("offsets", "items"),
        service("no-total", "bare", paging="page"),
        service("cursors", "items", paging="cursor"),
        service("single", "bare", paging="single"),
        service("busy", "busy"),
        service("down", "down"),
        service("refused", "items", auth=None),
    ]
    responses_df = fetch_responses(run, services, Envelope(), make_fake_transport())
    metadata_df = extract_services(run, responses_df, Envelope())
    outcomes = {
        row.source_name: (row.status, row.record_count) for row in metadata_df.collect()
    }
    assert outcomes == {
        **dict.fromkeys(
            ["offsets", "no-total", "cursors", "single", "busy"],
            ("completed", RECORDS_PER_ENDPOINT),
        ),
        **dict.fromkeys(["down", "refused"], ("completed_with_errors", 0)),
    }
    attempts = dict(
        collect_sorted_rows(responses_df.groupBy("source_name").max("attempt"))
    )
    assert (
        attempts["offsets"],
        attempts["busy"],
        attempts["down"],
        attempts["refused"],
    ) == (1, 4, 4, 1)
    assert responses_df.filter("source_name = 'offsets'").count() == 5
    assert responses_df.select("response_id").distinct().count() == responses_df.count()

    def fail_on_request(url, headers):
        raise AssertionError("A retry of the run must not fetch again.")

    assert collect_sorted_rows(
        fetch_responses(run, services, Envelope(), fail_on_request)
    ) == collect_sorted_rows(responses_df)


def test_connections_share_rate_limit(run):
    throttled_service = service("slow", "items", requests_per_second=10, page_limit=3)
    responses_df = fetch_responses(
        run, [throttled_service], Envelope(), make_fake_transport()
    )
    fetch_times = [
        row.fetched_at
        for row in responses_df.orderBy(responses_df.page_token.cast("int")).collect()
    ]
    for connection_times in (fetch_times[1::2], fetch_times[2::2]):
        assert all(
            (later - earlier).total_seconds() > 0.15
            for earlier, later in pairwise(connection_times)
        )


def test_http_get_maps_errors_to_status_codes(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Accept": "json"}
        if request.host == "busy.example":
            raise HTTPError(request.full_url, 429, "busy", None, None)
        if request.host == "gone.example":
            raise URLError("no route")
        return FakeResponse("é".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [
        http_get(f"https://{host}.example", {"Accept": "json"})
        for host in ("shop", "busy", "gone")
    ]
    assert responses == [(200, "é"), (429, None), (NO_RESPONSE_STATUS, None)]


def test_url_merges_query_parameters():
    shop_service = Service(
        "shop",
        "https://shop.example/v1/",
        {"items": "/items", "elsewhere": "https://other.example/all?v=2"},
        params={"lang": "en", "sort": "id"},
        endpoint_params={"items": {"sort": "a b"}},
        token_param="skip",
    )
    page_url = shop_service.url("items", "200")
    assert (
        page_url == "https://shop.example/v1/items?lang=en&sort=a+b&limit=100&skip=200"
    )
    assert shop_service.url("elsewhere", "").startswith(
        "https://other.example/all?v=2&lang=en&sort=id"
    )


@pytest.mark.parametrize(
    ("auth", "headers"),
    [
        (Auth("api_key", "made-up", header="X-Key"), {"X-Key": "made-up"}),
        (
            Auth("basic", "made-up", username="ann"),
            {"Authorization": "Basic YW5uOm1hZGUtdXA="},
        ),
        (Auth("oauth", "made-up"), {"Authorization": "Bearer made-up"}),
    ],
)
def test_authentication_headers(auth, headers):
    assert auth.headers() == headers
    assert "made-up" not in repr(auth)


def test_retry_count_is_configurable(run):
    services = [
        service("hasty", "down", retries=0),
        service("patient", "down", retries=6),
    ]
    responses_df = fetch_responses(run, services, Envelope(), make_fake_transport())
    assert collect_sorted_rows(responses_df.groupBy("source_name").max("attempt")) == [
        ("hasty", 1),
        ("patient", 7),
    ]
    assert Settings(services=tuple(services)).max_attempts == 7
