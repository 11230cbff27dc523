"""Describing a paged JSON service, and asking it for pages from inside a task."""

import base64
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import urlencode

from tillhouse.operators.parsed_json import get_by_path, parse_or_none
from tillhouse.sources.envelopes import HTTP_OK
from tillhouse.sources.feeds import COUNTED_PAGING_MODES, MAX_ATTEMPTS

NO_RESPONSE_STATUS = 0
# Statuses worth another attempt: too many requests, and the passing server faults.
RETRY_STATUSES = (NO_RESPONSE_STATUS, 429, 500, 502, 503, 504)
TIMEOUT_SECONDS = 60

Transport = Callable[[str, Mapping[str, str]], tuple[int, str | None]]


@dataclass(frozen=True)
class Auth:
    """``kind`` is 'api_key', 'basic', 'bearer' or 'oauth' (with a token already obtained)."""

    kind: str
    secret: str = field(repr=False)
    username: str = ""
    header: str = "X-API-Key"

    def headers(self) -> dict[str, str]:
        match self.kind:
            case "api_key":
                return {self.header: self.secret}
            case "basic":
                login = base64.b64encode(
                    f"{self.username}:{self.secret}".encode()
                ).decode()
                return {"Authorization": f"Basic {login}"}
            case "bearer" | "oauth":
                return {"Authorization": f"Bearer {self.secret}"}
        raise ValueError(f"Unsupported authentication {self.kind!r}.")


@dataclass(frozen=True)
class Service:
    """A JSON service. ``endpoints`` maps names to paths under ``base_url``, or to whole URLs.

    ``paging`` is 'offset', 'page', 'cursor' or 'single', and also names the token's parameter
    unless ``token_param`` does. Each endpoint is read over up to ``connections`` tasks, and all
    tasks of a service share its ``requests_per_second``. A page that is refused for the moment is
    asked for up to ``retries`` more times.
    """

    name: str
    base_url: str
    endpoints: Mapping[str, str]
    auth: Auth | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    params: Mapping[str, str] = field(default_factory=dict)
    endpoint_params: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    paging: str = "offset"
    page_limit: int = 100
    limit_param: str = "limit"
    token_param: str | None = None
    requests_per_second: float = 5.0
    retries: int = MAX_ATTEMPTS - 1
    backoff_seconds: float = 0.5
    connections: int = 4

    def __post_init__(self) -> None:
        if self.paging not in (*COUNTED_PAGING_MODES, "cursor"):
            raise ValueError(f"Unsupported paging {self.paging!r}.")
        if min(self.page_limit, self.connections, self.requests_per_second) <= 0:
            raise ValueError(
                "The page limit, connections and request rate must be positive."
            )

    def token(self, page_number: int) -> str:
        """The offset or page to ask for, for a page counted from 1."""
        tokens = {"offset": (page_number - 1) * self.page_limit, "page": page_number}
        return str(tokens.get(self.paging, ""))

    def url(self, endpoint: str, token: str) -> str:
        """The address of one page. An endpoint's own parameters override the service's."""
        address = self.endpoints[endpoint]
        if not address.startswith(("http://", "https://")):
            address = f"{self.base_url.rstrip('/')}/{address.lstrip('/')}"
        query = {**self.params, **self.endpoint_params.get(endpoint, {})}
        if self.paging != "single":
            query[self.limit_param] = self.page_limit
        if token:
            query[self.token_param or self.paging] = token
        return (
            f"{address}{'&' if '?' in address else '?'}{urlencode(query)}"
            if query
            else address
        )

    def request_headers(self) -> dict[str, str]:
        credentials = self.auth.headers() if self.auth else {}
        return {"Accept": "application/json", **self.headers, **credentials}


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int, str | None]:
    """The default transport. Headers are not passed on to the target of a redirect."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as refusal:
        return refusal.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


@dataclass
class EndpointClient:
    """One task's line to an endpoint. It has one ``turn`` in every ``turns`` allowed requests."""

    service: Service
    endpoint: str
    transport: Transport
    turn: int
    turns: int
    _ready_at: float | None = field(default=None, init=False)

    def _wait_for_turn(self, at_least: float) -> None:
        interval = 1 / self.service.requests_per_second
        if self._ready_at is None:
            self._ready_at = time.monotonic() + self.turn * interval
        time.sleep(max(self._ready_at - time.monotonic(), at_least))
        self._ready_at = time.monotonic() + self.turns * interval

    def _request(self, token: str, attempt: int) -> dict:
        """One attempt, as a row of the response log. Each retry waits twice as long as the last."""
        service = self.service
        self._wait_for_turn(
            service.backoff_seconds * 2 ** (attempt - 2) if attempt > 1 else 0
        )
        status, body = self.transport(
            service.url(self.endpoint, token), service.request_headers()
        )
        return {
            "source_name": service.name,
            "endpoint": self.endpoint,
            "paging": service.paging,
            "page_limit": service.page_limit,
            "page_token": token,
            "attempt": attempt,
            "http_status": status,
            "body": body,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }

    def _ask(self, token: str) -> list[dict]:
        """All attempts at one page."""
        attempts = [self._request(token, 1)]
        retries = self.service.retries
        while (
            attempts[-1]["http_status"] in RETRY_STATUSES and len(attempts) <= retries
        ):
            attempts.append(self._request(token, len(attempts) + 1))
        return attempts

    def read_pages(self, page_numbers: range) -> Iterator[dict]:
        """Ask for these pages in turn, until one cannot be had."""
        for page_number in page_numbers:
            attempts = self._ask(self.service.token(page_number))
            yield from attempts
            if attempts[-1]["http_status"] != HTTP_OK:
                return

    def follow_cursors(self, cursor_path: str) -> Iterator[dict]:
        """Ask for each page that the last one names, until one names none or an earlier one."""
        token, asked = "", set()
        while token not in asked:
            asked.add(token)
            attempts = self._ask(token)
            yield from attempts
            body = (
                attempts[-1]["body"] if attempts[-1]["http_status"] == HTTP_OK else None
            )
            cursor = get_by_path(parse_or_none(body), cursor_path)
            token = "" if cursor is None else str(cursor)
