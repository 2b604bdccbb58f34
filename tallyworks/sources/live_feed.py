"""A streaming source that polls the paginated feed of a ledger's latest block.

    spark.dataSource.register(LedgerFeedDataSource)
    df = spark.readStream.format("ledger_feed").option("feeds", "https://host/tx?page={page}").load()

The options are ``feeds`` (whitespace-separated URL templates) and the fields of ``PollingPolicy``.
Feeds are polled concurrently. Every response, including errors, is emitted with the poller's next
action. An offset records each feed's last observed block and the pages of it still to be fetched.
A live feed is not replayable, so land this stream in files and run the jobs on those, as
``tallyworks.streaming.polling`` does.
"""

import json
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tallyworks.sources.schemas import TABLE_SCHEMAS

POLL_SCHEMA = f"{TABLE_SCHEMAS['feed_responses']}, action string, wait_seconds double"

MAX_FEEDS = 1_000

# A response that reports more pages is treated as corrupt: polling them would take over a month.
MAX_PAGES = 1_000_000

NO_RESPONSE_STATUS = 0
REQUEST_TIMEOUT_SECONDS = 30

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PollingPolicy:
    """The delay in seconds after each kind of response, and the failure limit per page.

    Each batch is one polling cycle: it requests page 1, then the remaining pages of that block.
    After ``max_failures`` invalid responses, a page is deferred to the next cycle. If that page is
    page 1, the batch fails instead.
    """

    page_delay: float = 3.0
    idle_delay: float = 300.0
    backoff_delay: float = 60.0
    max_failures: int = 5


class FeedResponse(NamedTuple):
    """A single response from a feed."""

    response_id: int
    fetched_at: datetime
    requested_page: int
    http_status: int
    body: str | None


class FeedOffset(NamedTuple):
    """A feed's last observed block height, its page count, and the pages not yet fetched."""

    height: int | None = None
    page_total: int = 0
    missing: Sequence[int] = ()


class _PageMetadata(NamedTuple):
    page_total: int
    height: int | None


class Connection(Protocol):
    """The transport a poller uses to access its feed."""

    def fetch(self, page: int) -> FeedResponse:
        """Request a page."""

    def wait(self, seconds: float) -> None:
        """Pause before the next request."""


class HttpConnection:
    """HTTP transport for a URL template. ``number`` makes response IDs unique across feeds."""

    def __init__(self, url: str, number: int):
        self.url = url
        self.number = number
        self._micros = 0

    def fetch(self, page: int) -> FeedResponse:
        try:
            with urlopen(
                self.url.format(page=page), timeout=REQUEST_TIMEOUT_SECONDS
            ) as response:
                status, body = response.status or 200, response.read().decode(
                    errors="replace"
                )
        except HTTPError as http_error:
            status, body = http_error.code, http_error.read().decode(errors="replace")
        except (OSError, HTTPException) as connection_error:
            status, body = NO_RESPONSE_STATUS, str(connection_error)
        self._micros = max(self._micros + 1, time.time_ns() // 1_000)
        now = datetime.now(UTC).replace(tzinfo=None)
        return FeedResponse(
            self._micros * MAX_FEEDS + self.number, now, page, status, body
        )

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


class Poller:
    """Fetch each page of a feed's latest block once. ``position`` tracks only successful reads."""

    def __init__(
        self,
        connection: Connection,
        policy: PollingPolicy,
        position: FeedOffset = FeedOffset(),
    ):
        self.connection = connection
        self.pacing = policy
        self.position = position
        self._page: int | None = None
        self._failures = 0

    def sweep(self) -> Iterator[tuple]:
        """Run one polling cycle, yielding each response with its action and delay in seconds."""
        delays = {"back_off": self.pacing.backoff_delay, "idle": self.pacing.idle_delay}
        self._go_to(1)
        while self._page is not None:
            response = self.connection.fetch(self._page)
            action = self._react(response)
            if action == "new_block":
                # Drop the body, or this page would be duplicated and make page 1 look like a replay.
                response = response._replace(body=None)
            delay = delays.get(action, self.pacing.page_delay)
            yield *response, action, float(delay)
            self.connection.wait(delay)

    def _react(self, response: FeedResponse) -> str:
        if response.http_status == HTTPStatus.TOO_MANY_REQUESTS:
            return "back_off"
        metadata = _parse_page_metadata(response)
        if metadata is None:
            return self._count_failure(response)
        is_new_block = metadata.height not in (None, self.position.height)
        if is_new_block and self._page > 1:
            self._go_to(None)
            return "new_block"
        has_new_data = is_new_block or self._page > 1
        if is_new_block:
            self.position = FeedOffset(metadata.height)
        if metadata.height is None and self._page == 1:
            self._go_to(None)
            return "idle"
        self._tick_off(metadata.page_total)
        if self._advance():
            return "next_page"
        return "start_over" if has_new_data else "idle"

    def _tick_off(self, page_total: int) -> None:
        """Mark the current page as fetched and adjust the missing pages to the latest page count."""
        height, known_total, missing = self.position
        pending = [*missing, *range(known_total + 1, page_total + 1)]
        remaining = [
            page for page in pending if page != self._page and page <= page_total
        ]
        self.position = FeedOffset(height, max(known_total, page_total), remaining)

    def _count_failure(self, response: FeedResponse) -> str:
        self._failures += 1
        if self._failures < self.pacing.max_failures:
            return "retry"
        if self._page == 1:
            raise ConnectionError(
                f"no usable first page; the last status was {response.http_status}"
            )
        self._advance()
        return "postpone"

    def _advance(self) -> bool:
        self._go_to(
            next((page for page in self.position.missing if page > self._page), None)
        )
        return self._page is not None

    def _go_to(self, page: int | None) -> None:
        self._page, self._failures = page, 0


class LedgerFeedDataSource(DataSource):
    """The ``ledger_feed`` format. Override ``connect`` in a subclass to use another transport."""

    connect: Callable[[str, int], Connection] = HttpConnection

    @classmethod
    def name(cls) -> str:
        return "ledger_feed"

    def schema(self) -> str:
        return POLL_SCHEMA

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        feeds = self.options.get("feeds", "").split()
        if not 0 < len(feeds) <= MAX_FEEDS:
            raise ValueError(f"the option 'feeds' must name 1 to {MAX_FEEDS} feeds")
        policy_options = {
            field.name: field.type(self.options[field.name])
            for field in fields(PollingPolicy)
            if field.name in self.options
        }
        return _FeedStreamReader(
            feeds, PollingPolicy(**policy_options), type(self).connect
        )


class _FeedStreamReader(SimpleDataSourceStreamReader):
    """A stream reader whose offset holds the batch count and each feed's ``FeedOffset``."""

    def __init__(
        self,
        feeds: list[str],
        policy: PollingPolicy,
        connect: Callable[[str, int], Connection],
    ):
        self.feeds = feeds
        self.pacing = policy
        self.connect = connect

    def initialOffset(self) -> dict:
        return {"batches": 0, "positions": {}}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        poll_results = self._sweep_all(start)
        positions = {
            feed: [*position[:2], [*position.missing]]
            for feed, position, _ in poll_results
        }
        end = {
            "batches": start["batches"] + 1,
            "positions": start["positions"] | positions,
        }
        return (
            iter(
                [response for _, _, responses in poll_results for response in responses]
            ),
            end,
        )

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        """Refetch the pages of a lost batch, omitting any that a later batch will request."""
        for feed, position, responses in self._sweep_all(start):
            end_position = FeedOffset(*end["positions"].get(feed, ()))
            if position.height == end_position.height:
                yield from (
                    response
                    for response in responses
                    if response[2] not in end_position.missing
                )

    def _sweep_all(self, start: dict) -> list[tuple[str, FeedOffset, list[tuple]]]:
        def poll_feed(number: int, feed: str) -> tuple[str, FeedOffset, list[tuple]]:
            position = FeedOffset(*start["positions"].get(feed, ()))
            poller = Poller(self.connect(feed, number), self.pacing, position)
            responses = list(poller.sweep())
            return feed, poller.position, responses

        with ThreadPoolExecutor(len(self.feeds)) as pool:
            return list(pool.map(poll_feed, range(len(self.feeds)), self.feeds))


def _parse_page_metadata(response: FeedResponse) -> _PageMetadata | None:
    """Parse the page count and block height. The height is None if the page has no entries.

    Returns None if the response is invalid or is not for the requested page.
    """
    if response.http_status != HTTPStatus.OK:
        return None
    try:
        data = json.loads(response.body)["data"]
        if (
            int(data["page"]) != response.requested_page
            or int(data["page_total"]) > MAX_PAGES
        ):
            return None
        height = None if data["list"] == [] else int(data["list"][0]["block_height"])
        return _PageMetadata(int(data["page_total"]), height)
    except (ArithmeticError, LookupError, TypeError, ValueError):
        return None
