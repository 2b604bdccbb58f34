"""Test the polling source with scripted responses and local files. All responses are synthetic."""

import json

import pytest

from tallyworks.sources.live_feed import (
    NO_RESPONSE_STATUS,
    HttpConnection,
    LedgerFeedDataSource,
    PollingPolicy,
    Poller,
    FeedResponse,
)
from tallyworks.streaming import polling
from tallyworks.streaming.block_feed import BlockFeed
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, entry

pytestmark = pytest.mark.side_by_side


def body(height: int | None, page: int, page_total: int) -> str:
    entries = [] if height is None else [entry(height)]
    return json.dumps(
        {"data": {"page": page, "page_total": page_total, "list": entries}}
    )


class ScriptedConnection:
    """Fake connection that returns scripted responses in order.

    Each response is an HTTP status, a raw body, or a (height, page_total) tuple
    used to generate the requested page of that block.
    """

    def __init__(self, *responses: int | str | tuple[int | None, int]):
        self.answers = list(responses)
        self.waits = []

    def fetch(self, page: int) -> FeedResponse:
        response = self.answers.pop(0)
        if isinstance(response, int):
            return FeedResponse(0, at("2024-01-01"), page, response, "")
        text = (
            response
            if isinstance(response, str)
            else body(response[0], page, response[1])
        )
        return FeedResponse(0, at("2024-01-01"), page, 200, text)

    def wait(self, seconds: float) -> None:
        self.waits.append(seconds)


def get_page_actions(responses) -> list[tuple[int, str]]:
    return [(page, action) for _, _, page, _, _, action, _ in responses]


def run_poller(
    connection: ScriptedConnection, **policy_options
) -> list[tuple[int, str]]:
    poller = Poller(connection, PollingPolicy(**policy_options))
    actions = []
    while connection.answers:
        actions += get_page_actions(poller.sweep())
    return actions


def make_stream_reader(connection: ScriptedConnection):
    class Scripted(LedgerFeedDataSource):
        connect = staticmethod(lambda url, number: connection)

    return Scripted({"feeds": "scripted", "max_failures": "1"}).simpleStreamReader(None)


def test_poller_paginates_block_then_idles():
    connection = ScriptedConnection((7, 2), 429, (7, 2), (7, 2), (8, 1))
    assert run_poller(connection) == [
        (1, "next_page"),
        (2, "back_off"),
        (2, "start_over"),
        (1, "idle"),
        (1, "start_over"),
    ]
    assert connection.waits == [3, 60, 3, 300, 3]


def test_new_block_during_pagination_is_emitted_from_first_page():
    actions = run_poller(ScriptedConnection((7, 3), (8, 2), (8, 2), (8, 2)))
    assert actions == [
        (1, "next_page"),
        (2, "new_block"),
        (1, "next_page"),
        (2, "start_over"),
    ]
    *_, new_block_response = Poller(
        ScriptedConnection((7, 3), (8, 2)), PollingPolicy()
    ).sweep()
    assert FeedResponse(*new_block_response[:5]).body is None


def test_pagination_adapts_to_changing_page_total():
    assert run_poller(ScriptedConnection((7, 3), (7, 1), (7, 1)))[1:] == [
        (2, "start_over"),
        (1, "idle"),
    ]
    assert [
        page for page, _ in run_poller(ScriptedConnection((7, 2), (7, 3), (7, 3)))
    ] == [1, 2, 3]


def test_page_number_mismatch_triggers_retry():
    actions = run_poller(ScriptedConnection((7, 3), body(7, 3, 3), (7, 3), (7, 3)))
    assert actions[1:] == [(2, "retry"), (2, "next_page"), (3, "start_over")]


def test_empty_page_is_recorded_and_pagination_continues():
    actions = run_poller(ScriptedConnection((7, 3), (None, 3), (7, 3), (7, 3)))
    assert actions == [
        (1, "next_page"),
        (2, "next_page"),
        (3, "start_over"),
        (1, "idle"),
    ]


def test_failed_page_is_retried_without_blocking_or_refetching_later_pages():
    actions = run_poller(
        ScriptedConnection((7, 3), 502, 200, (7, 3), (7, 3), (7, 3), (7, 3)),
        max_failures=2,
    )
    assert actions[1:4] == [(2, "retry"), (2, "postpone"), (3, "start_over")]
    assert actions[4:] == [(1, "next_page"), (2, "start_over"), (1, "idle")]


def test_missing_first_page_fails_batch():
    with pytest.raises(ConnectionError, match="404"):
        run_poller(ScriptedConnection(404, 404), max_failures=2)


def test_rate_limit_during_batch_planning_creates_no_duplicates():
    reader = make_stream_reader(ScriptedConnection(429, (7, 2), (7, 2), 429, (7, 2)))
    first_batch, offset = reader.read(reader.initialOffset())
    second_batch, _ = reader.read(json.loads(json.dumps(offset)))
    assert get_page_actions(first_batch) == [
        (1, "back_off"),
        (1, "next_page"),
        (2, "start_over"),
    ]
    assert get_page_actions(second_batch) == [(1, "back_off"), (1, "idle")]


@pytest.mark.parametrize(("height", "pages"), [(7, [1, 3]), (8, [])])
def test_batch_replay_excludes_pages_from_next_batch(height, pages):
    reader = make_stream_reader(
        ScriptedConnection((7, 3), 502, (7, 3), *[(height, 3)] * 3)
    )
    _, offset = reader.read(reader.initialOffset())
    replayed_batch = reader.readBetweenOffsets(reader.initialOffset(), offset)
    assert [page for page, _ in get_page_actions(replayed_batch)] == pages


def test_unreachable_feed_returns_responses_with_increasing_ids(tmp_path):
    connection = HttpConnection(f"{tmp_path.as_uri()}/{{page}}.json", number=3)
    first = connection.fetch(1)
    second = connection.fetch(1)
    assert (
        first.http_status == NO_RESPONSE_STATUS
        and first.response_id < second.response_id
    )


def test_job_ingests_landed_responses_and_restart_skips_completed_block(
    spark, tmp_path
):
    inbox = str(tmp_path / "inbox")
    feeds = [f"{tmp_path.as_uri()}/{{page}}.json"]
    for height in (7, 7, 8):
        for page in (1, 2):
            (tmp_path / f"{page}.json").write_text(body(height, page, 2))
        responses_df = polling.poll(spark, feeds, page_delay=0, idle_delay=0)
        polling.write_responses_to_inbox(
            responses_df, inbox, once=True
        ).awaitTermination()
    log_df = (
        polling.read_poll_log(spark, inbox)
        .orderBy("response_id")
        .select("block_height", "action")
    )
    block_actions = ["next_page", "start_over"]
    assert collect_rows(log_df) == list(
        zip([7, 7, 7, 8, 8], [*block_actions, "idle", *block_actions], strict=True)
    )

    job = BlockFeed(spark, str(tmp_path / "out"))
    job.run(inbox)
    assert_same_rows(
        job.result().select("block_height", "page"), [(7, 1), (7, 2), (8, 1), (8, 2)]
    )
