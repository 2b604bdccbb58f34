"""Test that each sessionization micro-batch reads only the stored sessions it can update."""

import pytest

from tallyworks.session import cached
from tallyworks.sinks.tables import ChangeTable
from tallyworks.streaming.sessions import CardSessions
from tests.support.compare import assert_same_rows
from tests.support.sessions import create_isolated_session, stages_of
from tests.support.tables import at, write_to_inbox, make_transaction


def store_events_per_minute(job: CardSessions, minutes: range, batch_id: int) -> list:
    """Store one event per minute, round-robin over 100 cards, and return the executed stages."""
    events_df = job.spark.range(minutes.start, minutes.stop).selectExpr(
        "id",
        "id % 100 AS card_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS tx_date",
    )
    with stages_of(job.spark) as stages, cached(events_df) as batch_df:
        job.store(batch_df, batch_id)
    return stages


def test_in_order_events_do_not_scan_closed_sessions(spark, tmp_path):
    conf = {"spark.sql.shuffle.partitions": "1", "parquet.page.row.count.limit": "200"}
    job = CardSessions(create_isolated_session(spark, conf), str(tmp_path))
    for batch_id in range(3):
        stages = store_events_per_minute(
            job, range(5000 * batch_id, 5000 * (batch_id + 1)), batch_id
        )
        assert sum(stage.inputRecords() for stage in stages) < 5000 + 500
    assert job.result().count() == 15_000


def test_sessionization_handles_nulls_duplicates_ties_and_empty_batches(
    spark, tmp_path
):
    job = CardSessions(
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"}),
        f"{tmp_path}/out",
    )
    initial_events = [
        make_transaction(1, "1969-12-31 23:00"),
        make_transaction(2, "1970-01-01 00:00"),
    ]
    batches = [
        [*initial_events, *initial_events, make_transaction(3, "9999-12-31 23:59:59")],
        [
            make_transaction(4, None),
            make_transaction(5, "1969-12-31 23:30", card_id=None),
        ],
        [
            make_transaction(1, "1970-01-01 00:30"),
            make_transaction(6, "1970-01-01 01:00:00.000001"),
        ],
        [
            *initial_events,
            make_transaction(7, "1969-12-31 23:00"),
            make_transaction(7, "1969-12-31 23:30"),
        ],
    ]
    for rows in batches:
        job.run(write_to_inbox(tmp_path / "in", card_transactions=rows))
    single_event_times = [at("1970-01-01 01:00:00.000001"), at("9999-12-31 23:59:59")]
    merged_session = (1, at("1969-12-31 23:00"), at("1970-01-01 00:30"), 5)
    assert_same_rows(
        job.result(), [merged_session, *[(1, ts, ts, 1) for ts in single_event_times]]
    )


@pytest.mark.parametrize(("minute", "n_sessions"), [(100, 1), (200, 2)])
def test_sessions_stored_without_hour_column_are_preserved(
    spark, tmp_path, minute, n_sessions
):
    job = CardSessions(spark, str(tmp_path))
    schema = job.result().schema.toDDL()
    legacy_table = ChangeTable(
        spark, f"{tmp_path}/sessions", schema, ["card_id", "session_start"]
    )
    legacy_table.write(
        spark.createDataFrame(
            [(0, at("2024-01-01"), at("2024-01-01 01:10"), 9)], schema
        )
    )
    store_events_per_minute(job, range(minute, minute + 1), 1)
    assert_same_rows(
        job.result().selectExpr("count(*)", "sum(n_events)"), [(n_sessions, 10)]
    )
