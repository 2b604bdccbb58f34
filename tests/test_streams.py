"""Streaming jobs produce the same tables regardless of batching, order, restarts or compaction."""

import os
import time
from datetime import timedelta
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.definitions import resolve_definition
from tallyworks.registry import STREAM_JOBS
from tallyworks.sinks.catalog import read_published
from tallyworks.sinks.pruning import SMALL_TABLE_SETTING
from tallyworks.sinks.tables import BatchTable
from tallyworks.sources.tables import read_inbox_stream, read_table
from tallyworks.streaming.acks import AckTimeouts
from tallyworks.streaming.backfill import (
    BATCH_BYTES_SETTING,
    backfill,
    estimate_batch_count,
)
from tallyworks.streaming.block_feed import BlockFeed
from tallyworks.streaming.lifecycle import CardLifecycle
from tallyworks.streaming.pages import PageFees
from tallyworks.streaming.records import FeeWindows, NewTransactions
from tallyworks.streaming.sessions import CardSessions
from tallyworks.streaming.transactions import CardSpend, MerchantDailyCounts
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.head_start import submit_test_runs
from tests.support.sessions import create_isolated_session
from tests.support.tables import (
    at,
    write_to_inbox,
    entry,
    make_dataframe,
    make_card_instance,
    page,
    make_transaction,
    read_rows,
    make_shipment,
)

pytestmark = pytest.mark.side_by_side


def snapshot_job_tables(job) -> dict[str, list[tuple]]:
    """Collect the rows of the job's result and of every table it maintains."""
    tables = {name: collect_rows(table.read()) for name, table in job.tables.items()}
    return {**tables, "result": collect_rows(job.result())}


def make_ack(fetch_id: int, delay_seconds: int) -> dict:
    acked_at = at("2024-01-01") + timedelta(seconds=delay_seconds)
    return {"fetch_id": fetch_id, "acked_at": acked_at, "total_processed": 1}


class FailureInjector:
    """Makes a job fail right after the next write to each of its tables."""

    def __init__(self):
        self.armed: dict[str, set[str]] = {}
        self.write_part = BatchTable._write_part

    def after_write(self, table: BatchTable, *args):
        part = self.write_part(table, *args)
        failed_paths = self.armed.get(str(Path(table.path).parent), {table.path})
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            raise InterruptedError("planned stop")
        return part

    def run(self, job_factory, inbox: str, output_dir: str) -> int:
        """Restart the job until it succeeds and return the number of injected failures."""
        self.armed[output_dir] = set()
        while True:
            try:
                job_factory(output_dir).run(inbox)
                return len(self.armed.pop(output_dir))
            except StreamingQueryException as exc:
                assert "planned stop" in str(exc)


@pytest.fixture(scope="module")
def running_jobs(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    injector = FailureInjector()

    def run_scenario(name: str):
        session = create_isolated_session(
            spark, {"spark.sql.shuffle.partitions": "2", SMALL_TABLE_SETTING: "0"}
        )
        job_args = (
            [read_table(session, awkward_dir, "usd_rates")]
            if name == "card_spend"
            else []
        )

        def create_job(output_dir):
            return STREAM_JOBS[name](session, str(output_dir), *job_args)

        tables = {
            table: read_rows(awkward_dir, table) for table in STREAM_JOBS[name].inputs
        }
        for rows in tables.values():
            Random(1).shuffle(rows)
            if sort_column := STREAM_JOBS[name].ordered_by:
                rows.sort(key=lambda row: row[sort_column])
        baseline_job = create_job(root / name / "whole")
        baseline_job.run(write_to_inbox(root / name / "at_once", **tables))

        inbox = root / name / "in_halves"
        output_dir = str(root / name / "broken")
        first_half = {table: rows[: len(rows) // 2] for table, rows in tables.items()}
        second_half = {table: rows[len(rows) // 2 :] for table, rows in tables.items()}
        create_job(output_dir).run(write_to_inbox(inbox, **first_half))
        n_failures = injector.run(
            create_job, write_to_inbox(inbox, **second_half), output_dir
        )
        create_job(output_dir).run(write_to_inbox(inbox, **dict.fromkeys(tables, [])))
        return (
            n_failures,
            snapshot_job_tables(create_job(output_dir)),
            snapshot_job_tables(baseline_job),
        )

    with (
        patch.object(
            BatchTable, "_write_part", lambda *args: injector.after_write(*args)
        ),
        patch("tallyworks.sinks.tables.FOLDERS_PER_COMPACTION", 2),
    ):
        yield from submit_test_runs(request, run_scenario)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_recovery_from_failure_after_any_write_matches_baseline(
    request, running_jobs, name
):
    n_failures, recovered, baseline = running_jobs[request.node.name].result()
    assert n_failures and baseline["result"]
    for table, rows in baseline.items():
        assert_same_rows(recovered[table], rows)


def test_running_job_processes_new_files(spark, tmp_path):
    job = PageFees(spark, str(tmp_path / "out"))
    inbox = write_to_inbox(
        tmp_path / "in", block_pages=[page(1, 1, [entry(5, 2), entry(5, 3)])]
    )
    pages_df = spark.readStream.schema(job.inputs["block_pages"]).parquet(
        f"{inbox}/block_pages"
    )
    query = job.start(pages_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_to_inbox(
            tmp_path / "in", block_pages=[page(2, 1, [entry(6, 3), entry(6, 4)])]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().select("fetch_id", "avg_fee"), [(1, 2), (2, 4)])


def test_job_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    job = PageFees(spark, str(tmp_path / "out"))
    pages = [page(1, 1, [entry(5)])]
    job.store(job.prepare(make_dataframe(spark, "block_pages", pages)), 0)
    with pytest.raises(FileNotFoundError, match="_progress"):
        job.run(write_to_inbox(tmp_path / "in", block_pages=pages))


def test_block_feed_reports_observed_metrics(spark, awkward_dir, tmp_path):
    job = BlockFeed(spark, str(tmp_path / "out"))
    responses = read_rows(awkward_dir, "feed_responses")
    inbox = write_to_inbox(tmp_path / "in", feed_responses=responses)
    query = job.start(
        read_inbox_stream(
            spark, f"{inbox}/feed_responses", job.inputs["feed_responses"]
        )
    )
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics["feed"]
    assert tuple(metrics) == (len(responses), job.quarantine.read().count())


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = CardSessions(spark, str(tmp_path / "out"))
    initial_rows = [
        make_transaction(1, "2024-01-01 10:00"),
        make_transaction(2, "2024-01-01 11:00"),
    ]
    job.run(write_to_inbox(tmp_path / "in", card_transactions=initial_rows))
    assert job.result().count() == 2
    job.run(
        write_to_inbox(
            tmp_path / "in",
            card_transactions=[*initial_rows, make_transaction(3, "2024-01-01 10:30")],
        )
    )
    assert collect_rows(job.result()) == [
        (1, at("2024-01-01 10:00"), at("2024-01-01 11:00"), 3)
    ]


def test_late_arriving_earlier_card_instance_clears_issued_date(spark, tmp_path):
    job = CardLifecycle(spark, str(tmp_path / "out"))
    inbox = write_to_inbox(
        tmp_path / "in",
        card=[{"id": 1}],
        card_instance=[make_card_instance(10, 1, "2024-02-01")],
        card_instance_shipping=[make_shipment(10, "2024-02-03")],
        card_transactions=[],
    )
    job.run(inbox)
    assert job.result().first()["issued_date"] == at("2024-02-03")
    job.run(
        write_to_inbox(
            tmp_path / "in", card_instance=[make_card_instance(11, 1, "2024-01-01")]
        )
    )
    assert job.result().first()["issued_date"] is None


def test_top_spenders_are_published_after_each_batch(spark, tmp_path):
    rates_df = make_dataframe(spark, "usd_rates", [{"symbol": "USD", "dollar": 1.0}])
    job = CardSpend(spark, str(tmp_path / "out"), rates_df, k=1)
    initial_rows = [
        make_transaction(1, None),
        make_transaction(2, None, card_id=2, transaction_amount=5.0),
    ]
    refund = make_transaction(3, None, transaction_amount=-4.0)
    for rows, top_spender in [
        (initial_rows, (1, 8.0)),
        ([*initial_rows, refund], (2, 5.0)),
    ]:
        job.run(write_to_inbox(tmp_path / "in", card_transactions=rows))
        assert collect_rows(read_published(spark, "live_top_spenders", job.output)) == [
            top_spender
        ]


def test_top_spenders_use_full_scan_only_when_reserve_is_exhausted(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "2", SMALL_TABLE_SETTING: "0"}
    )
    rates_df = make_dataframe(session, "usd_rates", [{"symbol": "USD", "dollar": 1.0}])
    job = CardSpend(session, str(tmp_path / "out"), rates_df, k=1, reserve=1)
    batches = [
        ({1: 9.0, 2: 8.0, 3: 7.0, None: 6.0}, 1),
        ({1: -9.0}, 2),
        ({2: -8.0, 3: -2.0}, None),
    ]
    with patch.object(job, "result", wraps=job.result) as full_scan_spy:
        for tx_id, (amounts, top_card_id) in enumerate(batches):
            rows = [
                make_transaction(tx_id, None, card_id=c, transaction_amount=amounts[c])
                for c in amounts
            ]
            job.run(write_to_inbox(tmp_path / "in", card_transactions=rows))
            assert (
                read_published(spark, "live_top_spenders", job.output).first()[0]
                == top_card_id
            )
            assert full_scan_spy.call_count == (top_card_id is None)


def test_daily_counts_ignore_duplicates_and_include_late_rows(spark, tmp_path):
    job = MerchantDailyCounts(spark, str(tmp_path / "out"))
    recent_tx = make_transaction(1, "2024-06-01")
    late_tx = make_transaction(2, "2001-01-01")
    for rows in ([recent_tx, recent_tx], [late_tx], [recent_tx]):
        job.run(write_to_inbox(tmp_path / "in", card_transactions=rows))
    assert sum(count for (count,) in collect_rows(job.result().select("n"))) == 2


def test_old_file_is_ingested_once_after_backfill_and_restart(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    backfill(PageFees(spark, output_dir), awkward_dir, batches=1)
    inbox = write_to_inbox(tmp_path / "in", block_pages=[page(1000, 1, [entry(5)])])
    (input_file,) = Path(inbox).glob("*/*.parquet")
    os.utime(input_file, (0, time.time() - timedelta(days=30).total_seconds()))
    for _ in range(2):
        PageFees(spark, output_dir).run(inbox)
        assert (
            PageFees(spark, output_dir).result().filter("fetch_id = 1000").count() == 1
        )


@pytest.mark.parametrize("batches", [1, 20])
def test_backfill_result_is_independent_of_batch_count(
    spark, awkward_dir, tmp_path, batches
):
    job = FeeWindows(
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": "1"}),
        str(tmp_path),
    )
    result = backfill(job, awkward_dir, batches)
    assert_matches_sql(result, resolve_definition("stream_fee_windows"), awkward_dir)
    assert job.windows.next_batch() == batches


def test_batch_count_is_estimated_from_input_size(spark, awkward_dir):
    size_bytes = Path(awkward_dir, "block_pages.parquet").stat().st_size
    session = create_isolated_session(
        spark, {BATCH_BYTES_SETTING: str(size_bytes // 20 + 1)}
    )
    assert estimate_batch_count(session, awkward_dir, ["block_pages"]) == 20


@pytest.mark.parametrize("job_type", [NewTransactions, FeeWindows])
def test_out_of_order_input_is_reported(spark, tmp_path, caplog, job_type):
    job = job_type(
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": "1"}),
        str(tmp_path / "out"),
    )
    for fetch_id in (5, 3):
        job.run(
            write_to_inbox(
                tmp_path / "in", block_pages=[page(fetch_id, 1, [entry(5)] * 2)]
            )
        )
    assert (
        collect_rows(job.arrivals.read()) == [(5, 1)] and "out of order" in caplog.text
    )


@pytest.mark.parametrize("job_type", [PageFees, FeeWindows])
def test_fee_overflow_does_not_fail_stream(spark, tmp_path, job_type):
    job = job_type(spark, str(tmp_path / "out"))
    job.run(
        write_to_inbox(tmp_path / "in", block_pages=[page(1, 1, [entry(5, 2**62)] * 2)])
    )
    assert set(collect_rows(job.result().select("total_fees", "avg_fee"))) == {
        (None, 2**62)
    }


def test_unacked_pages_raise_alerts_and_acks_within_timeout_clear_them(spark, tmp_path):
    def run_and_get_alert_ids(**tables) -> list[int]:
        job.run(write_to_inbox(tmp_path / "in", **tables))
        return sorted(row["fetch_id"] for row in job.alerts.read().collect())

    job = AckTimeouts(spark, str(tmp_path / "out"))
    pages = [page(fetch_id, 1, [entry(5)]) for fetch_id in (1, 2, 3)]
    latest_page = page(4, 1, [entry(5)], fetched_at=at("2024-02-01"))
    assert run_and_get_alert_ids(block_pages=[*pages, latest_page], page_acks=[]) == [
        1,
        2,
        3,
    ]
    assert run_and_get_alert_ids(
        block_pages=pages, page_acks=[make_ack(1, 5), make_ack(3, 61)]
    ) == [2, 3]
    job.finish()
    assert run_and_get_alert_ids(page_acks=[make_ack(2, 60)]) == [3, 4]
    assert_same_rows(job.result().filter("timed_out").select("fetch_id"), [(3,), (4,)])


def test_alerts_match_timed_out_pages_with_out_of_order_input(
    spark, awkward_dir, tmp_path
):
    job = AckTimeouts(spark, str(tmp_path / "out"))
    tables = {name: read_rows(awkward_dir, name) for name in job.inputs}
    for offset in range(3):
        job.run(
            write_to_inbox(
                tmp_path / "in", **{name: tables[name][offset::3] for name in tables}
            )
        )
    job.finish()
    timed_out_df = job.result().filter("timed_out").select("fetch_id", "fetched_at")
    assert_same_rows(job.alerts.read(), collect_rows(timed_out_df))
