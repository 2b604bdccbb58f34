"""Test the output and idempotency of batch jobs that persist tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyworks.cards import quality
from tallyworks.cards.cancellation import get_cancelled_cards
from tallyworks.definitions import resolve_definition
from tallyworks.exports import lines as export_lines
from tallyworks.exports.drift import detect_schema_drift
from tallyworks.ledger.fees import alert_on_anomalies
from tallyworks.plans import export_load
from tallyworks.plans.archive import TransactionArchive
from tallyworks.plans.instance_updates import CancelledCardsReport, InstanceTable
from tallyworks.rates.replies import load_history
from tallyworks.sinks.catalog import read_published
from tallyworks.sinks.tables import current_folders
from tallyworks.sources.schemas import CARD_TABLES
from tallyworks.sources.tables import read_table, read_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
)
from tests.support.tables import at, entry, make_dataframe, page, make_transaction

pytestmark = pytest.mark.side_by_side

HEADER = (
    "id,card_id,merchant_name,status,transaction_amount,transaction_currency,tx_date"
)
GOOD_LINE = "1,1,Shop,completed,8,USD,2024-01-01 00:00:00"
# Intentionally malformed: the amount is not numeric.
BAD_LINE = "2,1,Shop,completed,eight,USD,2024-01-01 00:00:00"


def csv_lines(spark, *files: list[str], name: str = "transactions.csv"):
    """Build a csv_lines DataFrame, giving each file its own drop_id starting from 0."""
    rows = [
        {"drop_id": drop_id, "file_name": name, "line_no": line_no, "line_text": text}
        for drop_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_dataframe(spark, "csv_lines", rows)


def stored(spark, path):
    return spark.read.parquet(*current_folders(spark, str(path)))


def test_file_load_is_atomic_idempotent_and_retryable_after_rejection(spark, tmp_path):
    table = export_load.loaded_table(spark, str(tmp_path), "transactions")
    valid_file = [HEADER, GOOD_LINE, "", GOOD_LINE]
    export_load.load(
        csv_lines(spark, valid_file, [HEADER, GOOD_LINE, BAD_LINE]), str(tmp_path)
    )
    assert_same_rows(table.read().select("drop_id", "line_no"), [(0, 2), (0, 4)])
    report_df = export_load.load(
        csv_lines(spark, valid_file, [HEADER, GOOD_LINE]), str(tmp_path)
    )
    assert_same_rows(
        table.read().select("drop_id", "line_no"), [(0, 2), (0, 4), (1, 2)]
    )
    assert_same_rows(report_df.select("drop_id", "n_loaded"), [(0, 2), (1, 1)])


def test_malformed_lines_are_quarantined_with_text_and_location(spark, tmp_path):
    lines_df = csv_lines(spark, [HEADER, GOOD_LINE, BAD_LINE])
    export_lines.validate_and_publish(lines_df, "transactions", str(tmp_path))
    valid_df = read_published(spark, "csv_transactions", str(tmp_path))
    quarantine_df = read_published(spark, "csv_transactions_quarantine", str(tmp_path))
    assert collect_rows(valid_df.select("id", "tx_date")) == [(1, at("2024-01-01"))]
    assert collect_rows(quarantine_df) == [
        (0, "transactions.csv", 3, BAD_LINE, "number")
    ]


def test_schema_drift_classifies_column_changes(spark):
    files = [
        ["id,creation_date,status", "1,,5"],
        ["id,created,status,colour", "one,2024-01-01 00:00:00,ACTIVE,red"],
        ["id,creation_date", "1,2024-01-01"],
    ]
    drift_df = detect_schema_drift(csv_lines(spark, *files, name="card.csv"))
    assert_same_rows(
        drift_df.select("drop_id", "column_no", "drift"),
        [
            *[(1, 1, "retyped"), (1, 2, "renamed"), (1, 4, "extra")],
            *[(2, 2, "retyped"), (2, 3, "missing")],
        ],
    )


def test_archive_deduplicates_rows_and_prunes_partitions_by_month(spark, tmp_path):
    archive = TransactionArchive(spark, str(tmp_path))
    rows = [
        make_transaction(1, "2024-01-01"),
        make_transaction(1, "2024-01-01"),
        make_transaction(5, None, card_id=None),
    ]
    late_lines = [
        "3,1,Shop,completed,8,USD,2023-12-31 23:59:59",
        "5,,Shop,completed,8,USD,",
    ]
    for _ in range(2):
        archive.add(make_dataframe(spark, "card_transactions", rows))
        archive.add_exports(
            csv_lines(spark, [HEADER, GOOD_LINE, BAD_LINE, *late_lines])
        )
    assert_same_rows(
        archive.summary(),
        [(date(2023, 12, 1), 0, 1, 1), (date(2024, 1, 1), 1, 0, 1), (None, 1, 0, 1)],
    )
    assert collect_rows(archive.quarantine.read().select("line_text")) == [(BAD_LINE,)]
    january_df = archive.rows.read(F.col("tx_month") == date(2024, 1, 1))
    assert "PartitionFilters: [isnotnull(tx_month" in get_query_plan(january_df)


def test_upsert_handles_out_of_order_and_duplicate_updates(
    spark, awkward_dir, tmp_path
):
    instances, updates = read_tables(
        spark, awkward_dir, "card_instance", "card_instance_updates"
    )
    table = InstanceTable(spark, str(tmp_path))
    table.start_from(instances)
    for low, high in [(120, 200), (0, 70), (50, 130), (0, 70)]:
        table.apply(updates.filter(F.col("update_id").between(low, high)))
    assert_matches_sql(
        table.read(), resolve_definition("card_instance_upsert"), awkward_dir
    )


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    def raise_interrupted(updates):
        raise InterruptedError

    instances, updates = read_tables(
        spark, awkward_dir, "card_instance", "card_instance_updates"
    )
    interrupted_job = CancelledCardsReport(spark, str(tmp_path))
    interrupted_job.start_from(instances)
    interrupted_job.instances.apply = raise_interrupted
    with pytest.raises(InterruptedError):
        interrupted_job.refresh(updates)
    job = CancelledCardsReport(spark, str(tmp_path))
    for _ in range(2):
        assert job.refresh(updates).isEmpty()
        assert_same_rows(
            job.report.read(), collect_rows(get_cancelled_cards(job.instances.read()))
        )
    assert_matches_sql(
        job.instances.read(), resolve_definition("card_instance_upsert"), awkward_dir
    )


def test_anomalous_block_alerts_once_across_reruns(spark, tmp_path):
    fees = [10, 11, 10, 12, 11, 10, 900, 11]
    pages_df = make_dataframe(
        spark,
        "block_pages",
        [page(n, 1, [entry(n, fee)]) for n, fee in enumerate(fees)],
    )
    for _ in range(2):
        alert_on_anomalies(pages_df, str(tmp_path))
    assert collect_rows(
        stored(spark, tmp_path / "fee_alerts").select("block_height")
    ) == [(6,)]


def test_failing_rows_are_stored_with_quality_check_name(spark, awkward_dir, tmp_path):
    summary_df = quality.run_quality_checks(
        *read_tables(spark, awkward_dir, *CARD_TABLES), output=str(tmp_path)
    )
    failing_df = stored(spark, tmp_path / "failing_rows")
    assert_same_rows(
        failing_df.groupBy("check_name").agg(F.sum("n_failed")),
        collect_rows(
            summary_df.filter("n_failed > 0").select("check_name", "n_failed")
        ),
    )
    assert "merchant_name" in failing_df.filter("check_name = 'tx_copy'").first()["row"]


def test_invalid_rate_responses_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    load_history(read_table(spark, awkward_dir, "rate_responses"), str(tmp_path))
    quarantine_df = read_published(spark, "rate_quarantine", str(tmp_path))
    reasons = {reason for (reason,) in collect_rows(quarantine_df.select("problem"))}
    assert reasons == {"bad_json", "no_rates", "wrong_base", "bad_date"}
