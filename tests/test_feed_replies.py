"""Test feed response parsing and page handoff against a pure-Python reference implementation."""

import json
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyworks.ledger import handoff, pages, records, replies
from tallyworks.ledger.queries import (
    feed_health,
    feed_response_parse,
    page_handoff_json,
)
from tallyworks.sinks.catalog import read_published
from tallyworks.sources.tables import read_table
from tallyworks.streaming.backfill import backfill
from tallyworks.streaming.block_feed import BlockFeed, compute_validated_page_stats
from tests.support.brute_force import (
    clean,
    known,
    n_addresses,
    parse_feed_response,
    total,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import entry, make_dataframe, page, read_rows


def test_parsed_responses_have_expected_outcome_and_summary(spark, data_dir):
    expected = []
    for response in read_rows(data_dir, "feed_responses"):
        outcome, page_number, page_total, raw_txs = parse_feed_response(response)
        cleaned_txs = [clean(tx) for tx in raw_txs or []]
        n_txs = len(cleaned_txs) if outcome == "ok" else None
        height = cleaned_txs[0]["block_height"] if cleaned_txs else None
        summary = page_number, page_total, n_txs, height, total(cleaned_txs, "fee")
        expected.append((response["response_id"], outcome, *summary))
    assert_same_rows(feed_response_parse(spark, data_dir), expected)


def test_response_body_must_be_single_json_object(spark):
    valid_body = (
        '{"data": {"page": 1, "page_total": 1, "list": []}, "fence": [1], "misfit": 2}'
    )
    suffixes = [
        "x",
        ",{}",
        "]}",
        '],"values":[{},' + valid_body,
        '],"other":[{}',
        ',{"fence":"0"}',
    ]
    bodies = [
        valid_body,
        f" {valid_body}\n",
        valid_body[:-1],
        "",
        None,
        *[valid_body + suffix for suffix in suffixes],
    ]
    rows = [(response_id, 200, body) for response_id, body in enumerate(bodies)]
    responses_df = spark.createDataFrame(
        rows, "response_id long, http_status int, body string"
    )
    expected = [
        (response_id, "ok" if response_id < 2 else "bad_json")
        for response_id, _, _ in rows
    ]
    assert_same_rows(
        replies.parse_responses(responses_df).select("response_id", "outcome"), expected
    )


def test_feed_health_counts_outcomes_per_day(spark, data_dir):
    counts_by_day = defaultdict(Counter)
    for response in read_rows(data_dir, "feed_responses"):
        outcome, _, _, raw_txs = parse_feed_response(response)
        counts_by_day[response["fetched_at"].date()].update(
            {outcome: 1, "all": 1, "txs": len(raw_txs or [])}
        )
    expected = []
    for day, counts in counts_by_day.items():
        http_failures = counts["rate_limited"], counts["http_error"]
        n_malformed = counts["all"] - counts["ok"] - sum(http_failures)
        expected.append(
            (
                day,
                counts["all"],
                *http_failures,
                n_malformed,
                counts["ok"] / counts["all"],
                counts["txs"],
            )
        )
    assert_same_rows(feed_health(spark, data_dir), expected)


def test_invalid_responses_are_quarantined_with_raw_body(spark, awkward_dir, tmp_path):
    replies.sift(read_table(spark, awkward_dir, "feed_responses"), str(tmp_path))
    quarantine_df = read_published(spark, "feed_quarantine", str(tmp_path))
    outcomes = [
        (row, parse_feed_response(row)[0])
        for row in read_rows(awkward_dir, "feed_responses")
    ]
    assert len({outcome for _, outcome in outcomes}) == 7
    assert_same_rows(
        quarantine_df.select("response_id", "body", "outcome"),
        [
            (row["response_id"], row["body"], outcome)
            for row, outcome in outcomes
            if outcome != "ok"
        ],
    )


def test_feed_job_emits_valid_pages_and_skips_first_pages_of_seen_blocks(
    spark, data_dir, tmp_path
):
    seen_heights = set()
    expected_stats = []
    expected_records = []
    expected_quarantine = []
    for response in sorted(
        read_rows(data_dir, "feed_responses"), key=lambda r: r["response_id"]
    ):
        response_id = response["response_id"]
        _, page_number, _, raw_txs = parse_feed_response(response)
        cleaned_txs = [clean(tx) for tx in raw_txs or []]
        heights = {tx["block_height"] for tx in cleaned_txs}
        if (
            page_number != response["requested_page"]
            or len(heights) != 1
            or None in heights
        ):
            expected_quarantine.append((response_id, response["body"]))
            continue
        if page_number != 1 or not heights <= seen_heights:
            fees = known(cleaned_txs, "fee")
            mean_fee = round(Fraction(sum(fees), len(fees))) if fees else None
            total_value = total(cleaned_txs, "transaction_value")
            metrics = len(cleaned_txs), mean_fee, total_value, n_addresses(cleaned_txs)
            expected_stats.append((response_id, *heights, page_number, *metrics))
            expected_records += [
                (response_id, pos, tx["input_addresses"])
                for pos, tx in enumerate(cleaned_txs)
            ]
        seen_heights |= heights

    job = BlockFeed(spark, str(tmp_path))
    assert_same_rows(backfill(job, data_dir), expected_stats)
    assert_same_rows(
        job.records.read().select("response_id", "pos", "input_addresses"),
        expected_records,
    )
    assert_same_rows(
        job.quarantine.read().select("response_id", "body"), expected_quarantine
    )


@pytest.mark.parametrize("n_stored", [0, 1, 3])
def test_stored_record_count_mismatch_fails_batch(spark, n_stored):
    sent_df = spark.createDataFrame([(42, 2)], "response_id bigint, n_txs int")
    pages_df = make_dataframe(
        spark, "block_pages", [page(42, 1, [entry(5)] * n_stored)]
    )
    stored_df = records.clean_records(pages_df).withColumnRenamed(
        "fetch_id", "response_id"
    )
    with pytest.raises(Exception, match=f"reply 42 sent 2 records, not {n_stored}"):
        compute_validated_page_stats(sent_df, stored_df).collect()


def test_handoff_messages_round_trip(spark, data_dir):
    expected = []
    for source_page in read_rows(data_dir, "block_pages"):
        if cleaned_txs := [clean(tx) for tx in source_page["txs"] or []]:
            total_value = total(cleaned_txs, "transaction_value")
            expected.append(
                (
                    source_page["fetch_id"],
                    cleaned_txs,
                    len(cleaned_txs),
                    total_value,
                    n_addresses(cleaned_txs),
                )
            )
    actual = [
        (fetch_id, json.loads(payload), *metrics)
        for fetch_id, payload, *metrics in collect_rows(
            page_handoff_json(spark, data_dir)
        )
    ]
    assert_same_rows(actual, expected)


def test_truncated_message_fails_receipt_validation(spark):
    messages_df = handoff.messages(
        make_dataframe(spark, "block_pages", [page(42, 1, [entry(5), entry(5)])])
    )
    with pytest.raises(Exception, match="message 42 lost or gained records"):
        handoff.build_receipts(
            messages_df.withColumn("payload", F.left("payload", F.lit(30)))
        ).collect()


def test_invalid_pages_are_quarantined_with_all_records(spark, tmp_path):
    fetched_pages = [
        page(1, 1, [entry(5)]),
        page(2, 2, [entry(5), entry(6)]),
        page(3, 3, None),
    ]
    pages.validate_and_publish(
        make_dataframe(spark, "block_pages", fetched_pages), str(tmp_path)
    )
    columns = ["fetch_id", "verdict", "txs.block_height"]
    assert_same_rows(spark.table("sound_pages").select(columns), [(1, "ok", [5])])
    assert_same_rows(
        spark.table("page_quarantine").select(columns),
        [(2, "mixed_blocks", [5, 6]), (3, "empty", None)],
    )
