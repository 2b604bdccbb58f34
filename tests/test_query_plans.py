"""Test the physical plan properties that the jobs need to scale to large inputs."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyworks.cards import lifecycle
from tallyworks.exports.inference import infer_schemas
from tallyworks.ledger import fees, handoff, pages, records
from tallyworks.operators.ordered import total, with_running_aggregates
from tallyworks.operators.ranking import first_per_group
from tallyworks.operators.skew import hot_group_predicate
from tallyworks.payments import patterns, spending, versions
from tallyworks.payments.queries import top_spenders
from tallyworks.plans import instance_updates
from tallyworks.rates.replies import rate_history
from tallyworks.sources.schemas import CARD_TABLES
from tallyworks.sources.tables import read_table, read_tables
from tests.support.compare import get_query_plan, collect_rows
from tests.support.tables import (
    at,
    make_dataframe,
    make_card_instance,
    make_transaction,
)


@pytest.fixture
def table(spark, small_dir):
    return lambda name: read_table(spark, small_dir, name)


def test_top_cards_pushes_down_filter_and_avoids_full_sort(table):
    plan = get_query_plan(
        spending.top_cards(table("card_transactions"), table("usd_rates"))
    )
    assert "EqualTo(status,completed)" in plan and "TakeOrderedAndProject" in plan
    assert (
        "merchant_name" not in plan
        and "tx_date" not in plan
        and "SortMergeJoin" not in plan
    )


def test_slow_start_cards_plan_has_no_outer_join_or_window(spark, small_dir):
    milestones = lifecycle.build_milestones(
        *read_tables(spark, small_dir, *CARD_TABLES)
    )
    plan = get_query_plan(lifecycle.find_slow_start_cards(milestones))
    assert "LeftOuter" not in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job", [records.clean_records, pages.fee_stats, handoff.messages]
)
def test_per_page_jobs_do_not_shuffle(table, job):
    plan = get_query_plan(job(table("block_pages")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "job", [fees.block_stats, fees.daily_quantiles, pages.fee_stats]
)
def test_fee_reports_do_not_read_addresses(table, job):
    assert "addresses" not in get_query_plan(job(table("block_pages")))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(versions.id_conflicts, 1), (versions.status_transitions, 2)],
)
def test_operations_keyed_by_transaction_id_share_one_shuffle(table, job, shuffles):
    assert get_query_plan(job(table("card_transactions"))).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "job",
    [patterns.likely_double_charges, patterns.velocity_alerts, patterns.subscriptions],
)
def test_deduplication_and_window_share_one_shuffle(table, job):
    assert get_query_plan(job(table("card_transactions"))).count("Exchange") == 1


def test_current_rows_applies_window_group_limit_before_and_after_shuffle(table):
    assert (
        get_query_plan(versions.current_rows(table("card_transactions"))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_schemas_are_inferred_in_one_scan(table):
    assert get_query_plan(infer_schemas(table("csv_lines"))).count("FileScan") == 1


def test_rates_spanning_wide_date_range_are_broadcast(spark):
    format_body = '{{"base": "USD", "date": "{}", "rates": {{"EUR": {}}}}}'.format
    quotes = {1: "0001-01-01", 2: "2024-01-01", 4: "9999-12-31"}
    responses = [
        {"response_id": rate, "body": format_body(day, rate)}
        for rate, day in quotes.items()
    ]
    days = ["2023-12-31", "2024-01-01", "9999-12-30", "9999-12-31", None]
    transactions = [
        make_transaction(tx_id, day, transaction_currency="EUR")
        for tx_id, day in enumerate(days)
    ]
    history_df = rate_history(make_dataframe(spark, "rate_responses", responses))
    converted_df = spending.payments_at_dated_rates(
        make_dataframe(spark, "card_transactions", transactions), history_df
    )
    assert "BroadcastHashJoin" in get_query_plan(
        converted_df
    ) and "SortMergeJoin" not in get_query_plan(converted_df)
    rows = converted_df.orderBy("id").collect()
    assert [row["amount_usd"] for row in rows] == [8.0, 4.0, 4.0, 2.0, None]
    assert rows[0]["rate_date"] == date.min


def test_refresh_ranks_only_instances_of_affected_cards(spark, tmp_path):
    report = instance_updates.CancelledCardsReport(spark, str(tmp_path))
    initial_instances = [
        make_card_instance(instance_id, instance_id // 2, "2024-01-01")
        for instance_id in range(100)
    ]
    report.start_from(make_dataframe(spark, "card_instance", initial_instances))
    update = {
        "update_id": 1,
        "exported_at": at("2025-01-01"),
        **make_card_instance(0, 7, "2024-01-01"),
    }
    ranking_patch = patch.object(
        instance_updates, "first_per_group", wraps=first_per_group
    )
    with ranking_patch as spy:
        report.refresh(make_dataframe(spark, "card_instance_updates", [update]))
    ranked_ids = {
        instance_id
        for call in spy.call_args_list
        for (instance_id,) in collect_rows(call.args[0].select("id"))
    }
    assert ranked_ids == {0, 1, 14, 15}


def test_skew_handling_splits_thousands_of_hot_groups(spark, hot_plans):
    key = F.when(F.col("id") < 8000, F.col("id") % 2000).otherwise(F.col("id"))
    df = spark.range(18_000).withColumn("key", key)
    hot_df = df.filter(hot_group_predicate(df, ["key"]))
    assert hot_df.filter("key < 2000").count() == 8000 and hot_df.count() < 8500
    counts_df = with_running_aggregates(df, ["key"], ["id"], {"n": total(F.lit(1))})
    assert counts_df.select(F.sum("n")).first()[0] == 2000 * (1 + 2 + 3)
