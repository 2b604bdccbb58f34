"""Test the card reports' business rules on small inputs with hand-calculated results."""

import pytest

from tallyworks.cards import cancellation, lifecycle
from tallyworks.merchants.declines import detect_decline_spikes
from tallyworks.payments import spending
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    at,
    make_dataframe,
    make_card_instance,
    make_transaction,
    make_shipment,
)

pytestmark = pytest.mark.side_by_side


def test_issue_date_uses_first_instance_and_activation_uses_any(spark):
    cards = [
        {"id": card_id, "creation_date": at("2024-01-01")} for card_id in (1, 2, 3, 4)
    ]
    instances = [
        make_card_instance(11, 1, "2024-01-02"),
        make_card_instance(12, 1, "2024-02-01", activated="2024-02-09"),
        # Null creation dates sort first, and ties are broken by the lowest id.
        make_card_instance(21, 2, "2024-01-02"),
        make_card_instance(22, 2, None),
        make_card_instance(32, 3, "2024-01-02"),
        make_card_instance(31, 3, "2024-01-02"),
    ]
    shipments = [
        make_shipment(11, "2024-01-03", "Shipped"),
        make_shipment(12, "2024-02-03"),
        make_shipment(21, "2024-01-04"),
        make_shipment(22, "2024-01-06"),
        make_shipment(22, "2024-01-05"),
        make_shipment(31, "2024-01-08"),
        make_shipment(32, "2024-01-07"),
        make_shipment(99, "2024-01-01"),
    ]
    transactions = [
        make_transaction(1, "2024-03-02"),
        make_transaction(2, "2024-03-01", status="declined"),
        make_transaction(3, None),
    ]
    milestones_df = lifecycle.build_milestones(
        make_dataframe(spark, "card", cards),
        make_dataframe(spark, "card_instance", instances),
        make_dataframe(spark, "card_instance_shipping", shipments),
        make_dataframe(spark, "card_transactions", transactions),
    )
    assert_same_rows(
        milestones_df.drop("ordered_date"),
        [
            (1, None, at("2024-02-09"), at("2024-03-01")),
            (2, at("2024-01-05"), None, None),
            (3, at("2024-01-08"), None, None),
            (4, None, None, None),
        ],
    )


def test_slow_start_requires_exceeding_both_calendar_day_thresholds(spark):
    issued_at = at("2024-01-01 23:59:59")
    rows = [
        (1, issued_at, at("2024-01-05 00:00:01"), at("2024-01-12 00:00:01")),
        (2, issued_at, at("2024-01-04 23:59:59"), at("2024-02-01")),
        (3, issued_at, at("2024-02-01"), at("2024-01-11 23:59:59")),
        (4, issued_at, at("2024-02-01"), None),
        (5, None, at("2024-02-01"), at("2024-02-01")),
    ]
    milestone_ddl = ", ".join(
        f"{name} timestamp_ntz" for name in lifecycle.MILESTONES[1:]
    )
    slow_cards_df = lifecycle.find_slow_start_cards(
        spark.createDataFrame(rows, f"card_id bigint, {milestone_ddl}")
    )
    assert collect_rows(slow_cards_df.select("card_id")) == [(1,)]


def test_card_is_cancelled_only_if_latest_instance_is_deactivated(spark):
    instances = [
        make_card_instance(1, 1, "2024-01-01", ended="2024-01-20"),
        make_card_instance(2, 1, "2024-02-01"),
        make_card_instance(3, 2, "2024-01-01 23:00", ended="2024-01-11 01:00"),
        make_card_instance(4, 2, None),
        make_card_instance(5, 3, "2024-01-09", ended="2024-01-07"),
        make_card_instance(6, None, None, ended="2024-01-07"),
    ]
    cancelled_df = cancellation.get_cancelled_cards(
        make_dataframe(spark, "card_instance", instances)
    )
    assert_same_rows(
        cancelled_df.select("card_id", "n_days_active"),
        [(2, 10), (3, -2), (None, None)],
    )


def test_top_cards_are_ranked_by_usd_spend_with_nulls_last(spark):
    transactions = [
        make_transaction(1, "2024-01-01", card_id=1),
        make_transaction(1, "2024-01-02", card_id=1),
        make_transaction(2, "2024-01-01", card_id=1, transaction_currency="XXX"),
        make_transaction(3, "2024-01-01", card_id=2, transaction_currency="EUR"),
        make_transaction(4, "2024-01-01", card_id=3, transaction_currency="ZERO"),
        make_transaction(5, "2024-01-01", card_id=4, status="pending"),
        make_transaction(6, "2024-01-01", card_id=0),
    ]
    rates = [
        {"symbol": symbol, "dollar": rate}
        for symbol, rate in {"USD": 1, "EUR": 0.5, "ZERO": 0}.items()
    ]
    top_cards_df = spending.top_cards(
        make_dataframe(spark, "card_transactions", transactions),
        make_dataframe(spark, "usd_rates", rates),
    )
    assert collect_rows(top_cards_df) == [(2, 16.0), (0, 8.0), (1, 8.0), (3, None)]


def test_decline_spikes_are_relative_to_merchant_baseline(spark):
    def make_daily_transactions(
        merchant: str, date: str, first_id: int, n_declined: int
    ) -> list[dict]:
        statuses = ["declined"] * n_declined + ["completed"] * (20 - n_declined)
        return [
            make_transaction(tx_id, date, merchant_name=merchant, status=status)
            for tx_id, status in enumerate(statuses, first_id)
        ]

    transactions = [
        *make_daily_transactions("Quiet", "2024-01-01", 0, 0),
        *make_daily_transactions("Quiet", "2024-01-29", 100, 10),
        *make_daily_transactions("Risky", "2024-01-01", 200, 9),
        *make_daily_transactions("Risky", "2024-01-29", 300, 10),
    ]
    spikes_df = detect_decline_spikes(
        make_dataframe(spark, "card_transactions", transactions)
    )
    assert_same_rows(
        spikes_df.select("merchant_name", "n_declined", "usual_rate"),
        [("Quiet", 10, 1 / 22)],
    )
