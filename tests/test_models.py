"""Test model examples against SQL, accuracy on held-out rows, and absence of data leakage."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.definitions import resolve_definition
from tallyworks.models.anomalies import score_anomalies
from tallyworks.models.cancellations import score_cancellations
from tallyworks.models.declines import score_declines
from tallyworks.models.fees import predict_fees
from tallyworks.models.segments import FEATURE_COLUMNS, segment_cards
from tallyworks.sources.schemas import CARD_TABLES
from tallyworks.sources.tables import read_tables
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.head_start import parametrize_queries
from tests.support.tables import entry, make_dataframe, page, make_transaction

pytestmark = pytest.mark.side_by_side

# Model name -> (SQL definition of its examples, prediction column, lower bound, upper bound).
MODELS = {
    "decline_model": ("decline_examples", "score", 0, 1),
    "cancellation_model": ("cancellation_examples", "score", 0, 1),
    "fee_model": ("fee_examples", "expected_fee", 1e-3, 1e12),
    "card_segments": ("card_habits", "segment", 0, 3),
}


def area_under_curve(scored_pdf) -> float:
    n_positive = scored_pdf.label.sum()
    n_negative = len(scored_pdf) - scored_pdf.label.sum()
    positive_ranks = scored_pdf.score.rank()[scored_pdf.label.astype(bool)]
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def scores_by(scored_df, key: str) -> dict:
    return dict(collect_rows(scored_df.select(key, "score")))


@parametrize_queries(*MODELS)
def test_every_example_has_prediction_within_bounds(outcome, name):
    definition_name, prediction_col, low, high = MODELS[name]
    assert_matches_sql(
        outcome.rows.drop_columns(prediction_col),
        resolve_definition(definition_name),
        outcome.data_dir,
    )
    assert all(
        low <= value <= high for value in outcome.rows[prediction_col].to_pylist()
    )


@parametrize_queries("decline_model", on=["large"])
def test_decline_model_auc_and_calibration_on_test_split(outcome):
    test_pdf = outcome.rows.to_pandas().query("split == 'test'")
    assert area_under_curve(test_pdf) >= 0.68
    assert test_pdf.score.mean() == pytest.approx(test_pdf.label.mean(), abs=0.01)


def test_decline_scores_are_independent_of_test_labels(spark, small_dir):
    transactions, rates = read_tables(
        spark, small_dir, "card_transactions", "usd_rates"
    )
    scored_df = score_declines(transactions, rates)
    relabelled_df = (
        transactions.dropna(subset=["status"])
        .join(scored_df.select("id", "split"), "id")
        .withColumn(
            "status",
            F.when(F.col("split") == "test", "declined").otherwise(F.col("status")),
        )
    )
    rescored_df = score_declines(relabelled_df, rates)
    assert scores_by(rescored_df, "id") == pytest.approx(
        scores_by(scored_df, "id"), abs=1e-6
    )


@parametrize_queries("cancellation_model", on=["large"])
def test_cancellation_model_auc_on_test_split(outcome):
    assert area_under_curve(outcome.rows.to_pandas().query("split == 'test'")) >= 0.66


def test_cancellation_scores_ignore_transactions_after_the_first_month(
    spark, small_dir
):
    cards, instances, shipping, transactions = read_tables(
        spark, small_dir, *CARD_TABLES
    )
    creation_dates = cards.select(F.col("id").alias("card_id"), "creation_date")
    first_month_df = transactions.join(creation_dates, "card_id").where(
        F.datediff("tx_date", "creation_date") <= 30
    )
    full_history_scores = scores_by(
        score_cancellations(cards, instances, shipping, transactions), "card_id"
    )
    first_month_scores = scores_by(
        score_cancellations(cards, instances, shipping, first_month_df), "card_id"
    )
    assert first_month_scores == pytest.approx(full_history_scores, abs=1e-6)


@parametrize_queries("fee_model", on=["large"])
def test_fee_model_beats_median_baseline_on_test_split(outcome):
    fees_pdf = outcome.rows.to_pandas()
    train_pdf = fees_pdf[fees_pdf.split == "train"]
    test_pdf = fees_pdf[fees_pdf.split == "test"]
    mean_abs_log_error = np.log(test_pdf.expected_fee / test_pdf.fee).abs().mean()
    assert (
        mean_abs_log_error
        <= 0.7 * np.log(train_pdf.fee.median() / test_pdf.fee).abs().mean()
    )


def test_fee_predictions_ignore_fees_in_same_block(spark):
    def predict_last_block_fee(fee: int) -> float:
        pages = [
            page(height, 1, [entry(height, 100 + height**2)]) for height in range(9)
        ]
        pages = make_dataframe(
            spark, "block_pages", [*pages, page(9, 1, [entry(9, fee)])]
        )
        return predict_fees(pages).where("block_height = 9").first()["expected_fee"]

    assert predict_last_block_fee(1) == pytest.approx(predict_last_block_fee(10**9))


@parametrize_queries("card_segments", on=["sample", "large"])
def test_segmentation_converges_to_compact_clusters(outcome):
    cards = outcome.rows.to_pandas()
    points = (cards[FEATURE_COLUMNS] - cards[FEATURE_COLUMNS].mean()) / cards[
        FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = points.groupby(cards.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == cards.segment).mean() >= 0.98
    assert (
        squared_distances[cards.index, cards.segment].sum()
        <= 0.5 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("n_habits", [1, 2, 4])
def test_segment_count_matches_distinct_feature_vectors(spark, n_habits):
    amounts = [8.0] * 500 + [9.0, 9.001, 1e6][: n_habits - 1]
    rows = [
        make_transaction(n, "2024-01-01 12:00", card_id=n, transaction_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    rates = make_dataframe(spark, "usd_rates", [{"symbol": "USD", "dollar": 1.0}])
    segments = segment_cards(
        make_dataframe(spark, "card_transactions", rows), rates
    ).select("segment")
    assert segments.distinct().count() == n_habits


def test_anomaly_scores_flag_injected_outliers(spark):
    rng = Random(5)

    def make_random_entry(n_inputs: int, **overrides) -> dict:
        defaults = {
            "fee": int(1000 * n_inputs * rng.lognormvariate(0, 0.1)),
            "outputs_value": int(rng.lognormvariate(14, 1)),
            "outputs": ["b"] * rng.randint(1, 3),
        }
        return entry(1, inputs=["a"] * n_inputs, **(defaults | overrides))

    outliers = {
        "fee": make_random_entry(1, fee=900_000),
        "transaction_value": make_random_entry(2, outputs_value=10**13),
        "n_output_addresses": make_random_entry(2, outputs=["b"] * 300),
    }
    # This fee is typical for eight inputs and is only anomalous because the entry has one.
    contextual_outlier = make_random_entry(1, fee=8000)
    inliers = [make_random_entry(rng.randint(1, 8)) for _ in range(2000)]
    inliers.append(make_random_entry(4, outputs_value=None))
    pages = [page(1, 1, [*outliers.values(), contextual_outlier]), page(2, 2, inliers)]
    alerts = score_anomalies(make_dataframe(spark, "block_pages", pages)).where(
        "is_alert"
    )
    actual = sorted(collect_rows(alerts.select("page", "pos", "main_trait")))
    assert [row[:2] for row in actual] == [(1, pos) for pos in range(4)]
    assert [row[2] for row in actual[:3]] == list(outliers)


def test_records_without_inputs_are_scored_and_only_minting_is_exempt_from_alerts(
    spark,
):
    entries = [
        entry(1, 0),
        entry(1, None),
        entry(1, 5),
        *[entry(1, 5, inputs=["a"])] * 50,
    ]
    scored_df = score_anomalies(
        make_dataframe(spark, "block_pages", [page(1, 1, entries)])
    ).orderBy("pos")
    actual = collect_rows(
        scored_df.dropna(subset=["score"]).select("is_minting", "is_alert")
    )
    assert actual == [
        (True, False),
        (True, False),
        (False, True),
        *[(False, False)] * 50,
    ]


@parametrize_queries("ledger_anomaly_scores")
def test_anomaly_scores_are_finite_and_alerts_are_rare(outcome):
    scored_pdf = outcome.rows.to_pandas()
    assert np.isfinite(scored_pdf.score).all()
    assert scored_pdf.is_alert.sum() <= 0.1 * len(scored_pdf)
