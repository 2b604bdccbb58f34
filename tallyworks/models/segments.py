"""Card segmentation by payment frequency, amount and time of day."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.payments.transactions import payments
from tallyworks.rates.conversion import convert_at_current_rates
from tallyworks.sinks.scratch import checkpoint

FEATURE_COLUMNS = ["log_count", "mean_log_usd", "night_share"]
NIGHT_ENDS_AT_HOUR = 6

# A standard deviation below this is floating-point error, not real variation between cards.
_MIN_STDDEV = 1e-12

_MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def build_card_features(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each card's log payment count, mean log USD amount and share of night payments."""
    valid_payments = payments(transactions.dropna(subset=["card_id", "tx_date"]))
    return (
        convert_at_current_rates(valid_payments, rates)
        .filter(F.col("amount_usd") > 0)
        .groupBy("card_id")
        .agg(
            F.ln(F.count("*")).alias("log_count"),
            F.avg(F.ln("amount_usd")).alias("mean_log_usd"),
            F.avg((F.hour("tx_date") < NIGHT_ENDS_AT_HOUR).cast("int")).alias(
                "night_share"
            ),
        )
    )


def segment_cards(
    transactions: DataFrame, rates: DataFrame, k: int = 4, n_init: int = 2
) -> DataFrame:
    """Add a ``segment`` to the output of ``build_card_features`` using k-means on its z-scores.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    cards = checkpoint(build_card_features(transactions, rates))
    if cards.isEmpty():
        return cards.withColumn("segment", F.lit(0))
    features_df = cards.withColumn(
        "features", array_to_vector(_standardise_features(cards))
    )
    estimator = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=0.005, predictionCol="segment")
    models = [
        estimator.fit(features_df, {estimator.seed: seed}) for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "k-means stopped after %d iterations, short of converging", _MAX_ITERATIONS
        )
    return best_model.transform(features_df).drop("features")


def _standardise_features(cards: DataFrame) -> Column:
    moments = cards.select(
        [F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
        ]
    )
