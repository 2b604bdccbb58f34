"""Anomaly detection on the fee, value and address counts of ledger transactions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.ledger.records import RECORD_KEY, entries, deduplicate_entries
from tallyworks.sinks.scratch import checkpoint

FEATURE_COLUMNS = [
    "fee",
    "transaction_value",
    "n_input_addresses",
    "n_output_addresses",
]

# With four Gaussian features, 1 in 100 and 1 in 20,000 records exceed these distances.
INLIER_DISTANCE = 3.64
ALERT_DISTANCE = 5.0

# Added to every variance so that a small change in a constant feature does not inflate the score.
_VARIANCE_FLOOR = 1e-3


def score_anomalies(pages: DataFrame, n_refits: int = 2) -> DataFrame:
    """Score each transaction by its Mahalanobis distance from the inlier distribution.

    Features are log-scaled and modelled jointly, so a high fee is not anomalous when there are
    many inputs. The model is refitted without its outliers so that they do not mask each other.
    ``main_trait`` is the feature contributing most to ``score``, and ``is_alert`` flags scores
    above ``ALERT_DISTANCE``. Missing features are imputed with the mean.

    Every record is scored. Minting records (``is_minting``: no inputs and no fee) are outliers by
    design, so they are excluded from fitting and never raise an alert.
    """
    address_counts = {
        f"n_{side}": F.array_size(side)
        for side in ("input_addresses", "output_addresses")
    }
    is_minting = ((F.col("n_inputs") == 0) & (F.zeroifnull("fee") == 0)).alias(
        "is_minting"
    )
    records = deduplicate_entries(entries(pages).withColumns(address_counts))
    records = checkpoint(records.select(*RECORD_KEY, *FEATURE_COLUMNS, is_minting))
    train_df = records.filter(~F.col("is_minting")).dropna(subset=FEATURE_COLUMNS)
    model = _fit(train_df)
    for _ in range(n_refits):
        model = _fit(_score(train_df, *model).filter(F.col("score") <= INLIER_DISTANCE))
    is_alert = (F.col("score") > ALERT_DISTANCE) & ~F.col("is_minting")
    return _score(records, *model).withColumn("is_alert", is_alert)


def _log_features() -> list[Column]:
    """Scale features with asinh, a log-like transform that accepts zero and negative values."""
    return [F.asinh(name) for name in FEATURE_COLUMNS]


def _fit(records: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Estimate the feature means and inverse covariance matrix with a single aggregation."""
    features = _log_features()
    means, covariances = records.select(
        F.array(*[F.zeroifnull(F.avg(feature)) for feature in features]),
        F.array(*[F.zeroifnull(F.covar_pop(a, b)) for a in features for b in features]),
    ).first()
    identity = np.eye(len(features))
    covariance = np.reshape(covariances, identity.shape) + _VARIANCE_FLOOR * identity
    return means, np.linalg.inv(covariance).tolist()


def _score(
    records: DataFrame, means: list[float], precision: list[list[float]]
) -> DataFrame:
    offsets = {
        f"{name}_offset": F.zeroifnull(feature - mean)
        for name, feature, mean in zip(
            FEATURE_COLUMNS, _log_features(), means, strict=True
        )
    }
    contributions = [
        F.col(name)
        * sum(F.col(other) * weight for other, weight in zip(offsets, row, strict=True))
        for name, row in zip(offsets, precision, strict=True)
    ]
    named_contributions = [
        F.struct(contribution.alias("part"), F.lit(name).alias("trait"))
        for contribution, name in zip(contributions, FEATURE_COLUMNS, strict=True)
    ]
    return records.withColumns(offsets).select(
        *records.columns,
        F.sqrt(F.greatest(sum(contributions), F.lit(0.0))).alias("score"),
        F.greatest(*named_contributions)["trait"].alias("main_trait"),
    )
