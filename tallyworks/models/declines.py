"""Decline prediction for card transactions."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import days_between
from tallyworks.models.classification import TEST, TRAIN, with_predicted_probability
from tallyworks.payments.transactions import CHARGE_COLUMNS, DECLINED
from tallyworks.rates.conversion import convert_at_current_rates
from tallyworks.sinks.scratch import checkpoint

# Expected effect size of one merchant, currency, hour or amount bucket on the log odds.
PRIOR_STDDEV = 0.4


def score_declines(
    transactions: DataFrame,
    rates: DataFrame,
    test_days: int = 90,
    n_hash_buckets: int = 2**15,
) -> DataFrame:
    """Predict each transaction's decline probability, holding out the last ``test_days`` days.

    The model uses only features known at the first attempt: merchant, currency, hour and USD
    amount. Hashing them into a fixed number of buckets keeps the model size constant, avoids a
    join on merchant and handles unseen values without a special case.
    """
    examples = checkpoint(_first_attempts(transactions))
    age = days_between(
        "tx_date", F.lit(examples.select(F.max(F.to_date("tx_date"))).first()[0])
    )
    features = {
        "merchant": F.col("merchant_name"),
        "currency": F.col("transaction_currency"),
        "hour": F.hour("tx_date"),
        "size": F.floor(2 * F.ln("amount_usd")),
    }
    features_df = convert_at_current_rates(examples, rates).select(
        "id",
        F.when(age < test_days, TEST).otherwise(TRAIN).alias("split"),
        "label",
        *[feature.cast("string").alias(name) for name, feature in features.items()],
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=n_hash_buckets
    )
    scored = with_predicted_probability(
        features_df.fillna("unknown", list(features)), hasher, PRIOR_STDDEV
    )
    return scored.select("id", "split", "label", "score")


def _first_attempts(transactions: DataFrame) -> DataFrame:
    """Return each id's earliest attempt regardless of status, labelled true if any was declined."""
    return (
        transactions.dropna(subset=["status", "tx_date"])
        .groupBy("id")
        .agg(
            F.min(F.struct("tx_date", *CHARGE_COLUMNS)).alias("attempt"),
            F.bool_or(F.col("status") == DECLINED).alias("label"),
        )
        .select("id", "label", "attempt.*")
    )
