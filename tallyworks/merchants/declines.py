"""Detect spikes in a merchant's daily declines, which may indicate an outage or card testing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import to_day
from tallyworks.payments.transactions import DECLINED


def detect_decline_spikes(
    transactions: DataFrame,
    baseline_days: int = 28,
    min_declined: int = 5,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the merchant-days whose decline count has a binomial z-score above ``threshold``.

    The baseline rate covers the preceding ``baseline_days`` with Laplace smoothing (one extra
    decline and one extra approval), so a merchant with little history needs stronger evidence.
    Transactions are aggregated to one row per merchant and day before the window is applied.
    """
    daily_counts = (
        transactions.dropna(subset=["merchant_name", "tx_date"])
        .groupBy("merchant_name", to_day("tx_date").alias("tx_day"), "id")
        .agg(F.bool_or(F.col("status") == DECLINED).alias("declined"))
        .groupBy("merchant_name", "tx_day")
        .agg(F.count("*").alias("n_ids"), F.count_if("declined").alias("n_declined"))
    )
    merchant_window = Window.partitionBy("merchant_name").orderBy(F.unix_date("tx_day"))
    baseline_declined, baseline_total = [
        F.zeroifnull(F.sum(name).over(merchant_window.rangeBetween(-baseline_days, -1)))
        for name in ("n_declined", "n_ids")
    ]
    rate = F.col("usual_rate")
    expected = F.col("n_ids") * rate
    return (
        daily_counts.withColumn(
            "usual_rate", (baseline_declined + 1) / (baseline_total + 2)
        )
        .withColumn(
            "z_score", (F.col("n_declined") - expected) / F.sqrt(expected * (1 - rate))
        )
        .filter((F.col("n_declined") >= min_declined) & (F.col("z_score") > threshold))
    )
