"""Temporal patterns in card transactions: double charges, velocity, subscriptions, retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import (
    MICROS_PER_SECOND,
    to_day,
    epoch_micros,
    truncate_to_month,
    seconds_between,
)
from tallyworks.operators.ordered import (
    running_max,
    with_running_aggregates,
    with_trailing_sums,
)
from tallyworks.operators.skew import apply_with_single_shuffle
from tallyworks.payments.transactions import (
    CHARGE_COLUMNS,
    DECLINED,
    CHARGE_KEY,
    filter_valid_charges,
    charges,
)


def likely_double_charges(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find charges that closely follow one with the same card, merchant, amount and currency."""
    with_previous = with_running_aggregates(
        filter_valid_charges(transactions),
        CHARGE_KEY,
        ["tx_date", "id"],
        {"previous": running_max(F.struct("tx_date", "id"))},
        prepare=charges,
    )
    gap_seconds = seconds_between("previous.tx_date", "tx_date")
    return with_previous.filter(gap_seconds <= within_seconds).select(
        "id",
        *CHARGE_COLUMNS,
        "tx_date",
        F.col("previous.id").alias("previous_id"),
        gap_seconds.cast("double").alias("gap_seconds"),
    )


def velocity_alerts(
    transactions: DataFrame, min_attempts: int = 5, within_seconds: int = 600
) -> DataFrame:
    """Find attempts of any status whose card has ``min_attempts`` or more in the trailing window."""
    trailing_counts = with_trailing_sums(
        _attempt_rows(transactions),
        ["card_id"],
        epoch_micros("tx_date"),
        within_seconds * MICROS_PER_SECOND,
        {"n_attempts": F.lit(1), "n_declined": F.col("declined")},
        prepare=_deduplicate_attempts,
    )
    return trailing_counts.filter(F.col("n_attempts") >= min_attempts).drop("declined")


def subscriptions(
    transactions: DataFrame, gap_days: tuple[int, int] = (27, 33), min_days: int = 3
) -> DataFrame:
    """Find runs of identical charges that recur at roughly monthly intervals.

    Charges are deduplicated by date first, so each window partition has at most one row per day.
    """
    if min_days < 2:
        raise ValueError(
            "min_days must be at least 2: a single charge is no subscription"
        )
    runs = apply_with_single_shuffle(
        filter_valid_charges(transactions),
        CHARGE_KEY,
        lambda rows: _find_recurring_runs(charges(rows), gap_days),
        min_rows=min_days,
    )
    return runs.filter(F.col("n_days") >= min_days)


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly card retention, with cohorts defined by month of first use."""
    card_months = (
        transactions.dropna(subset=["card_id", "tx_date"])
        .select("card_id", truncate_to_month("tx_date").alias("month"))
        .distinct()
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every card is active in its cohort's first month, so the peak active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        card_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("card_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def _attempt_rows(transactions: DataFrame) -> DataFrame:
    is_declined = F.col("status").eqNullSafe(DECLINED).cast("int").alias("declined")
    return transactions.select("card_id", "id", "tx_date", is_declined).dropna()


def _deduplicate_attempts(rows: DataFrame) -> DataFrame:
    """Deduplicate by card and id, keeping the earliest time and whether any row was declined."""
    return rows.groupBy("card_id", "id").agg(
        F.min("tx_date").alias("tx_date"), F.max("declined").alias("declined")
    )


def _find_recurring_runs(charges_df: DataFrame, gap_days: tuple[int, int]) -> DataFrame:
    day = F.col("day")
    charge_window = Window.partitionBy(*CHARGE_KEY).orderBy(day)
    recurrence_flags = {
        "follows": F.datediff(day, F.lag(day).over(charge_window)).between(*gap_days),
        "leads": F.datediff(F.lead(day).over(charge_window), day).between(*gap_days),
    }
    return (
        charges_df.select(*CHARGE_KEY, to_day("tx_date").alias("day"))
        .distinct()
        .withColumns(recurrence_flags)
        .filter(F.col("follows") | F.col("leads"))
        .withColumn(
            "run", F.count_if(~F.col("follows").eqNullSafe(True)).over(charge_window)
        )
        .groupBy(*CHARGE_KEY, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
        )
        .drop("terms_hash", "run")
    )
