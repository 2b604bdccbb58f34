"""Potentially disputed spending shortly before a physical card was reported lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_micros
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import with_trailing_sums
from tallyworks.payments.transactions import payments
from tallyworks.rates.conversion import convert_at_current_rates
from tallyworks.sinks.scratch import checkpoint

LOST = "reported_lost"


def compute_exposure(
    card_instances: DataFrame, transactions: DataFrame, rates: DataFrame, days: int = 3
) -> DataFrame:
    """For each lost card instance, count and sum its card's payments in USD before deactivation.

    The lookback window is ``days`` long. Each payment is rounded to the cent; payments without a
    rate add zero to the total. Loss events are unioned with the card's payments and read a
    trailing sum, which avoids a range join.
    """
    losses = (
        card_instances.filter(F.col("deactivation_reason") == LOST)
        .select("id", "card_id", "deactivation_date")
        .toDF("card_instance_id", "card_id", "tx_date")
        .dropna()
    )
    lost_cards = losses.select("card_id").distinct()
    card_payments = lookup_join(
        payments(transactions),
        lost_cards,
        ["card_id"],
        "left_semi",
        sized_by=transactions,
    )
    cents = F.round(100 * F.col("amount_usd")).try_cast("decimal(24, 0)").alias("cents")
    usd_payments = convert_at_current_rates(card_payments, rates).select(
        "id", "card_id", "tx_date", cents
    )
    events = usd_payments.dropna(subset=["tx_date"]).unionByName(
        losses, allowMissingColumns=True
    )
    trailing_totals = with_trailing_sums(
        checkpoint(events),
        ["card_id"],
        epoch_micros("tx_date"),
        days * SECONDS_PER_DAY * MICROS_PER_SECOND,
        {
            "n_payments": F.col("id").isNotNull().cast("int"),
            "total_cents": F.zeroifnull("cents"),
        },
    )
    return trailing_totals.filter(F.col("card_instance_id").isNotNull()).select(
        "card_instance_id",
        "card_id",
        F.col("tx_date").alias("lost_at"),
        "n_payments",
        (F.col("total_cents").cast("double") / 100).alias("total_usd"),
    )
