"""Card spend aggregations in USD."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.numbers import floor_div
from tallyworks.functions.times import to_day, truncate_to_month
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.medians import aggregate_with_median
from tallyworks.operators.ordered import with_position
from tallyworks.operators.ranking import top, top_per_group
from tallyworks.payments.transactions import PAYMENT_KEY, payments
from tallyworks.rates.conversion import (
    CURRENCY_COLUMN,
    convert_at_current_rates,
    convert_at_dated_rates,
)
from tallyworks.sinks.scratch import checkpoint


def spend_ranking_order() -> list[Column]:
    """Return the sort order for all spend rankings: total descending, nulls last, then card id."""
    return [F.desc_nulls_last("total_spent"), F.asc_nulls_last("card_id")]


def totals(usd_payments: DataFrame, *keys: str) -> DataFrame:
    """Count payments and sum ``amount_usd`` by ``keys``; null amounts count as unconverted."""
    return usd_payments.groupBy(*keys).agg(
        F.count("*").alias("n_payments"),
        F.count_if(F.isnull("amount_usd")).alias("n_unconverted"),
        F.sum("amount_usd").alias("total_spent"),
    )


def top_cards(transactions: DataFrame, rates: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cards by spend at current rates, in descending order."""
    card_totals = totals(
        convert_at_current_rates(payments(transactions), rates), "card_id"
    )
    return (
        card_totals.select("card_id", "total_spent")
        .orderBy(*spend_ranking_order())
        .limit(k)
    )


def compute_concentration(
    transactions: DataFrame, rates: DataFrame, bands: int = 100
) -> DataFrame:
    """Bucket cards by spend rank into equal-sized ``bands``, each with its cumulative spend share.

    This shows how much the issuer depends on its highest-spending cards. Ranking is distributed;
    only the per-band aggregates are moved to a single partition.
    """
    usd_payments = convert_at_current_rates(payments(transactions), rates)
    card_totals = checkpoint(
        totals(usd_payments, "card_id").select("card_id", "total_spent").dropna()
    )
    band = floor_div(F.col("position") * bands, max(card_totals.count(), 1)) + 1
    spend = F.sum("total_usd")
    cumulative_share = F.try_divide(
        spend.over(Window.orderBy("band")), spend.over(Window.partitionBy())
    )
    return (
        with_position(card_totals, spend_ranking_order())
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_cards"),
            F.min("total_spent").alias("least_spent"),
            F.sum("total_spent").alias("total_usd"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def payments_at_dated_rates(
    transactions: DataFrame, rate_history: DataFrame
) -> DataFrame:
    """Convert each payment to USD at the rate in effect on its transaction date."""
    dated_payments = payments(transactions).select(
        *PAYMENT_KEY, to_day("tx_date").alias("tx_day")
    )
    return convert_at_dated_rates(dated_payments, rate_history)


def top_cards_at_dated_rates(
    transactions: DataFrame, rate_history: DataFrame, rates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cards at historical rates, along with their totals at current rates."""
    usd_payments = _convert_at_both_rates(transactions, rate_history, rates)
    card_totals = usd_payments.groupBy("card_id").agg(
        F.sum("amount_usd").alias("total_spent"),
        F.sum("current_usd").alias("total_at_current_rates"),
        F.count_if(F.isnull("amount_usd")).alias("n_unconverted"),
    )
    return top(card_totals, spend_ranking_order(), k).select(
        "card_id", "place", "total_spent", "total_at_current_rates", "n_unconverted"
    )


def monthly_spend(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each card's monthly payment count and USD spend, with a running total."""
    card_window = Window.partitionBy("card_id").orderBy("tx_month")
    return (
        _monthly_totals(transactions, rates)
        .withColumn("total_usd", F.zeroifnull("total_spent"))
        .withColumn("running_usd", F.sum("total_usd").over(card_window))
        .drop("total_spent")
    )


def top_cards_by_month(
    transactions: DataFrame, rates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` cards, with their rank in the prior calendar month's top ``k``."""
    monthly_totals = _monthly_totals(transactions, rates).filter(
        F.col("total_spent").isNotNull()
    )
    card_window = Window.partitionBy("card_id").orderBy("tx_month")
    ranked_last_month = F.lag("tx_month").over(card_window) == F.add_months(
        "tx_month", -1
    )
    return top_per_group(monthly_totals, ["tx_month"], spend_ranking_order(), k).select(
        "tx_month",
        "card_id",
        "place",
        "total_spent",
        F.when(ranked_last_month, F.lag("place").over(card_window)).alias(
            "previous_place"
        ),
    )


def compute_rate_coverage(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Report how much spend can and cannot be converted at current rates, per currency."""
    currency_totals = (
        payments(transactions)
        .groupBy(F.col(CURRENCY_COLUMN).alias("currency"))
        .agg(
            F.count("*").alias("n_payments"),
            F.count("transaction_amount").alias("n_amounts"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )
    has_usable_rate = F.col("dollar") != 0
    rate_lookup = rates.select(
        F.col("symbol").alias("currency"),
        "dollar",
        F.when(has_usable_rate, "ok").otherwise("unusable").alias("rate_state"),
    )
    n_converted = F.when(has_usable_rate, F.col("n_amounts")).otherwise(0)
    return (
        currency_totals.join(rate_lookup, "currency", "full")
        .fillna({"rate_state": "missing", "n_payments": 0, "n_amounts": 0})
        .select(
            "currency",
            "rate_state",
            "n_payments",
            (F.col("n_payments") - n_converted).alias("n_unconverted"),
            "total_amount",
            F.try_divide("total_amount", "dollar").alias("total_usd"),
        )
    )


def compute_revaluation(
    transactions: DataFrame, rate_history: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare USD spend at current and historical rates, per month and currency.

    Only payments that can be converted at both rates are included.
    """
    dated_usd = F.col("amount_usd")
    current_usd = F.col("current_usd")
    return (
        _convert_at_both_rates(transactions, rate_history, rates)
        .filter(dated_usd.isNotNull() & current_usd.isNotNull())
        .groupBy(
            truncate_to_month("tx_day").alias("tx_month"),
            F.col(CURRENCY_COLUMN).alias("currency"),
        )
        .agg(
            F.count("*").alias("n_payments"),
            F.sum(dated_usd).alias("dated_usd"),
            F.sum(current_usd).alias("current_usd"),
            F.sum(current_usd - dated_usd).alias("difference_usd"),
        )
    )


def find_outlier_payments(
    transactions: DataFrame,
    rates: DataFrame,
    factor: float = 20,
    min_payments: int = 10,
) -> DataFrame:
    """Find payments that exceed ``factor`` times their card's median USD amount, for risk review."""
    usd_payments = convert_at_current_rates(
        payments(transactions.dropna(subset=["card_id"])), rates
    )
    positive_payments = checkpoint(usd_payments.filter(F.col("amount_usd") > 0))
    card_stats = aggregate_with_median(
        positive_payments, ["card_id"], "amount_usd", F.count("*").alias("n")
    )
    card_medians = card_stats.filter(F.col("n") >= min_payments).select(
        "card_id", F.col("median_amount_usd").alias("median_usd")
    )
    return (
        lookup_join(positive_payments, card_medians, ["card_id"], "inner")
        .filter(F.col("amount_usd") > factor * F.col("median_usd"))
        .select(*positive_payments.columns, "median_usd")
    )


def _convert_at_both_rates(
    transactions: DataFrame, rate_history: DataFrame, rates: DataFrame
) -> DataFrame:
    return convert_at_current_rates(
        payments_at_dated_rates(transactions, rate_history), rates, "current_usd"
    )


def _monthly_totals(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    valid_payments = payments(transactions.dropna(subset=["card_id", "tx_date"]))
    usd_payments = convert_at_current_rates(
        valid_payments.withColumn("tx_month", truncate_to_month("tx_date")), rates
    )
    return totals(usd_payments, "card_id", "tx_month")
