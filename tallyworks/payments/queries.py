"""Payment reports that run on a directory of Parquet tables.

Jobs that persist tables write them under ``output``, or to a new scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.payments import losses, patterns, spending, versions
from tallyworks.rates.replies import rate_history
from tallyworks.sinks.catalog import publish
from tallyworks.sources.tables import read_table, read_tables


def top_spenders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the top ten cards by spend at current rates, in descending order."""
    report = spending.top_cards(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )
    return publish(report, "top_spenders", output).orderBy(
        *spending.spend_ranking_order()
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend by card percentile."""
    return spending.compute_concentration(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )


def tx_usd_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to USD at the rate for its transaction date."""
    transactions, responses = read_tables(
        spark, data_dir, "card_transactions", "rate_responses"
    )
    return spending.payments_at_dated_rates(transactions, rate_history(responses))


def top_spenders_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by spend at historical rates."""
    transactions, responses, rates = read_tables(
        spark, data_dir, "card_transactions", "rate_responses", "usd_rates"
    )
    return spending.top_cards_at_dated_rates(
        transactions, rate_history(responses), rates
    )


def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much spend can and cannot be converted at current rates, per currency."""
    return spending.compute_rate_coverage(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend at current and historical rates, per month and currency."""
    transactions, responses, rates = read_tables(
        spark, data_dir, "card_transactions", "rate_responses", "usd_rates"
    )
    return spending.compute_revaluation(transactions, rate_history(responses), rates)


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that exceed twenty times their card's median."""
    return spending.find_outlier_payments(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )


def lost_card_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend in the three days before each physical card was reported lost."""
    tables = read_tables(
        spark, data_dir, "card_instance", "card_transactions", "usd_rates"
    )
    return losses.compute_exposure(*tables)


def card_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly USD spend per card, with a running total."""
    return spending.monthly_spend(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )


def top_spenders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by spend for each month."""
    tables = read_tables(spark, data_dir, "card_transactions", "usd_rates")
    return spending.top_cards_by_month(*tables)


def tx_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids and the columns in which their rows conflict."""
    return versions.id_conflicts(read_table(spark, data_dir, "card_transactions"))


def tx_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and durations of transaction status transitions."""
    return versions.status_transitions(read_table(spark, data_dir, "card_transactions"))


def stale_authorisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that have been pending for over a week."""
    return versions.find_stale_pending(read_table(spark, data_dir, "card_transactions"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical charges repeated under a different id within a minute."""
    return patterns.likely_double_charges(
        read_table(spark, data_dir, "card_transactions")
    )


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are at least the fifth on their card within ten minutes."""
    return patterns.velocity_alerts(read_table(spark, data_dir, "card_transactions"))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: identical charges about a month apart."""
    return patterns.subscriptions(read_table(spark, data_dir, "card_transactions"))


def usage_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly card retention by month of first use."""
    return patterns.cohort_retention(read_table(spark, data_dir, "card_transactions"))
