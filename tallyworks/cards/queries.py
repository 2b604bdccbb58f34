"""Card report queries over a directory of Parquet tables.

Jobs that persist tables write them under ``output``, or to a new scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.cards import (
    activity,
    cancellation,
    history,
    instances,
    lifecycle,
    quality,
    shipping,
)
from tallyworks.sinks.catalog import publish
from tallyworks.sinks.scratch import new_scratch_path
from tallyworks.sources.schemas import CARD_TABLES
from tallyworks.sources.tables import read_table, read_tables


def card_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every card's order, issue, activation and first-use time."""
    return publish(_load_milestones(spark, data_dir), "card_lifecycle", output)


def slow_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cards activated over 3 and first used over 10 days after issue."""
    return publish(
        lifecycle.find_slow_start_cards(_load_milestones(spark, data_dir)),
        "slow_cards",
        output,
    )


def card_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issued, activated, used and slow-start cards per order month."""
    return lifecycle.compute_monthly_funnel(_load_milestones(spark, data_dir))


def lifecycle_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the days between card milestones."""
    return lifecycle.compute_delay_percentiles(_load_milestones(spark, data_dir))


def cancelled_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the cancelled cards and the days each was active."""
    report = cancellation.get_cancelled_cards(
        read_table(spark, data_dir, "card_instance")
    )
    return publish(report, "cancelled_cards", output)


def cancellation_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare card counts under three definitions of cancellation."""
    return cancellation.compare_definitions(
        *read_tables(spark, data_dir, "card", "card_instance")
    )


def card_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card survival rate by age."""
    return cancellation.compute_survival_curve(
        read_table(spark, data_dir, "card_instance")
    )


def card_first_latest_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's first and latest instance."""
    return instances.join_first_and_latest_instances(
        *read_tables(spark, data_dir, "card", "card_instance")
    )


def card_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replacement instance with its reason and the days without a card."""
    return history.find_replacements(read_table(spark, data_dir, "card_instance"))


def card_instance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field changed by a card instance update."""
    tables = read_tables(spark, data_dir, "card_instance", "card_instance_updates")
    return history.get_field_changes(*tables)


def card_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards reactivated after a period with no active instance."""
    return activity.find_reactivations(read_table(spark, data_dir, "card_instance"))


def card_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each card's active days and active periods."""
    return activity.count_active_days(read_table(spark, data_dir, "card_instance"))


def active_cards_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, newly active and newly inactive cards per day."""
    return activity.count_active_cards_by_day(
        read_table(spark, data_dir, "card_instance")
    )


def dormant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active cards that have been idle for over 90 days."""
    return activity.find_dormant_cards(
        *read_tables(spark, data_dir, "card_instance", "card_transactions")
    )


def tx_instance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transaction to the card instance active at the time."""
    tables = read_tables(spark, data_dir, "card_transactions", "card_instance")
    return activity.match_to_instances(*tables)


def shipment_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card instance's shipping status and days in transit."""
    tables = read_tables(spark, data_dir, "card_instance", "card_instance_shipping")
    return shipping.track_shipments(*tables)


def card_data_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the quality checks on the card tables, storing the rows that fail."""
    tables = read_tables(spark, data_dir, *CARD_TABLES)
    return quality.run_quality_checks(
        *tables, output or new_scratch_path(spark, "card_data_quality")
    )


def _load_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.build_milestones(*read_tables(spark, data_dir, *CARD_TABLES))
