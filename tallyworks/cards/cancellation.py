"""Cancellation reports. A card is cancelled when its latest instance has been deactivated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.cards.instances import (
    get_latest_instances,
    latest_instance_value,
    get_reporting_date,
)
from tallyworks.functions.times import to_day, days_between

CANCELLED_STATUS = "REQUEST_CANCELED"


def get_cancelled_cards(instances: DataFrame) -> DataFrame:
    """Return cancelled cards with the lifetime of their latest instance in calendar days."""
    return (
        get_latest_instances(instances)
        .filter(F.col("deactivation_date").isNotNull())
        .select(
            "card_id",
            "deactivation_date",
            "creation_date",
            days_between("creation_date", "deactivation_date").alias("n_days_active"),
        )
    )


def compare_definitions(cards: DataFrame, instances: DataFrame) -> DataFrame:
    """Count cards by three cancellation criteria: status, deactivation reason, deactivation date.

    The three disagree in real exports; this shows how much the choice of definition matters.
    """
    per_card = instances.groupBy(F.col("card_id")).agg(
        F.bool_or(F.col("deactivation_reason").isNotNull()).alias("has_reason"),
        latest_instance_value("deactivation_date").alias("ended"),
        latest_instance_value("deactivation_reason").alias("latest_reason"),
    )
    return (
        cards.withColumnRenamed("id", "card_id")
        .join(per_card, "card_id", "left")
        .groupBy(
            F.col("status").eqNullSafe(CANCELLED_STATUS).alias("by_status"),
            F.col("has_reason").eqNullSafe(True).alias("by_reason"),
            F.col("ended").isNotNull().alias("by_date"),
            "latest_reason",
        )
        .agg(F.count("*").alias("n_cards"))
    )


def compute_survival_curve(instances: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate at each card age (in days) with a cancellation.

    Cards that have not been cancelled are right-censored at the reporting date.
    """
    lifetimes = (
        instances.filter(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.min("creation_date").alias("began"),
            latest_instance_value("deactivation_date").alias("ended"),
        )
    )
    observation_end = F.coalesce(to_day("ended"), get_reporting_date(instances))
    by_age = (
        lifetimes.withColumn("age_days", days_between("began", observation_end))
        .filter(F.col("age_days") >= 0)
        .groupBy("age_days")
        .agg(F.count("*").alias("n_leaving"), F.count("ended").alias("n_cancelled"))
    )
    # With one row per age in days, these unpartitioned windows stay small for any number of cards.
    oldest_first = Window.orderBy(F.desc("age_days"))
    youngest_first = Window.orderBy("age_days")
    conditional_survival = 1 - F.col("n_cancelled") / F.col("n_at_risk")
    return (
        by_age.withColumn("n_at_risk", F.sum("n_leaving").over(oldest_first))
        .filter(F.col("n_cancelled") > 0)
        .select("age_days", "n_at_risk", "n_cancelled")
        .withColumn("survival", F.product(conditional_survival).over(youngest_first))
    )
