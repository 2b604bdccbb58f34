"""Card lifecycle milestones from order to first use, and the delays between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.cards.instances import first_instance_value
from tallyworks.cards.shipping import get_first_shipments
from tallyworks.functions.times import days_between, truncate_to_month

MILESTONES = ["ordered_date", "issued_date", "activation_date", "first_used_date"]

STAGES = {
    "order_to_issue": ("ordered_date", "issued_date"),
    "issue_to_activation": ("issued_date", "activation_date"),
    "issue_to_first_use": ("issued_date", "first_used_date"),
}

SLOW_ACTIVATION_DAYS = 3
SLOW_FIRST_USE_DAYS = 10


def build_milestones(
    cards: DataFrame, instances: DataFrame, shipping: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each card's order, issue, activation and first-use timestamps.

    A card is issued when its first instance is shipped; replacements do not count. Activation is
    the earliest across all its instances, and first use is its earliest transaction of any status.
    Each input is aggregated to one row per join key first, so high-volume cards do not skew joins.
    """
    per_card = instances.groupBy("card_id").agg(
        first_instance_value("id").alias("card_instance_id"),
        F.min("activation_date").alias("activation_date"),
    )
    issue_dates = get_first_shipments(shipping).withColumnRenamed(
        "shipped_at", "issued_date"
    )
    first_uses = transactions.groupBy("card_id").agg(
        F.min("tx_date").alias("first_used_date")
    )
    return (
        cards.select(
            F.col("id").alias("card_id"), F.col("creation_date").alias("ordered_date")
        )
        .join(per_card.join(issue_dates, "card_instance_id", "left"), "card_id", "left")
        .join(first_uses, "card_id", "left")
        .select("card_id", *MILESTONES)
    )


def find_slow_start_cards(
    lifecycle: DataFrame,
    activation_days: int = SLOW_ACTIVATION_DAYS,
    first_use_days: int = SLOW_FIRST_USE_DAYS,
) -> DataFrame:
    """Filter ``build_milestones`` output to cards over both limits, in calendar days from issue."""
    return lifecycle.filter(_is_slow(activation_days, first_use_days)).select(
        "card_id", "activation_date", "first_used_date"
    )


def compute_monthly_funnel(lifecycle: DataFrame) -> DataFrame:
    """Count cards reaching each funnel stage by order month. Each requires all earlier stages."""
    is_issued = F.col("issued_date").isNotNull()
    is_activated = is_issued & F.col("activation_date").isNotNull()
    is_used = is_activated & F.col("first_used_date").isNotNull()
    return lifecycle.groupBy(
        truncate_to_month("ordered_date").alias("order_month")
    ).agg(
        F.count("*").alias("n_ordered"),
        F.count_if(is_issued).alias("n_issued"),
        F.count_if(is_activated).alias("n_activated"),
        F.count_if(is_used).alias("n_used"),
        F.count_if(_is_slow(SLOW_ACTIVATION_DAYS, SLOW_FIRST_USE_DAYS)).alias("n_slow"),
    )


def compute_delay_percentiles(lifecycle: DataFrame) -> DataFrame:
    """Compute the mean and exact p50 and p90 delay in days, per stage and order month.

    Percentiles are computed from a histogram of days, whose size is bounded by the date range.
    """
    delays = [
        days_between(*date_cols).alias(stage) for stage, date_cols in STAGES.items()
    ]
    histogram = (
        lifecycle.select(
            truncate_to_month("ordered_date").alias("order_month"), *delays
        )
        .unpivot("order_month", list(STAGES), "stage", "days")
        .filter(F.col("days").isNotNull())
        .groupBy("stage", "order_month", "days")
        .agg(F.count("*").alias("n"))
    )
    frequency = F.col("n")
    return histogram.groupBy("stage", "order_month").agg(
        F.sum(frequency).alias("n_cards"),
        (F.sum(frequency * F.col("days")) / F.sum(frequency)).alias("mean_days"),
        F.percentile("days", 0.5, frequency).alias("p50_days"),
        F.percentile("days", 0.9, frequency).alias("p90_days"),
    )


def _is_slow(activation_days: int, first_use_days: int) -> Column:
    slow_to_activate = days_between("issued_date", "activation_date") > activation_days
    return slow_to_activate & (
        days_between("issued_date", "first_used_date") > first_use_days
    )
