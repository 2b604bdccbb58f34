"""Card active periods and how they compare with transaction activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.cards.instances import get_latest_instances, get_reporting_date
from tallyworks.functions.times import to_day, days_between
from tallyworks.operators.intervals import resolve_overlaps, with_run_number
from tallyworks.operators.ordered import running_max, with_running_aggregates
from tallyworks.sinks.scratch import checkpoint


def find_reactivations(instances: DataFrame) -> DataFrame:
    """Return activations strictly after all of a card's earlier instances were deactivated."""
    start = F.col("activation_date")
    end = F.col("deactivation_date")
    active_intervals = instances.filter(
        F.col("card_id").isNotNull()
        & start.isNotNull()
        & (end.isNull() | (end > start))
    ).select("id", "card_id", start, end)
    prior_aggs = {
        "inactive_since": running_max(end),
        "still_active": running_max(end.isNull()),
    }
    return (
        with_running_aggregates(
            active_intervals, ["card_id"], [start, "id"], prior_aggs
        )
        .filter(~F.col("still_active") & (F.col("inactive_since") < start))
        .select(
            F.col("id").alias("card_instance_id"),
            "card_id",
            "inactive_since",
            start.alias("reactivated_at"),
            days_between("inactive_since", start).alias("gap_days"),
        )
    )


def get_active_periods(instances: DataFrame) -> DataFrame:
    """Return each card's contiguous active periods as half-open date ranges ``[since, until)``.

    An instance is active from its activation date up to, but excluding, its deactivation date (or
    the reporting date if still active). A card that was never active gets a row with null dates.
    """
    ranges = (
        instances.filter(F.col("card_id").isNotNull())
        .withColumn(
            "until",
            F.coalesce(to_day("deactivation_date"), get_reporting_date(instances)),
        )
        .withColumn("since", to_day("activation_date"))
    )
    is_nonempty = F.col("since") < F.col("until")
    by_day = ranges.groupBy(
        "card_id", F.when(is_nonempty, F.col("since")).alias("since")
    ).agg(F.max(F.when(is_nonempty, F.col("until"))).alias("until"))
    return (
        with_run_number(by_day, "card_id", "since", F.col("until"))
        .groupBy("card_id", "run")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .drop("run")
    )


def count_active_days(instances: DataFrame) -> DataFrame:
    """Count each card's active days and contiguous active periods, counting overlaps once."""
    days = F.datediff("until", "since")
    return (
        get_active_periods(instances)
        .groupBy("card_id")
        .agg(
            F.zeroifnull(F.sum(days)).cast("int").alias("n_active_days"),
            F.count(days).cast("int").alias("n_spells"),
            F.zeroifnull(F.max(days)).alias("longest_spell_days"),
        )
    )


def count_active_cards_by_day(instances: DataFrame) -> DataFrame:
    """Count active, newly active and newly inactive cards for each day before the reporting date.

    Only period start and end dates are aggregated, so the running total sees one row per day.
    """
    day, is_end = F.col("day"), F.col("end") == 1
    changes = (
        get_active_periods(instances)
        .select(F.posexplode(F.array("since", "until")).alias("end", "day"))
        .groupBy(day)
        .agg(
            F.count_if(~is_end).alias("n_started"), F.count_if(is_end).alias("n_ended")
        )
        .withColumn("today", get_reporting_date(instances))
        .filter(day < F.col("today"))
    )
    window = Window.orderBy(day)
    fill_dates = F.sequence(
        day, F.date_sub(F.coalesce(F.lead(day).over(window), "today"), 1)
    )

    def zero_after_first_day(name: str) -> Column:
        return F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)

    return (
        changes.withColumn(
            "n_active", F.sum(F.col("n_started") - F.col("n_ended")).over(window)
        )
        .withColumn("days", fill_dates)
        .select(
            F.posexplode("days").alias("offset", "day"),
            "n_active",
            "n_started",
            "n_ended",
        )
        .select(
            "day",
            "n_active",
            zero_after_first_day("n_started"),
            zero_after_first_day("n_ended"),
        )
    )


def find_dormant_cards(
    instances: DataFrame, transactions: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return active cards not activated or used within ``idle_days`` of the latest transaction."""
    active_cards = get_latest_instances(
        instances.filter(F.col("card_id").isNotNull())
    ).filter(F.col("activation_date").isNotNull() & F.col("deactivation_date").isNull())
    last_uses = transactions.groupBy("card_id").agg(
        F.max("tx_date").alias("last_used_date")
    )
    as_of_date = transactions.select(F.max("tx_date")).scalar()
    days_inactive = days_between(
        F.greatest("activation_date", "last_used_date"), as_of_date
    )
    return (
        active_cards.join(last_uses, "card_id", "left")
        .select(
            "card_id",
            "activation_date",
            "last_used_date",
            days_inactive.alias("idle_days"),
        )
        .filter(F.col("idle_days") > idle_days)
    )


def match_to_instances(transactions: DataFrame, instances: DataFrame) -> DataFrame:
    """Match each transaction to the card instance active at the time, or report why none was.

    Overlaps are resolved by latest activation, then lowest id. This as-of join unions transactions
    with their card's state changes, sorts them and forward-fills the latest change, avoiding a
    many-to-many join for cards with many instances and transactions.
    """
    valid_tx = transactions.select("id", "card_id", "tx_date").dropna(
        subset=["card_id", "tx_date"]
    )
    changes = checkpoint(_changes(instances.filter(F.col("card_id").isNotNull())))
    matched = with_running_aggregates(
        valid_tx.unionByName(changes, allowMissingColumns=True),
        ["card_id"],
        ["tx_date", F.col("activates").isNull(), "id", "change"],
        {"activated": running_max("activates"), "last_change": running_max("change")},
        prepare=lambda df: df.distinct(),
    )
    active_id = F.col("last_change.card_instance_id")
    match_status = (
        F.when(active_id.isNotNull(), "active")
        .when(F.col("activated").isNull(), "no_instance")
        .when(~F.col("activated"), "not_activated")
        .otherwise("deactivated")
    )
    return matched.filter(F.col("activates").isNull()).select(
        "id",
        "card_id",
        "tx_date",
        active_id.alias("card_instance_id"),
        match_status.alias("verdict"),
    )


def _changes(instances: DataFrame) -> DataFrame:
    """Build card state change events, timestamped in ``tx_date``.

    Each card with an instance gets an initial event whose null timestamp sorts first.
    ``activates`` is true from the first activation onwards, and ``change`` identifies the
    instance that is active as of the event.
    """
    is_first_activation = F.col("activates") & F.col("since").isNotNull()
    initial_events = (
        instances.groupBy("card_id")
        .agg(F.min("activation_date").alias("since"))
        .withColumn("activates", F.explode(F.lit([False, True])))
        .filter(is_first_activation | ~F.col("activates"))
        .withColumn("tx_date", F.when(is_first_activation, F.col("since")))
        .drop("since")
    )
    priority = F.struct("activation_date", F.bitwise_not("id").alias("inverted_id"))
    active_id = F.bitwise_not("winner.inverted_id").alias("card_instance_id")
    transitions = resolve_overlaps(
        instances, "card_id", "activation_date", "deactivation_date", priority
    )
    return transitions.select(
        "card_id",
        F.col("at").alias("tx_date"),
        F.lit(True).alias("activates"),
        F.struct("step", active_id).alias("change"),
    ).unionByName(initial_events, allowMissingColumns=True)
