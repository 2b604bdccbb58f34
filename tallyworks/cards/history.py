"""Change history of cards and their instances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import days_between
from tallyworks.operators.ordered import running_max, total, with_running_aggregates


def find_replacements(instances: DataFrame) -> DataFrame:
    """Pair each instance with the previously created instance of the same card.

    ``generation`` is 2 for a card's second instance, and ``reason`` is why the previous instance
    was deactivated. ``days_without_card`` runs from that deactivation to the new activation; it is
    negative if their active periods overlapped.
    """
    order_by = ["creation_date", "id"]
    prior_aggs = {
        "replaced": running_max(
            F.struct(*order_by, "deactivation_date", "deactivation_reason")
        ),
        "n_before": total(F.lit(1)),
    }
    gap_days = days_between("replaced.deactivation_date", "activation_date")
    return (
        with_running_aggregates(
            instances.dropna(subset=["card_id"]), ["card_id"], order_by, prior_aggs
        )
        .filter(F.col("replaced").isNotNull())
        .select(
            F.col("id").alias("card_instance_id"),
            "card_id",
            (F.col("n_before") + 1).alias("generation"),
            F.col("replaced.id").alias("replaced_instance_id"),
            F.col("replaced.deactivation_reason").alias("reason"),
            gap_days.alias("days_without_card"),
        )
    )


def get_field_changes(instances: DataFrame, updates: DataFrame) -> DataFrame:
    """Return an audit trail with the old and new value of every changed field, as strings.

    Updates are full-row snapshots, so this is the only record of which fields changed. A no-op
    update produces no rows, and the first update of an unknown instance has null old values.
    """
    value_cols = [name for name in instances.columns if name != "id"]
    versions = updates.unionByName(instances, allowMissingColumns=True)
    with_previous = with_running_aggregates(
        versions,
        ["id"],
        ["update_id"],
        {"old": running_max(F.struct("update_id", *value_cols))},
        prepare=lambda df: df.distinct(),
    )

    def build_diff(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )

    return (
        with_previous.filter(F.col("update_id").isNotNull())
        .select(
            "update_id",
            "exported_at",
            "id",
            F.inline(F.array(*map(build_diff, value_cols))),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
