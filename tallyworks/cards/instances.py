"""Select the first and latest instance of each card.

An instance is a physical card; each replacement creates a new one. An instance with a null
creation date counts as the oldest, and ties on creation time are broken by lowest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import to_day


def first_instance_value(col_name: str) -> Column:
    """Return an aggregate selecting the column's value from the group's first instance."""
    return F.min_by(col_name, F.struct("creation_date", "id"))


def latest_instance_value(col_name: str) -> Column:
    """Return an aggregate selecting the value from the group's latest instance, even if null."""
    return F.max_by(col_name, F.struct("creation_date", F.bitwise_not("id")))


def get_latest_instances(instances: DataFrame) -> DataFrame:
    """Return the latest instance for each ``card_id``, treating null keys as one group."""
    value_cols = [name for name in instances.columns if name != "card_id"]
    return instances.groupBy("card_id").agg(
        *[latest_instance_value(name).alias(name) for name in value_cols]
    )


def get_reporting_date(instances: DataFrame) -> Column:
    """Return the latest creation, activation or deactivation date overall, as a scalar subquery."""
    last_event_time = F.greatest(
        "creation_date", "activation_date", "deactivation_date"
    )
    return instances.select(to_day(F.max(last_event_time))).scalar()


def join_first_and_latest_instances(
    cards: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return every card with its first and latest instance ids and the latest instance's state."""
    per_card = instances.groupBy("card_id").agg(
        F.count("*").alias("n_instances"),
        first_instance_value("id").alias("first_instance_id"),
        latest_instance_value("id").alias("latest_instance_id"),
        latest_instance_value("status").alias("latest_status"),
        latest_instance_value("activation_date").alias("latest_activation_date"),
        latest_instance_value("deactivation_date").alias("latest_deactivation_date"),
    )
    return (
        cards.select(F.col("id").alias("card_id"))
        .join(per_card, "card_id", "left")
        .fillna({"n_instances": 0})
    )
