"""Shipment tracking for card instances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import days_between
from tallyworks.operators.joins import lookup_join

SHIPPED = "shipped"
DELIVERED = "delivered"
RETURNED = "returned"


def get_first_shipments(shipping: DataFrame) -> DataFrame:
    """Return the earliest shipment time for each ``card_instance_id`` as ``shipped_at``."""
    return (
        shipping.filter(F.col("status") == SHIPPED)
        .groupBy("card_instance_id")
        .agg(F.min("creation_date").alias("shipped_at"))
    )


def track_shipments(instances: DataFrame, shipping: DataFrame) -> DataFrame:
    """Return each instance's latest shipping status and days from shipment to delivery.

    Ignores incomplete events, duplicate events and deliveries dated before the first shipment.
    """
    event_time = F.col("creation_date")
    events = (
        shipping.select("card_instance_id", "status", "creation_date")
        .dropna()
        .distinct()
    )
    is_shipment = F.col("status") == SHIPPED
    statuses = events.groupBy("card_instance_id").agg(
        F.max_by("status", F.struct(event_time, "status")).alias("last_status"),
        F.count_if(is_shipment).alias("n_shipments"),
        F.min(F.when(is_shipment, event_time)).alias("shipped_at"),
    )
    deliveries = events.filter(F.col("status") == DELIVERED)
    first_deliveries = (
        lookup_join(
            deliveries,
            get_first_shipments(shipping),
            ["card_instance_id"],
            sized_by=shipping,
        )
        .filter(event_time >= F.col("shipped_at"))
        .groupBy("card_instance_id")
        .agg(F.min(event_time).alias("delivered_at"))
    )
    return (
        instances.select(F.col("id").alias("card_instance_id"), "card_id")
        .join(statuses, "card_instance_id", "left")
        .join(first_deliveries, "card_instance_id", "left")
        .fillna({"n_shipments": 0})
        .withColumn("transit_days", days_between("shipped_at", "delivered_at"))
    )
