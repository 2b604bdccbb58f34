"""Approximate address statistics, using fixed-size sketches to avoid high-cardinality shuffles."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.times import epoch_to_date, truncate_to_month
from tallyworks.ledger.records import (
    get_address_records,
    explode_addresses,
    entries,
    with_address_sets,
)
from tallyworks.sinks.tables import BatchTable

# 2 ** 14 registers: at most 16 KiB a day, and a standard error of about 0.8%.
SKETCH_PRECISION = 14


def estimate_frequent_addresses(
    pages: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate record counts for addresses with at least ``min_share`` of all occurrences.

    Addresses below half that share are never reported. The frequent-items sketch has an error of
    at most 3.5 / size of the total, and is sized to keep that below a quarter of ``min_share``.
    """
    occurrences = get_address_records(pages).select(
        F.explode(F.array_union("input_addresses", "output_addresses")).alias("address")
    )
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    top_k = F.call_function("approx_top_k", "address", F.lit(k), F.lit(max_tracked))
    return (
        occurrences.agg(top_k.alias("frequent"), F.count("*").alias("n_mentions"))
        .select(F.inline("frequent").alias("address", "n_records"), "n_mentions")
        .filter(F.col("n_records") >= 0.75 * min_share * F.col("n_mentions"))
        .drop("n_mentions")
    )


class ActiveAddresses:
    """Persisted HyperLogLog sketches of active addresses, one per UTC day.

    Merging sketches is idempotent, so pages may be added late or more than once.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.days = BatchTable(
            spark,
            f"{output}/address_sketches",
            "day date, sketch binary",
            merge=lambda df: df.groupBy("day").agg(
                F.hll_union_agg("sketch").alias("sketch")
            ),
        )

    def add(self, pages: DataFrame) -> None:
        """Merge the valid addresses in ``pages`` into the daily sketches."""
        timestamped = entries(pages).filter(F.col("block_time").isNotNull())
        records = with_address_sets(
            timestamped.withColumn("day", epoch_to_date("block_time"))
        )
        sketch = F.hll_sketch_agg("address", SKETCH_PRECISION).alias("sketch")
        self.days.write(explode_addresses(records, "day").groupBy("day").agg(sketch))

    def estimates(self) -> DataFrame:
        """Estimate distinct address counts per day, per month and overall from stored sketches."""
        periods = {"month": truncate_to_month("day"), "all": F.lit(None).cast("date")}
        return (
            self.days.read()
            .withColumns(periods)
            .unpivot("sketch", ["day", *periods], "grain", "period_start")
            .groupBy("grain", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_addresses"))
        )
