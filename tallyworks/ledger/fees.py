"""Fee and transaction value metrics by block and day. All jobs take feed pages and ignore replays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import rounded_mean
from tallyworks.functions.times import epoch_to_date
from tallyworks.ledger.records import (
    RECORD_KEY,
    get_fee_records,
    explode_numeric_entries,
)
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.medians import aggregate_with_median
from tallyworks.operators.ordered import with_rolling_aggregates, with_position
from tallyworks.operators.ranking import top_per_group
from tallyworks.sinks.scratch import checkpoint
from tallyworks.sinks.tables import BatchTable

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def block_stats(pages: DataFrame) -> DataFrame:
    """Compute page and record counts, total value, and total, mean, median and max fee per block."""
    blocks_df = aggregate_with_median(
        get_fee_records(pages),
        ["block_height"],
        "fee",
        F.count_distinct("page").alias("n_pages"),
        F.count("*").alias("n"),
        F.count("fee").alias("n_fees"),
        F.sum("fee").alias("total_fees"),
        F.max("fee").alias("max_fee"),
        F.sum("transaction_value").alias("total_value"),
        sized_by=explode_numeric_entries(pages),
    )
    return blocks_df.select(
        "block_height",
        "n_pages",
        "n",
        "total_fees",
        rounded_mean("total_fees", "n_fees").alias("avg_fee"),
        "median_fee",
        "max_fee",
        "total_value",
    )


def detect_block_anomalies(
    pages: DataFrame,
    window_size: int = 20,
    min_baseline_blocks: int = 5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag anomalous mean fees by z-score against a rolling window of preceding blocks."""
    mean_fees_df = (
        get_fee_records(pages)
        .filter(F.col("fee").isNotNull())
        .groupBy("block_height")
        .agg((_exact_sum("fee") / F.count("*")).alias("mean_fee"))
    )
    baseline_aggs = {
        "n_baseline": F.count("*"),
        "baseline_fee": F.avg("mean_fee"),
        "deviation": F.stddev_samp("mean_fee"),
    }
    z_score = F.try_divide(F.col("mean_fee") - F.col("baseline_fee"), "deviation")
    return (
        with_rolling_aggregates(
            with_position(mean_fees_df, ["block_height"]), window_size, baseline_aggs
        )
        .select(
            "block_height",
            "mean_fee",
            F.col("n_baseline").cast("int"),
            "baseline_fee",
            F.when(F.col("n_baseline") >= min_baseline_blocks, z_score).alias(
                "z_score"
            ),
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.abs("z_score") > z_threshold, F.lit(False))
        )
    )


def alert_on_anomalies(pages: DataFrame, output_dir: str) -> DataFrame:
    """Return ``detect_block_anomalies``, appending new anomalies to ``<output_dir>/fee_alerts``."""
    scored_df = checkpoint(detect_block_anomalies(pages))
    alerts_table = BatchTable(
        pages.sparkSession, f"{output_dir}/fee_alerts", scored_df.schema
    )
    alerts_table.write(
        scored_df.filter("is_anomaly").join(
            alerts_table.read(), "block_height", "left_anti"
        )
    )
    return scored_df


def find_fee_outliers(
    pages: DataFrame, factor: float = 10, min_records: int = 5
) -> DataFrame:
    """Return transactions whose fee exceeds ``factor`` times their block's median positive fee."""
    positive_fees_df = checkpoint(
        get_fee_records(pages).filter(F.col("fee") > 0).select(*RECORD_KEY, "fee")
    )
    medians_df = aggregate_with_median(
        positive_fees_df, ["block_height"], "fee", F.count("*").alias("n")
    )
    return (
        lookup_join(
            positive_fees_df,
            medians_df.filter(F.col("n") >= min_records),
            ["block_height"],
            "inner",
        )
        .filter(F.col("fee") > factor * F.col("median_fee"))
        .select(*RECORD_KEY, "fee", "median_fee")
        .withColumn("fee_ratio", F.col("fee") / F.col("median_fee"))
    )


def get_largest_transfers(pages: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` transactions by value per UTC day, with their share of the daily total."""
    records_df = _get_dated_records(pages).filter(
        F.col("transaction_value").isNotNull()
    )
    daily_totals_df = records_df.groupBy("block_day").agg(
        _exact_sum("transaction_value").alias("day_value")
    )
    return (
        top_per_group(
            records_df, ["block_day"], [F.desc("transaction_value"), *RECORD_KEY], k
        )
        .join(daily_totals_df, "block_day")
        .withColumn("day_share", F.try_divide("transaction_value", "day_value"))
        .select("block_day", "place", *RECORD_KEY, "transaction_value", "day_share")
    )


def daily_quantiles(pages: DataFrame) -> DataFrame:
    """Estimate each UTC day's median, 90th and 99th percentile fee from mergeable sketches."""
    percentiles = (50, 90, 99)
    fee_quantiles = F.percentile_approx(
        "fee", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        _get_dated_records(pages)
        .filter(F.col("fee").isNotNull())
        .groupBy("block_day")
        .agg(
            F.count("*").alias("n"),
            *[
                fee_quantiles[index].alias(f"p{pct}_fee")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def _get_dated_records(pages: DataFrame) -> DataFrame:
    records_df = get_fee_records(pages).filter(F.col("block_time").isNotNull())
    return records_df.withColumn("block_day", epoch_to_date("block_time"))


def _exact_sum(column_name: str) -> Column:
    """Sum integers as decimals to avoid overflow and order-dependent rounding, then cast to double."""
    return F.sum(F.col(column_name).cast("decimal(20, 0)")).cast("double")
