"""Completeness and latency checks for the collector: missing pages, block gaps and collection lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import seconds_between, epoch_to_timestamp
from tallyworks.ledger.pages import PAGE_KEY, first_entry_field, filter_keyed_pages
from tallyworks.ledger.records import explode_numeric_entries
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import running_max, total, with_running_aggregates
from tallyworks.sinks.scratch import checkpoint


def get_fetched_pages(pages_df: DataFrame) -> DataFrame:
    """Return the fetch count and highest reported page total (``announced``) per block and page."""
    reported_total = F.when(F.col("page_total") > 0, F.col("page_total"))
    return add_fetches(
        filter_keyed_pages(pages_df).withColumns(
            {"n_fetches": F.lit(1), "announced": reported_total}
        )
    )


def add_fetches(fetched: DataFrame) -> DataFrame:
    """Aggregate rows from multiple ``get_fetched_pages`` results into one row per page."""
    return fetched.groupBy(*PAGE_KEY).agg(
        F.sum("n_fetches").alias("n_fetches"), F.max("announced").alias("announced")
    )


def check_completeness(fetched: DataFrame) -> DataFrame:
    """Report each block's missing page count and first missing page from ``get_fetched_pages``.

    The expected page count is the highest total ever reported for the block. Missing pages are
    counted rather than enumerated, so an implausibly large total adds no cost.
    """
    fetched, page = checkpoint(fetched), F.col("page")
    running_counts_df = with_running_aggregates(
        fetched, ["block_height"], ["page"], {"n_before": total((page > 0).cast("int"))}
    )
    is_contiguous = page == F.zeroifnull("n_before") + 1
    blocks_df = (
        lookup_join(
            running_counts_df,
            _get_expected_page_counts(fetched),
            ["block_height"],
            sized_by=fetched,
        )
        .groupBy("block_height")
        .agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.max("n_expected").alias("n_expected"),
            F.count("*").alias("n_pages"),
            F.count_if(page.between(1, F.col("n_expected"))).alias("n_found"),
            F.count_if(is_contiguous).alias("n_unbroken"),
        )
    )
    n_missing = (F.col("n_expected") - F.col("n_found")).cast("int")
    return blocks_df.withColumns(
        {
            "n_missing": n_missing,
            "first_missing_page": F.when(n_missing > 0, F.col("n_unbroken") + 1).cast(
                "int"
            ),
            "is_complete": n_missing.eqNullSafe(0),
        }
    ).drop("n_found", "n_unbroken")


def find_missing_pages(fetched: DataFrame) -> DataFrame:
    """Return the missing page ranges to backfill for each block from ``get_fetched_pages``."""
    fetched, page = checkpoint(fetched), F.col("page")
    expected_df = _get_expected_page_counts(fetched).dropna()
    in_range_df = lookup_join(fetched, expected_df, ["block_height"]).filter(
        page.between(1, F.col("n_expected"))
    )
    # Add a sentinel after the last expected page to detect gaps at the end of a block.
    sentinels_df = expected_df.select(
        "block_height", F.col("n_expected").cast("bigint") + 1
    )
    boundaries_df = checkpoint(in_range_df.select(PAGE_KEY).union(sentinels_df))
    gap_start = F.zeroifnull("previous") + 1
    return (
        with_running_aggregates(
            boundaries_df, ["block_height"], [page], {"previous": running_max(page)}
        )
        .filter(gap_start < page)
        .select(
            "block_height",
            gap_start.cast("int").alias("first_page"),
            (page - 1).cast("int").alias("last_page"),
        )
    )


def find_height_gaps(pages_df: DataFrame) -> DataFrame:
    """Return the missing height ranges between observed blocks and the duration of each gap."""
    blocks_df = (
        explode_numeric_entries(pages_df)
        .filter(F.col("block_height").isNotNull())
        .groupBy("block_height")
        .agg(F.min("block_time").alias("block_time"))
    )
    height = F.col("block_height")
    prev_height = F.col("below.block_height")
    return (
        with_running_aggregates(
            blocks_df,
            [],
            [height],
            {"below": running_max(F.struct(height, "block_time"))},
        )
        .filter(prev_height + 1 < height)
        .select(
            (prev_height + 1).alias("first_missing"),
            (height - 1).alias("last_missing"),
            (height - 1 - prev_height).alias("n_missing"),
            (F.col("block_time") - F.col("below.block_time")).alias("gap_seconds"),
        )
    )


def compute_collection_lag(pages_df: DataFrame) -> DataFrame:
    """Compute the lag in seconds from each block's timestamp to its first and last page arrivals.

    Uses the earliest fetch of each page so that replays do not inflate the lag.
    """
    arrivals_df = (
        filter_keyed_pages(pages_df)
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(first_entry_field("block_time")).alias("block_time"),
            F.min("fetched_at").alias("fetched_at"),
        )
    )
    block_time = epoch_to_timestamp(F.min("block_time"))
    return arrivals_df.groupBy("block_height").agg(
        block_time.alias("block_time"),
        F.count("*").alias("n_pages"),
        seconds_between(block_time, F.min("fetched_at"))
        .cast("double")
        .alias("seconds_to_first_page"),
        seconds_between(block_time, F.max("fetched_at"))
        .cast("double")
        .alias("seconds_to_last_page"),
    )


def _get_expected_page_counts(fetched: DataFrame) -> DataFrame:
    return fetched.groupBy("block_height").agg(F.max("announced").alias("n_expected"))
