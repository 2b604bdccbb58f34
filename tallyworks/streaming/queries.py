"""Queries that backfill the streaming jobs from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sinks.scratch import new_scratch_path
from tallyworks.sources.tables import read_table
from tallyworks.streaming import recovery
from tallyworks.streaming.acks import AckTimeouts
from tallyworks.streaming.backfill import backfill
from tallyworks.streaming.block_feed import BlockFeed
from tallyworks.streaming.lifecycle import CardLifecycle
from tallyworks.streaming.pages import (
    BlockCompleteness,
    LatePages,
    LatestPageFees,
    PageFees,
)
from tallyworks.streaming.records import FeeWindows, NewAddresses, NewTransactions
from tallyworks.streaming.sessions import CardSessions
from tallyworks.streaming.transactions import (
    CardSpend,
    CurrentStatus,
    MerchantDailyCounts,
)


def block_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feed job on raw responses and return fee statistics for the accepted pages."""
    return backfill(BlockFeed(spark, new_scratch_path(spark, "block_feed")), data_dir)


def new_block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ledger transactions."""
    return backfill(
        NewTransactions(spark, new_scratch_path(spark, "new_transactions")), data_dir
    )


def feed_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-block record counts and totals after recovering from a failure between writes."""
    return recovery.run_recovery_drill(
        spark, data_dir, new_scratch_path(spark, "block_totals")
    )


def page_fee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and mean fee of every page received."""
    return backfill(PageFees(spark, new_scratch_path(spark, "page_fees")), data_dir)


def page_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee statistics for the latest fetch of each page."""
    return backfill(
        LatestPageFees(spark, new_scratch_path(spark, "latest_page_fees")), data_dir
    )


def stream_fee_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fee statistics over ten-minute block time windows that slide every five minutes."""
    return backfill(FeeWindows(spark, new_scratch_path(spark, "fee_windows")), data_dir)


def stream_block_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's page completeness, updated incrementally as pages arrive."""
    return backfill(
        BlockCompleteness(spark, new_scratch_path(spark, "block_completeness")),
        data_dir,
    )


def stream_late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that lagged the latest block time by more than an hour on arrival."""
    return backfill(LatePages(spark, new_scratch_path(spark, "late_pages")), data_dir)


def stream_ack_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page sent and whether the receiver acknowledged it within a minute."""
    job = AckTimeouts(spark, new_scratch_path(spark, "ack_timeouts"))
    pages = backfill(job, data_dir)
    job.finish()
    return pages


def stream_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each valid address."""
    return backfill(
        NewAddresses(spark, new_scratch_path(spark, "new_addresses")), data_dir
    )


def stream_merchant_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts by day, merchant and status."""
    return backfill(
        MerchantDailyCounts(spark, new_scratch_path(spark, "merchant_days")), data_dir
    )


def stream_card_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's spend in USD."""
    rates = read_table(spark, data_dir, "usd_rates")
    return backfill(
        CardSpend(spark, new_scratch_path(spark, "card_spend"), rates), data_dir
    )


def stream_tx_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each transaction."""
    return backfill(
        CurrentStatus(spark, new_scratch_path(spark, "current_status")), data_dir
    )


def stream_card_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's lifecycle milestones, built from four streams."""
    return backfill(
        CardLifecycle(spark, new_scratch_path(spark, "card_lifecycle")), data_dir
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopping sessions that end after 30 minutes of inactivity."""
    return backfill(
        CardSessions(spark, new_scratch_path(spark, "card_sessions")), data_dir
    )
