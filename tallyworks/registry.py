"""Registry of streaming jobs and of queries that run on a folder of tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyworks.streaming.acks import AckTimeouts
from tallyworks.streaming.block_feed import BlockFeed
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.lifecycle import CardLifecycle
from tallyworks.streaming.pages import (
    BlockCompleteness,
    LatePages,
    LatestPageFees,
    PageFees,
)
from tallyworks.streaming.records import (
    BlockTotals,
    FeeWindows,
    NewAddresses,
    NewTransactions,
)
from tallyworks.streaming.sessions import CardSessions
from tallyworks.streaming.transactions import (
    CardSpend,
    CurrentStatus,
    MerchantDailyCounts,
)

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "cards",
    "payments",
    "merchants",
    "rates",
    "exports",
    "plans",
    "ledger",
    "streaming",
    "models",
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "block_feed": BlockFeed,
    "new_transactions": NewTransactions,
    "block_totals": BlockTotals,
    "page_fees": PageFees,
    "latest_page_fees": LatestPageFees,
    "fee_windows": FeeWindows,
    "block_completeness": BlockCompleteness,
    "late_pages": LatePages,
    "ack_timeouts": AckTimeouts,
    "new_addresses": NewAddresses,
    "merchant_daily_counts": MerchantDailyCounts,
    "card_spend": CardSpend,
    "current_status": CurrentStatus,
    "card_lifecycle": CardLifecycle,
    "card_sessions": CardSessions,
}


def all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tallyworks.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
