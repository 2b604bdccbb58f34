"""Filtering and deduplication rules for the transaction export.

The export contains transaction states, so an id can repeat as an exact duplicate or with a
different status, date, amount or merchant. Every report must therefore choose a deduplication key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"
DECLINED = "declined"
PENDING = "pending"

PAYMENT_KEY = ["id", "card_id", "transaction_amount", "transaction_currency"]
CHARGE_COLUMNS = [
    "card_id",
    "merchant_name",
    "transaction_amount",
    "transaction_currency",
]

# Grouping key for identical charges. The leading hash lets sorts compare a number, not strings.
CHARGE_KEY = ["terms_hash", *CHARGE_COLUMNS]


def completed(transactions: DataFrame) -> DataFrame:
    """Return the rows whose status is exactly 'completed'."""
    return transactions.filter(F.col("status") == COMPLETED)


def payments(transactions: DataFrame) -> DataFrame:
    """Deduplicate completed rows by (id, card, amount, currency), keeping the earliest ``tx_date``."""
    return (
        completed(transactions)
        .groupBy(*PAYMENT_KEY)
        .agg(F.min("tx_date").alias("tx_date"))
    )


def filter_valid_charges(transactions: DataFrame) -> DataFrame:
    """Return completed rows with a positive amount and no missing values, adding ``terms_hash``."""
    return (
        completed(transactions)
        .select(
            F.xxhash64(*CHARGE_COLUMNS).alias("terms_hash"),
            *CHARGE_COLUMNS,
            "id",
            "tx_date"
        )
        .dropna(subset=[*CHARGE_COLUMNS, "id", "tx_date"])
        .filter(F.col("transaction_amount") > 0)
    )


def charges(rows: DataFrame) -> DataFrame:
    """Deduplicate ``filter_valid_charges`` output by charge key and id, keeping the earliest time."""
    return rows.groupBy(*CHARGE_KEY, "id").agg(F.min("tx_date").alias("tx_date"))
