"""Merchant reports that run on a directory of Parquet tables.

Jobs that write tables store them under ``output``, or in a new scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.merchants import affinity, declines, names
from tallyworks.sinks.catalog import publish
from tallyworks.sources.tables import read_table, read_tables


def merchant_decline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a merchant's declines spiked relative to the previous four weeks."""
    return declines.detect_decline_spikes(
        read_table(spark, data_dir, "card_transactions")
    )


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant names that differ only in case, whitespace or store number."""
    return names.group_name_variants(read_table(spark, data_dir, "card_transactions"))


def merchant_typo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rare merchant names to much more common names at edit distance 1."""
    return names.match_typos(read_table(spark, data_dir, "card_transactions"))


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each merchant's five most similar merchants by customer overlap."""
    return affinity.find_similar_merchants(
        read_table(spark, data_dir, "card_transactions")
    )
