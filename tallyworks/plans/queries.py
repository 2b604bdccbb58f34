"""Entry points for the jobs that maintain stored tables, run once on a folder of Parquet tables.

Jobs write their tables under ``output``, which defaults to a new scratch folder.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.batching import with_batch_number
from tallyworks.plans import export_load, user_sql
from tallyworks.plans.archive import TransactionArchive
from tallyworks.plans.instance_updates import CancelledCardsReport, InstanceTable
from tallyworks.plans.purge import CardStore, purge
from tallyworks.sinks.scratch import checkpoint, new_scratch_path
from tallyworks.sources.schemas import CARD_TABLES
from tallyworks.sources.tables import read_table, read_tables

UPDATE_BATCHES = 3

MONTHLY_CARDS_SQL_DIR = Path(__file__).with_name("monthly_cards")


def csv_folder_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into typed tables, rejecting files with a malformed line."""
    lines = read_table(spark, data_dir, "csv_lines")
    return export_load.load(lines, output or new_scratch_path(spark, "exports"))


def tx_archive_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the transactions by month, append the CSV exports, and summarise each month."""
    archive = TransactionArchive(spark, output or new_scratch_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "card_transactions"))
    archive.add_exports(read_table(spark, data_dir, "csv_lines"))
    return archive.summary()


def card_instance_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the card instances and upsert their updates in batches, ordered by export time."""
    table = InstanceTable(spark, output or new_scratch_path(spark, "instances"))
    table.start_from(read_table(spark, data_dir, "card_instance"))
    updates = read_table(spark, data_dir, "card_instance_updates")
    batches = checkpoint(with_batch_number(updates, "exported_at", UPDATE_BATCHES))
    for batch_number in range(UPDATE_BATCHES):
        table.apply(batches.filter(F.col("batch") == batch_number).drop("batch"))
    return table.read()


def cancelled_cards_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cancelled cards report, apply the updates, and return the changes."""
    report = CancelledCardsReport(
        spark, output or new_scratch_path(spark, "cancelled_cards")
    )
    report.start_from(read_table(spark, data_dir, "card_instance"))
    return report.refresh(read_table(spark, data_dir, "card_instance_updates"))


def report_sql_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the bundled SQL files against the card reports to summarise cards by order month."""
    tables = {
        name: read_table(spark, data_dir, name) for name in (*CARD_TABLES, "usd_rates")
    }
    return user_sql.run_files(spark, tables, [MONTHLY_CARDS_SQL_DIR], output)[
        "by_month"
    ]


def card_data_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the card tables, purge cards cancelled over a year ago, and count the remaining rows."""
    tables = read_tables(spark, data_dir, *CARD_TABLES)
    store = CardStore(spark, output or new_scratch_path(spark, "card_store"))
    store.load(*tables)
    return purge(store, tables[-1].select(F.max("tx_date").cast("date")).first()[0])
