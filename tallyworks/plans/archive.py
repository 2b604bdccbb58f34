"""Deduplicated archive of transaction rows, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.exports.lines import (
    FILE_KEY,
    QUARANTINE_SCHEMA,
    get_valid_rows,
    get_malformed_lines,
    parse_lines,
)
from tallyworks.functions.times import truncate_to_month
from tallyworks.operators.joins import null_safe_anti_join
from tallyworks.sinks.scratch import checkpoint, materialize
from tallyworks.sinks.tables import BatchTable
from tallyworks.sources.schemas import TRANSACTION_SCHEMA

INITIAL = "initial"
EXPORT = "export"


class TransactionArchive:
    """Distinct transaction rows, partitioned by ``tx_month``; undated rows have a null month."""

    def __init__(self, spark: SparkSession, output: str):
        self.rows = BatchTable(
            spark,
            f"{output}/transactions",
            f"{TRANSACTION_SCHEMA}, source string, tx_month date",
            partition_by=["tx_month"],
        )
        self.quarantine = BatchTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)

    def add(self, transactions: DataFrame, source: str = INITIAL) -> None:
        """Append rows that are not already archived, reading only the affected partitions."""
        new_rows = transactions.withColumn(
            "tx_month", truncate_to_month("tx_date")
        ).distinct()
        if self.rows.next_batch():
            new_rows = materialize(new_rows)
            new_rows = null_safe_anti_join(new_rows, self._stored_among(new_rows))
        self.rows.write(new_rows.withColumn("source", F.lit(source)))

    def add_exports(self, lines: DataFrame) -> None:
        """Archive valid transaction export lines and quarantine each malformed line once."""
        parsed = checkpoint(parse_lines(lines, "transactions"))
        quarantined = self.quarantine.read().select(*FILE_KEY, "line_no", "line_text")
        self.quarantine.write(
            null_safe_anti_join(get_malformed_lines(parsed), quarantined)
        )
        self.add(get_valid_rows(parsed).drop("drop_id", "line_no"), EXPORT)

    def summary(self) -> DataFrame:
        """Count initially loaded rows, rows added later and distinct ids per month."""
        return (
            self.rows.read()
            .groupBy("tx_month")
            .agg(
                F.count_if(F.col("source") == INITIAL).alias("n_initial"),
                F.count_if(F.col("source") != INITIAL).alias("n_added"),
                F.count_distinct("id").alias("n_ids"),
            )
        )

    def _stored_among(self, batch: DataFrame) -> DataFrame:
        """Return the already archived rows of ``batch``. Small batches avoid an archive shuffle."""
        month = F.col("tx_month")
        # Safe to collect: the number of distinct months is bounded.
        months = [row[0] for row in batch.select(month).dropna().distinct().collect()]
        return self.rows.read(month.isin(months) | month.isNull(), keys=batch).drop(
            "source"
        )
