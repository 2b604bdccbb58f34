"""Streaming jobs over ledger transactions. Pages must arrive in ``fetch_id`` order.

None of these jobs sets a watermark, because a page may arrive months late and still hold new data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import WIDE_INTEGER, rounded_mean
from tallyworks.functions.times import epoch_to_timestamp
from tallyworks.ledger.records import (
    RECORD_COLUMNS,
    RECORD_KEY,
    RECORD_SCHEMA,
    explode_addresses,
    entries,
    deduplicate_entries,
    filter_keyed_entries,
    explode_numeric_entries,
    with_address_sets,
    with_valid_addresses,
)
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sources.schemas import PAGE_NUMERIC_SCHEMA, TABLE_SCHEMAS
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.memory import emit_min_row_updates


class NewTransactions(StreamJob):
    """Append each ledger transaction to ``records`` once.

    Each batch is deduplicated against the table itself, reading the keys for its block heights.
    """

    inputs = {"block_pages": TABLE_SCHEMAS["block_pages"]}
    rereads_batch = True
    ordered_by = "fetch_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"fetch_id bigint, {RECORD_SCHEMA}"
        self.records = self.table("records", schema, sorted_by="block_height")

    def prepare(self, pages: DataFrame) -> DataFrame:
        return entries(pages).select("fetch_id", *RECORD_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.store_records(batch, batch_id)

    def store_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the records that are new in this batch."""
        existing_records = self.records.read(
            pruning_predicate(batch, "block_height", self.records)
        )
        new_records = deduplicate_entries(
            filter_keyed_entries(batch).join(existing_records, RECORD_KEY, "left_anti")
        )
        return self.records.write(with_valid_addresses(new_records), batch_id)

    def result(self) -> DataFrame:
        return self.records.read()


class BlockTotals(NewTransactions):
    """Maintain per-block ``totals`` consistent with ``records``.

    Totals are computed from the stored batch of records, so a failure between writes loses no data.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"block_height bigint, n_counted bigint, total_fees {WIDE_INTEGER}"
        self.totals = self.table("totals", schema, _merge_block_totals)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        increments = self.store_records(batch, batch_id).select(
            "block_height",
            F.lit(1).alias("n_counted"),
            F.col("fee").alias("total_fees"),
        )
        self.totals.write(_merge_block_totals(increments), batch_id)

    def result(self) -> DataFrame:
        """Return each block's stored record count joined with its stored totals."""
        record_counts = (
            self.records.read()
            .groupBy("block_height")
            .agg(F.count("*").alias("n_stored"))
        )
        return record_counts.join(
            _cast_total_fees_to_bigint(self.totals.read()), "block_height", "full"
        )


class FeeWindows(StreamJob):
    """Maintain fee statistics over sliding windows of block time.

    Late records are counted in their event-time windows.
    """

    inputs = {"block_pages": PAGE_NUMERIC_SCHEMA}
    ordered_by = "fetch_id"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, output)
        self.length = length
        self.slide = slide
        self.windows = self.table(
            "windows",
            f"""window_start timestamp_ntz, n bigint, n_fees bigint, total_fees {WIDE_INTEGER},
            max_fee bigint""",
            _merge_window_stats,
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        keyed_entries = filter_keyed_entries(explode_numeric_entries(pages))
        fee_records = keyed_entries.select(*RECORD_KEY, "fetch_id", "fee", "block_time")
        return emit_min_row_updates(fee_records, RECORD_KEY, F.col("fetch_id")).drop(
            *RECORD_KEY
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        fee = F.col("fee")
        window = F.window(epoch_to_timestamp("block_time"), self.length, self.slide)
        windowed_fees = batch.filter("is_new").select(
            window["start"].alias("window_start"),
            F.lit(1).alias("n"),
            fee.isNotNull().cast("int").alias("n_fees"),
            fee.alias("total_fees"),
            fee.alias("max_fee"),
        )
        self.windows.write(_merge_window_stats(windowed_fees), batch_id)

    def result(self) -> DataFrame:
        avg_fee = rounded_mean("total_fees", "n_fees").alias("avg_fee")
        windows = self.windows.read().select(
            "window_start", "n", "total_fees", avg_fee, "max_fee"
        )
        return _cast_total_fees_to_bigint(windows)


class NewAddresses(StreamJob):
    """Append the first occurrence of each valid address to ``addresses``."""

    inputs = {"block_pages": TABLE_SCHEMAS["block_pages"]}
    ordered_by = "fetch_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.addresses = self.table(
            "addresses",
            """address string, fetch_id bigint, first_seen_at timestamp_ntz, block_height bigint,
            side string""",
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        records = with_address_sets(entries(pages))
        occurrences = explode_addresses(
            records, "fetch_id", "pos", "fetched_at", "block_height"
        )
        sort_key = F.struct("fetch_id", "pos", ~F.col("is_input"))
        return emit_min_row_updates(occurrences, ["address"], sort_key)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        side = F.when(F.col("is_input"), "input").otherwise("output")
        addresses = batch.withColumns(
            {"side": side, "first_seen_at": F.col("fetched_at")}
        )
        self.addresses.write(addresses.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.addresses.read()


def _sum_fees() -> Column:
    """Sum fees as ``WIDE_INTEGER``, since an overflow would fail the same batch on every retry."""
    return F.sum(F.col("total_fees").cast(WIDE_INTEGER)).alias("total_fees")


def _cast_total_fees_to_bigint(rows: DataFrame) -> DataFrame:
    return rows.withColumn("total_fees", F.col("total_fees").try_cast("bigint"))


def _merge_block_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("block_height").agg(
        F.sum("n_counted").alias("n_counted"), _sum_fees()
    )


def _merge_window_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in ("n", "n_fees")],
        _sum_fees(),
        F.max("max_fee").alias("max_fee"),
    )
