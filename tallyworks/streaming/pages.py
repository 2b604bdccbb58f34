"""Streaming jobs over feed pages: fee statistics, late arrivals and block completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.ledger.coverage import (
    add_fetches,
    check_completeness,
    get_fetched_pages,
)
from tallyworks.ledger.pages import (
    PAGE_KEY,
    fee_stats,
    first_entry_field,
    filter_keyed_pages,
)
from tallyworks.operators.ordered import running_max, with_running_aggregates
from tallyworks.session import run_concurrently
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sources.schemas import PAGE_NUMERIC_SCHEMA
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.memory import deduplicate_by_key

_FEE_STATS_SCHEMA = "n bigint, total_fees bigint, avg_fee bigint"


class PageFees(StreamJob):
    """Append each received page's record count and mean fee to ``page_fees``, including replays."""

    inputs = {"block_pages": PAGE_NUMERIC_SCHEMA}

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"fetch_id bigint, block_height bigint, page int, {_FEE_STATS_SCHEMA}"
        self.page_fees = self.table("page_fees", schema)

    def prepare(self, pages: DataFrame) -> DataFrame:
        return fee_stats(pages)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.page_fees.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.page_fees.read()


class LatestPageFees(StreamJob):
    """Maintain fee statistics for each page's latest fetch, regardless of arrival order."""

    inputs = {"block_pages": PAGE_NUMERIC_SCHEMA}

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"block_height bigint, page int, fetch_id bigint, {_FEE_STATS_SCHEMA}, n_fetches bigint"
        self.page_fees = self.table("page_fees", schema, _merge_latest_fetch)

    def prepare(self, pages: DataFrame) -> DataFrame:
        stats = fee_stats(pages).dropna(subset=PAGE_KEY)
        return deduplicate_by_key(stats, ["fetch_id"], F.col("fetch_id"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.page_fees.write(
            _merge_latest_fetch(batch.withColumn("n_fetches", F.lit(1))), batch_id
        )

    def result(self) -> DataFrame:
        return self.page_fees.read()


class BlockCompleteness(StreamJob):
    """Track block completeness in ``blocks`` so that consumers know which totals are final.

    Pages may arrive in any order. Each batch upserts only the blocks it contains pages for.
    """

    inputs = {"block_pages": PAGE_NUMERIC_SCHEMA}

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "block_height bigint, page int, n_fetches bigint, announced int"
        self.fetched = self.table(
            "fetched", schema, add_fetches, sorted_by="block_height"
        )
        self.blocks = self.change_table(
            "blocks",
            """block_height bigint, n_fetches bigint, n_expected int, n_pages bigint,
            n_missing int, first_missing_page int, is_complete boolean""",
            keys=["block_height"],
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return pages

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_blocks = self.fetched.write(get_fetched_pages(batch), batch_id).select(
            "block_height"
        )
        pages = self.fetched.read(
            pruning_predicate(batch_blocks, "block_height", self.fetched),
            batch_blocks.distinct(),
        )
        self.blocks.write(check_completeness(pages), batch_id)

    def result(self) -> DataFrame:
        return self.blocks.read()


class LatePages(StreamJob):
    """Append pages that a watermark on block time would silently drop to ``late_pages``.

    Pages must arrive in ``fetch_id`` order. Lag is measured against all earlier pages, including
    those in the same batch. A page is a replay if an earlier one had the same block and page number.
    """

    inputs = {"block_pages": PAGE_NUMERIC_SCHEMA}
    rereads_batch = True
    ordered_by = "fetch_id"

    def __init__(self, spark: SparkSession, output: str, max_lag_seconds: int = 3600):
        super().__init__(spark, output)
        self.max_lag_seconds = max_lag_seconds
        self.first_fetches = self.table(
            "first_fetches",
            "block_height bigint, page int, fetch_id bigint",
            _merge_first_fetch,
            sorted_by="block_height",
        )
        self.clock = self.table("clock", "block_time bigint", _merge_max_block_time)
        self.late_pages = self.table(
            "late_pages",
            "fetch_id bigint, block_height bigint, page int, lag_seconds bigint, is_replay boolean",
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        block_time = first_entry_field("block_time").alias("block_time")
        return (
            filter_keyed_pages(pages).select("fetch_id", *PAGE_KEY, block_time).dropna()
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        height_predicate, _ = run_concurrently(
            self.spark,
            lambda: pruning_predicate(batch, "block_height", self.first_fetches),
            lambda: self.first_fetches.write(_merge_first_fetch(batch), batch_id),
        )
        first_fetches = self.first_fetches.read(height_predicate)
        max_block_time = F.greatest("newest_in_batch", self.clock.read().scalar())
        late_pages = (
            with_running_aggregates(
                batch, [], ["fetch_id"], {"newest_in_batch": running_max("block_time")}
            )
            .withColumn("lag_seconds", max_block_time - F.col("block_time"))
            .filter(F.col("lag_seconds") > self.max_lag_seconds)
            .join(
                first_fetches.select("fetch_id", F.lit(False).alias("is_replay")),
                "fetch_id",
                "left",
            )
            .fillna({"is_replay": True})
        )
        self.late_pages.write(late_pages, batch_id)
        # Advance the high-water mark last, so a retried batch does not see its own block times.
        self.clock.write(_merge_max_block_time(batch), batch_id)

    def result(self) -> DataFrame:
        return self.late_pages.read()


def _merge_latest_fetch(rows: DataFrame) -> DataFrame:
    value_columns = ("fetch_id", "n", "total_fees", "avg_fee")
    return rows.groupBy(*PAGE_KEY).agg(
        *[F.max_by(name, "fetch_id").alias(name) for name in value_columns],
        F.sum("n_fetches").alias("n_fetches"),
    )


def _merge_first_fetch(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAGE_KEY).agg(F.min("fetch_id").alias("fetch_id"))


def _merge_max_block_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("block_time").alias("block_time"))
