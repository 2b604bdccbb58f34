"""End-to-end streaming job that turns raw feed responses into clean records and fee statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import rounded_mean
from tallyworks.ledger import replies
from tallyworks.ledger.pages import with_validation_status
from tallyworks.ledger.records import RECORD_SCHEMA, clean_records
from tallyworks.session import run_concurrently
from tallyworks.sinks.pruning import pruning_predicate
from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.streaming.job import StreamJob


class BlockFeed(StreamJob):
    """Parse and validate responses, skip previously seen blocks, and write the remaining records.

    Responses must arrive in ``response_id`` order. The feed repeatedly returns the latest block,
    so page 1 of a previously seen block is skipped; other pages are never skipped. An invalid
    response is written to ``quarantine`` with its reason and does not mark its block as seen.
    Each batch's progress report includes response counts under the observed metric ``feed``.
    """

    inputs = {"feed_responses": TABLE_SCHEMAS["feed_responses"]}
    rereads_batch = True
    ordered_by = "response_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = self.table(
            "quarantine", f"{TABLE_SCHEMAS['feed_responses']}, reason string"
        )
        self.seen_blocks = self.table(
            "seen_blocks",
            "block_height bigint, response_id bigint",
            sorted_by="block_height",
        )
        self.records = self.table("records", f"response_id bigint, {RECORD_SCHEMA}")
        self.page_stats = self.table(
            "page_stats",
            """response_id bigint, block_height bigint, page int, n bigint, avg_fee bigint,
            total_value bigint, n_addresses bigint""",
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        outcome = F.col("outcome")
        validation_status = F.col("verdict")
        # The page total only controls polling, so an incorrect one does not invalidate the records.
        reason = F.when(outcome != "ok", outcome).when(
            ~validation_status.isin("ok", "bad_total"), validation_status
        )
        return (
            with_validation_status(replies.parse_responses(responses))
            .withColumn("reason", reason)
            .withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
            .select(*responses.columns, "reason", "page", "txs", "n_txs", "min_height")
            .observe(
                "feed",
                F.count("*").alias("n_replies"),
                F.count("reason").alias("n_unsound"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.quarantine.write(
                batch.filter(F.col("reason").isNotNull()), batch_id
            ),
            lambda: self._hand_on(batch.filter(F.isnull("reason")), batch_id),
        )

    def result(self) -> DataFrame:
        return self.page_stats.read()

    def _hand_on(self, valid_responses: DataFrame, batch_id: int) -> None:
        new_blocks = self._open_new_blocks(valid_responses, batch_id).select(
            "response_id", "block_height"
        )
        accepted_responses = valid_responses.join(
            new_blocks, "response_id", "left"
        ).filter((F.col("page") != 1) | F.col("block_height").isNotNull())
        stored_records = self.records.write(
            clean_records(accepted_responses, "response_id"), batch_id
        )
        self.page_stats.write(
            compute_validated_page_stats(accepted_responses, stored_records), batch_id
        )

    def _open_new_blocks(self, valid_responses: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the first response ID for each previously unseen block."""
        batch_blocks = valid_responses.select(
            F.col("min_height").alias("block_height"), "response_id"
        )
        existing_blocks = self.seen_blocks.read(
            pruning_predicate(batch_blocks, "block_height", self.seen_blocks)
        )
        first_responses = batch_blocks.groupBy("block_height").agg(
            F.min("response_id").alias("response_id")
        )
        return self.seen_blocks.write(
            first_responses.join(existing_blocks, "block_height", "left_anti"), batch_id
        )


def compute_validated_page_stats(
    responses: DataFrame, stored_records: DataFrame
) -> DataFrame:
    """Compute per-page statistics, failing if the stored record count differs from ``n_txs``."""
    n_stored = F.count("pos")
    n_expected = F.zeroifnull(F.sum("n_txs"))
    error_message = F.format_string(
        "reply %d sent %d records, not %d", "response_id", n_expected, n_stored
    )
    n_addresses = F.array_size("input_addresses") + F.array_size("output_addresses")
    return (
        stored_records.unionByName(
            responses.select("response_id", "n_txs"), allowMissingColumns=True
        )
        .groupBy("response_id")
        .agg(
            F.max("block_height").alias("block_height"),
            F.max("page").alias("page"),
            F.when(n_stored == n_expected, n_stored)
            .otherwise(F.raise_error(error_message))
            .alias("n"),
            rounded_mean(F.try_sum("fee"), F.count("fee")).alias("avg_fee"),
            F.try_sum("transaction_value").alias("total_value"),
            F.sum(n_addresses).alias("n_addresses"),
        )
    )
