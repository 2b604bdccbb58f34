"""Poll live feeds and write the responses to the feed job's inbox."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.ledger.pages import first_entry_field
from tallyworks.ledger.replies import parse_responses
from tallyworks.sources.live_feed import POLL_SCHEMA, LedgerFeedDataSource


def poll(
    spark: SparkSession,
    feeds: Sequence[str],
    source: type[LedgerFeedDataSource] = LedgerFeedDataSource,
    **options,
) -> DataFrame:
    """Return a stream of responses from URL templates like ``https://host/tx?page={page}``.

    ``options`` accepts the fields of ``tallyworks.sources.live_feed.PollingPolicy``.
    """
    spark.dataSource.register(source)
    return (
        spark.readStream.format(source.name())
        .options(feeds=" ".join(feeds), **options)
        .load()
    )


def write_responses_to_inbox(
    responses: DataFrame, inbox: str, *, once: bool = False
) -> StreamingQuery:
    """Write replies to ``<inbox>/feed_responses``, batch after batch or for one batch only.

    Readers see a batch only once it is complete, and a restart goes on from the last page read.
    """
    writer = responses.writeStream.option(
        "checkpointLocation", f"{inbox}/_polling_progress"
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start(f"{inbox}/feed_responses", "parquet")


def read_poll_log(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the request, outcome and next polling action for each response in the inbox."""
    return parse_responses(
        spark.read.schema(POLL_SCHEMA).parquet(f"{inbox}/feed_responses")
    ).select(
        "response_id",
        "fetched_at",
        "requested_page",
        "http_status",
        "outcome",
        "page",
        "page_total",
        first_entry_field("block_height").alias("block_height"),
        "action",
        "wait_seconds",
    )
