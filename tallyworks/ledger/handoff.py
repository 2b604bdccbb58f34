"""Publish pages as messages for a downstream consumer and reconcile its acknowledgements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.addresses import filter_valid_addresses
from tallyworks.functions.numbers import array_sum_long
from tallyworks.functions.times import seconds_between
from tallyworks.ledger.pages import n_entries
from tallyworks.ledger.records import SIDES, extract_addresses, transaction_value
from tallyworks.operators.joins import lookup_join
from tallyworks.session import overridden
from tallyworks.sinks.catalog import publish

MESSAGE_SCHEMA = """array<struct<
    fee: bigint, block_time: bigint, block_height: bigint, transaction_value: bigint,
    input_addresses: array<string>, output_addresses: array<string>
>>"""

# Cap Arrow batches by bytes: each row is a whole page, so the row limit alone allows huge batches.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def get_sent_pages(pages: DataFrame) -> DataFrame:
    """Return the non-empty pages with their record count as ``n_sent``."""
    page_counts = pages.select("fetch_id", "fetched_at", n_entries().alias("n_sent"))
    return page_counts.filter(F.col("n_sent") > 0)


def messages(pages: DataFrame) -> DataFrame:
    """Serialize each non-empty page as a JSON array of cleaned records, without a shuffle."""

    def extract_address_lists(entry: Column) -> Column:
        return F.array(*[extract_addresses(entry, side) for side in SIDES])

    def build_record(entry: Column, pos: Column) -> Column:
        return F.struct(
            *[
                entry[name].alias(name)
                for name in ("fee", "block_time", "block_height")
            ],
            transaction_value(entry).alias("transaction_value"),
            F.col("valid")[2 * pos].alias("input_addresses"),
            F.col("valid")[2 * pos + 1].alias("output_addresses"),
        )

    payload = F.to_json(F.transform("txs", build_record), {"ignoreNullFields": "false"})
    return (
        pages.filter(n_entries() > 0)
        .withColumn(
            "valid",
            filter_valid_addresses(
                F.flatten(F.transform("txs", extract_address_lists))
            ),
        )
        .select("fetch_id", n_entries().alias("n_sent"), payload.alias("payload"))
    )


def build_receipts(messages: DataFrame) -> DataFrame:
    """Parse messages as a consumer would and build a receipt for each.

    Fails if a message does not contain exactly ``n_sent`` records.
    """
    n_received = F.array_size("records")
    count_error = F.raise_error(
        F.format_string("message %d lost or gained records", "fetch_id")
    )
    addresses = F.flatten(
        F.concat("records.input_addresses", "records.output_addresses")
    )
    return messages.withColumn(
        "records", F.from_json("payload", MESSAGE_SCHEMA)
    ).select(
        "fetch_id",
        "payload",
        F.when(n_received == F.col("n_sent"), n_received)
        .otherwise(count_error)
        .alias("total_processed"),
        array_sum_long(F.col("records.transaction_value")).alias("total_value"),
        F.array_size(addresses).cast("bigint").alias("n_addresses"),
    )


def publish_messages(pages: DataFrame, output: str) -> DataFrame:
    """Publish the ``page_messages`` table and return receipts for the stored messages."""
    with overridden(pages.sparkSession, _SMALL_BATCH_CONF):
        return build_receipts(publish(messages(pages), "page_messages", output))


def reconcile(pages: DataFrame, acks: DataFrame) -> DataFrame:
    """Compare each page's sent record count with the count in its latest acknowledgement."""
    ack_summary = (
        acks.distinct()
        .groupBy("fetch_id")
        .agg(
            F.count("*").alias("n_acks"),
            F.max_by("total_processed", F.struct("acked_at", "total_processed")).alias(
                "n_processed"
            ),
        )
    )
    status = (
        F.when(F.isnull("n_sent"), "unexpected")
        .when(F.col("n_acks") == 0, "unacknowledged")
        .when(F.col("n_processed") == F.col("n_sent"), "match")
        .otherwise("mismatch")
    )
    return (
        get_sent_pages(pages)
        .join(ack_summary, "fetch_id", "full")
        .fillna({"n_acks": 0})
        .select("fetch_id", "n_sent", "n_acks", "n_processed", status.alias("verdict"))
    )


def match_confirmations(
    sent_pages: DataFrame, acks: DataFrame, within_seconds: int
) -> DataFrame:
    """Join sent pages to acknowledgements that confirm their record count within the time limit.

    Returns one row per distinct matching acknowledgement, with its timestamp as ``confirmed_at``.
    """
    is_on_time = seconds_between("fetched_at", "acked_at").between(0, within_seconds)
    return (
        lookup_join(acks.distinct(), sent_pages, ["fetch_id"], "inner", sized_by=acks)
        .filter(is_on_time & (F.col("total_processed") == F.col("n_sent")))
        .select(*sent_pages.columns, F.col("acked_at").alias("confirmed_at"))
    )
