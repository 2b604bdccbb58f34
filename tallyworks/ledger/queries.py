"""Ledger report jobs that run on a directory of Parquet tables.

Jobs that write tables store them under ``output``, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.ledger import (
    addresses,
    amounts,
    coverage,
    fees,
    graph,
    handoff,
    pages,
    records,
    replies,
    sketches,
)
from tallyworks.operators.skew import repartition_across_cores
from tallyworks.sinks.scratch import new_scratch_path
from tallyworks.sources.tables import read_table, read_tables


def feed_response_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid feed responses as typed pages and quarantine the rest with a failure reason."""
    responses = repartition_across_cores(read_table(spark, data_dir, "feed_responses"))
    return replies.sift(responses, output or new_scratch_path(spark, "feed_pages"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid, rate-limited, failed and malformed feed responses per day."""
    return replies.summarize_feed_health(
        repartition_across_cores(read_table(spark, data_dir, "feed_responses"))
    )


def block_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per transaction entry, with its value and valid addresses."""
    return records.clean_records(repartition_across_cores(_read_pages(spark, data_dir)))


def page_integrity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate that each page matches its request and covers one block; quarantine failures."""
    return pages.validate_and_publish(
        _read_pages(spark, data_dir),
        output or new_scratch_path(spark, "page_integrity"),
    )


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages fetched more than once and report whether their content changed."""
    return pages.find_replay_conflicts(_read_pages(spark, data_dir))


def page_handoff_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each non-empty page as a JSON message and parse it back as a consumer would."""
    block_pages = repartition_across_cores(_read_pages(spark, data_dir))
    return handoff.publish_messages(
        block_pages, output or new_scratch_path(spark, "page_messages")
    )


def ledger_amount_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each transaction's inputs equal its outputs plus its fee; quarantine failures."""
    tables = read_tables(spark, data_dir, "block_pages", "page_amounts")
    return amounts.audit_amounts(
        *tables, output or new_scratch_path(spark, "amount_audit")
    )


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts received and spent and the running balance per address and block."""
    return amounts.statements(
        *read_tables(spark, data_dir, "block_pages", "page_amounts")
    )


def ack_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each page's sent record count with the count the consumer acknowledged."""
    return handoff.reconcile(*read_tables(spark, data_dir, "block_pages", "page_acks"))


def block_fee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fees and transaction value per block."""
    return fees.block_stats(_read_pages(spark, data_dir))


def block_fee_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each block's mean fee against the previous 20 blocks and store the alerts."""
    output = output or new_scratch_path(spark, "fee_alerts")
    return fees.alert_on_anomalies(_read_pages(spark, data_dir), output)


def tx_fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that paid over ten times their block's median fee."""
    return fees.find_fee_outliers(_read_pages(spark, data_dir))


def largest_transfers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transactions per day."""
    return fees.get_largest_transfers(_read_pages(spark, data_dir))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fees per day."""
    return fees.daily_quantiles(_read_pages(spark, data_dir))


def block_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all pages of each block were fetched, and where to resume."""
    return coverage.check_completeness(
        coverage.get_fetched_pages(_read_pages(spark, data_dir))
    )


def block_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page ranges to backfill so that every observed block is complete."""
    return coverage.find_missing_pages(
        coverage.get_fetched_pages(_read_pages(spark, data_dir))
    )


def block_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block height ranges with no fetched pages."""
    return coverage.find_height_gaps(_read_pages(spark, data_dir))


def block_collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag from each block's timestamp to its first and last page."""
    return coverage.compute_collection_lag(_read_pages(spark, data_dir))


def address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address with its checksum validation result."""
    return addresses.audit_addresses(_read_pages(spark, data_dir))


def address_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid addresses into their version and payload."""
    return addresses.directory(_read_pages(spark, data_dir))


def address_validity_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize address checksum failures per block and side (input or output)."""
    return addresses.summarize_validity_by_block(
        repartition_across_cores(_read_pages(spark, data_dir))
    )


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often, and in which blocks, each address sent and received funds."""
    return addresses.summarize_activity(_read_pages(spark, data_dir))


def address_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge list of value flows between addresses."""
    return graph.build_flow_edges(_read_pages(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-spent addresses into likely wallets."""
    return graph.cluster_wallets(_read_pages(spark, data_dir))


def wallet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate value flows between wallets, excluding change returned to the same wallet."""
    return graph.aggregate_wallet_flows(_read_pages(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of addresses in the payment graph."""
    return graph.rank_addresses(_read_pages(spark, data_dir))


def address_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the possible destinations of the most active sender's funds."""
    return graph.trace_funds(_read_pages(spark, data_dir))


def approx_hot_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent addresses with approximate counts."""
    return sketches.estimate_frequent_addresses(_read_pages(spark, data_dir))


def approx_active_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active addresses per day, per month and overall."""
    sketch_store = sketches.ActiveAddresses(
        spark, output or new_scratch_path(spark, "active_addresses")
    )
    sketch_store.add(repartition_across_cores(_read_pages(spark, data_dir)))
    return sketch_store.estimates()


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_pages")
