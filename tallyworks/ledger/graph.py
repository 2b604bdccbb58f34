"""Graph analysis of payments between valid addresses. All jobs take feed pages and ignore replays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.ledger.records import RECORD_KEY, get_address_records
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.pagerank import pagerank
from tallyworks.operators.reachability import find_reachable
from tallyworks.operators.skew import get_shuffle_partitions
from tallyworks.sinks.scratch import checkpoint, materialize

# Records with more than TILE_SIDE**2 input-output pairs are split into TILE_SIDE x TILE_SIDE tiles.
TILE_SIDE = 256

_BOTH_SIDES = ("input_addresses", "output_addresses")


def build_flow_edges(pages_df: DataFrame) -> DataFrame:
    """Aggregate the transaction count and total value for each sender-receiver address pair.

    The ledger does not say which input paid which output, so a record's value is split evenly.
    """
    return (
        _explode_flows(pages_df)
        .groupBy("from_address", "to_address")
        .agg(F.count("*").alias("n_txs"), F.sum("share").alias("total_value"))
    )


def rank_addresses(
    pages_df: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the degree counts and PageRank of each address with at least one edge."""
    edges_df = (
        _explode_flows(pages_df)
        .select("from_address", "to_address")
        .distinct()
        .toDF("source", "target")
    )
    return pagerank(edges_df, damping, tolerance).withColumnRenamed("vertex", "address")


def cluster_wallets(pages_df: DataFrame) -> DataFrame:
    """Cluster co-spent addresses, using each cluster's minimum address as its ID."""
    return _cluster_input_addresses(get_address_records(pages_df))


def aggregate_wallet_flows(pages_df: DataFrame) -> DataFrame:
    """Aggregate the transaction count and total value for each sender-receiver wallet pair.

    All inputs of a record belong to one wallet, so its value is split across outputs only. An
    address that never spends is treated as its own wallet. Self-transfers (change) are excluded.
    """
    records_df = checkpoint(
        get_address_records(pages_df).select(
            *RECORD_KEY, *_BOTH_SIDES, "transaction_value"
        )
    )
    wallets_df = materialize(
        _cluster_input_addresses(records_df).select("address", "cluster_id")
    )
    spends_df = records_df.filter(F.array_size("input_addresses") > 0).select(
        *RECORD_KEY,
        F.array_min("input_addresses").alias("sender"),
        "output_addresses",
        F.try_divide("transaction_value", F.array_size("output_addresses")).alias(
            "share"
        ),
    )
    payment_columns = ["share", F.explode("output_addresses").alias("receiver")]
    payments_df = lookup_join(
        spends_df, wallets_df.toDF("sender", "from_wallet"), ["sender"], "inner"
    ).select(*RECORD_KEY, "from_wallet", *payment_columns)
    return (
        lookup_join(
            payments_df,
            wallets_df.toDF("receiver", "owner"),
            ["receiver"],
            sized_by=spends_df.select(payment_columns),
        )
        .withColumn("to_wallet", F.coalesce("owner", "receiver"))
        .filter(F.col("from_wallet") != F.col("to_wallet"))
        .groupBy("from_wallet", "to_wallet")
        .agg(
            F.count_distinct(*RECORD_KEY).alias("n_txs"),
            F.sum("share").alias("total_value"),
        )
    )


def trace_funds(pages_df: DataFrame, source: str | None = None) -> DataFrame:
    """Find the addresses reachable from ``source`` by following transfers in block order.

    Returns the minimum ``hops`` to each address and the ``first_height`` at which it is reached.
    ``source`` defaults to the address that appears as an input in the most records.
    """
    transfers_df = checkpoint(
        get_address_records(pages_df)
        .select("block_height", "input_addresses", "output_addresses")
        .toDF("time", "senders", "receivers")
    )
    senders_df = transfers_df.select(F.explode("senders").alias("vertex"))
    if source is not None:
        senders_df = senders_df.filter(F.col("vertex") == source)
    start_vertex_df = (
        senders_df.groupBy("vertex").count().orderBy(F.desc("count"), "vertex").limit(1)
    )
    return find_reachable(transfers_df, start_vertex_df).toDF(
        "address", "hops", "first_height"
    )


def _cluster_input_addresses(records_df: DataFrame) -> DataFrame:
    """Cluster inputs using a star graph per record, which gives the same components as all pairs."""
    inputs_df = records_df.select(
        F.array_min("input_addresses").alias("a"), "input_addresses"
    )
    components_df = connected_components(
        inputs_df.select("a", F.explode("input_addresses").alias("b"))
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("vertex").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(components_df, clusters_df, ["component"]).select(
        F.col("vertex").alias("address"), "cluster_id", "cluster_size"
    )


def _explode_flows(pages_df: DataFrame) -> DataFrame:
    """Explode records into input-output address pairs with their ``share``, excluding self-loops.

    Each pair is a graph edge, so the row count is inherent to the result. To avoid skew, very large
    records are tiled and repartitioned first so that no single task explodes one in full.
    """
    n_flows = F.array_size("input_addresses").cast("bigint") * F.array_size(
        "output_addresses"
    )
    share = F.try_divide("transaction_value", n_flows).alias("share")
    records_df = checkpoint(get_address_records(pages_df).select(*_BOTH_SIDES, share))
    is_large = n_flows > TILE_SIDE**2
    tiles_df = records_df.filter(is_large)
    for side in _BOTH_SIDES:
        tiles_df = tiles_df.withColumn(side, F.explode(_chunk_addresses(F.col(side))))
    tiles_df = tiles_df.repartition(get_shuffle_partitions(pages_df.sparkSession))
    return (
        records_df.filter(~is_large)
        .union(tiles_df)
        .select(
            F.explode("input_addresses").alias("from_address"),
            "output_addresses",
            "share",
        )
        .select(
            "from_address", F.explode("output_addresses").alias("to_address"), "share"
        )
        .filter(F.col("from_address") != F.col("to_address"))
    )


def _chunk_addresses(addresses: Column) -> Column:
    chunk_starts = F.sequence(F.lit(1), F.array_size(addresses), F.lit(TILE_SIDE))
    return F.transform(chunk_starts, lambda start: F.slice(addresses, start, TILE_SIDE))
