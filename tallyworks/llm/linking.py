"""Verification and clustering of LSH candidates without materialising a row per pair.

Exact duplicates are first merged into one weighted item. Items that share buckets are then
partitioned into blocks of bounded size. For each pair of blocks, a tile holds the items that share
a bucket with the other block. A task verifies a tile's candidate pairs and returns only each
item's degree and a spanning forest. Every pair belongs to exactly one tile, however many buckets
it shares, and a skewed bucket only produces more tiles.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import list_array_to_matrix
from tallyworks.llm.tables import materialise, materialise_with_metrics
from tallyworks.operators.components import connected_components, local_components
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.skew import get_shuffle_partitions

_MIN_BLOCK_ITEMS = 32

# Returns a boolean mask of the row pairs (a[i], b[i]) in a tile that are links.
PairVerifier = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    """Return one row per non-null ``fingerprint``, with the minimum ``id`` and a ``copies`` count."""
    other_cols = [
        name for name in sketches.columns if name not in ("id", "fingerprint")
    ]
    deduplicated = (
        sketches.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *[F.any_value(name).alias(name) for name in other_cols],
        )
    )
    return materialise(deduplicated)


def find_shared_buckets(items: DataFrame, *columns: str) -> DataFrame:
    """Explode each item's ``buckets``, keeping only buckets with more than one item.

    Returns the item's ``id`` and ``columns``, the ``bucket``, its minimum id as ``least``, and
    its ``size``.
    """
    entries = items.select("id", *columns, F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("id").alias("least"), F.count("*").alias("size")
    )
    return materialise(
        lookup_join(
            entries, materialise(sizes.filter(F.col("size") > 1)), ["bucket"], "inner"
        )
    )


def verify_candidate_pairs(
    items: DataFrame,
    members: DataFrame,
    payloads: DataFrame,
    block_fraction: Column,
    verify: PairVerifier,
) -> DataFrame:
    """Verify the pairs of ``items`` that share a bucket in ``members``.

    ``payloads`` holds the extra columns that ``verify`` reads, keyed by ``id``. ``block_fraction``
    is the fraction of a block that an item occupies. Returns one row per tile and linked item: its
    ``id``, its ``n_links`` in that tile (counting exact duplicates), and ``hub``, the
    representative of its connected component within the tile.
    """
    blocked_items = _assign_blocks(items, members, block_fraction)
    members = members.select("bucket", "id")
    member_blocks = members.join(blocked_items.select("id", "block"), "id")
    bucket_blocks = materialise(
        member_blocks.groupBy("bucket").agg(F.collect_set("block").alias("blocks"))
    )
    partner_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
        "partner"
    )
    partners = (
        lookup_join(members, bucket_blocks, ["bucket"])
        .groupBy("id")
        .agg(partner_blocks)
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        a, b = _candidate_pairs(tile)
        is_link = verify(tile, a, b)
        return _degrees_and_hubs(tile, a[is_link], b[is_link])

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    enriched = blocked_items.join(payloads, "id").join(partners, "id")
    tile_rows = enriched.withColumn("partner", F.explode("partner")).withColumns(
        tile_keys
    )
    # Repartition explicitly: Spark sizes tasks by bytes, a poor proxy for a tile's compute cost.
    tiles = tile_rows.repartition(
        get_shuffle_partitions(items.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return materialise(
        tiles.applyInArrow(verify_tile, "id long, n_links long, hub long")
    )


def assign_clusters(
    sketches: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each ``id`` with its ``n_links`` and ``class_id``, the minimum id in its component."""
    labels = connected_components(
        links.select(F.col("hub").alias("a"), F.col("id").alias("b"))
    )
    min_ids = materialise(
        labels.groupBy("component").agg(F.min("vertex").alias("class_id"))
    )
    clusters = lookup_join(labels, min_ids, ["component"]).select(
        F.col("vertex").alias("id"), "class_id"
    )
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    resolved = items.join(degrees.join(clusters, "id"), "id", "left").select(
        "fingerprint",
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
    return lookup_join(
        sketches.select("id", "fingerprint"), resolved, ["fingerprint"]
    ).select(
        "id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def _assign_blocks(
    items: DataFrame, members: DataFrame, block_fraction: Column
) -> DataFrame:
    """Assign a ``block`` to each item that shares a bucket.

    Items are grouped by following the minimum-id neighbour for two hops, which co-locates a dense
    cluster without collapsing a long chain. When a few large groups dominate the work, their
    blocks are made small enough to spread tiles across all tasks.
    """
    min_neighbours = materialise(
        members.groupBy("id").agg(F.min("least").alias("least"))
    )
    anchors = lookup_join(
        min_neighbours, min_neighbours.toDF("least", "anchor"), ["least"]
    ).select("id", F.coalesce("anchor", "least").alias("anchor"))
    anchored_items = materialise(items.drop("fingerprint").join(anchors, "id"))
    stats = anchored_items.groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum(block_fraction).alias("filled")
    )
    group_sizes, metrics = materialise_with_metrics(
        stats, pairs=F.zeroifnull(F.sum(F.pow("n", 2)))
    )
    target_size = (
        math.sqrt(metrics["pairs"] / get_shuffle_partitions(items.sparkSession)) / 2
    )
    n_blocks = F.ceil(
        F.greatest("filled", F.col("n") / max(target_size, _MIN_BLOCK_ITEMS))
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("id"), n_blocks))
    blocked_items = lookup_join(anchored_items, group_sizes, ["anchor"]).withColumn(
        "block", block_id
    )
    return blocked_items.drop("anchor", "n", "filled")


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block_ids = tile["block"].to_numpy()
    low, high = block_ids.min(), block_ids.max()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    shares_bucket = np.zeros((len(left), len(right)), bool)
    for bucket in list_array_to_matrix(tile["buckets"]).T:
        shares_bucket |= bucket[left, None] == bucket[right]
    a, b = np.nonzero(np.triu(shares_bucket, 1) if low == high else shares_bucket)
    return left[a], right[b]


def _degrees_and_hubs(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n = len(tile)
    degrees = (np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)).astype(
        np.int64
    )
    rows = pa.table(
        {"id": ids, "n_links": degrees, "hub": ids[local_components(a, b, n)]}
    )
    return rows.filter(degrees > 0)
