"""Find near-duplicate vectors: generate candidates from binary codes, verify by exact cosine."""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import linking
from tallyworks.llm.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
    list_element_indices,
    hash_tuples,
)
from tallyworks.llm.itq import FILTER_BITS, HammingIndex, fit_index
from tallyworks.llm.tables import deduplicate_by_id, materialise

# Larger buckets are not random collisions, so they skip pruning and go to tiled verification.
MAX_PRUNED_BUCKET_SIZE = 64

_VECTOR_BATCH_SIZE = 2_000

log = logging.getLogger(__name__)


def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 4_000,
    vectors_per_block: int = 1_000,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (in float64) is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether it represents that component). There are no
    false positives. The index is fitted on at most ``sample_size`` vectors and then applied to
    every vector. It is sized to achieve ``recall`` for pairs exactly at the threshold; recall is
    higher for more similar pairs, and exact duplicates are always found.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Rows are deduplicated with
    ``deduplicate_by_id``; other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>"),
    )
    df = deduplicate_by_id(df, "id", "embedding")
    valid_df = df.filter(_is_usable())
    index = _fit_index_on_sample(valid_df, threshold, recall, sample_size)
    schema = "id long, fingerprint binary, buckets array<long>, code array<long>"
    sketches = materialise(
        valid_df.mapInArrow(partial(_compute_sketches, index), schema)
    )
    items = linking.deduplicate_by_fingerprint(sketches)
    members = _prune_buckets(linking.find_shared_buckets(items, "code"), index.radius)
    verify = partial(_is_similar_pair, index.radius, threshold)
    links = linking.verify_candidate_pairs(
        items, members, df, F.lit(1 / vectors_per_block), verify
    )
    invalid_df = df.filter(~_is_usable()).select("id", F.lit(0), "id")
    clusters = linking.assign_clusters(sketches, items, links).union(invalid_df)
    return clusters.toDF("vec_id", "n_links", "component_id").withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _is_usable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )


def _fit_index_on_sample(
    valid_df: DataFrame, threshold: float, recall: float, sample_size: int
) -> HammingIndex:
    n_vectors = max(valid_df.count(), 1)
    sample_key = F.pmod(F.xxhash64("id"), F.lit(n_vectors))
    sample_df = (
        valid_df.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    sample = sample_df.toArrow()["embedding"].combine_chunks()
    if not len(sample):
        sample = pa.array([[1.0]])
    dim = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    index = fit_index(
        _l2_normalize(_to_scaled_matrix(sample, dim)), n_vectors, threshold, recall
    )
    log.info("indexing in %d tables with keys of %d bits", index.tables, index.key_bits)
    return index


def _to_scaled_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, scaling each by a power of two so squaring cannot overflow.

    Vectors shorter than ``dim`` are zero-padded; longer ones wrap around and are summed.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )
    row, column = list_element_indices(lengths)
    flat_indices = row * dim + column % dim
    sums = np.bincount(
        flat_indices, np.ldexp(values, -exponents[row]), len(vectors) * dim
    )
    return sums.reshape(-1, dim)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _compute_sketches(
    index: HammingIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table_ids = np.arange(index.tables, dtype=np.uint64)
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            ids, vectors = batch.slice(start, _VECTOR_BATCH_SIZE).columns
            lengths = pc.list_value_length(vectors).to_numpy().astype(np.uint64)
            keys, codes = index.encode(
                _l2_normalize(_to_scaled_matrix(vectors, len(index.centre)))
            )
            buckets = hash_tuples([table_ids, lengths[:, None], keys]).view(np.int64)
            raw_vectors = vectors.to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "id": ids,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(vector) for vector in raw_vectors
                    ],
                    "buckets": matrix_to_list_array(buckets),
                    "code": matrix_to_list_array(codes),
                }
            )


def _prune_buckets(members: DataFrame, radius: int) -> DataFrame:
    """Drop members of small buckets that have no other member within Hamming ``radius``."""
    small_buckets = members.filter(F.col("size") <= MAX_PRUNED_BUCKET_SIZE)
    buckets = small_buckets.groupBy("bucket").agg(
        F.collect_list(F.struct("id", "code")).alias("all")
    )

    def is_neighbour(left: Column, right: Column) -> Column:
        indices = range(FILTER_BITS // 64)
        distance = sum(
            F.bit_count(left["code"][i].bitwiseXOR(right["code"][i])) for i in indices
        )
        return (left["id"] != right["id"]) & (distance <= radius)

    candidates = F.filter(
        "all", lambda left: F.exists("all", lambda right: is_neighbour(left, right))
    )
    pruned = buckets.select("bucket", candidates["id"].alias("ids")).select(
        "bucket", F.array_min("ids").alias("least"), F.explode("ids").alias("id")
    )
    large_buckets = members.filter(F.col("size") > MAX_PRUNED_BUCKET_SIZE).select(
        *pruned.columns
    )
    return materialise(pruned.unionByName(large_buckets))


def _is_similar_pair(
    radius: int, threshold: float, tile: pa.Table, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    codes = list_array_to_matrix(tile["code"]).view(np.uint64)
    embeddings = tile["embedding"].combine_chunks()
    within_radius = np.bitwise_count(codes[a] ^ codes[b]).sum(axis=1) <= radius
    vectors = _to_scaled_matrix(
        embeddings, pc.max(pc.list_value_length(embeddings)).as_py()
    )
    dot_products = vectors @ vectors.T
    sq_norms = dot_products.diagonal()
    return within_radius & (
        dot_products[a, b] / np.sqrt(sq_norms[a] * sq_norms[b]) >= threshold
    )
