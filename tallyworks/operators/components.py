"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.sinks.scratch import materialize, materialize_with_metrics

# Number of edges a task buffers in memory before computing their local components.
EDGES_PER_CHUNK = 1_000_000

log = logging.getLogger(__name__)

# Serialise this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with an arbitrary ``component`` id.

    A self-loop only declares its vertex. Each iteration merges every vertex into its neighbour
    with the smallest hash. This is expected to shrink any graph by a constant factor, so even a
    long chain takes O(log n) iterations. Before merging, each task rewrites its local components
    as star graphs, which contract in a single step.
    """
    merges = []
    while True:
        star_edges, metrics = materialize_with_metrics(
            _build_star_edges(edges, seed=len(merges)), n=F.count("*")
        )
        log.info("pass %d: %d edges left", len(merges), metrics["n"])
        if merges and not metrics["n"]:
            break
        merges.append(materialize(_choose_merges(star_edges, seed=len(merges))))
        edges = _contract(star_edges, merges[-1])
    labels = merges.pop()
    for earlier_merges in reversed(merges):
        labels = materialize(
            lookup_join(
                earlier_merges, labels.toDF("component", "later"), ["component"]
            ).select("vertex", F.coalesce("later", "component").alias("component"))
        )
    return labels


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Map each of ``n`` vertices to the smallest one reachable via edges ``(a, b)``, in memory."""
    parent = np.arange(n)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _vertex_hash(vertex_col: str, seed: int) -> Column:
    return F.xxhash64(vertex_col, F.lit(seed))


def _build_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite edges as stars with the same components, each from a root ``a``: hash(a) <= hash(b)."""
    hashed_edges = edges.select(
        "a", "b", _vertex_hash("a", seed).alias("x"), _vertex_hash("b", seed).alias("y")
    )
    return hashed_edges.mapInArrow(_partition_star_edges, edges.select("a", "b").schema)


def _choose_merges(star_edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its adjacent root with the smallest hash.

    Roots have self-loops, so every vertex appears as ``b``, at most once per chunk.
    """
    min_root = F.min_by("a", _vertex_hash("a", seed))
    return star_edges.groupBy(F.col("b").alias("vertex")).agg(
        min_root.alias("component")
    )


def _contract(star_edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = (
        star_edges.join(merges.toDF("b", "new_b"), "b").select("a", "new_b").distinct()
    )
    return (
        lookup_join(
            relabelled, merges.toDF("a", "new_a"), ["a"], "inner", sized_by=star_edges
        )
        .filter(F.col("new_a") != F.col("new_b"))
        .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )


def _partition_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_CHUNK:
            yield _chunk_star_edges(pa.concat_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _chunk_star_edges(pa.concat_batches(chunk))


def _chunk_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), "int64")
    hashes[endpoints.indices] = np.concatenate([edges["x"], edges["y"]])
    hash_order = np.argsort(hashes)
    a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
    roots = local_components(a, b, len(hashes))
    vertices = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"a": vertices.take(roots), "b": vertices})
