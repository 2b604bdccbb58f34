"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import linking
from tallyworks.llm.arrays import (
    matrix_to_list_array,
    factorize,
    lengths_to_offsets,
    list_element_indices,
    mix64,
    hash_sliding_windows,
    hash_tuples,
)
from tallyworks.llm.tables import deduplicate_by_id, materialise, deduplicated_texts
from tallyworks.llm.words import Words, chunks

NGRAMS_PER_BLOCK = 250_000

# Bytes of bitsets to intersect in one step.
_MAX_CHUNK_BYTES = 8 << 20


def choose_lsh_bands(
    threshold: float, recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return the (bands, rows) that detect a pair at the threshold with probability ``recall``.

    Among the configurations within ``max_hashes``, picks the one with the most rows per band,
    which minimises false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (1 - threshold**rows) ** bands <= 1 - recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def find_similar_documents(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 256,
    docs_per_block: int = 1_000,
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_links`` to other documents, ``class_id`` (the
    minimum id in its cluster) and ``kept`` (whether it is the cluster's representative). Every
    link is verified on the full sets of 64-bit n-gram hashes. A pair exactly at the threshold is
    found with probability ``recall``, more similar pairs with higher probability, and exact
    duplicates always.

    Words are lowercased before comparison. A text with fewer than ``n`` words is a single n-gram,
    and null or blank texts are never linked. Input rows are deduplicated as in
    ``deduplicate_by_id``; other columns are ignored.
    """
    bands, rows = choose_lsh_bands(threshold, recall, max_hashes)
    texts = deduplicated_texts(docs).withColumnRenamed("doc_id", "id")
    schema = "id long, fingerprint binary, n_ngrams long, buckets array<long>"
    sketches = materialise(
        texts.mapInArrow(partial(_compute_sketches, n, bands, rows), schema)
    )
    items = linking.deduplicate_by_fingerprint(sketches)
    block_fraction = F.greatest(
        F.col("n_ngrams") / NGRAMS_PER_BLOCK, F.lit(1 / docs_per_block)
    )
    verify = partial(_meets_jaccard_threshold, n, threshold)
    links = linking.verify_candidate_pairs(
        items, linking.find_shared_buckets(items), texts, block_fraction, verify
    )
    return linking.assign_clusters(sketches, items, links).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that ``find_similar_documents`` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_similar_documents(docs, **options).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(materialise(duplicate_ids), "doc_id", "left_anti")


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts in order, and the n-gram count of each text."""
    words = Words(pc.utf8_lower(texts))
    lengths = np.where(words.counts > 0, np.maximum(words.counts, n), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], lengths - words.counts), 0
    )
    counts = np.maximum(lengths - n + 1, 0)
    n_skipped = lengths_to_offsets(lengths - counts)[:-1]
    return (
        hash_sliding_windows(padded, n)[
            np.arange(counts.sum()) + np.repeat(n_skipped, counts)
        ],
        counts,
    )


def _compute_sketches(
    n: int, bands: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    band_ids = np.arange(bands, dtype=np.uint64)[:, None]
    for chunk in chunks(batches):
        ngrams, counts = _hash_ngrams(chunk["text"], n)
        offsets, non_empty = lengths_to_offsets(counts), np.flatnonzero(counts)
        hashes32 = ngrams.astype(np.uint32)
        starts = offsets[non_empty]
        signature = np.zeros((bands * rows, len(chunk)), np.uint64)
        permuted = np.empty_like(hashes32)
        for min_hashes, multiplier in zip(signature, multipliers):
            min_hashes[non_empty] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts
            )
        buckets = hash_tuples([band_ids, *signature.reshape(rows, bands, -1)])
        fingerprints = [
            xxhash.xxh3_128_digest(ngrams[start:end]) if start < end else None
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "n_ngrams": counts,
                "buckets": matrix_to_list_array(buckets.view(np.int64).T),
            }
        )


def _meets_jaccard_threshold(
    n: int, threshold: float, tile: pa.Table, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose Jaccard similarity is at least ``threshold``.

    Intersections use bitsets over the n-grams that occur in at least two texts of the tile.
    """
    ngrams, counts = _hash_ngrams(tile["text"].combine_chunks(), n)
    postings = factorize(ngrams)[0] * len(tile) + list_element_indices(counts)[0]
    ngram_ids, text_idx = np.divmod(postings[factorize(postings)[1]], len(tile))
    set_sizes = np.bincount(text_idx, minlength=len(tile))
    is_shared = np.bincount(ngram_ids) > 1
    bit = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_idx = text_idx[is_shared[ngram_ids]]
    bitsets = np.zeros((len(tile), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets, (text_idx, bit // 64), np.uint64(1) << (bit % 64).view(np.uint64)
    )
    chunk_size = math.ceil(_MAX_CHUNK_BYTES / bitsets[0].nbytes)
    intersection_sizes = np.empty(len(a), np.int64)
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection_sizes[chunk] = np.bitwise_count(
            bitsets[a[chunk]] & bitsets[b[chunk]]
        ).sum(axis=1)
    return (
        intersection_sizes / (set_sizes[a] + set_sizes[b] - intersection_sizes)
        >= threshold
    )
