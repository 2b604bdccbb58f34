"""Count the tokens in a corpus and extract its n-grams as records of compact integer codes.

A token is either an ASCII-lowercased word, identified by a 63-bit hash, or the boundary token,
which terminates every text and pads the context before its start.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.files import Folder
from tallyworks.llm.arrays import KeyIndex, lengths_to_offsets
from tallyworks.llm.blocks import (
    BLOCK_WRITE_OPTIONS,
    BLOCK_SCHEMA,
    RECORDS_AT_A_TIME,
    drain_buffer,
    pack_records,
    unpack_records,
)
from tallyworks.llm.tables import low_resource_mode
from tallyworks.llm.words import Words, chunks
from tallyworks.sinks.scratch import new_scratch_path

# This bit is set on every token hash to distinguish it from a frequency rank.
HASHED_FLAG = np.uint64(1 << 63)

_BOUNDARY_CODE = np.uint64(xxhash.xxh3_64_intdigest(b"")) | HASHED_FLAG

# Number of tokens (8 bytes each) that a task buffers before emitting partial counts to Spark.
_TOKENS_PER_COUNT = 3_000_000

# One row per chunk of texts: packed document IDs and lengths, and packed token codes.
_ENCODED_SCHEMA = "documents binary, codes binary"

RecordRouter = Callable[[np.ndarray], pa.RecordBatch]

# Filters n-grams by the codes of their last two tokens.
NgramFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the ``text`` column with its ``count``."""

    def count_batch(tokens: np.ndarray) -> pa.RecordBatch:
        distinct, counts = np.unique(tokens, return_counts=True)
        return pa.record_batch({"token": distinct.view(np.int64), "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks(batches):
            buffer.append(_tokens(chunk["text"])[0])
            if sum(map(len, buffer)) >= _TOKENS_PER_COUNT:
                yield count_batch(drain_buffer(buffer))
        if buffer:
            yield count_batch(drain_buffer(buffer))

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def frequency_spectrum(counts: DataFrame) -> dict[int, int]:
    """Return the number of distinct tokens with each count.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so this is safe to collect.
    """
    return dict(counts.groupBy("count").agg(F.count("*")).collect())


def most_frequent_tokens(
    counts: DataFrame, spectrum: dict[int, int], limit: int
) -> pa.Table:
    """Return up to ``limit`` of the most frequent tokens, in descending order of count.

    Tokens with the same count are either all included or all excluded.
    """
    remaining, cutoff_count = limit, 0
    for count in sorted(spectrum, reverse=True):
        remaining -= spectrum[count]
        if remaining < 0:
            cutoff_count = count
            break
    frequent = counts.filter(F.col("count") > cutoff_count).toArrow()
    return frequent.sort_by([("count", "descending"), ("token", "ascending")])


def broadcast_common_tokens(
    counts: DataFrame, spectrum: dict[int, int], limit: int
) -> Broadcast:
    """Broadcast the token hashes and counts returned by ``most_frequent_tokens``."""
    ranked = most_frequent_tokens(counts, spectrum, limit)
    columns = [ranked[name].to_numpy().view(np.uint64) for name in ("token", "count")]
    return counts.sparkSession.sparkContext.broadcast(columns)


@contextmanager
def coded_texts(docs: DataFrame, common: Broadcast) -> Iterator[DataFrame]:
    """Materialise ``docs`` as token codes until the context exits, so they are tokenised only once.

    Common tokens are encoded by frequency rank, and all others by hash.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_index = KeyIndex(common.value[0])
        for chunk in chunks(batches):
            tokens, lengths = _tokens(chunk["text"])
            ranks = rank_index.find(tokens).view(np.uint64)
            codes = np.where(ranks < len(common.value[0]), ranks, tokens)
            documents = np.vstack([chunk["doc_id"].to_numpy(), lengths]).view(np.uint64)
            yield pa.record_batch(
                {
                    "documents": [pack_records(documents)],
                    "codes": [pack_records(codes[None])],
                }
            )

    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark, "codes")
    with low_resource_mode(spark):
        docs.mapInArrow(encode_partition, _ENCODED_SCHEMA).write.options(
            **BLOCK_WRITE_OPTIONS
        ).parquet(f"{scratch_path}/chunks")
    try:
        yield spark.read.schema(_ENCODED_SCHEMA).parquet(f"{scratch_path}/chunks")
    finally:
        Folder(spark, scratch_path).remove("chunks")


def common_ngrams(
    encoded: DataFrame,
    order: int,
    router: RecordRouter,
    ngram_filter: NgramFilter | None = None,
) -> DataFrame:
    """Extract the n-grams that end in a common token and pack them into blocks with ``router``.

    ``encoded`` is the output of ``coded_texts``. Each record holds the document ID, ``order``
    token codes and a zero placeholder. ``ngram_filter`` optionally selects a subset.
    """

    def should_include(
        previous_codes: np.ndarray, last_codes: np.ndarray
    ) -> np.ndarray:
        return (
            (last_codes < HASHED_FLAG) & ngram_filter(previous_codes, last_codes)
            if ngram_filter
            else last_codes < HASHED_FLAG
        )

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(router, _extract_ngrams(batches, order, should_include))

    return encoded.mapInArrow(extract_blocks, BLOCK_SCHEMA)


def rare_ngrams(
    encoded: DataFrame, order: int, counts: DataFrame, router: RecordRouter
) -> DataFrame:
    """Like ``common_ngrams``, but for n-grams that end in a rare token.

    A join with ``counts`` replaces the zero placeholder with the last token's count.
    """
    columns = ["doc_id", *(f"code_{position}" for position in range(1, order)), "token"]

    def extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _extract_ngrams(
            batches, order, lambda _, last_codes: last_codes >= HASHED_FLAG
        ):
            yield pa.record_batch(dict(zip(columns, records.view(np.int64))))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.vstack([batch[name] for name in [*columns, "count"]]).view(np.uint64)
            )
            if sum(records.shape[1] for records in buffer) >= RECORDS_AT_A_TIME:
                yield router(drain_buffer(buffer))
        if buffer:
            yield router(drain_buffer(buffer))

    ngrams = encoded.mapInArrow(
        extract_rows, ", ".join(f"{name} long" for name in columns)
    )
    return (
        ngrams.join(counts, "token", "left")
        .fillna({"count": 0})
        .mapInArrow(pack_blocks, BLOCK_SCHEMA)
    )


def last_token_counts(
    last_codes: np.ndarray, joined_counts: np.ndarray, common: Broadcast
) -> np.ndarray:
    """Return the count of each token in ``last_codes``.

    Common tokens use the broadcast counts. Rare tokens use ``joined_counts``, the last field of
    their records.
    """
    if not len(common.value[1]):
        return joined_counts.astype(np.int64)
    common_counts = common.value[1].take(last_codes.view(np.int64), mode="clip")
    return np.where(last_codes < HASHED_FLAG, common_counts, joined_counts).view(
        np.int64
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes() | HASHED_FLAG, words.offsets[1:], _BOUNDARY_CODE),
        words.counts + 1,
    )


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, ngram_filter: NgramFilter
) -> Iterator[np.ndarray]:
    for batch in batches:
        for chunk in batch.to_pylist():
            (doc_ids, lengths), (codes,) = unpack_records(
                chunk["documents"]
            ), unpack_records(chunk["codes"])
            lengths = lengths.view(np.int64)
            starts = lengths_to_offsets(lengths)[:-1]
            boundary = codes[-1]
            fields = [codes]
            for _ in range(order - 1):
                fields.insert(0, np.roll(fields[0], 1))
                fields[0][starts] = boundary
            selected_indices = np.flatnonzero(ngram_filter(*fields[-2:]))
            records = np.empty((order + 2, len(selected_indices)), np.uint64)
            for target, field in zip(records, [np.repeat(doc_ids, lengths), *fields]):
                field.take(selected_indices, out=target, mode="clip")
            records[-1] = 0
            yield records
