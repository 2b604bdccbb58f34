"""Test the array utilities shared by several operators."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.arrays import KeyIndex, factorize, repeats
from tallyworks.llm.blocks import pack_records, take_in_place, to_blocks, unpack_records
from tallyworks.llm.spans import merge_spans
from tallyworks.llm.words import CHUNK_BYTES, Words, chunks, map_texts
from tallyworks.session import overridden
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab é\x00\n\x0b\x1c ", max_size=60), min_size=1)
VALUES = st.sampled_from([0, 0xFFFFFE, 0xFFFFFF, 2**64 - 1]) | st.integers(0, 2**64 - 1)
# Keys whose first hashes differ only in their lowest bits.
COLLIDING_VALUES = st.integers(0, 9).map(
    lambda n: n * pow(int(arrays._MIX_MULTIPLIER_1), -1, 2**64) % 2**64
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    variants = {"a" * n + "b" + "a" * m for n in range(40) for m in range(40)}
    assert len(set(Words(pa.array([" ".join(variants)])).hashes())) == len(variants)


def test_chunks_preserve_rows_and_split_after_long_text():
    texts = ["a", None, "b" * CHUNK_BYTES, "c", ""]
    chunked_texts = [
        chunk["text"].to_pylist()
        for chunk in chunks([pa.record_batch({"text": texts})])
    ]
    assert chunked_texts == [texts[:3], texts[3:]]


def test_worker_releases_memory_between_batches(spark):
    def measure_rss_then_allocate(texts):
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        allocations = [
            pa.repeat(resident_pages * mmap.PAGESIZE, 1 << 17) for _ in range(256)
        ]
        return pa.repeat(allocations[-1][0], len(texts))

    rss_col = map_texts(measure_rss_then_allocate, "long", F.col("id"))
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        (rss_before,), (rss_after,) = (
            spark.range(2, numPartitions=1).select(rss_col).collect()
        )
    assert rss_after - rss_before < 48 << 20


@given(st.lists(st.tuples(VALUES, VALUES), min_size=1), st.booleans())
@settings(deadline=None, database=None)
def test_pack_unpack_round_trip(rows, is_sorted):
    records = np.array(sorted(rows) if is_sorted else rows, np.uint64).T
    assert (unpack_records(pack_records(records)) == records).all()


def test_partitions_records_by_shard():
    records = np.arange(10, dtype=np.uint64)[None]
    blocks = to_blocks(records, records[0] % 3 * 1000).to_pylist()
    actual = {row["shard"]: unpack_records(row["block"])[0].tolist() for row in blocks}
    assert actual == {0: [0, 3, 6, 9], 1000: [1, 4, 7], 2000: [2, 5, 8]}
    assert len(to_blocks(records[:, :0], 0)) == 0


def test_shard_round_trip_avoids_extra_copies():
    records = np.random.default_rng(0).integers(
        1 << 20, size=(5, 200_000), dtype=np.uint64
    )
    tracemalloc.start()
    try:
        unpacked = unpack_records(to_blocks(records, 7)["block"][0].as_py())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (unpacked == records).all()
    assert peak_bytes < 2 * records.nbytes


@given(st.lists(st.integers(0, 9), unique=True), st.sampled_from("CF"))
@settings(deadline=None, database=None)
def test_take_in_place_matches_fancy_indexing(indices, order):
    records = np.arange(30, dtype=np.uint64).reshape(3, 10).copy(order)
    expected = records[:, indices].tolist()
    assert take_in_place(records, np.array(indices, int)).tolist() == expected


@given(st.lists(st.integers(0, 5)))
@settings(deadline=None, database=None)
def test_factorize_assigns_codes_in_first_occurrence_order(keys):
    codes, first_indices = factorize(np.array(keys, np.uint64))
    distinct_keys = list(dict.fromkeys(keys))
    assert codes.tolist() == [distinct_keys.index(key) for key in keys]
    assert first_indices.tolist() == [keys.index(key) for key in distinct_keys]


@given(st.lists(VALUES | COLLIDING_VALUES), st.lists(VALUES | COLLIDING_VALUES))
@settings(deadline=None, database=None)
def test_first_occurrence_lookup_handles_hash_collisions(keys, probe_keys):
    actual = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert actual.tolist() == [[*keys, key].index(key) for key in keys + probe_keys]
    expected = {i: keys.index(key) for i, key in enumerate(keys) if key in keys[:i]}
    assert dict(zip(*repeats(np.array(keys, np.uint64)))) == expected


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans([(5, 6), (0, 3), (1, 2), (3, 4)]) == [(0, 4), (5, 6)]
