"""Candidate generation for duplicate passages, by hashing every sliding window of words."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    factorize,
    list_element_indices,
    mix64,
    hash_sliding_windows,
    hash_tuples,
)
from tallyworks.llm.blocks import (
    BLOCK_SCHEMA,
    ShardInput,
    ShardRouter,
    map_shards,
    whole,
)
from tallyworks.llm.tables import materialise
from tallyworks.llm.words import Words, chunks

TEXT_BYTES_PER_SHARD = 8 << 20

# Number of windows a shard buffers before flushing the repeats among them.
WINDOWS_HELD = 2_000_000

# Long documents are split into origins of this many words to bound the size of each origin.
WORDS_PER_ORIGIN = 1 << 15

# Block types. A window is (document, position, hash). A repeat is the document and position of a
# window, followed by those of a matching window in an earlier document.
_WINDOWS, _REPEATS = 0, 1


def find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word spans ``start:end`` of each ``doc_id`` that are part of a repeat.

    Every window that also occurs in an earlier document is covered by a span with ``is_origin``
    false. An earlier occurrence is covered by a span with ``is_origin`` true and the same
    ``origin``.

    When routing takes multiple hops, the windows are split across the same number of passes. This
    keeps peak shuffle storage proportional to the corpus size at any scale.
    """
    total_bytes = texts.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    route = ShardRouter(total_bytes // TEXT_BYTES_PER_SHARD + 1)

    def run_pass(share: int) -> DataFrame:
        blocks = texts.mapInArrow(
            partial(_hash_windows, window, route, share), BLOCK_SCHEMA
        )
        return materialise(
            map_shards(
                route.relayed(blocks), route.shards, partial(_match_windows, route)
            )
        )

    repeats = route.relayed(
        reduce(DataFrame.unionByName, map(run_pass, range(route.hops)))
    )
    schema = "doc_id long, origin long, is_origin boolean, start long, end long"
    return map_shards(repeats, route.shards, partial(_join_windows, window), schema)


def _hash_windows(
    window: int, route: ShardRouter, share: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the windows and route those belonging to pass ``share`` to their shards.

    Repeats within a chunk are resolved map-side, so a frequent window needs only one lookup for
    all of them.
    """
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        text_idx, position = list_element_indices(
            np.maximum(words.counts - window + 1, 0)
        )
        hashes = hash_sliding_windows(words.hashes(), window)[
            words.offsets[text_idx] + position
        ]
        locations = np.vstack([chunk["doc_id"].to_numpy()[text_idx], position]).view(
            np.uint64
        )
        is_in_pass = hashes % route.shards % route.hops == share
        windows = np.vstack([locations, hashes]).compress(is_in_pass, axis=1)
        originals, repeats, repeat_hashes = _split_repeats(windows)
        yield route.send(originals, originals[2] % route.shards, _WINDOWS)
        # Route repeats by hash too, so a shard's output is complete even if a retry chunks the
        # input differently.
        yield route.send(repeats, repeat_hashes % route.shards, _REPEATS)


def _match_windows(
    route: ShardRouter, _: int, received: ShardInput
) -> Iterator[pa.RecordBatch]:
    for kind, blocks in received:
        for repeats in _find_repeats(blocks) if kind == _WINDOWS else blocks:
            yield route.send(repeats, mix64(repeats[0]) % route.shards)


def _find_repeats(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield repeats incrementally, compacting the buffer whenever it exceeds its limit.

    A repeat may reference any earlier document, so duplicates of a hot window need not accumulate.
    """
    buffer, limit = [], WINDOWS_HELD
    for block in blocks:
        if sum(windows.shape[1] for windows in buffer) > limit:
            originals, repeats, _ = _split_repeats(whole(buffer))
            buffer, limit = [originals], max(limit, 2 * originals.shape[1])
            yield repeats
        buffer.append(block)
    yield _split_repeats(whole(buffer))[1]


def _split_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the earliest document's windows per hash, the rest as repeats, and the repeat hashes."""
    windows = windows.take(np.argsort(windows[0].view(np.int64), kind="stable"), axis=1)
    codes, first_indices = factorize(windows[2])
    original_idx = first_indices[codes]
    is_repeat = windows[0][original_idx] != windows[0]
    duplicates = windows.compress(is_repeat, axis=1)
    repeats = np.vstack(
        [duplicates[:2], windows[:2].take(original_idx[is_repeat], axis=1)]
    )
    return windows.compress(~is_repeat, axis=1), repeats, duplicates[2]


def _join_windows(
    window: int, _: int, received: ShardInput
) -> Iterator[pa.RecordBatch]:
    for _, blocks in received:
        doc_id, position, origin_doc_id, origin_position = whole(blocks)
        origin = hash_tuples([origin_doc_id, origin_position // WORDS_PER_ORIGIN])
        yield _merge_windows(doc_id, origin, position, window, is_origin=False)
        yield _merge_windows(
            origin_doc_id, origin, origin_position, window, is_origin=True
        )


def _merge_windows(
    doc_id: np.ndarray,
    origin: np.ndarray,
    position: np.ndarray,
    window: int,
    is_origin: bool,
) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows with the same document and origin into spans."""
    group_ids, first_indices = factorize(hash_tuples([doc_id, origin]))
    sorted_keys = np.sort(group_ids << 32 | position.view(np.int64))
    is_gap = np.diff(sorted_keys) > window
    first_keys = sorted_keys[np.append(True, is_gap)]
    last_keys = sorted_keys[np.append(is_gap, True)]
    rows = first_indices[first_keys >> 32]
    return pa.record_batch(
        {
            "doc_id": doc_id[rows].view(np.int64),
            "origin": origin[rows].view(np.int64),
            "is_origin": np.full(len(rows), is_origin),
            "start": first_keys & 0xFFFFFFFF,
            "end": (last_keys & 0xFFFFFFFF) + window,
        }
    )
