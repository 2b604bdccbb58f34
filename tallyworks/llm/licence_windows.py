"""Prefilter for the line windows that are compared against the licence templates.

A window's cosine similarity to any template is at most the fraction of its vector norm that lies
in the template vocabulary. Windows are pruned on an upper bound of that fraction, so the filter
has no false negatives.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.arrays import lengths_to_offsets, list_element_indices

# The squared sublinear term frequency, (1 + log n)^2, is bounded by n times this constant.
_MAX_SQUARED_TF_PER_OCCURRENCE = 4 / np.e

# Target number of words a task processes at a time. A longer text is never split.
_CHUNK_WORDS = 1 << 16


def candidate_windows(
    lines: Column,
    lengths: Sequence[int],
    vocabulary: pa.Table,
    oov_idf: float,
    threshold: float,
) -> Column:
    """Return the ``start`` and ``length`` of line windows whose cosine could reach ``threshold``.

    ``lines`` holds the words of each line. ``vocabulary`` holds each template ``term`` and its
    ``idf``; out-of-vocabulary terms use ``oov_idf``. Windows can start at any line and are
    truncated at the end of the text.
    """

    def find_batch_windows(texts: pa.Array) -> pa.Array:
        params = np.array(lengths), vocabulary, oov_idf, max(threshold, 0)
        return pa.concat_arrays(
            [_find_windows(chunk, *params) for chunk in _split_into_chunks(texts)]
        )

    return F.arrow_udf(find_batch_windows, "array<struct<start: int, length: int>>")(
        lines
    )


def _split_into_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    line_offsets = lengths_to_offsets(
        pc.list_value_length(texts).fill_null(0).to_numpy()
    )[:-1]
    word_offsets = lengths_to_offsets(pc.list_value_length(texts.flatten()).to_numpy())[
        line_offsets
    ]
    chunk_starts = np.flatnonzero(np.diff(word_offsets // _CHUNK_WORDS, prepend=-1))
    return (
        texts[start:end]
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def _find_windows(
    texts: pa.Array,
    lengths: np.ndarray,
    vocabulary: pa.Table,
    oov_idf: float,
    threshold: float,
) -> pa.ListArray:
    n_lines = pc.list_value_length(texts).fill_null(0).to_numpy()
    text_idx, line_pos = list_element_indices(n_lines)
    lines = texts.flatten()
    words = lines.flatten().cast(pa.string())
    line_idx = np.arange(len(lines))
    term_line = np.repeat(line_idx, pc.list_value_length(lines).to_numpy())
    is_last_word = np.diff(text_idx[term_line], append=-1) != 0
    next_words = words.take(
        pa.array(np.arange(len(words)) + 1, mask=is_last_word)
    ).fill_null("")
    bigrams = pc.binary_join_element_wise(words, next_words, " ")
    terms = pa.concat_arrays([words, bigrams])
    term_line = np.tile(term_line, 2)

    weights = _squared_idf(terms, vocabulary)
    prefix_sums = np.append(0, np.cumsum(np.bincount(term_line, weights, len(lines))))
    term_line, prev_line = _term_occurrences(
        terms.filter(weights == 0), term_line[weights == 0]
    )
    min_start = np.maximum(prev_line + 1, term_line - line_pos[term_line])
    n_leaving = np.bincount(term_line + 1, minlength=len(lines) + 1)

    is_candidate = np.zeros((len(lines), len(lengths)), bool)
    for column, length in enumerate(lengths):
        ends = line_idx + np.minimum(length, n_lines[text_idx] - line_pos)
        vocab_mass = _MAX_SQUARED_TF_PER_OCCURRENCE * (
            prefix_sums[ends] - prefix_sums[:-1]
        )
        n_entering = np.bincount(
            np.maximum(min_start, term_line - length + 1), minlength=len(lines) + 1
        )
        # Count distinct OOV terms, excluding the bigram that starts at the window's last word.
        oov_mass = oov_idf**2 * np.maximum(
            np.cumsum(n_entering - n_leaving)[:-1] - 1, 0
        )
        is_candidate[:, column] = (vocab_mass > 0) & (
            vocab_mass >= threshold**2 * (vocab_mass + oov_mass)
        )

    starts, columns = np.nonzero(is_candidate)
    fields = [line_pos[starts].astype(np.int32), lengths[columns].astype(np.int32)]
    offsets = np.searchsorted(text_idx[starts], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    windows = pa.StructArray.from_arrays(fields, ["start", "length"])
    return pa.ListArray.from_arrays(offsets, windows)


def _squared_idf(terms: pa.Array, vocabulary: pa.Table) -> np.ndarray:
    """Return the squared IDF of each term, or zero for out-of-vocabulary terms."""
    vocab_idx = (
        pc.index_in(terms, vocabulary["term"].cast(pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(vocabulary["idf"].to_numpy() ** 2, 0)[vocab_idx]


def _term_occurrences(
    terms: pa.Array, term_line: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line of each occurrence and of the previous one (or -1), grouped by term."""
    term_ids = terms.dictionary_encode().indices.to_numpy()
    order = np.argsort(term_ids, kind="stable")
    is_first = np.diff(term_ids[order], prepend=-1) != 0
    return term_line[order], np.where(is_first, -1, np.roll(term_line[order], 1))
