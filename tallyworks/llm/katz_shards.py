"""Per-shard computations for training and scoring a Katz back-off model.

N-grams and contexts of all orders are partitioned by the token preceding the predicted token, so
one shard holds everything needed to compute a token's probability. A hot token is salted across
multiple shards: its n-grams by their last token, and its contexts by the token preceding it.
Scoring then needs lookups on two shards.

Record layouts, where ``joined`` is the count of a rare last token:

- tokens to score: document, codes, joined; after count lookup: document, codes, a count per order
- n-grams: count, codes, joined
- context sums: codes, total count, mass reserved by discounting, discounted lower-order count
- context weights: codes, total count, back-off weight
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tallyworks.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    factorize,
    list_element_indices,
    fast_mod,
    repeats,
    mix64,
)
from tallyworks.llm.blocks import (
    ShardInput,
    ShardRouter,
    drain_buffer,
    take_in_place,
    to_blocks,
    whole,
)
from tallyworks.llm.vocabulary import HASHED_FLAG, last_token_counts

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# Block kinds. Context blocks for n-grams of order n use kind n.
NGRAMS, TOKENS, MATCHED, SCORES = 0, 100, 101, 102

# Fixed-point unit for partial scores, so that their sum is independent of summation order.
SCORE_UNIT = -(2.0**-32)

# Replica r of shard s has address s + r times this prime, which assigns it to a different task.
REPLICA_STRIDE = 2**31 - 1

Index = np.ndarray | slice


class ShardLayout(NamedTuple):
    """The partitioning scheme that assigns n-grams and contexts to shards."""

    order: int
    shards: int
    tokens_per_shard: int
    common: Broadcast

    @property
    def route(self) -> ShardRouter:
        """The router for this layout's shards."""
        return ShardRouter(self.shards)

    def spread(self, token: np.ndarray) -> np.ndarray:
        """Return the number of shards that each token's continuations are split across."""
        counts = last_token_counts(token, np.zeros_like(token), self.common)
        return np.minimum(2 * counts // self.tokens_per_shard + 1, self.shards).view(
            np.uint64
        )

    def shard(self, token: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return the shard ID for each token and salt."""
        return (mix64(token) % self.shards + salt) % self.shards

    def dealt_by(self, token: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        """Return each token's shard ID, salting hot tokens with a hash of their neighbour."""
        shard = fast_mod(mix64(token), self.shards)
        n_hot = bisect_right(
            self.common.value[1], -self.tokens_per_shard, key=lambda n: -2.0 * n
        )
        hot_indices = np.flatnonzero(token < n_hot)
        n_salts = self.spread(np.arange(n_hot, dtype=np.uint64)).take(
            token[hot_indices].view(np.int64)
        )
        salt = mix64(neighbour[hot_indices] ^ HASHED_FLAG) % n_salts
        shard[hot_indices] = fast_mod(shard[hot_indices] + salt, self.shards)
        return shard

    def lies_in(
        self, shards: range, token: np.ndarray, neighbour: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the tokens that ``dealt_by`` assigns to one of ``shards``."""
        shard = self.dealt_by(token, neighbour)
        return (shard >= shards.start) & (shard < shards.stop)


class Discounts(NamedTuple):
    """Discount ratios by order and count, along with the unigram totals."""

    ratios: list[list[float]]
    n_tokens: int
    n_distinct: int
    freed: float

    @property
    def n_unseen(self) -> int:
        """The number of unseen words sharing the reserved mass, so none outranks a singleton."""
        return int(self.freed / self.ratios[0][1] + 1.5)

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return (
            counts
            * np.array(self.ratios[order - 1])[
                np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
            ]
        )


class ScoringPlan(NamedTuple):
    """A model's layout and discounts, the replica count per shard, and the result router."""

    layout: ShardLayout
    discounts: Discounts
    copies: np.ndarray
    results: ShardRouter

    def send(self, tokens: np.ndarray, shard: np.ndarray, kind: int) -> pa.RecordBatch:
        """Route each token to a shard replica chosen by hashing its document ID."""
        if self.copies.max() > 1:
            shard = (
                shard
                + mix64(tokens[0]) % self.copies[shard.view(np.int64)] * REPLICA_STRIDE
            )
        return self.layout.route.send(tokens, shard, kind)

    def start(self, tokens: np.ndarray) -> pa.RecordBatch:
        """Route tokens to the shards that hold their n-grams."""
        return self.send(tokens, self.layout.dealt_by(tokens[-3], tokens[-2]), TOKENS)


def compute_good_turing_discounts(spectrum: Mapping[int, int]) -> list[float]:
    """Return Katz's discount ratios for counts 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``spectrum`` maps each count to the number of n-grams with that count. If it is too noisy to
    give ratios between 0 and 1, the discount cutoff is lowered. If no cutoff works, fall back to
    absolute discounting by 0.5.
    """
    n = [spectrum.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if not all(n[1 : cutoff + 2]) or (cutoff + 1) * n[cutoff + 1] >= n[1]:
            continue
        correction = (cutoff + 1) * n[cutoff + 1] / n[1]
        estimates = [(r + 1) * n[r + 1] / (r * n[r]) for r in range(1, cutoff + 1)]
        ratios = [(estimate - correction) / (1 - correction) for estimate in estimates]
        if all(0 < ratio < 1 for ratio in ratios):
            return [1.0, *ratios] + [1.0] * (MAX_DISCOUNTED_COUNT + 1 - cutoff)
    return [1.0, *(1 - 0.5 / r for r in range(1, MAX_DISCOUNTED_COUNT + 1)), 1.0]


def reserve_unseen_mass(total, reserved_mass):
    """Add a pseudocount of one for unseen tokens wherever discounting reserves no mass."""
    return total + (reserved_mass == 0), reserved_mass + (reserved_mass == 0)


def sum_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    """Merge duplicate n-grams by summing their counts. Overwrites the input array."""
    duplicate_indices, first_indices = repeats(_keys(ngrams[1:-1]))
    np.add.at(ngrams[0], first_indices, ngrams[0].take(duplicate_indices))
    is_first = np.ones(ngrams.shape[1], bool)
    is_first[duplicate_indices] = False
    return take_in_place(ngrams, np.flatnonzero(is_first))


def count_shard(
    layout: ShardLayout, shard: int, received: ShardInput
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's n-grams as one block, with their total and per-order frequency spectra."""
    ngrams = _merge_ngrams(layout, received)
    ngrams = take_in_place(ngrams, _argsort_by_context(ngrams))
    spectra = []
    for order in range(2, layout.order + 1):
        counts = np.minimum(
            _group_by_suffix(ngrams, order)[2], MAX_DISCOUNTED_COUNT + 2
        )
        spectra.append(np.bincount(counts, minlength=MAX_DISCOUNTED_COUNT + 3).tolist())
    block = to_blocks(ngrams, shard, NGRAMS)
    block = block.append_column("n_tokens", pa.array([int(ngrams[0].sum())]))
    yield block.append_column("spectra", pa.array([spectra]))


def compute_context_sums(
    layout: ShardLayout, discounts: Discounts, ngrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of partial per-context sums for one shard's n-grams."""
    lower_counts = last_token_counts(ngrams[-2], ngrams[-1], layout.common)
    # A shard is sorted by contexts of up to two tokens.
    aggregate = _sum_by_run if layout.order <= 3 else _sum_by_context
    for order in range(2, layout.order + 1):
        group_ids, first_indices, counts = _group_by_suffix(ngrams, order)
        codes = ngrams[-order - 1 : -2, first_indices]
        reserved_mass = counts - discounts.kept(order, counts)
        sums = aggregate(
            codes,
            counts,
            reserved_mass,
            discounts.kept(order - 1, lower_counts[first_indices]),
        )
        if order == 2:
            source_indices, salt = list_element_indices(
                layout.spread(sums[0]).view(np.int64)
            )
            sums = sums.take(source_indices, axis=1)
            yield layout.route.send(
                sums, layout.shard(sums[0], salt.view(np.uint64)), order
            )
        else:
            yield layout.route.send(sums, layout.dealt_by(sums[-4], sums[-5]), order)
        lower_counts = counts[group_ids]


def context_weights(
    discounts: Discounts, shard: int, received: ShardInput
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's back-off weights, which normalise each context's distribution.

    A weight is the probability mass reserved by discounting, divided by the mass that the next
    lower-order context assigns to tokens never seen after this context. Each block includes the
    number of training tokens that would have required a lookup on this specific shard.
    """
    lower_table = None
    for order, chunks in received:
        sums = whole(chunks)
        sums = _sum_by_context(
            sums[:-3], sums[-3].view(np.int64), *sums[-2:].view(np.float64)
        )
        codes, (reserved_mass, lower_mass) = sums[:-3], sums[-2:].view(np.float64)
        total, reserved_mass = reserve_unseen_mass(sums[-3], reserved_mass)
        if lower_table is None:
            lower_total, _ = reserve_unseen_mass(discounts.n_tokens, discounts.freed)
        else:
            (lower_total,) = lower_table.find(codes[1:])
        weight = reserved_mass / total * lower_total / (lower_total - lower_mass)
        block = to_blocks(
            np.vstack([codes, total, weight.view(np.uint64)]), shard, order
        )
        yield block.append_column(
            "n_tokens", pa.array([int(total.sum()) if order > 2 else 0])
        )
        lower_table = _LookupTable(codes, [total], missing=1)


def score_shard(
    scoring: ScoringPlan, address: int, received: ShardInput
) -> Iterator[pa.RecordBatch]:
    """Score a shard's tokens, forwarding those whose contexts are on another shard."""
    layout, discounts, _, result_router = scoring
    count_tables, context_tables = {}, {}
    for kind, chunks in received:
        if kind == NGRAMS:
            count_tables = _build_count_tables(whole(chunks), layout.order)
        elif kind < TOKENS:
            context_tables[kind] = _build_context_table(whole(chunks))
        else:
            for tokens in chunks:
                if kind == TOKENS:
                    tokens = _lookup_counts(layout, count_tables, tokens)
                if kind == TOKENS and layout.order > 2:
                    context_shard = layout.dealt_by(
                        tokens[layout.order - 1], tokens[layout.order - 2]
                    )
                    is_remote = context_shard != address % REPLICA_STRIDE
                    yield scoring.send(
                        tokens.compress(is_remote, axis=1),
                        context_shard[is_remote],
                        MATCHED,
                    )
                    tokens = tokens.compress(~is_remote, axis=1)
                scores = _compute_scores(
                    layout.order, discounts, context_tables, tokens
                )
                yield result_router.send(
                    scores, mix64(scores[0]) % result_router.shards, SCORES
                )


def sum_by_document(doc_ids: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Sum ``measures`` into one record per document, sorted by ascending document ID."""
    group_ids, first_indices = factorize(doc_ids)
    sums = np.zeros((len(measures), len(first_indices)), measures.dtype)
    for total, measure in zip(sums, measures):
        np.add.at(total, group_ids, measure)
    return np.vstack([doc_ids[first_indices], sums]).take(
        np.argsort(doc_ids[first_indices]), axis=1
    )


class _LookupTable:
    """A lookup table keyed by tuples of token codes."""

    def __init__(self, codes: np.ndarray, values: list[np.ndarray], missing: int):
        self._index = KeyIndex(_keys(codes))
        self._values = [
            np.append(column, column.dtype.type(missing)) for column in values
        ]

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        indices = self._index.find(_keys(codes))
        return [column.take(indices) for column in self._values]


class _CountTable:
    """Aggregated counts keyed by tuples of token codes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self._index = KeyIndex(_keys(codes))
        self._sums = np.zeros(len(counts) + 1, np.uint64)
        np.add.at(self._sums, self._index.firsts, counts)

    def find(self, codes: np.ndarray) -> np.ndarray:
        return self._sums.take(self._index.find(_keys(codes)))


def _argsort_by_context(ngrams: np.ndarray) -> np.ndarray:
    """Return indices that approximately cluster n-grams by context, for better compression.

    Each index is packed into the low bits of its key, as ``sort`` is much faster than ``argsort``.
    """
    code_bits = (64 - ngrams.shape[1].bit_length()) // 2
    keys = ngrams[-3] << (64 - code_bits)
    keys |= ngrams[1] << (64 - code_bits) >> code_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= (1 << (64 - 2 * code_bits)) - 1
    return keys.view(np.int64)


def _merge_ngrams(layout: ShardLayout, received: ShardInput) -> np.ndarray:
    """Sum incoming n-gram counts, compacting the buffer as it fills so hot keys don't bloat it."""
    buffer, merge_threshold = [
        np.empty((layout.order + 2, 0), np.uint64)
    ], 2 * layout.tokens_per_shard
    for _, chunks in received:
        for chunk in chunks:
            buffer.append(chunk)
            if sum(records.shape[1] for records in buffer) > merge_threshold:
                buffer = [sum_ngram_counts(drain_buffer(buffer))]
                merge_threshold = max(merge_threshold, 2 * buffer[0].shape[1])
    return sum_ngram_counts(drain_buffer(buffer))


def _keys(codes: np.ndarray) -> np.ndarray:
    """Hash each tuple of codes. Keys only need to differ, so one cheap step per field suffices."""
    keys = codes[0].copy()
    for field in codes[1:]:
        keys *= GOLDEN_GAMMA
        keys ^= field
    return keys


def _group_by_suffix(ngrams: np.ndarray, order: int) -> tuple[Index, Index, np.ndarray]:
    """Group n-grams by their last ``order`` tokens; return group IDs, first indices and counts.

    At the highest order each n-gram is its own group, so return slices to avoid copying the shard.
    """
    counts = ngrams[0].view(np.int64)
    if order == len(ngrams) - 2:
        return slice(None), slice(None), counts
    group_ids, first_indices = factorize(_keys(ngrams[-order - 1 : -1]))
    return group_ids, first_indices, np.bincount(group_ids, counts).astype(np.int64)


def _sum_by_context(
    codes: np.ndarray, total: np.ndarray, *shares: np.ndarray
) -> np.ndarray:
    group_ids, first_indices = factorize(_keys(codes))
    totals = np.bincount(group_ids, total).astype(np.uint64)
    sums = [np.bincount(group_ids, share).view(np.uint64) for share in shares]
    return np.vstack([codes.take(first_indices, axis=1), totals, *sums])


def _sum_by_run(codes: np.ndarray, *measures: np.ndarray) -> np.ndarray:
    """Like ``_sum_by_context``, but merge only adjacent records; the reducer completes the sums."""
    is_first = np.ones(codes.shape[1], bool)
    is_first[1:] = (codes[:, 1:] != codes[:, :-1]).any(axis=0)
    starts = np.flatnonzero(is_first)
    sums = [np.add.reduceat(measure, starts).view(np.uint64) for measure in measures]
    return np.vstack([codes.take(starts, axis=1), *sums])


def _build_count_tables(ngrams: np.ndarray, max_order: int) -> dict[int, _CountTable]:
    return {
        order: _CountTable(ngrams[-order - 1 : -1], ngrams[0])
        for order in range(2, max_order + 1)
    }


def _build_context_table(weights: np.ndarray) -> _LookupTable:
    return _LookupTable(
        weights[:-2], [weights[-2], weights[-1].view(np.float64)], missing=1
    )


def _lookup_counts(
    layout: ShardLayout, count_tables: dict[int, _CountTable], tokens: np.ndarray
) -> np.ndarray:
    """Attach counts to each token, backing off to a shorter n-gram only if the longer is unseen."""
    max_order = layout.order
    matched = np.zeros((2 * max_order + 1, tokens.shape[1]), np.uint64)
    matched[: max_order + 1] = tokens[:-1]
    matched[max_order + 1] = last_token_counts(tokens[-2], tokens[-1], layout.common)
    unmatched = np.arange(tokens.shape[1])
    codes = tokens[1:-1]
    for order in sorted(count_tables, reverse=True):
        counts = count_tables[order].find(codes)
        matched[max_order + order][unmatched] = counts
        unseen = np.flatnonzero(counts == 0)
        unmatched = unmatched[unseen]
        codes = codes[1:].take(unseen, axis=1)
    return matched


def _compute_scores(
    max_order: int,
    discounts: Discounts,
    context_tables: dict[int, _LookupTable],
    tokens: np.ndarray,
) -> np.ndarray:
    codes = tokens[1 : max_order + 1]
    counts = tokens[max_order + 1 :].view(np.int64)

    def compute_katz_probs(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        order = len(codes)
        unseen = np.flatnonzero(counts[-1] == 0)
        if order == 1:
            total, reserved_mass = reserve_unseen_mass(
                discounts.n_tokens, discounts.freed
            )
            backoff_probs = reserved_mass / total / discounts.n_unseen
        else:
            total = 1
            backoff_probs = compute_katz_probs(
                codes[1:].take(unseen, 1), counts[:-1].take(unseen, 1)
            )
            if order in context_tables:
                total, weight = context_tables[order].find(codes[:-1])
                backoff_probs *= weight[unseen]
        probs = discounts.kept(order, counts[-1]) / total
        probs[unseen] = backoff_probs
        return probs

    add_one_probs = (counts[0] + 1) / (discounts.n_tokens + discounts.n_distinct + 1)
    measures = np.empty((4, tokens.shape[1]), np.int64)
    measures[0], measures[1] = 1, counts[0] > 0
    for measure, probs in zip(
        measures[2:], (add_one_probs, compute_katz_probs(codes, counts))
    ):
        measure[:] = np.rint(np.log10(probs) / SCORE_UNIT)
    return sum_by_document(tokens[0], measures.view(np.uint64))
