"""Temperature-based source mixing: small sources are upsampled and large ones downsampled.

A source's weight is its share of all tokens raised to an exponent, ranging from 1 for
proportional sampling down to 0 for uniform weights.
"""

import logging
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.tables import deduplicate_by_id, materialise
from tallyworks.llm.words import WHITE_SPACE
from tallyworks.operators.joins import lookup_small
from tallyworks.operators.ordered import total, with_running_aggregates

_BISECTION_STEPS = 60

log = logging.getLogger(__name__)


def choose_exponent(
    size_counts: Mapping[int, int],
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the largest exponent that meets the entropy target, raised if ``max_epochs`` requires.

    ``size_counts`` maps a token count to the number of sources of that size. ``target_entropy`` is
    a fraction of the entropy of uniform weights. No source may be read more than ``max_epochs``
    times.
    """
    tokens, n_sources = np.array(sorted(size_counts.items()), float).T
    if budget > max_epochs * (tokens @ n_sources):
        raise ValueError(
            f"{max_epochs} epochs of all sources hold under {budget} tokens"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (tokens**exponent @ n_sources)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy < target_entropy * np.log(n_sources.sum()) - 1e-12

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / tokens).max() <= max_epochs

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def source_weights(
    sizes: DataFrame, budget: int | None, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Add ``weight`` and token ``quota`` columns to a table of ``tokens`` per source."""
    # Safe to collect: N tokens allow fewer than sqrt(2N) distinct sizes, for any number of sources.
    size_counts = dict(sizes.groupBy("tokens").count().collect())
    if budget is None:
        budget = sum(tokens * n for tokens, n in size_counts.items())
    exponent = (
        choose_exponent(size_counts, budget, target_entropy, max_epochs)
        if size_counts
        else 1.0
    )
    log.info("mixing %d tokens with the exponent %.4f", budget, exponent)
    normaliser = sum(n * tokens**exponent for tokens, n in sorted(size_counts.items()))
    weight = F.try_divide(F.pow("tokens", exponent), F.lit(normaliser))
    # The epsilon stops floating-point error from flooring an exact integer quota one too low.
    return sizes.withColumns(
        {"weight": weight, "quota": F.floor(weight * budget * (1 + 1e-15))}
    )


def sample_mixture(
    docs: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Sample whole documents up to ``budget`` tokens, which defaults to the corpus size.

    Each source is hash-partitioned into blocks of about ``block_tokens``. The block order is
    reshuffled every epoch, and sampling stops before the document that would exceed the source's
    quota. Sample counts of documents in the same source therefore differ by at most one.

    Returns one row per sample: ``doc_id``, ``source``, ``n_tokens``, the source's ``weight``, the
    zero-based ``epoch``, and a ``position`` in [0, 1) that interleaves the sources evenly.
    ``n_tokens`` defaults to the word count. Documents without tokens are never sampled, and null
    is treated as a regular source. Input rows are deduplicated with ``deduplicate_by_id``.
    """
    if n_tokens is None:
        n_tokens = F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+"))
    doc_sizes = deduplicate_by_id(docs).select(
        "doc_id", "source", n_tokens.cast("long").alias("n_tokens")
    )
    # Wrap the source in a struct to get a null-safe join key.
    non_empty = (
        materialise(doc_sizes)
        .filter(F.col("n_tokens") > 0)
        .withColumn("key", F.struct("source"))
    )
    source_sizes = materialise(
        non_empty.groupBy("key").agg(F.sum("n_tokens").alias("tokens"))
    )
    sources = source_weights(source_sizes, budget, target_entropy, max_epochs)

    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    block_window = Window.partitionBy("key", "block").orderBy(doc_hash, "doc_id")
    blocked_docs = lookup_small(non_empty, sources, ["key"]).withColumn(
        "block", F.pmod(doc_hash, F.ceil(F.col("tokens") / block_tokens))
    )
    running_totals = blocked_docs.withColumn(
        "end", F.sum("n_tokens").over(block_window)
    )
    end_offset = F.col("offset") + F.col("end")
    return (
        running_totals.join(_block_offsets(blocked_docs, seed), ["key", "block"])
        .filter(end_offset <= F.col("quota"))
        .withColumn("position", (end_offset - F.col("n_tokens")) / F.col("quota"))
        .select("doc_id", "source", "n_tokens", "weight", "epoch", "position")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the ``docs`` row for each sample from ``sample_mixture``.

    Adds ``epoch`` and ``position``, replacing any existing columns with those names.
    """
    docs = deduplicate_by_id(docs)
    samples = materialise(
        sample_mixture(docs, **options).select("doc_id", "epoch", "position")
    )
    return docs.drop("epoch", "position").join(samples, "doc_id")


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _block_offsets(blocked_docs: DataFrame, seed: int) -> DataFrame:
    """Return the starting offset of each block and epoch in its source's token stream."""
    blocks = blocked_docs.groupBy("key", "block", "tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("tokens")) - 1)
    block_epochs = materialise(
        blocks.filter(F.col("quota") > 0).withColumn("epoch", F.explode(epochs))
    )
    order = ["epoch", F.xxhash64("key", "epoch", "block", F.lit(seed)), "block"]
    offsets = with_running_aggregates(
        block_epochs, ["key"], order, {"offset": total("size")}
    )
    return offsets.select(
        "key", "block", "epoch", F.zeroifnull("offset").alias("offset")
    )
