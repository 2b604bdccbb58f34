"""Test that temperature mixing meets its targets and samples evenly within each source's quota."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.mixing import choose_exponent, mix_documents, sample_mixture
from tests.llm.support import make_edge_case_rows, table

pytestmark = pytest.mark.side_by_side

SCHEMA = "doc_id long, text string, source string"
SIZES = {1_000_000: 1, 10_000: 3, 500: 2}
TOKENS = np.repeat(list(SIZES), list(SIZES.values()))


def sampling_weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    return tokens**exponent / (tokens**exponent).sum()


def normalized_entropy(weights: np.ndarray) -> float:
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def make_skewed_corpus() -> list[tuple]:
    random = Random(0)
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    return [
        (id, "word " * random.randint(1, 20), source)
        for id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy():
    exponent = choose_exponent(SIZES, 1000, 0.8, 4)
    assert normalized_entropy(sampling_weights(TOKENS, exponent)) == pytest.approx(0.8)
    assert (
        choose_exponent(SIZES, 1000, 0.01, 4) == choose_exponent({7: 1}, 7, 1, 1) == 1
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = sampling_weights(TOKENS, choose_exponent(SIZES, 1_000_000, 0.8, 4))
    assert (weights * 1_000_000 / TOKENS).max() == pytest.approx(
        4
    ) and normalized_entropy(weights) < 0.8
    with pytest.raises(ValueError):
        choose_exponent(SIZES, 5_000_000, 0.8, 4)


def test_each_source_fills_its_quota_evenly(spark, both_plans):
    rows, budget = make_skewed_corpus(), 9_000
    options = {
        "budget": budget,
        "target_entropy": 0.85,
        "max_epochs": 8,
        "block_tokens": 100,
    }
    samples = (
        sample_mixture(table(spark, rows, SCHEMA), **options)
        .orderBy("position")
        .collect()
    )
    weights = {sample.source: sample.weight for sample in samples}
    assert normalized_entropy(np.array(list(weights.values()))) == pytest.approx(0.85)
    for source, weight in weights.items():
        source_samples = [sample for sample in samples if sample.source == source]
        cumulative_tokens = np.cumsum(
            [0, *(sample.n_tokens for sample in source_samples)]
        )
        assert 0 <= weight * budget - cumulative_tokens[-1] < 21
        assert [sample.position for sample in source_samples] == pytest.approx(
            cumulative_tokens[:-1] / int(weight * budget)
        )
        sample_counts = Counter(sample.doc_id for sample in source_samples)
        assert (
            np.ptp(
                [
                    sample_counts[id]
                    for id, _, doc_source in rows
                    if doc_source == source
                ]
            )
            <= 1
        )
    book_samples = [sample for sample in samples if sample.source == "books"]
    first_epoch, second_epoch = (
        [sample.doc_id for sample in book_samples if sample.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def collect_samples(rows, seed):
        return set(
            sample_mixture(
                table(spark, rows, SCHEMA), seed=seed, block_tokens=100
            ).collect()
        )

    assert (
        collect_samples(make_skewed_corpus(), 0)
        == collect_samples(make_skewed_corpus()[::-1], 0)
        != collect_samples(make_skewed_corpus(), 1)
    )


def test_skips_blank_texts_and_deduplicates_ids(spark):
    docs = table(
        spark,
        [(*row, None) for row in [*make_edge_case_rows(), (1, "long " * 300_000)]],
        SCHEMA,
    )
    mixed_df = mix_documents(docs)
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    samples = sorted(mixed_df.select("doc_id", "epoch").collect())
    assert samples == [(id, 0) for id in (-(2**63), 1, 9004, 9005, 2**63 - 1)]
    assert mix_documents(table(spark, [], SCHEMA)).isEmpty()


def test_balanced_sources_are_sampled_for_one_epoch(spark, sample_dir):
    samples = (
        queries.source_mixture(spark, sample_dir).select("doc_id", "epoch").collect()
    )
    assert sorted(samples) == [(id, 0) for id in range(1000)]
