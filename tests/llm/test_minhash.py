"""Test the MinHash Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from tallyworks.llm import minhash, queries
from tests.llm.support import (
    max_text_by_id,
    compute_degrees_and_components,
    documents,
    collect_by_key,
    make_edge_case_rows,
    random_words,
    join_with_random_whitespace,
    stored,
    split_words,
)

pytestmark = pytest.mark.side_by_side


def brute_force_clusters(texts: dict) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        if words := split_words(text and text.lower()):
            shingles[doc_id] = {
                " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
            }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return compute_degrees_and_components(texts, edges)


def outcome(result) -> dict:
    return {
        id: (row["n_links"], row["class_id"])
        for id, row in collect_by_key(result).items()
    }


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with a dense cluster, a chain, pairs at and below the threshold, and a long pair."""
    random = Random(0)
    base, chain, boundary, long_doc = (
        random_words(random, n) for n in (120, 400, 15, 60_000)
    )
    texts = [base] * 30
    for _ in range(60):
        texts.append([word if random.random() > 0.015 else "Changed" for word in base])
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        boundary[:12],
        boundary[:14],
        boundary,
        long_doc,
        [*long_doc, "more"],
        ["Two", "words"],
        ["two", "WORDS"],
    ]
    texts += [["again"] * 9, ["again"] * 50]
    random.shuffle(texts)
    return [
        *(
            (doc_id, join_with_random_whitespace(random, words))
            for doc_id, words in enumerate(texts)
        ),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.9)]
)
def test_chooses_minimum_bands_for_target_recall(threshold, recall):
    bands, rows_per_band = minhash.choose_lsh_bands(threshold, recall, 256)
    miss_prob = 1 - threshold**rows_per_band
    assert (
        bands * rows_per_band <= 256
        and miss_prob**bands <= 1 - recall < miss_prob ** (bands - 1)
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError):
        minhash.choose_lsh_bands(0.1, 0.999, 8)


def test_edges_are_counted_once_across_blocks(spark, hot_plans):
    rows = make_near_duplicate_corpus()
    result = minhash.find_similar_documents(documents(spark, rows), docs_per_block=7)
    assert outcome(result) == brute_force_clusters(max_text_by_id(rows))


def test_query_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    assert outcome(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == brute_force_clusters(texts)


def test_empty_input_returns_no_clusters(spark):
    assert minhash.find_similar_documents(documents(spark, [])).isEmpty()
