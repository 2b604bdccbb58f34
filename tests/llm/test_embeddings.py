"""Test near-duplicate vector detection against brute-force pairwise comparison."""

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.embeddings import find_similar_vectors
from tallyworks.llm.itq import fit_index, learn_rotation
from tests.llm.support import (
    compute_degrees_and_components,
    collect_by_key,
    stored,
    table,
)

pytestmark = pytest.mark.side_by_side

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def brute_force_clusters(vectors: np.ndarray) -> dict:
    edges = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1)
    )
    return compute_degrees_and_components(range(len(vectors)), edges.tolist())


def outcome(result) -> dict:
    return {
        id: (row["n_links"], row["component_id"])
        for id, row in collect_by_key(result).items()
    }


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    random_rotation, _ = np.linalg.qr(rng.normal(size=(8, 8)))
    points = (
        rng.choice([-1, 1], (2000, 8)) + rng.normal(0, 0.1, (2000, 8))
    ) @ random_rotation
    rotation = learn_rotation(points, rng)
    mse_before, mse_after = (
        ((np.sign(p) - p) ** 2).mean() for p in (points, points @ rotation)
    )
    assert (
        np.allclose(rotation @ rotation.T, np.eye(8)) and mse_after < 0.8 * mse_before
    )


def test_hash_bits_are_balanced_for_nonzero_mean_vectors():
    vectors = normalize_vectors(np.random.default_rng(0).normal(0.5, 1, (2000, 32)))
    _, codes = fit_index(vectors, len(vectors), 0.95, 0.99).encode(vectors)
    assert np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) == pytest.approx(
        0.5, abs=0.06
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(0.3, 1, (1000, 96)))
    above_threshold = rotate_vectors(base[:500], 0.951, rng)
    below_threshold = rotate_vectors(base[500:], 0.949, rng)
    vectors = np.vstack([base, above_threshold, below_threshold])
    actual = outcome(
        find_similar_vectors(table(spark, enumerate(vectors), SCHEMA), sample_size=500)
    )
    expected = brute_force_clusters(vectors)
    assert all(actual[id] in (expected[id], (0, id)) for id in expected)
    assert sum(n for n, _ in actual.values()) >= 0.97 * sum(
        n for n, _ in expected.values()
    )


def test_skewed_cluster_is_split_into_blocks_without_losing_edges(spark, hot_plans):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(200, 32)))
    vectors = np.vstack(
        [base, rotate_vectors(base[[7] * 90], 0.995, rng), base[[7] * 10], 3 * base[:5]]
    )
    result = find_similar_vectors(
        table(spark, enumerate(vectors), SCHEMA), vectors_per_block=16
    )
    assert outcome(result) == brute_force_clusters(vectors)


def test_invalid_vectors_form_singleton_components(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [2.0, 2.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [*enumerate(valid + invalid), (None, [1.0, 1.0]), (4, [-1.0, -1.0])]
    singletons = {id: (0, id) for id in range(4, len(valid + invalid))}
    connected = {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2)}
    assert (
        outcome(find_similar_vectors(table(spark, rows, SCHEMA)))
        == connected | singletons
    )


def test_empty_input_returns_no_components(spark):
    assert find_similar_vectors(table(spark, [], SCHEMA)).isEmpty()


def test_query_matches_brute_force_clusters(spark, sample_dir):
    rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_clusters(np.array([row["embedding"] for row in rows]))
    assert outcome(queries.near_duplicate_vectors(spark, sample_dir)) == expected
