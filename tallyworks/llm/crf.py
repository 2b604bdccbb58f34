"""A linear-chain conditional random field (CRF), vectorised over batches of sequences.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (ICML 2001).
"""

from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import lengths_to_offsets, list_element_indices

_LEARNING_RATE = 0.15
_REGULARIZATION = 1.0


class SequenceBatch(NamedTuple):
    """Concatenated symbol sequences. Symbol ``owners[i]`` has feature ``features[i]``."""

    symbols: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    features: np.ndarray


class LinearChainCRF(NamedTuple):
    """Emission weights indexed by (label, feature) and transitions by (label, next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, symbol_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Sum each symbol's feature weights into emission scores of shape (symbols, labels)."""
        return np.stack(
            [np.bincount(symbol_ids, row.take(features)) for row in self.emissions],
            axis=1,
        )

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run ``forward_backward`` with this model's weights."""
        scores = self.scores(batch.owners, batch.features)
        return forward_backward(scores, batch.symbols, batch.lengths, self.transitions)


def forward_backward(
    scores: np.ndarray,
    symbols: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = True,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute the label marginals at each position and the expected transition counts.

    ``scores`` has shape (symbols, labels). Positions are reordered by time step, longest sequences
    first, so that each step advances all active sequences at once. Transition counts are only
    needed for training; with ``count_moves=False`` they are None, which saves memory.
    """
    n_active = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1]
    timestep, rank = list_element_indices(n_active)
    positions = (
        lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")][rank]
        + timestep
    )
    bounds = lengths_to_offsets(n_active).tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    edge_potentials = np.exp(transitions - transitions.max())
    ones = np.ones((len(edge_potentials), 1))
    node_potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
        symbols[positions], axis=0
    )

    forward = node_potentials / (node_potentials @ ones)
    for prev, curr in steps:
        predicted = forward[prev] @ edge_potentials
        node_potentials[curr] /= (predicted * node_potentials[curr]) @ ones
        np.multiply(predicted, node_potentials[curr], out=forward[curr])

    backward = np.ones_like(forward)
    for prev, curr in reversed(steps):
        node_potentials[curr] *= backward[curr]
        np.matmul(node_potentials[curr], edge_potentials.T, out=backward[prev])

    transition_counts = None
    if count_moves:
        non_initial = np.flatnonzero(timestep)
        transition_counts = forward.take(
            non_initial - n_active[timestep[non_initial] - 1], axis=0
        ).T @ node_potentials.take(non_initial, axis=0)
        transition_counts *= edge_potentials
    forward *= backward
    backward[positions] = forward
    return backward, transition_counts


def fit(
    batch: SequenceBatch, labels: np.ndarray, shape: tuple[int, int], iterations: int
) -> LinearChainCRF:
    """Maximise the L2-regularised log-likelihood with Adam. ``shape`` is (labels, features)."""
    n_labels, n_features = shape
    one_hot = np.eye(n_labels)[labels]
    non_initial = np.flatnonzero(list_element_indices(batch.lengths)[1])
    observed_transitions = one_hot[non_initial - 1].T @ one_hot[non_initial]
    weights = np.zeros((n_labels, n_features + n_labels))
    model = LinearChainCRF(weights[:, :n_features], weights[:, n_features:])
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, iterations + 1):
        marginals, expected_transitions = model.marginals(batch)
        symbol_grads = [
            np.bincount(batch.symbols, residuals, batch.owners.max() + 1)
            for residuals in (one_hot - marginals).T
        ]
        feature_grads = [
            np.bincount(batch.features, g[batch.owners], n_features)
            for g in symbol_grads
        ]
        gradient = (
            np.hstack([feature_grads, observed_transitions - expected_transitions])
            - _REGULARIZATION * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights += (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-8)
        )
    return LinearChainCRF(model.emissions.astype(np.float32), model.transitions.copy())
