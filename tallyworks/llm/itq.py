"""Encode vectors as binary codes with iterative quantisation (ITQ) for multi-index hashing.

Based on Gong and Lazebnik, "Iterative quantization" (CVPR 2011), and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (CVPR 2012).
"""

import math
from typing import NamedTuple

import numpy as np

MAX_COMPONENTS = 64
MAX_TABLES = 256
ITERATIONS = 20

# Length of the code prefix whose Hamming distance filters out random bucket collisions.
FILTER_BITS = 128

# Maximum norm of the centre. A larger one would amplify the small angles the codes must preserve.
_MAX_CENTRE = 0.5

_PROBES = 4_000


class HammingIndex(NamedTuple):
    """Maps a unit vector to a binary code and splits the code into one key per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's hash table keys and its code prefix packed into 64-bit integers."""
        bits = (vectors - self.centre) @ self.projection > 0
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            -1, self.tables, self.key_bits
        )
        keys = substrings @ (np.uint64(1) << np.arange(self.key_bits, dtype=np.uint64))
        return keys, np.packbits(bits[:, :FILTER_BITS], axis=1).view(np.int64)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the sign quantisation error of centred points."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float
) -> HammingIndex:
    """Fit an index for ``n_vectors`` unit vectors distributed like ``sample``.

    Keys start long enough to leave most buckets empty. The code is extended with independently
    initialised rotations until the tables reach ``recall`` on synthetic pairs, made by perturbing
    sample vectors to exactly the similarity threshold. If ``MAX_TABLES`` is not enough, the keys
    are shortened. Pairs and rotations use separate halves of the sample, to avoid overestimating
    recall.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    centre = mean / max(1.0, np.linalg.norm(mean) / _MAX_CENTRE)
    anchors, perturbed = (
        probes - centre
        for probes in _sample_pairs_at_cosine(threshold, sample[::2], rng)
    )
    # Augment a very small sample with perturbed vectors to cover the directions it lacks.
    points = np.vstack(
        [sample[1::2] - centre, perturbed[len(sample) : 4 * MAX_COMPONENTS]]
    )
    components = np.linalg.eigh(points.T @ points)[1][:, -MAX_COMPONENTS:]
    rotations = []
    bit_flips = np.empty((len(anchors), 0), bool)
    for key_bits in range(math.ceil(math.log2(n_vectors)) + 2, 0, -1):
        retrieved = np.zeros(len(anchors), bool)
        for n_tables in range(1, MAX_TABLES + 1):
            while bit_flips.shape[1] < max(n_tables * key_bits, FILTER_BITS):
                rotations.append(components @ learn_rotation(points @ components, rng))
                bit_flips = np.hstack(
                    [
                        bit_flips,
                        (anchors @ rotations[-1] > 0)
                        != (perturbed @ rotations[-1] > 0),
                    ]
                )
            retrieved |= ~bit_flips[
                :, (n_tables - 1) * key_bits : n_tables * key_bits
            ].any(axis=1)
            if retrieved.mean() >= recall:
                radius = int(bit_flips[:, :FILTER_BITS].sum(axis=1).max())
                projection = np.hstack(rotations)[
                    :, : max(n_tables * key_bits, FILTER_BITS)
                ]
                return HammingIndex(centre, projection, n_tables, key_bits, radius)
    # Fall back to one code for all vectors: the search is slow but has no false negatives.
    return HammingIndex(centre, np.zeros((len(centre), FILTER_BITS)), 1, 1, 0)


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the given ``cosine`` similarity.

    Each pair is a sampled vector and a copy rotated towards another sample vector plus noise.
    """
    anchors, targets = (
        sample[rng.integers(len(sample), size=_PROBES)] for _ in range(2)
    )
    orthogonal = targets + rng.standard_normal(anchors.shape) / math.sqrt(
        anchors.shape[1]
    )
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
