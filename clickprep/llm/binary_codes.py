"""Learn binary codes whose Hamming distance approximates the angle between vectors.

Unit vectors are centered, projected onto their principal components and rotated to minimize the
sign quantization error (iterative quantization; Gong and Lazebnik, 2011). The training sample is
also used to measure the Hamming distance between true neighbors, which calibrates the mapping
from an angle to a search radius.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_ITERATIONS = 30
_CALIBRATION_QUERIES = 256
# The initial search radius typically yields this many candidates per requested neighbor.
_INITIAL_CANDIDATES = 4


@dataclass(frozen=True)
class CodeBook:
    """Encodes each vector as ``substrings`` integers of ``bits`` bits each.

    Each bit differs between two vectors with probability ``flip_rate`` times their angle in
    radians. Search radii are set ``spread`` standard deviations above the expected distance.
    """

    center: np.ndarray
    projection: np.ndarray
    substrings: int
    flip_rate: float = 1 / math.pi
    spread: float = 1.0
    first_radius: int = 0

    @property
    def total_bits(self) -> int:
        return self.projection.shape[1]

    @property
    def bits(self) -> int:
        return self.total_bits // self.substrings

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of integer substrings."""
        signs = (normalize_rows(vectors) - self.center) @ self.projection > 0
        bit_weights = 1 << np.arange(self.bits)
        return (signs.reshape(-1, self.substrings, self.bits) @ bit_weights).astype(
            np.uint32
        )

    def widened(self, dim: int) -> "CodeBook":
        """Return a copy zero-padded to ``dim`` dimensions. The added dimensions set no bits."""
        padding = (0, dim - len(self.center))
        projection = np.pad(self.projection, (padding, (0, 0)))
        return replace(self, center=np.pad(self.center, padding), projection=projection)

    def radius(self, cosines: np.ndarray) -> np.ndarray:
        """Return the Hamming radius likely to cover all vectors at or above each cosine."""
        mean, std = self.differing_bits(cosines)
        radius = np.minimum(np.floor(mean + self.spread * std + 0.5), self.total_bits)
        return np.where(cosines > -1, radius, self.total_bits).astype(np.int64)

    def differing_bits(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and standard deviation of the Hamming distance at each cosine."""
        flip_prob = np.minimum(self.flip_rate * _cosines_to_angles(cosines), 1)
        return self.total_bits * flip_prob, np.sqrt(
            self.total_bits * flip_prob * (1 - flip_prob)
        )


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each nonzero row, rescaling to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1, initial=0)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / row_norms(vectors)[:, None]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between codes whose substrings lie along the last axis."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def train_codebook(
    sample: np.ndarray, substrings: int, bits: int, seed: int = 0
) -> CodeBook:
    """Fit the PCA projection and rotation on a nonempty sample of vectors."""
    center = normalize_rows(sample).mean(axis=0)
    centered = normalize_rows(sample) - center
    total_bits = substrings * bits
    components = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -total_bits:]
    reduced = centered @ components
    # RandomState produces the same sequence in every NumPy version.
    rotation = _nearest_rotation(
        np.random.RandomState(seed).randn(reduced.shape[1], total_bits)
    )
    for _ in range(_ROTATION_ITERATIONS):
        # Add the previous rotation in case a small sample leaves the update underdetermined.
        rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation) + rotation)
    return CodeBook(center, components @ rotation, substrings)


def calibrate_radii(
    codebook: CodeBook, sample: np.ndarray, index_size: int, k: int, recall: float
) -> CodeBook:
    """Calibrate the search radii to reach ``recall`` on the sample's ``k`` nearest neighbors.

    The radii are never tighter than random hyperplanes would require. Each doubling of
    ``index_size`` relative to the sample yields the same number of candidates at a radius about
    one bit smaller.
    """
    unit_vectors = normalize_rows(sample)
    codes = codebook.encode(sample)
    cosines = unit_vectors[:_CALIBRATION_QUERIES] @ unit_vectors.T
    distances = np.stack(
        [hamming_distance(code, codes) for code in codes[:_CALIBRATION_QUERIES]]
    )
    num_candidates = _INITIAL_CANDIDATES * k
    if index_size <= num_candidates:
        return replace(codebook, first_radius=codebook.total_bits)
    median_radius = np.median(
        np.sort(distances)[:, min(num_candidates, len(sample) - 1)]
    )
    codebook = replace(
        codebook,
        first_radius=max(
            int(median_radius) - int(math.log2(index_size / len(sample))), 0
        ),
    )

    neighbors = np.argsort(-cosines)[:, 1 : k + 1]
    cosines, distances = (
        np.take_along_axis(matrix, neighbors, 1) for matrix in (cosines, distances)
    )
    # Near-duplicates differ in too few bits to be useful for calibration.
    is_informative = codebook.differing_bits(cosines)[1] >= 1
    if not is_informative.any():
        return codebook
    cosines, distances = cosines[is_informative], distances[is_informative]
    flip_rate = distances.sum() / (
        codebook.total_bits * _cosines_to_angles(cosines).sum()
    )
    codebook = replace(codebook, flip_rate=max(flip_rate, codebook.flip_rate))
    mean, std = codebook.differing_bits(cosines)
    spread = np.quantile((distances - mean) / np.maximum(std, 1), recall)
    return replace(codebook, spread=max(spread, codebook.spread))


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
