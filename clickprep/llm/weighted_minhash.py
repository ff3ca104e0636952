"""Improved consistent weighted sampling (Ioffe, 2010) and exact weighted Jaccard similarity."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from clickprep.llm.arrays import list_parent_indices, ranges, run_bounds, splitmix64
from clickprep.llm.shingles import Shingles

# A feature's random variates (r, log c and beta) come from three lookup tables indexed by its hash.
_TABLE_BITS = 13
_FEATURE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096
# Number of bits per sample retained in a sketch.
SKETCH_BITS = 4


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Draws samples whose collision probability for two sets is their weighted Jaccard similarity."""

    samples: int
    seed: int = 0

    @cached_property
    def _draws(self) -> list[np.ndarray]:
        # RandomState produces the same sequence in every NumPy version.
        rng = np.random.RandomState(self.seed)
        shape = (1 << _TABLE_BITS, self.samples)
        r, c = (-np.log(rng.rand(*shape) * rng.rand(*shape)) for _ in range(2))
        return [table.astype(np.float32) for table in (r, np.log(c), rng.rand(*shape))]

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, representing the selected feature and its quantized weight."""
        min_log_a = np.full(self.samples, np.inf, np.float32)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            hashes = features[batch].view(np.int64)
            r, log_c, beta = (
                table.take(hashes >> table_idx * _TABLE_BITS & len(table) - 1, axis=0)
                for table_idx, table in enumerate(self._draws)
            )
            t = np.floor(np.log(weights[batch, None]).astype(np.float32) / r + beta)
            min_log_a = np.minimum(min_log_a, (log_c - r * (t - beta + 1)).min(axis=0))
        return splitmix64(min_log_a.view(np.uint32).astype(np.uint64))


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one hash per LSH band of ``rows_per_band`` samples for each signature."""
    keys = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the low bits of each signature into 64-bit words, by bit plane, lowest plane first."""
    bit_planes = [
        np.packbits(signatures >> bit & 1, axis=1) for bit in range(SKETCH_BITS)
    ]
    return np.concatenate(bit_planes, axis=1).view(np.int64)


def weighted_jaccard(
    shingles: Shingles, weights: np.ndarray, num_left: int
) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity of the first ``num_left`` texts to the rest.

    The similarity is the sum of minimum weights divided by the sum of maximum weights. Each
    increment between a shingle's distinct weights becomes a column, and a text has the columns up
    to its own weight. The sum of minimums is then a matrix product, restricted to the columns
    present on both sides.
    """
    num_right = len(shingles.per_text) - num_left
    order = np.lexsort((weights, shingles.indices))
    shingle_bounds = run_bounds(shingles.indices[order])
    level_bounds = np.union1d(shingle_bounds, run_bounds(weights[order]))
    last_col = list_parent_indices(np.diff(level_bounds))
    first_col = np.repeat(last_col[shingle_bounds[:-1]], np.diff(shingle_bounds))
    levels = weights[order[level_bounds[:-1]]]
    increments = np.diff(levels, prepend=0)
    increments[first_col] = levels[first_col]

    col_counts = last_col - first_col + 1
    text_idx = np.repeat(list_parent_indices(shingles.per_text)[order], col_counts)
    col_idx = ranges(first_col, col_counts)
    entry_weights = increments[col_idx]
    totals = np.bincount(text_idx, entry_weights, num_left + num_right)
    is_shared_col = (
        np.bincount(col_idx, text_idx < num_left)
        * np.bincount(col_idx, text_idx >= num_left)
        > 0
    )

    shared_entries = np.flatnonzero(is_shared_col[col_idx])
    shared_entries = shared_entries[np.argsort(col_idx[shared_entries])]
    batch_idx, col_idx = np.divmod(
        np.cumsum(is_shared_col)[col_idx[shared_entries]] - 1, _COLUMN_BATCH_SIZE
    )
    intersection = np.zeros((num_left, num_right))
    for start, end in pairwise(run_bounds(batch_idx)):
        batch_entries = shared_entries[start:end]
        batch_cols = col_idx[start:end]
        matrix = np.zeros((num_left + num_right, batch_cols.max() + 1))
        matrix[text_idx[batch_entries], batch_cols] = entry_weights[batch_entries]
        intersection += matrix[:num_left] @ np.sign(matrix[num_left:]).T
    return intersection / (totals[:num_left, None] + totals[num_left:] - intersection)
