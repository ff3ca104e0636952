"""Approximate string matching of passages against a batch of texts, using the q-gram lemma.

One edit changes at most ``q`` of a passage's q-grams, so a match of length ``m`` with ``k`` edits
preserves at least ``m + 1 - q * (k + 1)`` of them, on at most ``k + 1`` adjacent diagonals
(Rasmussen, Stoye and Myers, 2006). Shared q-grams are counted in overlapping bands of diagonals,
and only bands that meet this bound are aligned. No match within the edit budget is missed.
"""

import numpy as np

from clickprep.llm.arrays import lengths_to_offsets, ranges, run_bounds
from clickprep.llm.words import to_code_points

_SPACE = ord(" ")
# Separates concatenated texts. This surrogate never occurs in valid text, so it matches nothing.
_SEPARATOR_CODE_POINT = 0xD800
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Batch sizes for q-gram hits, bands and passages. These bound memory even for repetitive texts.
_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 12
_PASSAGE_BATCH_SIZE = 1 << 12


def _fold_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if character.isalnum() or code_point == _SEPARATOR_CODE_POINT
        else _SPACE
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    fold_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    fold_table[code_points] = 1
    distinct_points = np.flatnonzero(fold_table)
    fold_table[distinct_points] = [
        _fold_code_point(code_point) for code_point in distinct_points
    ]
    folded = fold_table[code_points]
    keep_mask = folded != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return folded[keep_mask]


def normalize(text: str, strip: bool = True) -> str:
    """Lowercase the text and collapse each run of non-alphanumeric characters to one space."""
    normalized = (
        _normalize_code_points(to_code_points(text)).tobytes().decode("utf-32-le")
    )
    return normalized.strip() if strip else normalized


def max_edit_distance(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    return np.floor(lengths * edit_rate + 1e-9).astype(np.int64)


def min_shared_qgrams(lengths: np.ndarray, q: int, edit_rate: float) -> np.ndarray:
    """Return the minimum number of q-grams that each passage must share with a match."""
    return lengths + 1 - q * (max_edit_distance(lengths, edit_rate) + 1)


class PassageIndex:
    """Inverted index from q-gram hashes to their positions in normalized passages.

    Hash collisions only add candidate hits, since every match is verified by alignment.
    """

    def __init__(self, passages: list[str], q: int, edit_rate: float):
        self.q = q
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = max_edit_distance(self.lengths, edit_rate)
        self.needed = min_shared_qgrams(self.lengths, q, edit_rate)
        self.longest = int(self.lengths.max())
        # Number of diagonals per lane. A band spans two adjacent lanes.
        self.lane = int(self.budgets.max()) + 1
        padded = "".join(passage.ljust(self.longest) for passage in passages)
        self.points = to_code_points(padded).reshape(-1, self.longest)

        qgram_counts = self.lengths - q + 1
        offsets = lengths_to_offsets(qgram_counts)
        self.slot_bits = min(int(offsets[-1]).bit_length() + 4, 23)
        # Pack the slot (high bits) and ``points`` position (low bits) to allow an in-place sort.
        entries = np.empty(offsets[-1], np.int64)
        self.list_sizes = np.zeros(1 << self.slot_bits, np.int32)
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            positions = ranges(
                np.arange(len(qgram_counts[batch])) * self.longest, qgram_counts[batch]
            )
            slots = self._slots(self.points[batch].ravel())[positions]
            entries[offsets[start] :][: len(slots)] = (
                slots << 32 | start * self.longest + positions
            )
            np.add.at(self.list_sizes, slots, np.int32(1))
        entries.sort()
        self.listed = entries.astype(np.int32)
        self.list_ends = np.cumsum(self.list_sizes, dtype=np.int32)
        self.occupied = self.list_sizes > 0

    def search(self, texts: list[str]) -> np.ndarray:
        """Return matches as three rows: text index, passage index and minimum edit distance."""
        padding = self.longest + 4 * self.lane
        code_points = to_code_points("".join(texts))
        separator_positions = np.repeat(
            lengths_to_offsets([len(text) for text in texts]), padding
        )
        code_points = _normalize_code_points(
            np.insert(code_points, separator_positions, _SEPARATOR_CODE_POINT)
        )
        # Lower bound, per text, on the first diagonal of any band with hits in that text.
        min_diagonals = (
            np.flatnonzero(code_points == _SEPARATOR_CODE_POINT)[::padding] + self.lane
        )

        results = np.zeros((3, 0), np.int64)
        for passages, diagonals in self._bands(code_points):
            edits = self._align(code_points, passages, diagonals)
            text_indices = np.searchsorted(min_diagonals, diagonals, "right") - 1
            matches = np.stack([text_indices, passages, edits])[
                :, edits <= self.budgets[passages]
            ]
            results = np.concatenate([results, matches], axis=1)
            results = results[:, np.lexsort(results[::-1])]
            results = results[
                :, run_bounds(results[0] * len(self.lengths) + results[1])[:-1]
            ]
        return results

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        num_qgrams = len(code_points) - self.q + 1
        hashes = np.zeros(num_qgrams, np.uint64)
        for shift in range(self.q):
            hashes += code_points[shift : shift + num_qgrams]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (64 - self.slot_bits)).view(np.int64)

    def _bands(self, code_points: np.ndarray):
        """Yield batches of passage indices and first diagonals for the bands with enough hits."""
        slots = self._slots(code_points)
        starts = np.flatnonzero(
            self.occupied[slots] & (code_points[: len(slots)] != _SEPARATOR_CODE_POINT)
        )
        sizes = self.list_sizes[slots[starts]]
        ends = self.list_ends[slots[starts]]
        bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // _HITS_AT_ONCE)
        for first, last in zip(bounds, bounds[1:] - 1):
            # Extend the chunk to include all hits of the bands that start within it.
            chunk = slice(
                first,
                np.searchsorted(starts, starts[last] + self.longest + 2 * self.lane),
            )
            postings = self.listed[ranges(ends[chunk] - sizes[chunk], sizes[chunk])]
            passages, positions = np.divmod(postings, self.longest)
            diagonals = np.repeat(starts[chunk], sizes[chunk]) - positions
            hits = passages.astype(np.int64) << 32 | diagonals // self.lane
            lanes, counts = np.unique(hits, return_counts=True)
            counts[:-1] += counts[1:] * (np.diff(lanes) == 1)
            lanes = lanes[counts >= self.needed[lanes >> 32]]
            for start in range(0, len(lanes), _BAND_BATCH_SIZE):
                batch = lanes[start : start + _BAND_BATCH_SIZE]
                yield batch >> 32, (batch & 0xFFFFFFFF) * self.lane

    def _align(
        self, code_points: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to any substring in or next to its band.

        The banded DP advances one row at a time for all alignments; each column is a diagonal.
        """
        width = 4 * self.lane
        column_offsets = np.arange(width, dtype=np.int32)
        windows = code_points[
            diagonals[:, None] - self.lane + np.arange(self.longest + width)
        ]
        patterns = self.points[passages]
        lengths = self.lengths[passages]
        costs = np.zeros((len(passages), width), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                windows[:, row : row + width] != patterns[:, row, None]
            )
            np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
            with_insertions = (
                np.minimum.accumulate(next_costs - column_offsets, axis=1)
                + column_offsets
            )
            np.copyto(costs, with_insertions, where=(row < lengths)[:, None])
        return costs.min(axis=1)
