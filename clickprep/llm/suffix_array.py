"""Executor-side text segmentation and maximal repeat search for :mod:`clickprep.llm.repeats`."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from clickprep.llm.arrays import (
    locate_in_lists,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_bounds,
)

# Sentinel for a suffix's preceding byte when it differs between occurrences or does not exist.
LEFT_DIVERSE = -1
_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows hashed per batch, small enough to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class RollingHasher:
    """Rolling hash over every window of ``width`` bytes. Collisions do not affect correctness."""

    width: int

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        size = _WINDOW_BATCH_SIZE + self.width
        return [
            np.full(size, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        ]

    def __call__(self, data: np.ndarray) -> np.ndarray:
        powers, inverse_powers = self._powers
        hashes = np.empty(max(len(data) - self.width + 1, 0), np.uint64)
        for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            chunk = data[start : start + _WINDOW_BATCH_SIZE + self.width - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[1 : len(chunk) + 1], out=prefix_sums[1:])
            window_sums = prefix_sums[self.width :] - prefix_sums[: -self.width]
            hashes[start : start + len(window_sums)] = (
                window_sums * inverse_powers[: len(window_sums)]
            )
        return hashes


def split_segments(
    texts: list[bytes], window_size: int, anchor_hasher: RollingHasher
) -> tuple[np.ndarray, ...]:
    """Split texts into segments and return each one's text index, start, end and anchor position.

    A window's anchor is its minimizer, the leftmost substring with the smallest hash, so equal
    windows have equal anchors. A segment spans consecutive windows with the same anchor, and each
    window belongs to exactly one segment.

    A substring with a short period ties with its own repeats, so as an anchor it would shift with
    every window. It is therefore chosen only when the whole window is periodic; see
    :func:`collapse_periodic_segments`.
    """
    lengths = np.array([len(text) for text in texts])
    anchors = _anchor_positions(
        np.frombuffer(b"".join(texts), np.uint8), window_size, anchor_hasher
    )
    offsets = lengths_to_offsets(lengths)
    bounds = np.concatenate(
        [run_bounds(anchors), offsets, offsets - window_size + 1]
    ).clip(0, len(anchors))
    bounds.sort()
    bounds = bounds[run_bounds(bounds)[:-1]]
    rows, starts = locate_in_lists(bounds[:-1], lengths)
    ends = starts + np.diff(bounds) + window_size - 1
    is_valid = ends <= lengths[rows]
    return (
        rows[is_valid],
        starts[is_valid],
        ends[is_valid],
        (anchors[bounds[:-1]] - offsets[rows])[is_valid],
    )


def _anchor_positions(
    data: np.ndarray, window_size: int, anchor_hasher: RollingHasher
) -> np.ndarray:
    num_candidates = window_size - anchor_hasher.width + 1
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint32)
    for start in range(0, len(anchors), _WINDOW_BATCH_SIZE // 2):
        chunk = data[start : start + _WINDOW_BATCH_SIZE // 2 + window_size - 1]
        min_keys = anchor_hasher(chunk) >> 1
        for is_periodic in (
            _periodic_substring_masks(chunk, anchor_hasher.width)
            if num_candidates > 1
            else ()
        ):
            min_keys[is_periodic] |= np.uint64(1 << 63)
        # Pack the position into the low 32 bits so the sliding minimum breaks ties to the left.
        min_keys &= np.uint64(0xFFFFFFFF << 32)
        min_keys |= np.arange(start, start + len(min_keys), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span += step
        anchors[start : start + len(min_keys)] = min_keys
    return anchors


def _periodic_substring_masks(data: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield masks whose union marks the substrings with a period of at most ``width // 4``."""
    # Shorter periods need no separate check because each has a multiple in this range.
    for period in range(width // 8 + 1, width // 4 + 1):
        matches, span = data[:-period] == data[period:], 1
        while matches.any():
            if span == width - period:
                yield matches
                break
            step = min(span, width - period - span)
            matches = matches[:-step] & matches[step:]
            span = span + step


def collapse_periodic_segments(
    texts: list[bytes], rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, count and stride of each run of identical, evenly spaced segments.

    This reduces megabytes of one repeated character to a single segment with a count.
    """
    strides = np.diff(starts, append=0)
    lengths = ends - starts
    continues_run = np.zeros(len(rows), bool)
    continues_run[1:] = (rows[1:] == rows[:-1]) & (lengths[1:] == lengths[:-1])
    continues_run[1:] &= strides[1:] == strides[:-1]
    # Runs of only two segments are not worth comparing.
    candidate_runs = np.flatnonzero(np.diff(continues_run, append=False)).reshape(-1, 2)
    continues_run[:] = False
    for first, last in candidate_runs[candidate_runs[:, 1] - candidate_runs[:, 0] > 1]:
        run_bytes = np.frombuffer(texts[rows[first]], np.uint8)[
            starts[first] : ends[last]
        ]
        mismatches = np.flatnonzero(
            run_bytes[: -strides[first]] != run_bytes[strides[first] :]
        )
        mismatches_before_start, mismatches_before_end = (
            np.searchsorted(mismatches, positions[first:last] - starts[first])
            for positions in (starts, ends)
        )
        continues_run[first + 1 : last + 1] = (
            mismatches_before_start == mismatches_before_end
        )
    run_starts = np.flatnonzero(~continues_run)
    run_lengths = np.diff(run_starts, append=len(rows))
    return run_starts, run_lengths, strides[run_starts] * (run_lengths > 1)


@dataclass(frozen=True)
class RepeatIntervals:
    """A slice of a suffix array and the maximal repeats it contains.

    Suffix ``i`` begins at offset ``starts[i]`` of string ``strings[i]``. Repeat ``r`` is
    ``lengths[r]`` bytes long and occurs at the ``sizes[r]`` suffixes starting at ``firsts[r]``.
    Longer repeats precede the shorter ones whose intervals enclose theirs.
    """

    strings: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray

    def longest_repeats(self) -> np.ndarray:
        """Return the length of the longest repeat at each suffix, or 0 if there is none."""
        max_lengths = np.zeros(len(self.starts), np.int64)
        for length, first, size in zip(
            self.lengths[::-1], self.firsts[::-1], self.sizes[::-1]
        ):
            max_lengths[first : first + size] = length
        return max_lengths


def find_maximal_repeats(
    strings: list[bytes], copy_counts: np.ndarray, hasher: RollingHasher
) -> Iterator[RepeatIntervals]:
    """Yield all maximal repeats of at least ``hasher.width`` bytes.

    String ``i`` counts as ``copy_counts[i]`` occurrences. Maximal repeats are the intervals of the
    longest common prefix (LCP) interval tree that are left-diverse, meaning their suffixes are not
    all preceded by the same byte (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """
    for rows, starts, prev_bytes in iter_candidate_suffixes(
        strings, copy_counts, hasher
    ):
        suffixes = [
            strings[row][start:] for row, start in zip(rows.tolist(), starts.tolist())
        ]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        rows, starts, prev_bytes = rows[order], starts[order], prev_bytes[order]
        lengths, lcp = _compute_lcp_array([suffixes[index] for index in order])
        lcp[lcp < hasher.width] = 0

        # A duplicated string forms an interval on its own.
        is_duplicated = (starts == 0) & (copy_counts[rows] > 1)
        is_leaf_repeat = is_duplicated & (lengths > np.maximum(lcp, np.roll(lcp, 1)))
        leaves = [
            (lengths[index], index, 1) for index in np.flatnonzero(is_leaf_repeat)
        ]
        intervals = [
            *leaves,
            *iter_left_diverse_intervals(lcp.tolist(), prev_bytes.tolist()),
        ]
        yield RepeatIntervals(
            rows, starts, *np.array(intervals, np.int64).reshape(-1, 3).T
        )


def iter_candidate_suffixes(
    strings: list[bytes], copy_counts: np.ndarray, hasher: RollingHasher
):
    """Yield the string index, start and preceding byte of suffixes, in batches of whole subtrees.

    Suffixes with the same first window form a subtree. If they all have the same preceding byte,
    no interval in the subtree can be maximal, so it is pruned before the suffixes are sorted.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(string) for string in strings])
    window_counts = np.maximum(lengths - hasher.width + 1, 0)
    positions = ranges(lengths_to_offsets(lengths)[:-1], window_counts)
    hashes = hasher(data)[positions]
    order = np.argsort(hashes)
    rows = list_parent_indices(window_counts)[order]
    starts = ranges(0, window_counts)[order]
    prev_bytes = np.where(
        starts > 0, data[positions[order] - 1].astype(np.int16), LEFT_DIVERSE
    )

    bounds = run_bounds(hashes[order])
    min_byte, max_byte = (
        ufunc.reduceat(prev_bytes, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    is_repeated = np.add.reduceat(copy_counts[rows], bounds[:-1]) > 1
    is_candidate = is_repeated & ((min_byte != max_byte) | (min_byte == LEFT_DIVERSE))
    subtree_starts = bounds[:-1][is_candidate]
    subtree_sizes = np.diff(bounds)[is_candidate]
    batch_bounds = run_bounds(
        lengths_to_offsets(subtree_sizes)[:-1] // _SUFFIX_BATCH_SIZE
    )
    for low, high in zip(batch_bounds, batch_bounds[1:]):
        indices = ranges(subtree_starts[low:high], subtree_sizes[low:high])
        yield rows[indices], starts[indices], prev_bytes[indices]


def _compute_lcp_array(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each sorted suffix and of its longest common prefix with the next."""
    lengths = np.array([len(suffix) for suffix in suffixes])
    byte_matrix = (
        np.array(suffixes, f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(suffixes), -1)
    )
    is_mismatch = byte_matrix[:-1] != byte_matrix[1:]
    is_mismatch[:, -1] = True
    lcp = np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:]))
    return lengths, np.append(lcp, 0)


def iter_left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the interval tree bottom-up, yielding each repeat's length, first suffix and size."""
    stack: list[tuple[int, int, int]] = []
    for index, (lcp_length, prev_byte) in enumerate(zip(lcp, prev_bytes)):
        first = index
        while stack and stack[-1][0] >= lcp_length:
            length, first, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = LEFT_DIVERSE
            if length > lcp_length and prev_byte == LEFT_DIVERSE:
                yield length, first, index + 1 - first
        if lcp_length:
            stack.append((lcp_length, first, prev_byte))
