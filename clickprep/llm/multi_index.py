"""Exact Hamming radius search by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` substrings, each with its own hash table. If two codes differ in at most
``r`` bits, then by the pigeonhole principle some substring ``j`` differs in at most
``(r - j) // m`` bits. Probing each table within that radius of the query finds every match.

Each table is partitioned across the cluster into *cells* by the leading bits of its substring. A
query is routed only to cells whose leading bits are within its radius, and probes the trailing bits
in each cell with the remaining radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from clickprep.llm.arrays import (
    slice_by_cost,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)

# Batch sizes for probes and for the candidate codes they return.
_PROBE_BATCH_SIZE = 1 << 17
_HITS_AT_ONCE = 1 << 17


class _BitFlipMasks:
    """All XOR masks of width ``bits``, sorted by ascending Hamming weight."""

    def __init__(self, bits: int):
        popcounts = np.bitwise_count(np.arange(1 << bits))
        self.masks = np.argsort(popcounts, kind="stable")
        self._volumes = lengths_to_offsets(np.bincount(popcounts))

    def volume(self, radii: np.ndarray) -> np.ndarray:
        """Return the Hamming ball size for each radius, or 0 for a negative radius."""
        return self._volumes.take(radii + 1, mode="clip")

    def around(
        self, values: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all neighbors within each value's radius, and their indices into ``values``."""
        volumes = self.volume(radii)
        return np.repeat(values, volumes) ^ self.masks[
            ranges(0, volumes)
        ], list_parent_indices(volumes)


@dataclass(frozen=True)
class MultiIndex:
    """``substrings`` hash tables with ``bits``-bit keys, partitioned by the top ``cell_bits``."""

    substrings: int
    bits: int
    cell_bits: int

    @property
    def _slot_bits(self) -> int:
        return self.bits - self.cell_bits

    @cached_property
    def _cell_flips(self) -> _BitFlipMasks:
        return _BitFlipMasks(self.cell_bits)

    @cached_property
    def _slot_flips(self) -> _BitFlipMasks:
        return _BitFlipMasks(self._slot_bits)

    def home_cells(self, codes: np.ndarray) -> np.ndarray:
        """Return the cell that stores each code in each table."""
        table_offsets = np.arange(self.substrings) << self.cell_bits
        return table_offsets | codes.astype(np.int64) >> self._slot_bits

    def cells_to_probe(
        self, codes: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells that may contain a match within each radius, and their query indices."""
        cells, parent_idx = self._cell_flips.around(
            self.home_cells(codes).ravel(), self._table_radii(radii).ravel()
        )
        return cells, parent_idx // self.substrings

    def cell_counts(self, radii: np.ndarray) -> np.ndarray:
        """Return the number of cells that :meth:`cells_to_probe` produces for each radius."""
        return self._cell_flips.volume(self._table_radii(radii)).sum(axis=1)

    def probe(
        self,
        cell: int,
        stored_codes: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, stored code indices and Hamming distances for matches in ``cell``.

        A pair found by multiple tables is emitted only by the first, so each pair appears exactly
        once across all cells.
        """
        table = cell >> self.cell_bits
        slot_mask = (1 << self._slot_bits) - 1
        slots = stored_codes[:, table].astype(np.int64) & slot_mask
        slot_order = np.argsort(slots)
        slot_sizes = np.bincount(slots, minlength=slot_mask + 1)
        slot_offsets = lengths_to_offsets(slot_sizes)
        is_occupied = slot_sizes > 0

        table_radii = self._table_radii(radii)
        remaining_radii = table_radii[:, table] - np.bitwise_count(
            self.home_cells(queries)[:, table] ^ cell
        )
        query_slots = queries[:, table].astype(np.int64) & slot_mask
        columns = [
            np.ascontiguousarray(array.T)
            for array in (queries, stored_codes[slot_order], table_radii)
        ]
        for query_batch in slice_by_cost(
            self._slot_flips.volume(remaining_radii), _PROBE_BATCH_SIZE
        ):
            probed_slots, probe_query_idx = self._slot_flips.around(
                query_slots[query_batch], remaining_radii[query_batch]
            )
            hit_idx = np.flatnonzero(is_occupied[probed_slots])
            probed_slots = probed_slots[hit_idx]
            probe_query_idx = probe_query_idx[hit_idx] + query_batch.start
            hit_counts = slot_sizes[probed_slots]
            for hit_batch in slice_by_cost(hit_counts, _HITS_AT_ONCE):
                query_idx = np.repeat(probe_query_idx[hit_batch], hit_counts[hit_batch])
                stored_idx = ranges(
                    slot_offsets[probed_slots[hit_batch]], hit_counts[hit_batch]
                )
                distance, is_first = _compare_codes(
                    table, query_idx, stored_idx, *columns
                )
                match_idx = np.flatnonzero(is_first & (distance <= radii[query_idx]))
                yield query_idx[match_idx], slot_order[stored_idx[match_idx]], distance[
                    match_idx
                ]

    def _table_radii(self, radii: np.ndarray) -> np.ndarray:
        return (radii[:, None] - np.arange(self.substrings)) // self.substrings


def _compare_codes(
    table: int,
    query_idx: np.ndarray,
    stored_idx: np.ndarray,
    query_codes: np.ndarray,
    stored_codes: np.ndarray,
    table_radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's Hamming distance and whether ``table`` is the first table to find it."""
    distance = np.zeros(len(query_idx), np.int16)
    is_first = np.ones(len(query_idx), bool)
    for table_idx, (query_keys, stored_keys, radii) in enumerate(
        zip(query_codes, stored_codes, table_radii)
    ):
        substring_distance = np.bitwise_count(
            query_keys[query_idx] ^ stored_keys[stored_idx]
        )
        distance += substring_distance
        if table_idx < table:
            is_first &= substring_distance > radii[query_idx]
    return distance, is_first
