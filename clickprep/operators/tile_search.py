"""NumPy kernel for the nearest-neighbor search. Compares vectors within each cell of a tile."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

EDGE_SCHEMA = "set_id long, point_id long, neighbor_id long, distance double"
_ROLE_COLUMNS = ("is_query", "is_candidate")

# Squared distances that are equal to this many decimal places are treated as ties.
_TIE_DECIMALS = 9
TIE_TOLERANCE = 2 * 10.0**-_TIE_DECIMALS

# Batch sizes are small enough for the results to fit in the CPU cache.
_QUERIES_PER_BATCH = 128
_PAIRS_PER_BATCH = 4096
# Approximate pair count at which matrix multiplication is faster than pairwise comparison.
_MATMUL_PAIR_THRESHOLD = 512

# Serialize this module with the task so the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TileSearch:
    """Find the ``k`` nearest neighbors, plus tied opposite-label ones if ``keep_rivals`` is set.

    Positions from ``numeric_from`` onward hold numeric features. The distance between two vectors
    is at least the difference between the norms of those features, so each query is compared only
    with candidates of a similar norm.

    A query's ``bound`` is its maximum squared distance. Candidates it has not yet been compared
    with differ by at least its ``floor`` in the non-numeric positions, so the numeric features can
    contribute at most ``bound - floor``.

    With ``for_links`` (requires ``k == 1``), a neighbor's id is returned only if it has the
    opposite label and may be a mutual nearest neighbor. Otherwise, the nearest distance is
    returned with the query's own id as the neighbor id.
    """

    k: int
    keep_rivals: bool
    numeric_from: int = 0
    for_links: bool = False

    def run(self, tile: pa.Table) -> tuple[pa.Table, int]:
        """Return neighbors within each query's cell and bound (:data:`EDGE_SCHEMA`) and the comparison count."""
        ids, labels, bound = (
            tile[name].to_numpy() for name in ("point_id", "label", "bound")
        )
        vectors = _Vectors(tile, self.numeric_from)
        query, neighbor = np.hstack([*self._possible_pairs(tile, vectors, bound)])
        query, neighbor = query[query != neighbor], neighbor[query != neighbor]
        distance = vectors.squared_distances(query, neighbor)
        if self.keep_rivals:
            distance = distance.round(_TIE_DECIMALS)

        order = np.flatnonzero(distance <= bound[query])
        order = order[np.lexsort((ids[neighbor[order]], distance[order], query[order]))]
        query = query[order]
        neighbor = neighbor[order]
        distance = distance[order]
        pair_idx = np.arange(len(query))
        capped_idx = np.minimum(pair_idx, np.searchsorted(query, query) + self.k - 1)
        keep_mask = pair_idx == capped_idx
        is_opposite_label = labels[query] != labels[neighbor]
        if self.for_links:
            nearest_distance = np.full(len(tile), np.inf)
            nearest_distance[query[keep_mask]] = distance[keep_mask]
            # Exclude null labels. The tolerance covers summation order differing by direction.
            is_opposite_label &= ~np.isnan(labels[query] + labels[neighbor])
            is_opposite_label &= (
                distance <= nearest_distance[neighbor] * (1 + 1e-12) + TIE_TOLERANCE
            )
            neighbor = np.where(is_opposite_label, neighbor, query)
        if self.keep_rivals:
            keep_mask |= (distance == distance[capped_idx]) & is_opposite_label

        edges = tile.select(["set_id", "point_id"]).take(query[keep_mask])
        edges = edges.append_column("neighbor_id", [ids[neighbor[keep_mask]]])
        return edges.append_column("distance", [distance[keep_mask]]), vectors.compared

    def _possible_pairs(
        self, tile: pa.Table, vectors: "_Vectors", bound: np.ndarray
    ) -> Iterator:
        floor = tile["floor"].to_numpy()
        cell_offset = np.unique(tile["cell"].to_numpy(), return_inverse=True)[1] * (
            len(tile) + 1
        )
        sorted_norms = np.sort(vectors.lengths)
        sort_key = cell_offset + np.searchsorted(sorted_norms, vectors.lengths)
        order = np.argsort(sort_key, kind="stable")
        queries, candidates = (
            order[tile[role].to_numpy()[order]] for role in _ROLE_COLUMNS
        )

        def find_candidate_range(
            rows: np.ndarray, limit: np.ndarray
        ) -> list[np.ndarray]:
            """Return each row's range of ``candidates`` that may be within squared distance ``limit``."""
            norms = vectors.lengths[rows]
            radius = (
                np.sqrt((limit - floor[rows]).clip(0) + TIE_TOLERANCE) * (1 + 1e-12)
                + norms * 1e-12
            )
            rank_bounds = np.searchsorted(
                sorted_norms, norms - radius
            ), np.searchsorted(sorted_norms, norms + radius)
            return [
                np.searchsorted(sort_key[candidates], cell_offset[rows] + rank)
                for rank in rank_bounds
            ]

        # For wide ranges, probe a few adjacent candidates first to tighten the distance bound.
        low, high = find_candidate_range(queries, bound[queries])
        num_probes = 2 * self.k + 1
        is_wide = high - low > 4 * num_probes
        rows = queries[is_wide]
        probe_start = np.searchsorted(sort_key[candidates], sort_key[rows]) - self.k
        probes = candidates[
            probe_start.clip(low[is_wide], high[is_wide] - num_probes)[:, None]
            + np.arange(num_probes)
        ]
        probe_distances = vectors.squared_distances(
            np.repeat(rows, num_probes), probes.ravel()
        ).reshape(-1, num_probes)
        probe_distances[probes == rows[:, None]] = np.inf
        kth_probe_distance = np.sort(probe_distances)[:, self.k - 1]
        low[is_wide], high[is_wide] = find_candidate_range(
            rows, np.minimum(bound[rows], kth_probe_distance)
        )

        counts = high - low
        disjoint_starts = np.flatnonzero(low[1:] >= high[:-1]) + 1
        batch_starts = np.union1d(
            disjoint_starts, np.arange(0, len(queries), _QUERIES_PER_BATCH)
        )
        for start, end, num_pairs in zip(
            batch_starts,
            [*batch_starts[1:], None],
            np.add.reduceat(counts, batch_starts),
        ):
            if num_pairs >= _MATMUL_PAIR_THRESHOLD:
                batch_candidates = candidates[
                    low[start:end].min() : high[start:end].max()
                ]
                yield vectors.shortlist(queries[start:end], batch_candidates, self.k)
                counts[start:end] = 0
        remaining_idx = np.arange(counts.sum()) + np.repeat(
            low + counts - counts.cumsum(), counts
        )
        yield np.repeat(queries, counts), candidates[remaining_idx]


class _Vectors:
    """A tile's vectors in dense and padded sparse form, with a running count of comparisons."""

    def __init__(self, tile: pa.Table, numeric_from: int) -> None:
        position_lists = tile["positions"].combine_chunks()
        values = pc.list_flatten(tile["values"]).to_numpy()
        rows = pc.list_parent_indices(position_lists).to_numpy()[values != 0]
        positions = position_lists.flatten().to_numpy()[values != 0]
        values = values[values != 0]
        # Column 0 is all zeros and is used as padding in the sparse form.
        columns = np.cumsum(np.bincount(positions) > 0)[positions]
        row_offsets = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.matrix = np.zeros((len(tile), columns.max(initial=0) + 1))
        self.columns = np.zeros((len(tile), row_offsets.max(initial=0) + 1), int)
        self.values = np.zeros(self.columns.shape)
        self.matrix[rows, columns] = self.values[rows, row_offsets] = values
        self.columns[rows, row_offsets] = columns
        numeric_squares = values**2 * (positions >= numeric_from)
        self.lengths = np.sqrt(np.bincount(rows, numeric_squares, len(tile)))
        self.compared = 0

    def squared_distances(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> np.ndarray:
        self.compared += len(left_rows)
        distances = np.empty(len(left_rows))
        for start in range(0, len(left_rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            left, right = left_rows[batch], right_rows[batch]
            right_nonzero_diff = self._at(left, right) - self.values[right]
            left_only_diff = self.values[left] * (self._at(right, left) == 0)
            distances[batch] = sum(
                np.einsum("ij,ij->i", d, d)
                for d in (right_nonzero_diff, left_only_diff)
            )
        return distances

    def _at(self, rows: np.ndarray, index_rows: np.ndarray) -> np.ndarray:
        return self.matrix.take(
            self.columns[index_rows] + rows[:, None] * self.matrix.shape[1]
        )

    def shortlist(self, queries: np.ndarray, candidates: np.ndarray, k: int) -> tuple:
        """Return the (query, candidate) pairs that may be among each query's ``k`` nearest.

        A float32 matrix product approximates all distances quickly, with an error bounded by the
        two squared norms. A pair is pruned only if it is too distant even allowing for that error.
        """
        self.compared += len(queries) * len(candidates)
        relative_error = (self.columns.shape[1] + 8) * np.finfo(np.float32).eps
        query_sq_norms, candidate_sq_norms = (
            np.square(self.values[rows]).sum(axis=1) for rows in (queries, candidates)
        )
        left, right = (
            self.matrix[rows].astype(np.float32) for rows in (queries, candidates)
        )
        # Omit the query's squared norm, since it does not affect the ranking of its candidates.
        bound = (-2 * left) @ right.T + (
            candidate_sq_norms * (1 + relative_error)
        ).astype(np.float32)
        bound[queries[:, None] == candidates] = np.inf
        kth_idx = min(k, len(candidates)) - 1
        kth_upper_bound = (
            np.partition(bound, kth_idx)[:, kth_idx] if kth_idx else bound.min(axis=1)
        )
        bound -= (2 * relative_error * candidate_sq_norms).astype(np.float32)
        rows, columns = np.nonzero(
            bound
            <= (kth_upper_bound + 2 * relative_error * query_sq_norms + TIE_TOLERANCE)[
                :, None
            ]
        )
        return queries[rows], candidates[columns]
