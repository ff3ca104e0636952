import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.operators.tile_search import TileSearch

# Values that produce ties and near-ties, or are too large to distinguish in float32.
coordinates = st.sampled_from([0.0, 1.0, 1.0 + 1e-7, 0.5, -0.3, 1e9, 1e9 + 1])
point = st.tuples(st.tuples(*[coordinates] * 3), st.integers(0, 1))
points = st.lists(point, min_size=1) | st.lists(point, min_size=70)


def search(points, k, keep_rivals, bound=np.inf, floor=0.0, **options):
    vectors, labels = map(np.array, zip(*points))
    tile = pa.Table.from_pylist(
        [
            {
                "set_id": 0,
                "point_id": point_id,
                "cell": 0,
                "label": label,
                "positions": [2, 5, 7],
                "values": vector,
                "bound": bound,
                "floor": floor,
                "is_query": True,
                "is_candidate": True,
            }
            for point_id, (vector, label) in enumerate(points)
        ]
    )
    distances = np.square(vectors[:, None] - vectors).sum(axis=2)
    np.fill_diagonal(distances, np.inf)
    return (
        TileSearch(k, keep_rivals, 5, **options).run(tile)[0].to_pandas(),
        distances,
        labels,
    )


@settings(deadline=None, derandomize=True)
@given(points, st.integers(1, 5))
def test_finds_nearest_neighbors_despite_rounding_error(points, k):
    edges, distances, _ = search(points, k, keep_rivals=False)
    for point_id, point_distances in enumerate(distances):
        neighbors = edges[edges.point_id == point_id]
        np.testing.assert_allclose(
            neighbors.distance, np.sort(point_distances)[:-1][:k], rtol=1e-14
        )
        np.testing.assert_allclose(
            neighbors.distance, point_distances[neighbors.neighbor_id], rtol=1e-14
        )


@settings(deadline=None, derandomize=True)
@given(points)
def test_keeps_all_tied_opposite_class_neighbors(points):
    edges, distances, labels = search(points, 1, keep_rivals=True)
    for point_id, point_distances in enumerate(distances.round(9)):
        opposite_class_ids = np.flatnonzero(
            (point_distances == point_distances.min()) & (labels != labels[point_id])
        )
        neighbor_ids = edges[edges.point_id == point_id].neighbor_id
        assert (
            set(opposite_class_ids) <= set(neighbor_ids)
            and len(neighbor_ids) <= len(opposite_class_ids) + 1
        )


@settings(deadline=None, derandomize=True)
@given(points)
def test_link_search_returns_mutual_nearest_neighbors_of_opposite_class(points):
    edges, distances, labels = search(points, 1, keep_rivals=True, for_links=True)
    distances = distances.round(9)
    min_distances = distances.min(axis=1)
    for point_id, point_distances in enumerate(distances):
        neighbors = edges[edges.point_id == point_id]
        neighbor_ids = set(neighbors.neighbor_id) - {point_id}
        is_opposite_class_neighbor = (point_distances == point_distances.min()) & (
            labels != labels[point_id]
        )
        assert (
            set(
                np.flatnonzero(
                    is_opposite_class_neighbor & (point_distances == min_distances)
                )
            )
            <= neighbor_ids
        )
        assert neighbor_ids <= set(
            np.flatnonzero(point_distances <= min_distances * (1 + 1e-11) + 1e-8)
        )
        assert all(
            labels[neighbor_id] != labels[point_id] for neighbor_id in neighbor_ids
        )
        assert len(neighbors) >= (len(points) > 1)
        np.testing.assert_allclose(
            neighbors.distance, point_distances.min(), rtol=1e-14
        )


@settings(deadline=None, derandomize=True)
@given(points, st.integers(1, 5), st.sampled_from([0.25, 1.0, 2.0, np.inf]))
def test_distance_bounds_do_not_prune_new_neighbors(points, k, bound):
    floor = 0.25
    edges, distances, _ = search(points, k, keep_rivals=False, bound=bound, floor=floor)
    categories = np.array([vector[0] for vector, _ in points])
    assert (edges.distance <= bound).all()
    for point_id, point_distances in enumerate(distances):
        is_new = np.square(categories - categories[point_id]) >= floor
        is_near = point_distances < min(
            bound, np.sort(point_distances)[: k + 1][-1]
        ) * (1 - 1e-14)
        neighbor_ids = edges[edges.point_id == point_id].neighbor_id
        assert set(np.flatnonzero(is_new & is_near)) <= set(neighbor_ids)


def test_breaks_ties_by_lowest_id():
    tied_points = [((0.0, value, 0.0), 0) for value in (1.0, 1.5, 0.5)]
    edges, _, _ = search(tied_points, 1, keep_rivals=False)
    assert edges[edges.point_id == 0].neighbor_id.tolist() == [1]
