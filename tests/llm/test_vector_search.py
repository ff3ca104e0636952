import logging
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clickprep.llm import queries
from clickprep.llm.binary_codes import normalize_rows, hamming_distance, train_codebook
from clickprep.llm.multi_index import MultiIndex
from clickprep.llm.vector_search import (
    VectorSearchConfig,
    find_nearest_neighbors,
    search_index,
    write_index,
)
from tests.llm.support import with_clashing_columns


def embeddings(spark, rows, element_type=pa.float32()):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def listed(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbors = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbors[query_id].append((vec_id, score))
        assert rank == len(neighbors[query_id])
    return neighbors


def searched(spark, vectors: np.ndarray, config=VectorSearchConfig()) -> dict:
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    return listed(
        find_nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 20 = 0"), config)
    )


def recall(results: dict, vectors: np.ndarray, k: int = 20) -> float:
    """Return recall@k against exact search, asserting that scores and ordering are correct."""
    exact_vectors = vectors.astype(np.float32).astype(float)
    hits = 0
    assert list(results) == list(range(0, len(vectors), 20))
    for query_id, neighbors in results.items():
        scores = (exact_vectors * exact_vectors[query_id]).sum(axis=1)
        ids, actual_scores = map(list, zip(*neighbors))
        assert len(set(ids) - {query_id}) == k and actual_scores == pytest.approx(
            scores[ids], rel=1e-12
        )
        assert neighbors == sorted(neighbors, key=lambda pair: (-pair[1], pair[0]))
        scores[query_id] = -math.inf
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(results))


def generate_clustered_vectors(
    n_rows: int, dim: int, n_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.RandomState(n_rows)
    centers = rng.randn(n_clusters, dim)[rng.randint(n_clusters, size=n_rows)]
    return normalize_rows(centers + noise * rng.randn(n_rows, dim))


@pytest.mark.parametrize(
    ("substrings", "bits", "cell_bits"), [(4, 8, 3), (3, 6, 0), (1, 5, 5)]
)
def test_probe_returns_each_code_within_radius_once(substrings, bits, cell_bits):
    rng = np.random.RandomState(0)
    index = MultiIndex(substrings, bits, cell_bits)
    indexed_codes = rng.randint(1 << bits, size=(700, substrings)).astype(np.uint32)
    radii = np.arange(substrings * bits + 1)
    query_codes = indexed_codes[: len(radii)] ^ np.uint32(1)

    matches, (cells, query_indices) = Counter(), index.cells_to_probe(
        query_codes, radii
    )
    for cell in set(cells.tolist()):
        cell_rows = np.flatnonzero(
            (index.home_cells(indexed_codes) == cell).any(axis=1)
        )
        cell_queries = query_indices[cells == cell]
        for query, row, distance in index.probe(
            cell,
            indexed_codes[cell_rows],
            query_codes[cell_queries],
            radii[cell_queries],
        ):
            matches.update(
                zip(
                    cell_queries[query].tolist(),
                    cell_rows[row].tolist(),
                    distance.tolist(),
                )
            )
    distances = hamming_distance(query_codes[:, None], indexed_codes)
    expected_pairs = zip(*np.nonzero(distances <= radii[:, None]))
    assert matches == Counter(
        (query, row, distances[query, row]) for query, row in expected_pairs
    )
    assert np.bincount(query_indices).tolist() == index.cell_counts(radii).tolist()


def test_learned_rotation_quantizes_better_than_random_rotation():
    sample = generate_clustered_vectors(2000, 48, 12, 0.3)
    codebook = train_codebook(sample, substrings=2, bits=16)
    assert codebook.projection.T @ codebook.projection == pytest.approx(np.eye(32))
    projected = (sample - codebook.center) @ codebook.projection
    randomly_rotated = (
        projected @ np.linalg.qr(np.random.RandomState(1).randn(32, 32)).Q
    )
    assert np.abs(projected).mean() > 1.1 * np.abs(randomly_rotated).mean()


def test_recall_on_sample_data(spark, tables):
    embeddings_table = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")
    result_df = queries.embedding_neighbors(spark, tables)
    expected_dtypes = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }
    assert result_df.dtypes == list(expected_dtypes.items())
    assert (
        recall(listed(result_df), np.array(embeddings_table["embedding"].to_pylist()))
        >= 0.9
    )


DISTRIBUTIONS = {
    "uniform": lambda rng: normalize_rows(rng.randn(4000, 64)),
    "narrow cone": lambda rng: normalize_rows(rng.randn(4000, 32) + 6),
    "unequal norms": lambda rng: rng.randn(3000, 24) * rng.lognormal(size=(3000, 1)),
    "wider than the code": lambda rng: generate_clustered_vectors(3000, 200, 300, 1.0),
    "three dimensions": lambda rng: normalize_rows(rng.randn(3000, 3)),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_recall_with_small_training_sample_and_many_cells(spark, shape):
    vectors = DISTRIBUTIONS[shape](np.random.RandomState(0))
    config = VectorSearchConfig(sample_rows=500, tile_bytes=1600 * vectors.shape[1])
    assert recall(searched(spark, vectors, config), vectors) >= 0.9


def test_clustered_vectors_need_few_reranked_pairs(spark, caplog):
    vectors = generate_clustered_vectors(20_000, 64, 400, 0.25)
    with caplog.at_level(logging.INFO, "clickprep.llm.vector_search"):
        assert recall(searched(spark, vectors), vectors) >= 0.9
    n_reranked, _ = caplog.records[-1].args
    assert n_reranked < 0.02 * 1000 * 20_000


def test_handles_many_exact_and_near_duplicates(spark):
    rng = np.random.RandomState(0)
    vectors = normalize_rows(rng.randn(3000, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = normalize_rows(vectors[1] + 0.01 * rng.randn(1000, 16))
    results = searched(spark, vectors, VectorSearchConfig(tile_bytes=40 * 64))
    assert recall(results, vectors) >= 0.9
    assert [vec_id for vec_id, _ in results[0]] == list(range(3, 63, 3))
    assert [vec_id for vec_id, _ in results[2940]] == list(range(0, 60, 3))


def test_persisted_index_matches_freshly_built_index(spark, tmp_path):
    vectors = generate_clustered_vectors(1000, 16, 20, 0.3)
    config = VectorSearchConfig(tile_bytes=200 * 64)
    vectors_df = embeddings(spark, list(enumerate(vectors.tolist())))
    write_index(vectors_df, str(tmp_path), config)
    results = listed(search_index(str(tmp_path), vectors_df.filter("vec_id % 20 = 0")))
    assert (
        results == searched(spark, vectors, config) and recall(results, vectors) >= 0.9
    )


def test_persisted_index_accepts_higher_dim_queries_but_rejects_doubles_and_overwrite(
    spark, tmp_path
):
    path = str(tmp_path)
    vectors_df = embeddings(spark, [(1, [1.0, 2.0]), (2, [3.0])])
    write_index(vectors_df, path)
    higher_dim_rows = [(9, [1.0, 0.5, 4.0])]
    assert listed(search_index(path, embeddings(spark, higher_dim_rows))) == {
        9: [(2, 3.0), (1, 2.0)]
    }
    with pytest.raises(ValueError, match="holds floats"):
        search_index(path, embeddings(spark, higher_dim_rows, pa.float64()))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_index(vectors_df, path)


def test_empty_persisted_index_returns_no_rows(spark, tmp_path):
    write_index(embeddings(spark, [(1, [0.0])]), str(tmp_path))
    assert search_index(str(tmp_path), embeddings(spark, [(0, [1.0])])).isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 20), (None, [9.0, 9.0]), *[(0, [1.0, 2.0])] * 2]
    rows += [(1, [1.0, 2.0]), (2, [5.0]), (3, [-1.0, -2.0])]
    rows += [(3, [0.0, 0.0, 7.0]), (4, [1e-200, 0.0])]
    vectors_df = with_clashing_columns(embeddings(spark, rows, pa.float64()))
    results = listed(
        find_nearest_neighbors(
            vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 20")
        )
    )
    assert results == {0: [(1, 5.0), (2, 5.0), (4, 1e-200), (3, 0.0), (3, -5.0)]}


@pytest.mark.parametrize(("stored", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_when_no_neighbors_exist(spark, stored, asked):
    vectors_df, queries_df = (
        embeddings(spark, [(0, [1.0])] * count) for count in (stored, asked)
    )
    result_df = find_nearest_neighbors(vectors_df, queries_df)
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )
