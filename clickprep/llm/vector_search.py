"""Approximate nearest neighbor search by inner product, using multi-index hashing.

Each vector is encoded as a learned binary code and indexed by every substring of that code. A query
retrieves all codes within a Hamming radius, and the candidates are reranked by exact inner product.
The ``k``-th best score then bounds the angle to any better vector. The query is complete once its
radius covers that angle; otherwise it is rerun with a larger radius. Queries in dense regions
therefore probe few cells, and only those without near neighbors need a large radius. Candidate
lists are never truncated.

Cells are searched in tiles of bounded size, each returning only the candidates that can still reach
the top k. A large cluster of near-duplicates is thus spread over many tasks, and its pairs are
never all materialized.

:func:`find_nearest_neighbors` builds the index and searches it in one call. For repeated searches,
persist the index with :func:`write_index` and query it with :func:`search_index`.
"""

import json
import logging
import math
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from clickprep.llm.arrays import (
    Batches,
    slice_by_cost,
    list_sums,
    lengths_to_offsets,
    pack,
    ranges,
    unpack_binary,
)
from clickprep.llm.binary_codes import (
    CodeBook,
    calibrate_radii,
    train_codebook,
    row_norms,
)
from clickprep.llm.multi_index import MultiIndex
from clickprep.operators.joins import build_lookup_with_metrics
from clickprep.session import ScratchTables, materialize

logger = logging.getLogger(__name__)

# Scores are negated so that an ascending sort puts the best neighbor first.
_TOP_K_FIELD = "best array<struct<negated_score double, vec_id long, found_key binary>>"
_QUERY_STATE_SCHEMA = (
    f"key binary, {_TOP_K_FIELD}, vector binary, code binary, floor double, searched long, radius long, "
    "cells array<long>"
)
_INDEX_SCHEMA = "key binary, vec_id long, vector binary, code binary, cells array<long>"
_NEIGHBOR_SCHEMA = "key binary, negated_score double, vec_id long, found_key binary"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# The substring length is about log2(row count) bits, clipped to these bounds.
_SUBSTRING_BITS = (16, 32)
# Maximum radius increase per pass, in bits per substring.
_RADIUS_STEP = 2
_CELL_BATCH_SIZE = 1 << 20
_COMPONENT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for a top-``k`` search, with radii calibrated to reach ``recall`` on a sample.

    The codebook is trained on at most ``sample_rows`` vectors, sampled by hash; every row is
    indexed. ``substrings`` is the number of hash tables, each of which stores the vectors once.
    ``tile_bytes`` is the approximate size of each side of a tile.
    """

    k: int = 20
    recall: float = 0.95
    substrings: int = 4
    sample_rows: int = 8192
    tile_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.k, self.substrings, self.sample_rows) < 1
            or not 0 < self.recall <= 1
        ):
            raise ValueError(f"counts must be positive, and recall a share: {self}")


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    config: VectorSearchConfig = VectorSearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output columns are
    ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the inner product in double
    precision, and ties are broken by the smaller id. A row with the same id and embedding as the
    query is excluded. A query gets fewer than ``k`` neighbors only if no more exist.

    Rows are dropped if the id is null, or if the embedding is null, all zeros, or has a null or
    non-finite component. Shorter embeddings are zero-padded. Rows are deduplicated on id and
    embedding. If either input is empty, the result is empty.
    """
    precision = _infer_precision(vectors, queries)
    with ScratchTables(vectors.sparkSession, "vector-search") as scratch:
        search, index_df = _index(vectors, precision, config, scratch)
        return _run_queries(search, scratch.write(index_df), queries, scratch)


def write_index(
    vectors: DataFrame, path: str, config: VectorSearchConfig = VectorSearchConfig()
) -> None:
    """Build an index of ``vectors`` and write it to ``path``. Fail if one already exists there.

    The codebook is written last, so a partial index from an interrupted run cannot be searched.
    """
    spark = vectors.sparkSession
    with ScratchTables(spark, "vector-index") as scratch:
        search, index_df = _index(vectors, _infer_precision(vectors), config, scratch)
        index_df.write.parquet(f"{path}/rows", compression="zstd")
    metadata_json = json.dumps(
        search and asdict(search), default=lambda array: array.tolist()
    )
    spark.range(1, numPartitions=1).select(lit(metadata_json)).write.text(
        f"{path}/code_book"
    )


def search_index(path: str, queries: DataFrame) -> DataFrame:
    """Run :func:`find_nearest_neighbors` against the vectors and config of a persisted index.

    A single-precision index rejects double-precision queries, which it would have to round.
    """
    spark = queries.sparkSession
    metadata = json.loads(spark.read.text(f"{path}/code_book").first()[0])
    search = metadata and _Search.restored(**metadata)
    if search and not np.can_cast(_infer_precision(queries), search.space.precision):
        raise ValueError(
            f"the index at {path} holds floats; cast the queries to array<float>"
        )
    with ScratchTables(spark, "vector-search") as scratch:
        return _run_queries(
            search,
            spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/rows"),
            queries,
            scratch,
        )


def _infer_precision(*dfs: DataFrame) -> str:
    all_float32 = all(
        df.schema["embedding"].dataType.elementType == FloatType() for df in dfs
    )
    return "float32" if all_float32 else "float64"


def _index(
    vectors: DataFrame,
    precision: str,
    config: VectorSearchConfig,
    scratch: ScratchTables,
) -> tuple["_Search | None", DataFrame]:
    """Return the fitted search (None if no vector is valid) and the rows with codes and cells."""
    packed_df, metrics = scratch.write_measured(
        _limit_duplicate_vectors(
            _pack_vectors(vectors, precision).distinct(), config.k + 1
        ),
        rows=count("*"),
        width=F.max("width"),
        shortest=F.min("norm"),
        longest=F.max("norm"),
    )
    if not (row_count := metrics.pop("rows")):
        return None, vectors.sparkSession.createDataFrame([], _INDEX_SCHEMA)
    search = _Search.fit(
        packed_df, row_count, _VectorSpace(precision, **metrics), config
    )
    return search, search.file(packed_df)


def _run_queries(
    search: "_Search | None",
    index_df: DataFrame,
    queries: DataFrame,
    scratch: ScratchTables,
) -> DataFrame:
    if search is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    packed_df = _pack_vectors(queries, search.space.precision)
    query_df, metrics = scratch.write_measured(
        packed_df, width=zeroifnull(F.max("width"))
    )
    distinct_df = query_df.select("key", "vector").distinct()
    top_k_df = search.widened(metrics["width"]).run(index_df, distinct_df, scratch)
    return _rank_neighbors(query_df, top_k_df, search.places - 1)


def _pack_vectors(rows: DataFrame, precision: str) -> DataFrame:
    """Drop invalid rows, serialize each embedding as ``vector`` and add its hash as ``key``."""
    array_type = "array<float>" if precision == "float32" else "array<double>"
    return (
        rows.select(col("vec_id").cast("long"), col("embedding").cast(array_type))
        .dropna()
        .mapInArrow(
            _pack_batches, "vec_id long, vector binary, width long, norm double"
        )
        .withColumn("key", unhex(md5("vector")))
    )


def _pack_batches(batches: Batches) -> Batches:
    for batch in batches:
        widths = pc.list_value_length(batch["embedding"]).to_numpy().astype(np.int64)
        values = batch["embedding"].flatten().fill_null(math.nan).to_numpy()
        is_finite = list_sums(np.isfinite(values), widths) == widths
        is_valid = is_finite & (list_sums(values != 0, widths) > 0)
        vectors = pack(values, lengths_to_offsets(widths)).filter(is_valid)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"].filter(is_valid),
                "vector": vectors,
                "width": widths[is_valid],
                "norm": row_norms(
                    _to_matrix(vectors, values.dtype, widths.max(initial=0))
                ),
            }
        )


def _to_matrix(vectors: pa.Array, precision: np.dtype | str, width: int) -> np.ndarray:
    values, widths = unpack_binary(vectors, precision)
    matrix = np.zeros((len(widths), width))
    matrix.ravel()[ranges(np.arange(len(widths)) * width, widths)] = values
    return matrix


def _limit_duplicate_vectors(rows: DataFrame, max_duplicates: int) -> DataFrame:
    """Keep the lowest ids per vector. Duplicates always tie, so the rest cannot reach the top k."""
    duplicate_rank = row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    return (
        rows.withColumn("place", duplicate_rank)
        .filter(col("place") <= max_duplicates)
        .drop("place")
    )


def _rank_neighbors(query_df: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Join each query to the ranked neighbors of its vector, excluding the self-match."""

    def is_not_self_match(neighbor: Column) -> Column:
        return (neighbor["vec_id"] != col("query_id")) | (
            neighbor["found_key"] != col("key")
        )

    return materialize(
        query_df.select("key", col("vec_id").alias("query_id"))
        .distinct()
        .join(top_k_df, "key")
        .select(
            "query_id", posexplode(F.slice(F.filter("best", is_not_self_match), 1, k))
        )
        .select("query_id", col("pos") + 1, "col.vec_id", 0 - col("col.negated_score"))
        .toDF("query_id", "rank", "vec_id", "score")
    )


@dataclass(frozen=True)
class _VectorSpace:
    """The precision, dimension, and minimum and maximum norm of the indexed vectors."""

    precision: str
    width: int
    shortest: float
    longest: float

    def matrix(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return _to_matrix(rows["vector"], self.precision, self.width)

    def least_cosines(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the minimum cosine similarity an indexed vector needs to reach each score."""
        return (
            scores
            / row_norms(queries)
            / np.where(scores > 0, self.longest, self.shortest)
        )


@dataclass(frozen=True)
class _Search:
    """A fitted search that finds the top ``places`` rows for each distinct query vector."""

    space: _VectorSpace
    book: CodeBook
    index: MultiIndex
    places: int
    tile_rows: int

    @classmethod
    def fit(
        cls,
        packed_df: DataFrame,
        rows: int,
        space: _VectorSpace,
        config: VectorSearchConfig,
    ) -> "_Search":
        hash_ordered_df = packed_df.orderBy(xxhash64(lit(config.seed), "key", "vec_id"))
        sample = space.matrix(
            hash_ordered_df.limit(config.sample_rows).select("vector").toArrow()
        )
        bits = int(np.clip(math.ceil(math.log2(rows)), *_SUBSTRING_BITS))
        codebook = train_codebook(sample, config.substrings, bits, config.seed)
        codebook = calibrate_radii(codebook, sample, rows, config.k, config.recall)

        tile_rows = max(
            config.tile_bytes // (space.width * np.dtype(space.precision).itemsize), 1
        )
        cell_bits = int(np.clip(math.ceil(math.log2(rows / tile_rows)), 0, bits))
        index = MultiIndex(config.substrings, bits, cell_bits)
        return cls(space, codebook, index, config.k + 1, tile_rows)

    @classmethod
    def restored(cls, space: dict, book: dict, index: dict, **sizes: int) -> "_Search":
        """Rebuild a search from its JSON-decoded fields."""
        arrays = {name: np.array(book[name]) for name in ("center", "projection")}
        return cls(
            _VectorSpace(**space),
            CodeBook(**book | arrays),
            MultiIndex(**index),
            **sizes,
        )

    def widened(self, width: int) -> "_Search":
        """Return a copy that supports queries with more dimensions than any indexed vector."""
        space = replace(self.space, width=max(self.space.width, width))
        return replace(self, space=space, book=self.book.widened(space.width))

    def file(self, packed_df: DataFrame) -> DataFrame:
        """Index each row by adding its binary ``code`` and its ``cells``, one per hash table."""
        return packed_df.select("key", "vec_id", "vector").mapInArrow(
            self._file_batches, _INDEX_SCHEMA
        )

    def run(
        self, index_df: DataFrame, query_df: DataFrame, scratch: ScratchTables
    ) -> DataFrame:
        """Return each query's ``key`` with its top neighbors in ``best``."""
        rerank_counter = index_df.sparkSession.sparkContext.accumulator(0)

        empty_top_k = F.array().cast(_TOP_K_FIELD.removeprefix("best "))
        state_df = query_df.withColumns({"best": empty_top_k, "searched": lit(-1)})
        completed_dfs = []
        kth_score = 0 - get("best", self.places - 1)["negated_score"]
        is_pending = col("radius") > col("searched")
        while True:
            with_threshold_df = state_df.withColumn(
                "floor", coalesce(kth_score, lit(-math.inf))
            )
            planned_df, metrics = scratch.write_measured(
                with_threshold_df.mapInArrow(self._aim_batches, _QUERY_STATE_SCHEMA),
                waiting=count_if(is_pending),
            )
            completed_dfs.append(planned_df.filter(~is_pending))
            if not metrics["waiting"]:
                logger.info(
                    "reranked %d pairs in %d passes",
                    rerank_counter.value,
                    len(completed_dfs) - 1,
                )
                return reduce(DataFrame.union, completed_dfs)
            pending_df = planned_df.filter(is_pending)
            state_df = self._merged(
                pending_df, self._search_tiles(index_df, pending_df, rerank_counter)
            )

    def _merged(self, pending_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Merge new candidates into ``best``. Each task applies the limit before the shuffle."""
        sort_cols = candidates_df.columns[1:]
        top_candidates_df = (
            candidates_df.withColumn(
                "place", row_number().over(Window.partitionBy("key").orderBy(sort_cols))
            )
            .filter(col("place") <= self.places)
            .groupBy("key")
            .agg(collect_list(struct(sort_cols)).alias("finds"))
        )
        merged_neighbors = sort_array(concat("best", coalesce("finds", F.array())))
        return pending_df.join(top_candidates_df, "key", "left").select(
            "key",
            "vector",
            F.slice(merged_neighbors, 1, self.places).alias("best"),
            col("radius").alias("searched"),
        )

    def _file_batches(self, batches: Batches) -> Batches:
        for batch in batches:
            codes = self.book.encode(self.space.matrix(batch))
            offsets = np.arange(len(batch) + 1) * self.index.substrings
            encoded_batch = batch.append_column("code", pack(codes.ravel(), offsets))
            cells = pa.ListArray.from_arrays(
                offsets, self.index.home_cells(codes).ravel()
            )
            yield encoded_batch.append_column("cells", cells)

    def _aim_batches(self, batches: Batches) -> Batches:
        """Compute the next radius and the cells to probe for each query.

        A query whose searched radius already covers its score threshold (``floor``) gets radius -1.
        """
        for batch in batches:
            vectors = self.space.matrix(batch)
            thresholds = batch["floor"].to_numpy()
            searched_radii = batch["searched"].to_numpy().astype(np.int64)
            required_radii = self.book.radius(
                self.space.least_cosines(vectors, thresholds)
            )
            expanded_radii = np.minimum(
                required_radii, searched_radii + _RADIUS_STEP * self.index.substrings
            )
            radii = np.where(searched_radii < 0, self.book.first_radius, expanded_radii)
            radii[radii <= searched_radii] = -1
            for chunk in slice_by_cost(self.index.cell_counts(radii), _CELL_BATCH_SIZE):
                codes = self.book.encode(vectors[chunk])
                positions = np.arange(len(codes) + 1)
                cells, query_idx = self.index.cells_to_probe(codes, radii[chunk])
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][chunk]
                            for name in ("key", "best", "vector")
                        },
                        "code": pack(codes.ravel(), positions * self.index.substrings),
                        "floor": thresholds[chunk],
                        "searched": searched_radii[chunk],
                        "radius": radii[chunk],
                        "cells": pa.ListArray.from_arrays(
                            np.searchsorted(query_idx, positions), cells
                        ),
                    }
                )

    def _search_tiles(
        self, index_df: DataFrame, pending_df: DataFrame, rerank_counter: Accumulator
    ) -> DataFrame:
        """Search each probed cell as a grid of tiles: row ``parts`` by query ``blocks``."""
        sides = {"parts": index_df, "blocks": pending_df}
        cell_dfs = (
            df.select(explode("cells").alias("cell"), lit(name).alias("side"))
            for name, df in sides.items()
        )
        split_counts = (
            ceil(count_if(col("side") == name) / self.tile_rows) for name in sides
        )
        grid_df, metrics = build_lookup_with_metrics(
            reduce(DataFrame.union, cell_dfs)
            .groupBy("cell")
            .agg(*split_counts)
            .toDF("cell", *sides)
            .filter(least(*sides) > 0),
            tiles=F.sum(col("parts") * col("blocks")),
        )
        tile_key = ["cell", "parts", "blocks"]
        # These partitions are small but compute-heavy, so AQE must not coalesce them.
        parallelism = index_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(metrics["tiles"] or 1, 2 * parallelism), (metrics["tiles"] or 0) // 64
        )
        grid_df = grid_df.coalesce(parallelism)

        def assign_tiles(
            rows: DataFrame, bucket_col: str, replica_col: str
        ) -> DataFrame:
            return (
                rows.withColumn("cell", explode("cells"))
                .drop("cells", "best")
                .join(grid_df, "cell")
                .withColumn(bucket_col, pmod(xxhash64("key"), bucket_col))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(replica_col) - 1))
                )
                .repartition(num_partitions, *tile_key)
            )

        index_tiles = assign_tiles(index_df, "parts", "blocks")
        query_tiles = assign_tiles(pending_df, "blocks", "parts")
        return (
            index_tiles.groupBy(tile_key)
            .cogroup(query_tiles.groupBy(tile_key))
            .applyInArrow(
                lambda rows, queries: self._search_tile(rerank_counter, rows, queries),
                _NEIGHBOR_SCHEMA,
            )
        )

    def _search_tile(
        self, rerank_counter: Accumulator, rows: pa.Table, queries: pa.Table
    ) -> pa.Table:
        """Return each query's top rows in one tile, skipping those within its ``searched`` radius."""
        if not (len(rows) and len(queries)):
            return pa.table({})
        top_k = _TopKAccumulator(
            self.space.matrix(queries),
            self.space.matrix(rows),
            rows["vec_id"].to_numpy(),
            queries["floor"].to_numpy(),
            self.places,
        )
        codes = (
            unpack_binary(table["code"], np.uint32)[0].reshape(len(table), -1)
            for table in (rows, queries)
        )
        searched_radii = queries["searched"].to_numpy()
        radii = queries["radius"].to_numpy()
        for query_idx, row_idx, distances in self.index.probe(
            rows["cell"][0].as_py(), *codes, radii
        ):
            is_new = distances > searched_radii[query_idx]
            top_k.offer(query_idx[is_new], row_idx[is_new])
            rerank_counter.add(int(is_new.sum()))
        query_idx, row_idx, scores = top_k.winners()
        return pa.table(
            {
                "key": queries["key"].take(query_idx),
                "negated_score": 0 - scores,
                "vec_id": rows["vec_id"].take(row_idx),
                "found_key": rows["key"].take(row_idx),
            }
        )


class _TopKAccumulator:
    """Tracks each query's top ``k`` candidates in a tile, among those meeting its score threshold."""

    def __init__(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._rows = rows
        self._ids = ids
        self._places = k
        self._floors = thresholds.copy()
        self._held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._offered = 0

    def offer(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        scores = np.empty(len(query_idx))
        chunk_size = max(_COMPONENT_BATCH_SIZE // self._rows.shape[1], 1)
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            # Unlike a matrix product, einsum sums a pair in the same order in every tile.
            scores[chunk] = np.einsum(
                "ij,ij->i", self._queries[query_idx[chunk]], self._rows[row_idx[chunk]]
            )
        candidate_idx = np.flatnonzero(scores >= self._floors[query_idx])
        self._held.append(
            (query_idx[candidate_idx], row_idx[candidate_idx], scores[candidate_idx])
        )
        self._offered += len(candidate_idx)
        if self._offered > 4 * self._places * len(self._queries):
            self._held, self._offered = [self.winners()], 0

    def winners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of the current top-k pairs.

        Also raises each query's threshold to its k-th best score, if it has k candidates.
        """
        query_idx, row_idx, scores = map(np.concatenate, zip(*self._held))
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[ranks == self._places - 1]
        self._floors[query_idx[kth_idx]] = scores[kth_idx]
        order = order[ranks < self._places]
        return query_idx[order], row_idx[order], scores[order]
