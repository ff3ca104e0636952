"""Exact nearest neighbor search over feature vectors, avoiding all-pairs comparison in large sets.

Vectors consist mostly of one-hot blocks, and each block in which two vectors differ adds a known
amount to their squared distance. The search exploits this as in multi-index hashing (Norouzi et
al., 2012). Each pass buckets every vector into one cell per combination of ``n`` blocks, where it
is compared with all vectors that match on those blocks. Any other vector lies beyond a known search
radius (``reach``). A vector with enough neighbors within that radius is resolved; the rest continue
to a pass with one block fewer. Larger sets start with more blocks, which keeps the initial cell
size roughly constant. An initial pass resolves the dense clusters created by oversampling. A final
brute-force pass uses no blocks and handles the few unresolved points of each set, along with sets
that fit in one tile. It is the only pass if the larger sets total just a few tiles per core.

Each point keeps its best neighbors between passes. The distance to the ``k``-th is its upper bound
(``bound``), and the distance the blocks contribute for any point not yet compared is its lower
bound (``floor``). A point does not query a cell where the lower bound exceeds the upper bound. The
difference between the two limits what the numeric features may contribute, so a candidate is
shuffled and compared only if its numeric norm (``length``) is close enough to that of a query.

Spark handles the bucketing, shuffling and merging. Comparisons run in tiles of bounded size, so a
large set or skewed cell is never processed by a single task.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log,
    nth_value,
    nvl,
    pmod,
    rank,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from clickprep.functions import vectors
from clickprep.functions.hashing import hash_columns
from clickprep.operators import filing
from clickprep.operators.copies import get_shuffle_partition_count
from clickprep.operators.encoding import FeatureLayout, HashedBlock
from clickprep.operators.filing import SET
from clickprep.operators.joins import lookup, build_lookup_with_metrics
from clickprep.operators.tile_search import EDGE_SCHEMA, TIE_TOLERANCE, TileSearch
from clickprep.session import ScratchTables, materialize

logger = logging.getLogger(__name__)

POINT_KEY = [SET, "point_id"]
_NEIGHBOR_COLUMNS = [*POINT_KEY, "neighbor_id", "distance"]

# Target size of a set's initial cells, and the approximate factor by which each block shrinks them.
POINTS_PER_CELL = 20
BLOCK_DIVISOR = 5
# Single-block cells are skipped: combined, they hold about as many points as the whole set.
MIN_BLOCKS = 2

POINTS_PER_SLAB = 256
# Target maximum number of queries or candidates per tile.
POINTS_PER_TILE = 4096
# For a set that fits in one tile, brute force is faster than several shuffles into cells.
BRUTE_FORCE_MAX_POINTS = POINTS_PER_TILE
# The fixed overhead of the bucketed passes exceeds the cost of this many tiles per core.
BRUTE_FORCE_MAX_WAVES = 4
# Maximum number of cells in the list that is broadcast to every task.
MAX_LISTED_CELLS = 500_000
# Approximate number of bucketed points a task can sort without spilling.
_POINTS_PER_TASK = 500_000


def with_point_ids(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``set_id``, a hash of the group columns, and ``point_id``, a hash of vector and label."""
    features = col("features")
    point_id = xxhash64(
        vectors.active_indices(features), vectors.active_values(features), "label"
    )
    return df.withColumns({SET: hash_columns(group_cols), "point_id": point_id})


def select_discriminative_blocks(
    layout: FeatureLayout, group_cols: Sequence[str]
) -> list[range]:
    """Return the blocks to bucket by: those with high cardinality that vary within a group."""
    calendar_cols = [] if "stats_hh" in group_cols else ["week", "stats_hh"]
    return [
        layout.span(block.column)
        for block in layout.blocks
        if isinstance(block, HashedBlock) or block.column in calendar_cols
    ]


def find_nearest_neighbors(
    points: DataFrame,
    blocks: Sequence[range],
    k: int,
    keep_rivals: bool = False,
    only_for: Column | None = None,
    for_links: bool = False,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbors within its set, excluding the point itself.

    Returns ``neighbor_id`` and the squared ``distance`` for each neighbor. ``points`` must be
    materialized, with one row per ``set_id`` and ``point_id``, plus ``features`` and ``label``.

    With ``keep_rivals``, distances are rounded, and all opposite-label points tied with the
    ``k``-th neighbor are also returned. ``only_for`` filters the query points; every point remains
    a candidate. With ``for_links``, only opposite-label nearest neighbors are returned, excluding
    those found to have a closer neighbor of their own.
    """
    if for_links and not (k == 1 and keep_rivals):
        raise ValueError("links are found among the nearest point and its tied rivals")
    spark = points.sparkSession
    search = TileSearch(k, keep_rivals, max(block.stop for block in blocks), for_links)
    comparison_counter = spark.sparkContext.accumulator(0)
    all_points = points.select(
        *POINT_KEY,
        "label",
        vectors.active_indices(col("features")).alias("positions"),
        vectors.active_values(col("features")).alias("values"),
        (lit(True) if only_for is None else nvl(only_for, lit(False))).alias("wanted"),
    ).withColumn("length", _numeric_norm(search.numeric_from))

    large_sets, size_metrics = build_lookup_with_metrics(
        _find_sets_to_bucket(all_points, BRUTE_FORCE_MAX_POINTS),
        most=F.max("blocks"),
        pairs=F.sum(F.pow("count", 2)),
    )
    large_set_points = all_points.join(large_sets.drop("count"), SET)
    num_cores = spark.sparkContext.defaultParallelism
    should_bucket = (
        size_metrics["pairs"] or 0
    ) > BRUTE_FORCE_MAX_WAVES * num_cores * BRUTE_FORCE_MAX_POINTS**2
    passes = (
        _iter_search_passes(large_set_points, blocks, size_metrics["most"])
        if should_bucket
        else ()
    )
    # For one tile of queries, the final pass shuffles each candidate once, while other passes do so
    # several times. If ties are dropped, exiting early would change which tied neighbors are kept.
    early_exit_threshold = BRUTE_FORCE_MAX_POINTS if keep_rivals else 0

    # Each point also has a placeholder row with a null neighbor, so it survives with no results.
    has_neighbor = col("neighbor_id").isNotNull()
    is_resolved = col("settled")
    placeholder_cols = {
        "neighbor_id": lit(None).cast("long"),
        "distance": lit(None).cast("double"),
    }
    search_state = (
        large_set_points.filter("wanted")
        .select(POINT_KEY)
        .withColumns(placeholder_cols)
    )
    pending, deferred_dfs, result_dfs = None, [], []

    def run_bucketed_pass(pass_points: DataFrame, bucket_fn: Callable) -> DataFrame:
        pass_points = _with_distance_bounds(pass_points, pending)
        query_radii = pass_points.filter(col("bound").isNotNull()).select(
            *POINT_KEY, "reach", "next_floor"
        )
        dfs = [
            _search_cells(bucket_fn(pass_points), search, comparison_counter),
            query_radii,
            search_state,
        ]
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        return _merge(combined, search)

    def run_final_pass(
        pass_points: DataFrame, *previous_neighbors: DataFrame
    ) -> DataFrame:
        new_neighbors = _search_cells(
            filing.bucket_by_set(pass_points), search, comparison_counter
        )
        return _keep_top_neighbors(
            reduce(DataFrame.unionByName, previous_neighbors, new_neighbors), search
        )

    with ScratchTables(spark, "neighbors") as scratch:
        pending_count = math.inf
        for pass_points, bucket_fn in passes:
            if pending_count < POINTS_PER_CELL * BLOCK_DIVISOR**MIN_BLOCKS:
                break
            if pending is not None:
                active_sets, metrics = build_lookup_with_metrics(
                    _find_sets_to_bucket(pending, early_exit_threshold), sets=count("*")
                )
                if metrics["sets"] == 0:
                    break
                deferred_dfs.append(search_state.join(active_sets, SET, "left_anti"))
                pass_points, search_state, pending = (
                    df.join(active_sets, SET, "left_semi")
                    for df in (pass_points, search_state, pending)
                )
            pass_result, metrics = scratch.write_measured(
                run_bucketed_pass(pass_points, bucket_fn),
                left=count_if(~is_resolved & ~has_neighbor),
            )
            result_dfs.append(
                pass_result.filter(is_resolved & has_neighbor).select(_NEIGHBOR_COLUMNS)
            )
            search_state, pending_count = (
                pass_result.filter(~is_resolved),
                metrics["left"],
            )
            pending = search_state.filter(~has_neighbor)

        if pending is None:
            result_dfs.append(run_final_pass(_with_distance_bounds(all_points, None)))
        else:
            search_state = reduce(DataFrame.unionByName, deferred_dfs, search_state)
            pending = search_state.filter(~has_neighbor)
            pending_set_points = all_points.join(
                lookup(pending.select(SET).distinct()), SET, "left_semi"
            )
            small_set_points = _with_distance_bounds(
                all_points.join(large_sets, SET, "left_anti"), None
            )
            pass_points = small_set_points.unionByName(
                _with_distance_bounds(pending_set_points, pending)
            )
            result_dfs.append(
                run_final_pass(
                    pass_points,
                    search_state.filter(has_neighbor).select(_NEIGHBOR_COLUMNS),
                )
            )
        neighbors = reduce(DataFrame.unionByName, result_dfs)
        neighbors = materialize(
            neighbors.filter("neighbor_id <> point_id") if for_links else neighbors
        )
    logger.info(
        "compared %d pairs in %d passes", comparison_counter.value, len(result_dfs)
    )
    return neighbors


def _numeric_norm(numeric_from: int) -> Column:
    squares = (
        f"zip_with(positions, values, (at, x) -> if(at >= {numeric_from}, x * x, 0D))"
    )
    return expr(f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square))")


def _with_distance_bounds(points: DataFrame, pending: DataFrame | None) -> DataFrame:
    """Add the upper ``bound`` and lower ``floor``. Candidate-only points have a null ``bound``."""
    if pending is None:
        initial_bound = when(col("wanted"), math.inf)
        return points.withColumns({"bound": initial_bound, "floor": lit(0.0)})
    bounds = pending.select(*POINT_KEY, "bound", col("next_floor").alias("floor"))
    # Materialize so that sizing cells, populating them and merging don't each reshuffle both sides.
    return materialize(points.join(bounds, POINT_KEY, "left"))


def _find_sets_to_bucket(points: DataFrame, size_threshold: int) -> DataFrame:
    """Return sets large enough to bucket, with their ``count`` and number of ``blocks`` to use."""
    num_blocks = floor(log(col("count") / POINTS_PER_CELL) / math.log(BLOCK_DIVISOR))
    set_sizes = points.groupBy(SET).count().withColumn("blocks", num_blocks)
    return set_sizes.filter(
        (col("count") > size_threshold) & (col("blocks") >= MIN_BLOCKS)
    )


def _iter_search_passes(
    filed: DataFrame, blocks: Sequence[range], max_blocks: int
) -> Iterator[tuple[DataFrame, Callable]]:
    """Yield the input points and bucketing function for each pass except the final one.

    The points include the pass's search radius (``reach``) and the lower bound that holds once the
    pass completes (``next_floor``).
    """
    points_with_stats = filing.with_block_stats(filed, blocks)
    dense_clusters = filing.bucket_dense_clusters(
        points_with_stats, max(block.stop for block in blocks), POINTS_PER_SLAB
    )
    if dense_clusters is not None:
        yield dense_clusters.withColumn("next_floor", lit(0.0)), _limit_to_search_radius
    for num_matching in range(min(max_blocks, len(blocks)), MIN_BLOCKS - 1, -1):
        radius = filing.block_search_radius(len(blocks), num_matching)
        pass_points = points_with_stats.filter(col("blocks") >= num_matching)
        bucket_fn = partial(
            filing.by_blocks, block_count=len(blocks), agreeing=num_matching
        )
        yield pass_points.withColumns(
            {"reach": radius, "next_floor": radius}
        ), bucket_fn


def _limit_to_search_radius(filed: DataFrame) -> DataFrame:
    """Cap ``bound`` at the search radius, which is safe if the pass does not raise ``floor``."""
    return filed.withColumn("bound", expr("if(bound > reach, reach, bound)"))


def _search_cells(
    filed: DataFrame, search: TileSearch, comparison_counter: Accumulator
) -> DataFrame:
    """Search each cell, packing small cells into shared tiles and splitting large ones into a grid.

    In a grid, queries are partitioned by row and candidates by column. The vectors are shuffled
    once. If there are too many cells to broadcast, only the large ones are looked up, and small
    cells with nothing to compare are dropped after the shuffle.
    """
    grid_rows = col("down")
    grid_cols = col("across")
    tile = col("tile")
    norm = col("length")
    slack = col("bound") - col("floor") + TIE_TOLERANCE
    filed = filed.withColumn("searching", nvl(slack >= 0, lit(False)))
    radius = when(
        col("searching"), sqrt(slack) * (1 + TIE_TOLERANCE) + norm * TIE_TOLERANCE
    )
    all_cells_observation = Observation()
    grids, metrics = build_lookup_with_metrics(
        filed.groupBy("cell")
        .agg(
            count("*").alias("members"),
            ceil(count_if("searching") / POINTS_PER_TILE).alias("down"),
            ceil(count("*") / POINTS_PER_TILE).alias("across"),
            F.min(norm - radius).alias("shortest"),
            F.max(norm + radius).alias("longest"),
        )
        .observe(all_cells_observation, F.sum("members").alias("rows"))
        .filter((grid_rows > 0) & (col("members") > 1)),
        rows=F.sum(grid_rows * col("members")),
        cells=count("*"),
    )
    row_index = pmod("point_id", grid_rows)
    col_index = pmod(shiftright("point_id", 32), grid_cols)
    row_tiles = sequence(row_index * grid_cols, (row_index + 1) * grid_cols - 1)
    col_tiles = sequence(col_index, grid_rows * grid_cols - 1, grid_cols)
    tiles = when(col("searching"), array_union(row_tiles, col_tiles)).otherwise(
        col_tiles
    )
    role_flags = [
        (col("searching") & (floor(tile / grid_cols) == row_index)).alias("is_query"),
        (tile % grid_cols == col_index).alias("is_candidate"),
    ]
    num_packs = math.ceil((metrics["rows"] or 1) / POINTS_PER_TILE)
    is_small = 4 * col("members") <= POINTS_PER_TILE
    pack_id = (
        when(is_small, pmod("cell", num_packs))
        .otherwise(xxhash64("cell", tile))
        .alias("pack")
    )

    def search_tile(table: pa.Table) -> pa.Table:
        edges, pair_count = search.run(table)
        comparison_counter.add(pair_count)
        return edges

    min_partitions = min(get_shuffle_partition_count(filed.sparkSession), 2 * num_packs)
    shuffle_rows = metrics["rows"] or 0
    if can_broadcast_cells := metrics["cells"] <= MAX_LISTED_CELLS:
        points_with_grid = filed.join(grids, "cell")
    else:
        single_tile_defaults = dict.fromkeys(["members", "down", "across"], 1)
        points_with_grid = filed.join(
            lookup(grids.filter(~is_small)), "cell", "left"
        ).fillna(single_tile_defaults)
        shuffle_rows = max(shuffle_rows, all_cells_observation.get["rows"])
    packed = (
        points_with_grid.filter(
            nvl(norm.between(col("shortest"), col("longest")), lit(True))
        )
        .withColumn("tile", explode(tiles))
        .select(
            *POINT_KEY,
            "cell",
            pack_id,
            "label",
            "positions",
            "values",
            "bound",
            "floor",
            *role_flags,
        )
        .repartition(max(min_partitions, shuffle_rows // _POINTS_PER_TASK), "pack")
    )
    if not can_broadcast_cells:
        tile_window = Window.partitionBy("pack", "cell")
        has_comparisons = F.max("is_query").over(tile_window) & (
            count("*").over(tile_window) > 1
        )
        packed = (
            packed.withColumn("is_busy", has_comparisons)
            .filter("is_busy")
            .drop("is_busy")
        )
    return packed.groupBy("pack").applyInArrow(search_tile, EDGE_SCHEMA)


def _nearest_first_window(search: TileSearch) -> WindowSpec:
    order_cols = ["distance"] if search.keep_rivals else ["distance", "neighbor_id"]
    return Window.partitionBy(*POINT_KEY).orderBy(*map(asc_nulls_last, order_cols))


def _keep_top_neighbors(neighbors: DataFrame, search: TileSearch) -> DataFrame:
    """Deduplicate and keep each point's top ``k`` after the final pass, which needs no new bounds."""
    deduplicated = (
        neighbors.repartition(*POINT_KEY)
        .groupBy(*POINT_KEY, "neighbor_id")
        .min("distance")
        .toDF(*_NEIGHBOR_COLUMNS)
    )
    ranked = deduplicated.withColumn(
        "place", rank().over(_nearest_first_window(search))
    )
    return ranked.filter(col("place") <= search.k).drop("place")


def _merge(df: DataFrame, search: TileSearch) -> DataFrame:
    """Merge previous and new results, keeping each point's top ``k`` neighbors.

    A point is marked ``settled`` once its ``k``-th neighbor is within the search radius.
    """
    nearest_first = _nearest_first_window(search)
    point_window = nearest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_bound = coalesce(
        nth_value("distance", search.k).over(point_window), lit(math.inf)
    )
    # An opposite-label neighbor exactly at the radius may tie with a point not yet compared.
    radius = F.max("reach").over(point_window) - (
        TIE_TOLERANCE if search.keep_rivals else 0
    )
    return (
        df.repartition(*POINT_KEY)
        .groupBy(*POINT_KEY, "neighbor_id")
        .agg(F.min("distance"), F.max("reach"), F.max("next_floor"))
        .toDF(*POINT_KEY, "neighbor_id", "distance", "reach", "next_floor")
        .select(
            *POINT_KEY,
            "neighbor_id",
            "distance",
            upper_bound.alias("bound"),
            coalesce(F.max("next_floor").over(point_window), lit(0.0)).alias(
                "next_floor"
            ),
            coalesce(upper_bound <= radius, lit(False)).alias("settled"),
            rank().over(nearest_first).alias("place"),
        )
        .filter((col("place") <= search.k) | col("neighbor_id").isNull())
        .drop("place")
    )
