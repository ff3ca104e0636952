"""Bucketing strategies that generate candidates for nearest-neighbor search on feature vectors.

Each strategy returns one row per point and bucket (``cell``) and guarantees a search radius: any
point in the same set that shares no bucket with a given point is at least that far from it, in
squared distance.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
)

from clickprep.operators.joins import build_lookup_with_metrics
from clickprep.session import materialize_measured

SET = "set_id"

# Categorical features above this threshold count as active and determine a vector's cluster.
_NONZERO_THRESHOLD = 0.25

# A narrower slab would give a search radius too small to distinguish from a distance tie.
_MIN_SLAB_WIDTH = 0.001


def with_block_stats(state: DataFrame, blocks: Sequence[range]) -> DataFrame:
    """Add each block's nonzero indices as ``support_N``, and the squared norms as ``squares``.

    An interpolated vector has several nonzero indices per block, and an empty block gets a sentinel
    index. If two points have disjoint support in a block, both squared norms add to their squared
    distance. ``smallest`` is the minimum squared norm of the first block across all points, and is
    used as a lower bound for every block.
    """

    def get_nonzero_entries(block: range) -> Column:
        in_block = f"e.positions >= {block.start} AND e.positions < {block.stop}"
        return expr(f"filter(entries, e -> {in_block} AND e.values <> 0)")

    def get_support(entries: Column, block: range) -> Column:
        return when(size(entries) > 0, entries["positions"]).otherwise(
            lit([-block.stop])
        )

    def squared_norm(entries: Column) -> Column:
        return aggregate(entries["values"], lit(0.0), lambda acc, x: acc + x * x)

    blocks_by_col = {f"support_{i}": block for i, block in enumerate(blocks)}
    stats_df, metrics = materialize_measured(
        state.withColumn("entries", arrays_zip("positions", "values"))
        .withColumns(
            {name: get_nonzero_entries(block) for name, block in blocks_by_col.items()}
        )
        .drop("entries")
        .withColumn(
            "squares", array(*[squared_norm(col(name)) for name in blocks_by_col])
        )
        .withColumns(
            {
                name: get_support(col(name), block)
                for name, block in blocks_by_col.items()
            }
        ),
        smallest=F.min(col("squares")[0]),
    )
    return stats_df.withColumn("smallest", lit(metrics["smallest"]))


def block_search_radius(block_count: int, agreeing: int) -> Column:
    """Return the search radius of :func:`by_blocks`, a lower bound based on the blocks alone."""
    # Points that share no bucket have disjoint support in at least this many blocks.
    min_disjoint_blocks = block_count - agreeing + 1
    return sum(
        sort_array("squares")[i] + col("smallest") for i in range(min_disjoint_blocks)
    )


def by_blocks(state: DataFrame, block_count: int, agreeing: int) -> DataFrame:
    """Bucket the output of :func:`with_block_stats` by each combination of ``agreeing`` blocks.

    A point gets one bucket for each way of taking one index from each selected block. A point with
    a positive ``floor`` (distance lower bound) has already been compared with all points matching
    it in ``agreeing + 1`` blocks. Any new candidate in a bucket therefore differs in every
    unselected block, and the sum of those blocks' contributions is the ``floor`` for that bucket.
    """
    block_ids = range(block_count)
    for i in block_ids:
        exploded_support = posexplode(f"support_{i}").alias(f"turn_{i}", f"taken_{i}")
        state = state.select("*", exploded_support)

    def build_bucket_expr(selected_ids: tuple[int, ...]) -> str:
        other_ids = [i for i in block_ids if i not in selected_ids]
        dedup_condition = " AND ".join(["true", *(f"turn_{i} = 0" for i in other_ids)])
        lower_bound = " + ".join(
            ["0D", *(f"squares[{i}] + smallest" for i in other_ids)]
        )
        key_cols = ", ".join(f"taken_{i}" for i in selected_ids)
        return f"struct(if({dedup_condition}, xxhash64({SET}, {key_cols}), NULL) cell, {lower_bound} apart)"

    bucket_exprs = ", ".join(
        map(build_bucket_expr, itertools.combinations(block_ids, agreeing))
    )
    bucketed_df = state.selectExpr("*", f"inline(array({bucket_exprs}))").filter(
        "cell IS NOT NULL"
    )
    return bucketed_df.withColumn("floor", expr("if(floor > 0, apart, 0D)"))


def bucket_by_set(state: DataFrame) -> DataFrame:
    """Use one bucket per set, as a fallback for points whose neighbors match in few blocks."""
    return state.withColumn("cell", col(SET))


def bucket_dense_clusters(
    state: DataFrame, categorical_size: int, points_per_slab: int
) -> DataFrame | None:
    """Bucket only the points of large clusters into overlapping slabs.

    Oversampling a highly imbalanced set packs synthetic points densely along a few lines. They
    match in every block, so bucketing by blocks would compare all pairs. Instead, each cluster
    (``crowd``) of points with the same active categories is split into slabs along a fixed
    projection. Each row includes its point's search radius as ``reach``.

    Returns None if there are no large clusters.
    """
    categorical_expr = (
        f"filter(arrays_zip(positions, values), e -> e.positions < {categorical_size})"
    )
    projection_terms = (
        "zip_with(positions, values, (at, value) -> sin(at * at) * value)"
    )
    projected_df = state.withColumn("categorical", expr(categorical_expr)).withColumns(
        {
            "crowd": expr(
                f"xxhash64(filter(categorical, e -> e.values > {_NONZERO_THRESHOLD}).positions)"
            ),
            "along": expr(
                f"aggregate({projection_terms}, 0D, (total, term) -> total + term)"
            ),
        }
    )
    row_count = count("*")
    slab_width = (F.max("along") - F.min("along")) * points_per_slab / row_count
    clusters_df, metrics = build_lookup_with_metrics(
        projected_df.groupBy(SET, "crowd")
        .agg(
            greatest(slab_width, lit(_MIN_SLAB_WIDTH)).alias("thickness"),
            F.max(size("positions")).alias("most_stored"),
            (row_count > points_per_slab).alias("is_large"),
        )
        .filter("is_large"),
        crowds=row_count,
    )
    if metrics["crowds"] == 0:
        return None

    # A point in another cluster has at least one value across the threshold. A point outside both
    # slabs is at least a slab width away along a projection with weights of magnitude at most 1.
    margins = transform(
        "categorical", lambda entry: F.abs(entry["values"] - _NONZERO_THRESHOLD)
    )
    cluster_margin = least(array_min(margins), lit(_NONZERO_THRESHOLD))
    slab_margin = col("thickness") / sqrt(2 * col("most_stored"))
    slab_index = rint(col("along") / col("thickness"))
    bucket_ids = array(
        *[xxhash64(SET, "crowd", slab_index + offset) for offset in (-0.5, 0.5)]
    )
    return (
        projected_df.join(clusters_df, [SET, "crowd"])
        .withColumn("reach", least(cluster_margin, slab_margin) ** 2)
        .withColumn("cell", explode(bucket_ids))
    )
