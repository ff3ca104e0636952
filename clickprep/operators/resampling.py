"""Rebalance training sets with SMOTE (Chawla et al., 2002) and Tomek links (Tomek, 1976).

A set is one group of rows, by default an hour. Duplicate vectors are collapsed into one point with
a count before the neighbor search. ``features`` may be a vector or array column, and is always
returned as a vector column.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from clickprep import schemas
from clickprep.functions import vectors
from clickprep.functions.hashing import DEFAULT_SEED, uniform
from clickprep.hours import HOUR_COLUMNS
from clickprep.operators.copies import COPY_COUNT_COL, COPY_INDEX_COL, repeat
from clickprep.operators.encoding import STANDARD_LAYOUT, FeatureLayout
from clickprep.operators.joins import lookup
from clickprep.operators.neighbors import (
    POINT_KEY,
    SET,
    with_point_ids,
    find_nearest_neighbors,
    select_discriminative_blocks,
)
from clickprep.operators.running import with_exclusive_running_sum
from clickprep.session import materialize

DEFAULT_NUM_NEIGHBORS = 5


def oversample(
    training: DataFrame,
    layout: FeatureLayout = STANDARD_LAYOUT,
    groups: Sequence[str] = HOUR_COLUMNS,
    k: int = DEFAULT_NUM_NEIGHBORS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample each set's minority class with SMOTE until the classes are balanced.

    Each synthetic row is interpolated by a fraction ``gap`` from a minority row (``base``) toward
    one of its ``k`` nearest minority rows (``neighbor``). The number of times each row is used as a
    base differs by at most one. Sets with fewer than two minority rows are left unchanged.
    """
    rows = materialize(
        with_point_ids(
            _ensure_vector_features(training).to(schemas.TRAINING_SET), groups
        )
    )
    positive_count = count_if(col("label") == 1)
    negative_count = count_if(col("label") == 0)
    class_stats = rows.groupBy(SET).agg(
        (positive_count < negative_count).cast("int").alias("label"),
        least(positive_count, negative_count).alias("minority"),
        F.abs(positive_count - negative_count).alias("missing"),
    )
    imbalanced_sets = lookup(
        class_stats.filter((col("minority") >= 2) & (col("missing") > 0))
    )
    points = materialize(
        rows.join(imbalanced_sets, [SET, "label"])
        .groupBy(*POINT_KEY, "features", "label", "minority", "missing")
        .agg(
            F.count("*").alias(COPY_COUNT_COL),
            F.min(struct(*HOUR_COLUMNS)).alias("hour"),
        )
        .withColumn("self", _build_endpoint_struct(col("features"), layout))
    )

    # Distribute synthetic rows evenly across base rows, and assign the remainder in random order.
    random_order = uniform(seed, "leftover", *POINT_KEY)
    points_with_offsets = with_exclusive_running_sum(
        points,
        [SET],
        [floor(random_order * 4096)],
        POINT_KEY,
        col(COPY_COUNT_COL),
        "ahead",
    )
    remainder = col("missing") % col("minority") - col("ahead")
    quota = col(COPY_COUNT_COL) * expr("missing DIV minority") + greatest(
        least(remainder, COPY_COUNT_COL), lit(0)
    )
    bases = _with_smote_neighbors(
        points_with_offsets.withColumn("quota", quota), points, layout, groups, k
    )

    neighbor_index = floor(
        uniform(seed, "partner", *POINT_KEY, COPY_INDEX_COL) * size("partners")
    ).cast("int")
    sampled_cols = {
        "partner": col("partners")[neighbor_index],
        "gap": uniform(seed, "gap", *POINT_KEY, COPY_INDEX_COL),
    }
    bases = materialize(
        bases.select(*POINT_KEY, "hour", "label", "self", "partners", "quota")
    )
    synthetic = (
        repeat(bases, count="quota")
        .withColumns(sampled_cols)
        .select(
            "hour.*",
            _interpolate_vectors(col("self"), col("partner"), col("gap"), layout).alias(
                "features"
            ),
            "label",
            col("self.signature").alias("base"),
            col("partner.signature").alias("neighbor"),
            "gap",
        )
    )
    return rows.select(schemas.TRAINING_SET.names).unionByName(
        synthetic, allowMissingColumns=True
    )


def remove_tomek_links(
    training: DataFrame,
    layout: FeatureLayout = STANDARD_LAYOUT,
    groups: Sequence[str] = HOUR_COLUMNS,
) -> DataFrame:
    """Remove both rows of every pair of mutual nearest neighbors with opposite labels.

    All tied pairs count as links. A duplicated row has a neighbor at distance 0, so it forms a link
    only if an opposite-label row is also at distance 0. The input may already be oversampled.
    """
    rows = materialize(with_point_ids(_ensure_vector_features(training), groups))
    points = materialize(
        rows.groupBy(*POINT_KEY, "features", "label").agg(
            F.count("*").alias(COPY_COUNT_COL)
        )
    )
    blocks = select_discriminative_blocks(layout, groups)
    link_candidates = find_nearest_neighbors(
        points, blocks, 1, keep_rivals=True, for_links=True
    )
    duplicates = points.filter(col(COPY_COUNT_COL) > 1).select(
        *POINT_KEY, COPY_COUNT_COL
    )
    pair = array(least("point_id", "neighbor_id"), greatest("point_id", "neighbor_id"))
    linked_points = (
        link_candidates.join(duplicates, POINT_KEY, "left")
        .filter(col(COPY_COUNT_COL).isNull() | (col("distance") == 0))
        .groupBy(SET, pair.alias("pair"))
        # A pair is mutual if it appears in both directions.
        .agg((F.min("point_id") != F.max("point_id")).alias("is_link"))
        .filter("is_link")
        .select(SET, explode("pair").alias("point_id"))
    )
    return rows.join(lookup(linked_points), POINT_KEY, "left_anti").select(
        training.columns
    )


def find_positive_neighbors(
    training: DataFrame,
    layout: FeatureLayout = STANDARD_LAYOUT,
    k: int = DEFAULT_NUM_NEIGHBORS,
) -> DataFrame:
    """Find the ``k`` nearest positive neighbors of each distinct positive vector across all hours."""
    positives = (
        _ensure_vector_features(training)
        .filter(col("label") == 1)
        .select("features", "label")
    )
    distinct_positives = with_point_ids(positives.distinct(), [])
    points = materialize(
        distinct_positives.withColumn("signature", layout.signature(col("features")))
    )
    point_signatures = points.select(*POINT_KEY, "signature")
    neighbor_signatures = point_signatures.toDF(SET, "neighbor_id", "neighbor")
    rank = row_number().over(
        Window.partitionBy(*POINT_KEY).orderBy("distance", "neighbor_id")
    )
    return (
        find_nearest_neighbors(points, select_discriminative_blocks(layout, []), k)
        .withColumn("neighbor_rank", rank)
        .join(point_signatures, POINT_KEY)
        .join(neighbor_signatures, [SET, "neighbor_id"])
        .select(
            "signature", "neighbor_rank", "neighbor", sqrt("distance").alias("distance")
        )
    )


def _ensure_vector_features(training: DataFrame) -> DataFrame:
    if isinstance(training.schema["features"].dataType, ArrayType):
        return training.withColumn("features", array_to_vector("features"))
    return training


def _build_endpoint_struct(vector: Column, layout: FeatureLayout) -> Column:
    return struct(
        vectors.active_indices(vector).alias("positions"),
        vectors.active_values(vector).alias("values"),
        layout.signature(vector).alias("signature"),
    )


def _with_smote_neighbors(
    bases: DataFrame,
    points: DataFrame,
    layout: FeatureLayout,
    groups: Sequence[str],
    k: int,
) -> DataFrame:
    """Add ``partners``, the ``k`` nearest rows: a point's duplicates first, then its neighbors."""

    def repeat_up_to_k(endpoint: Column, count: Column) -> Column:
        return array_repeat(endpoint, least(count, lit(k)).cast("int"))

    blocks = select_discriminative_blocks(layout, groups)
    neighbor_points = points.select(
        SET, col("point_id").alias("neighbor_id"), COPY_COUNT_COL, "self"
    )
    neighbor_struct = struct(
        "distance",
        "neighbor_id",
        repeat_up_to_k(col("self"), col(COPY_COUNT_COL)).alias("rows"),
    )
    neighbor_lists = (
        find_nearest_neighbors(points, blocks, k, only_for=col(COPY_COUNT_COL) <= k)
        .join(neighbor_points, [SET, "neighbor_id"])
        .groupBy(POINT_KEY)
        .agg(flatten(sort_array(collect_list(neighbor_struct))["rows"]).alias("nearby"))
    )
    duplicates = repeat_up_to_k(col("self"), col(COPY_COUNT_COL) - 1)
    nearest_rows = F.slice(concat(duplicates, coalesce("nearby", array())), 1, k)
    return bases.join(neighbor_lists, POINT_KEY, "left").withColumn(
        "partners", nearest_rows
    )


def _interpolate_vectors(
    start: Column, end: Column, gap: Column, layout: FeatureLayout
) -> Column:
    """Compute ``start + gap * (end - start)``, only at indices where either vector is nonzero."""

    def interpolate_at(index: Column) -> Column:
        x, y = (
            vectors.value_at(p["positions"], p["values"], index) for p in (start, end)
        )
        return x + gap * (y - x)

    indices = sort_array(array_union(start["positions"], end["positions"]))
    return vectors.sparse_vector(
        layout.size, indices, transform(indices, interpolate_at)
    )
