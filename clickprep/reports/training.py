"""Data quality reports for the training sets: dropped rows, hash collisions and dead features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from clickprep.functions import vectors
from clickprep.functions.hashing import md5_bucket
from clickprep.hours import HOUR_COLUMNS
from clickprep.operators import refinement
from clickprep.operators.encoding import (
    CLIENT_LAYOUT,
    STANDARD_LAYOUT,
    FeatureLayout,
    HashedBlock,
)
from clickprep.operators.enrichment import DimensionLookups
from clickprep.operators.refinement import (
    DEFAULT_TARGETING,
    ENVIRONMENT_COLUMNS,
    MIN_ENVIRONMENT_ROWS,
)
from clickprep.operators.vocabulary import value_counts
from clickprep.session import materialize

# Index of the implicit intercept feature, which has the value 1 in every vector.
INTERCEPT_INDEX = -1


def build_training_funnel(
    labeled_df: DataFrame,
    slots_df: DataFrame,
    advertisers_df: DataFrame,
    targeting: str = DEFAULT_TARGETING,
    min_environment_rows: int = MIN_ENVIRONMENT_ROWS,
) -> DataFrame:
    """Count the rows and positive labels remaining after each refinement stage, per day.

    All stages are computed in one scan by weighting each input row by the number of rows it
    produces at that stage.
    """
    match_counts = DimensionLookups.prepare(
        _count_dimension_matches(
            slots_df, "media_script_no", refinement.is_complete_slot(), "slots"
        ),
        _count_dimension_matches(
            advertisers_df,
            "adver_id",
            refinement.is_complete_advertiser(),
            "advertisers",
        ),
    )
    is_targeted = (col("advrts_tp_code") == targeting).cast("int")
    is_complete = refinement.is_complete_view().cast("int")
    weights = {
        "labeled": lit(1),
        "targeted": is_targeted,
        "with_media": is_targeted * col("slots"),
        "with_advertiser": is_targeted * col("slots") * col("advertisers"),
        "complete": is_targeted
        * col("complete_slots")
        * col("complete_advertisers")
        * is_complete,
    }
    label = col("click_yn")
    environment_counts_df = (
        labeled_df.join(match_counts.slots, "media_script_no", "left")
        .join(match_counts.advertisers, "adver_id", "left")
        .groupBy(*HOUR_COLUMNS, *ENVIRONMENT_COLUMNS)
        .agg(
            *[F.sum(weight).alias(f"{name}_rows") for name, weight in weights.items()],
            *[
                F.sum(weight * label).alias(f"{name}_positives")
                for name, weight in weights.items()
            ],
        )
    )

    def aggregate_stage(name: str, column_prefix: str, condition: Column) -> Column:
        def sum_metric(metric: str) -> Column:
            return zeroifnull(F.sum(when(condition, col(f"{column_prefix}_{metric}"))))

        counts = [
            sum_metric("rows").alias("row_count"),
            sum_metric("positives").alias("positives"),
        ]
        return struct(lit(name).alias("stage"), *counts)

    is_frequent = refinement.is_frequent_environment(
        col("with_advertiser_rows"), min_environment_rows
    )
    stages = [
        *[
            aggregate_stage(name, name, lit(True))
            for name in weights
            if name != "complete"
        ],
        aggregate_stage("frequent", "with_advertiser", is_frequent),
        aggregate_stage("complete", "complete", is_frequent),
    ]
    daily_df = environment_counts_df.groupBy("stats_dttm").agg(
        array(*stages).alias("stages")
    )
    return daily_df.select("stats_dttm", inline("stages"))


def count_environments(
    labeled_df: DataFrame, targeting: str = DEFAULT_TARGETING
) -> DataFrame:
    """Return the hourly ``row_count`` of each non-null platform, browser and OS combination."""
    valid_df = labeled_df.filter(col("advrts_tp_code") == targeting).dropna(
        subset=list(ENVIRONMENT_COLUMNS)
    )
    return valid_df.groupBy(*HOUR_COLUMNS, *ENVIRONMENT_COLUMNS).agg(
        count("*").alias("row_count")
    )


def summarize_rare_environments(
    labeled_df: DataFrame,
    targeting: str = DEFAULT_TARGETING,
    min_environment_rows: int = MIN_ENVIRONMENT_ROWS,
) -> DataFrame:
    """Report how often each platform, browser and OS combination is below the hourly threshold."""
    is_rare = col("row_count") < min_environment_rows
    by_environment = count_environments(labeled_df, targeting).groupBy(
        *ENVIRONMENT_COLUMNS
    )
    return by_environment.agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("hours_seen"),
        count_if(is_rare).alias("rare_hours"),
        F.sum(when(is_rare, col("row_count")).otherwise(0)).alias("rare_rows"),
    )


def summarize_hash_collisions(
    refined_df: DataFrame, layout: FeatureLayout = CLIENT_LAYOUT
) -> DataFrame:
    """Return the distinct count, row count and top value of every hash bucket, even empty ones."""
    block_sizes = {
        block.column: block.size
        for block in layout.blocks
        if isinstance(block, HashedBlock)
    }
    column_name = col("column_name")
    category = col("category")
    bucket_exprs = [
        when(column_name == column, md5_bucket(category, size))
        for column, size in block_sizes.items()
    ]
    bucket_stats_df = (
        value_counts(refined_df, list(block_sizes))
        .groupBy(column_name, coalesce(*bucket_exprs).alias("bucket"))
        .agg(
            count("*").alias("distinct_values"),
            F.sum("row_count").alias("row_count"),
            min_by(category, struct(-col("row_count"), category)).alias("top_value"),
        )
    )
    block_size_map = map_from_arrays(
        lit(list(block_sizes)), lit(list(block_sizes.values()))
    )
    all_buckets_df = refined_df.sparkSession.tvf.explode(block_size_map).select(
        col("key").alias("column_name"),
        explode(sequence(lit(0), col("value") - 1)).alias("bucket"),
    )
    return all_buckets_df.join(
        bucket_stats_df, ["column_name", "bucket"], "left"
    ).fillna(0)


def explode_nonzero_features(training_df: DataFrame) -> DataFrame:
    """Explode each vector into nonzero (``feature_index``, ``value``) rows, plus the intercept."""
    features = col("features")
    entries = arrays_zip(
        array_append(vectors.active_indices(features), INTERCEPT_INDEX).alias(
            "feature_index"
        ),
        array_append(vectors.active_values(features), 1.0).alias("value"),
    )
    return (
        training_df.select("*", inline(entries))
        .filter(col("value") != 0)
        .drop("features")
    )


def profile_features(
    training_df: DataFrame, layout: FeatureLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute the count, mean, min and max of every feature, by label.

    The vectors are sparse, so only nonzero values are aggregated. Zeros are inferred from the
    row counts.
    """
    nonzero_stats_df = materialize(
        explode_nonzero_features(training_df.select("label", "features"))
        .groupBy("label", "feature_index")
        .agg(
            count("*").alias("nonzero"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    all_features_df = nonzero_stats_df.filter(
        col("feature_index") == INTERCEPT_INDEX
    ).select(
        "label",
        explode(sequence(lit(0), lit(layout.size - 1))).alias("feature_index"),
        col("nonzero").alias("row_count"),
    )
    implicit_zero = when(zeroifnull("nonzero") < col("row_count"), 0.0)
    return all_features_df.join(
        nonzero_stats_df, ["label", "feature_index"], "left"
    ).select(
        *all_features_df.columns,
        zeroifnull("nonzero").alias("nonzero_count"),
        (zeroifnull("total") / col("row_count")).alias("mean_value"),
        least("least", implicit_zero).alias("min_value"),
        greatest("greatest", implicit_zero).alias("max_value"),
    )


def _count_dimension_matches(
    dimension_df: DataFrame, join_key: str, is_complete: Column, alias: str
) -> DataFrame:
    counts = [count("*").alias(alias), count_if(is_complete).alias(f"complete_{alias}")]
    return dimension_df.groupBy(join_key).agg(*counts)
