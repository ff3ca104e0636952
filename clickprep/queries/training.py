"""Build, rebalance and inspect training sets. Feature vectors are returned as plain arrays."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    first,
    lit,
    when,
    zeroifnull,
)

from clickprep.hours import HOUR_COLUMNS
from clickprep.operators import resampling
from clickprep.operators.encoding import CLIENT_LAYOUT, training_set
from clickprep.operators.labeling import LabelRules, label_log
from clickprep.operators.refinement import (
    DEFAULT_TARGETING,
    MIN_ENVIRONMENT_ROWS,
    refine,
)
from clickprep.operators.vocabulary import encode_with_vocabulary
from clickprep.plans import dimensions
from clickprep.plans import training as jobs
from clickprep.plans.array_export import export_arrays, read_arrays
from clickprep.plans.labeling import label_hours
from clickprep.plans.training import (
    DEFAULT_VERSION,
    TRAINING_TABLE,
    Recipe,
    TrainingStore,
)
from clickprep.queries.defaults import LOAD_HOUR, RUN_TIME
from clickprep.reports import training as reports
from clickprep.session import make_scratch_path
from clickprep.sources.inputs import ParquetFolder, read_input
from clickprep.sources.warehouse import create_scratch_database, make_scratch_table_name

STRICT_RULES = LabelRules(
    one_row_per_view=True, click_must_follow=True, unquote_browser=True
)


def refine_training_rows(
    spark: SparkSession,
    folder: str,
    targeting: str = DEFAULT_TARGETING,
    min_environment_rows: int = MIN_ENVIRONMENT_ROWS,
) -> DataFrame:
    """Return the labeled views as cleaned model inputs, before encoding."""
    source = ParquetFolder(spark, folder)
    dims = dimensions.load_source_dimensions(source)
    return refine(source.read("labeled_history"), dims, targeting, min_environment_rows)


def label_and_refine_strictly(spark: SparkSession, folder: str) -> DataFrame:
    """Label and store the raw log, then refine the stored rows, with all strict options enabled."""
    database = create_snapshot_database(spark, folder)
    table_name = f"{database}.{jobs.LABELED_TABLE}"
    label_hours(read_input(spark, folder, "ad_log"), table_name, RUN_TIME, STRICT_RULES)
    dims = dimensions.load_snapshot_dimensions(spark, database)
    return refine(spark.table(table_name), dims, even_minute_bins=True)


def build_training_set(
    spark: SparkSession, folder: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Store the features and labels of every labeled hour under one version, and return them."""
    return (
        _build_training_store(spark, folder, recipe)
        .load(recipe.version)
        .select(example_columns())
    )


def build_training_variant(
    spark: SparkSession,
    folder: str,
    variant: Recipe = Recipe("ver_02", start_hour=9, layout=CLIENT_LAYOUT),
) -> DataFrame:
    """Store a second training set version alongside the default one, and return both."""
    return (
        _build_training_store(spark, folder, Recipe(), variant)
        .read()
        .select("version", *example_columns())
    )


def export_training_arrays(
    spark: SparkSession, folder: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Export the training sets as NumPy archives, then read them back and aggregate by hour."""
    output_path = make_scratch_path(spark, "arrays")
    export_arrays(_build_training_store(spark, folder, recipe), output_path, recipe)
    features = array_to_vector(col("features"))
    is_positive = col("label") == 1
    label_totals = (
        read_arrays(spark, output_path, recipe.version)
        .groupBy("hour_key", "label")
        .agg(count("*").alias("rows"), Summarizer.sum(features).alias("sums"))
    )
    positive_sums = first(when(is_positive, vector_to_array("sums")), ignorenulls=True)
    zeros = array_repeat(lit(0.0), recipe.layout.size)
    return label_totals.groupBy("hour_key").agg(
        F.sum("rows").alias("row_count"),
        zeroifnull(F.sum(when(is_positive, col("rows")))).alias("positives"),
        vector_to_array(Summarizer.sum(col("sums"))).alias("feature_sums"),
        coalesce(positive_sums, zeros).alias("positive_feature_sums"),
    )


def raw_log_to_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline: label the raw log, refresh snapshots and build the training sets."""
    source = ParquetFolder(spark, folder)
    database = create_scratch_database(spark)
    store = jobs.build_from_raw_log(source.read("ad_log"), source, database, RUN_TIME)
    return store.load(DEFAULT_VERSION).select(example_columns())


def balanced_training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 100,000 labeled rows, encode them and rebalance with SMOTE and Tomek link removal."""
    source = ParquetFolder(spark, folder)
    table_name = make_scratch_table_name(spark, TRAINING_TABLE)
    dims = dimensions.load_source_dimensions(source)
    sample = jobs.build_balanced_sample(
        source.read("labeled_history"), dims, table_name
    )
    return sample.select(*example_columns(), _is_synthetic())


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample each hour's minority class with SMOTE and store the result as a new version."""
    balanced = _save_and_reload(
        resampling.oversample(encode_labeled_history(spark, folder)), "oversampled"
    )
    return balanced.select(
        *example_columns(), _is_synthetic(), "base", "neighbor", "gap"
    )


def tomek_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Remove Tomek links from each hour's training set and store the result as a new version."""
    cleaned = resampling.remove_tomek_links(encode_labeled_history(spark, folder))
    return _save_and_reload(cleaned, "cleaned").select(example_columns())


def approx_positive_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest positive neighbors of each positive vector, across all hours."""
    return resampling.find_positive_neighbors(encode_labeled_history(spark, folder))


def encoder_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the seven categorical encoders, then save and reload their vocabularies."""
    table_name = make_scratch_table_name(spark, "vocabularies")
    jobs.save_vocabulary(refine_training_rows(spark, folder), table_name)
    return jobs.load_vocabulary(spark, table_name)


def encode_with_saved_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the newly labeled raw log with encoders fitted on the labeled history."""
    source = ParquetFolder(spark, folder)
    table_name = make_scratch_table_name(spark, "vocabularies")
    dims = dimensions.load_source_dimensions(source)
    jobs.save_vocabulary(refine(source.read("labeled_history"), dims), table_name)
    new_rows = refine(label_log(source.read("ad_log"), RUN_TIME), dims)
    return encode_with_vocabulary(
        new_rows, jobs.load_vocabulary(spark, table_name)
    ).select(
        *HOUR_COLUMNS,
        "media_script_no",
        "adver_id",
        "click_yn",
        vector_to_array("encoded").alias("encoded"),
        "unknown_values",
    )


def training_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and positives remaining after each refinement stage, per day."""
    source = ParquetFolder(spark, folder)
    return reports.build_training_funnel(
        source.read("labeled_history"),
        dimensions.live_geometry(source),
        dimensions.DIMENSIONS["advertiser"].build(source),
    )


def combination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per hour, platform, browser and OS, as used by the minimum-frequency filter."""
    return reports.count_environments(read_input(spark, folder, "labeled_history"))


def rare_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each platform, browser and OS combination is too rare to train on."""
    return reports.summarize_rare_environments(
        read_input(spark, folder, "labeled_history")
    )


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the hash collisions per bucket for each hashed feature."""
    return reports.summarize_hash_collisions(refine_training_rows(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean and range of every feature index, by label."""
    return reports.profile_features(encode_labeled_history(spark, folder))


def encode_labeled_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default training set from the labeled history without storing it."""
    return training_set(refine_training_rows(spark, folder))


def create_snapshot_database(spark: SparkSession, folder: str) -> str:
    """Create a database with the dimension snapshots needed for training and scoring."""
    source = ParquetFolder(spark, folder)
    database = create_scratch_database(spark)
    dimensions.refresh_snapshots(
        source, database, LOAD_HOUR, dimensions.TRAINING_DIMENSIONS
    )
    return database


def example_columns() -> list[Column | str]:
    """Return the columns of a training example: hour, features as an array, and label."""
    return [*HOUR_COLUMNS, vector_to_array("features").alias("features"), "label"]


def _is_synthetic() -> Column:
    return col("gap").isNotNull().alias("synthetic")


def _build_training_store(
    spark: SparkSession, folder: str, *configs: Recipe
) -> TrainingStore:
    database = create_snapshot_database(spark, folder)
    history = read_input(spark, folder, "labeled_history")
    dims = dimensions.load_snapshot_dimensions(spark, database)
    store = TrainingStore(spark, f"{database}.{TRAINING_TABLE}")
    for config in configs:
        jobs.build_hours(history, dims, store.name, config)
    return store


def _save_and_reload(training_df: DataFrame, suffix: str) -> DataFrame:
    spark = training_df.sparkSession
    version = f"{DEFAULT_VERSION}_{suffix}"
    store = TrainingStore(spark, make_scratch_table_name(spark, TRAINING_TABLE))
    store.save(training_df, version)
    return store.load(version)
