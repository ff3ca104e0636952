"""Train, compare, export and apply click models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substring_index, when

from clickprep.functions.vectors import double_array_literal
from clickprep.hours import HOUR_COLUMNS
from clickprep.models.examples import WeightedExamples
from clickprep.models.store import ModelStore, export_model
from clickprep.operators.encoding import STANDARD_LAYOUT, training_set
from clickprep.operators.labeling import label_log
from clickprep.operators.refinement import LOG_COLUMNS, refine
from clickprep.plans import modeling as jobs
from clickprep.plans import training as training_jobs
from clickprep.plans.dimensions import load_source_dimensions
from clickprep.plans.promotion import promote_daily
from clickprep.plans.training import (
    DEFAULT_VERSION,
    TRAINING_TABLE,
    VOCABULARY_TABLE,
    Recipe,
)
from clickprep.queries.defaults import HISTORY_DAYS, LAST_TRAINING_DAY, RUN_TIME
from clickprep.queries.training import encode_labeled_history, example_columns
from clickprep.reports.training import explode_nonzero_features
from clickprep.session import materialize, make_scratch_path
from clickprep.sources.inputs import ParquetFolder
from clickprep.sources.warehouse import create_scratch_database, make_scratch_table_name

_MODEL_NAME = "click_model"
_VOCABULARY_VERSION = "history"


def train_click_model(
    spark: SparkSession, folder: str, last_training_day: int = LAST_TRAINING_DAY
) -> DataFrame:
    """Fit and save a model on data through ``last_training_day``, then reload it and score all rows."""
    training_df = encode_labeled_history(spark, folder)
    store = _create_model_store(spark)
    jobs.train(
        WeightedExamples.of(training_df),
        store,
        _MODEL_NAME,
        DEFAULT_VERSION,
        last_training_day,
    )
    is_held_out = (col("stats_dttm") > last_training_day).alias("held_out")
    scored_df = store.load(_MODEL_NAME, DEFAULT_VERSION).score(training_df)
    return scored_df.select(
        *HOUR_COLUMNS,
        "media_script_no",
        "adver_id",
        is_held_out,
        "label",
        "click_probability",
    )


def export_click_model(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Fit a model on all days, export it as JSON and return its weights (intercept at index -1).

    Nothing is exported unless the data contains both positive and negative labels.
    """
    examples = WeightedExamples.of(encode_labeled_history(spark, folder))
    store = _create_model_store(spark)
    jobs.train(examples, store, _MODEL_NAME, DEFAULT_VERSION)
    model = store.load(_MODEL_NAME, DEFAULT_VERSION)
    if examples.has_both_labels:
        path = path or f"{make_scratch_path(spark, 'export')}/{_MODEL_NAME}.json"
        export_model(spark, model, STANDARD_LAYOUT, path)

    indexed_df = spark.tvf.posexplode(
        double_array_literal([model.intercept, *model.weights])
    )
    weights_df = indexed_df.select(col("pos") - 1, "col").toDF(
        "feature_index", "weight"
    )
    by_feature = explode_nonzero_features(examples.frame).groupBy("feature_index")
    nonzero_counts_df = by_feature.agg(F.sum("weight").alias("nonzero_count"))
    exported_df = weights_df.filter(lit(examples.has_both_labels))
    return exported_df.join(nonzero_counts_df, "feature_index", "left").fillna(
        {"nonzero_count": 0}
    )


def select_click_model(
    spark: SparkSession, folder: str, last_training_day: int = LAST_TRAINING_DAY
) -> DataFrame:
    """Fit and save four candidates with different penalties, and flag the best on the held-out days."""
    examples = WeightedExamples.of(encode_labeled_history(spark, folder))
    store = _create_model_store(spark)
    best_model_name = jobs.select_best_model(
        examples, store, DEFAULT_VERSION, last_training_day
    )
    candidates_df = store.read().filter(col("name").startswith(jobs.CANDIDATE_PREFIX))
    return candidates_df.select(
        _parse_name_suffix().alias("candidate"),
        "penalty",
        "train_rows",
        "test_rows",
        "log_loss",
        "auc",
        (col("name") == best_model_name).alias("best"),
    )


def retrain_click_model_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each day with a model fitted on all earlier days."""
    store = _create_model_store(spark)
    jobs.retrain_daily(
        WeightedExamples.of(encode_labeled_history(spark, folder)),
        store,
        DEFAULT_VERSION,
    )
    return store.read().select(
        _parse_name_suffix().alias("stats_dttm"),
        "train_rows",
        "test_rows",
        "test_positives",
        "baseline_log_loss",
        "log_loss",
        "mean_probability",
    )


def resampling_effect(
    spark: SparkSession, folder: str, last_training_day: int = LAST_TRAINING_DAY
) -> DataFrame:
    """Compare held-out metrics of models fitted on original, oversampled and cleaned training sets."""
    store = _create_model_store(spark)
    jobs.compare_resampling(
        encode_labeled_history(spark, folder), store, last_training_day
    )
    return store.read().select(
        replace("name", lit(jobs.RECALIBRATED_SUFFIX)).alias("variant"),
        col("name").endswith(jobs.RECALIBRATED_SUFFIX).alias("recalibrated"),
        "train_rows",
        "test_rows",
        "test_positives",
        "log_loss",
        "mean_probability",
        "auc",
    )


def score_new_views(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labeled history and predict the click probability of each view in the raw log."""
    source = ParquetFolder(spark, folder)
    store = _create_model_store(spark)
    dimensions = load_source_dimensions(source)
    examples = WeightedExamples.of(
        training_set(refine(source.read("labeled_history"), dimensions))
    )
    jobs.train(examples, store, _MODEL_NAME, DEFAULT_VERSION)
    model = (
        store.load(_MODEL_NAME, DEFAULT_VERSION) if examples.has_both_labels else None
    )
    table_name = make_scratch_table_name(spark, "scored_views")
    scores_table = jobs.score_views(
        source.read("ad_log"), dimensions, model, table_name
    )
    return scores_table.read().drop("stats_dttm")


def promote_click_model(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Evaluate the four candidates on each day after the history, and promote each day's best model."""
    source = ParquetFolder(spark, folder)
    database = create_scratch_database(spark)
    store = ModelStore(spark, f"{database}.models")
    history_examples = WeightedExamples.of(encode_labeled_history(spark, folder))
    jobs.select_best_model(history_examples, store, DEFAULT_VERSION, LAST_TRAINING_DAY)
    training_sets = training_jobs.build_from_raw_log(
        source.read("ad_log"), source, database, RUN_TIME
    )
    new_examples = WeightedExamples.of(training_sets.load(DEFAULT_VERSION))
    eval_days = [day for day in new_examples.days if day > HISTORY_DAYS[1]]
    path = path or f"{make_scratch_path(spark, 'export')}/{_MODEL_NAME}.json"
    return promote_daily(
        new_examples, store, DEFAULT_VERSION, f"{database}.promotions", path, eval_days
    ).read()


def train_and_score_with_saved_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Fit encoders and a model on the history, then encode and score both historical and new data."""
    source = ParquetFolder(spark, folder)
    database = create_scratch_database(spark)
    store = ModelStore(spark, f"{database}.models")
    dimensions = load_source_dimensions(source)
    history_df = source.read("labeled_history")
    vocabulary_table = f"{database}.{VOCABULARY_TABLE}"
    training_table = f"{database}.{TRAINING_TABLE}"
    training_jobs.save_vocabulary(
        refine(history_df, dimensions), vocabulary_table, _VOCABULARY_VERSION
    )

    def build_config(version: str) -> Recipe:
        return Recipe(
            version,
            layout=training_jobs.load_layout(
                spark, vocabulary_table, _VOCABULARY_VERSION
            ),
        )

    # Materialize because refine() reads its input twice, and each read would resample every hour.
    new_df = materialize(
        label_log(source.read("ad_log"), RUN_TIME).select(*LOG_COLUMNS)
    )
    training_jobs.build_hours(new_df, dimensions, training_table, build_config("new"))
    training_sets = training_jobs.build_hours(
        history_df, dimensions, training_table, build_config("history")
    )
    examples = WeightedExamples.of(
        training_sets.load("history"), build_config("history").layout
    )
    jobs.train(examples, store, _MODEL_NAME, "history")

    def score_version(version: str) -> DataFrame:
        scored_df = jobs.score_training_sets(
            training_sets, build_config(version), store.load(_MODEL_NAME, "history")
        )
        probability = when(lit(examples.has_both_labels), col("click_probability"))
        return scored_df.select(
            lit(version).alias("source"),
            *example_columns(),
            probability.alias("click_probability"),
        )

    return score_version("history").union(score_version("new"))


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, make_scratch_table_name(spark, "models"))


def _parse_name_suffix() -> Column:
    return substring_index("name", "_", -1).try_cast("int")
