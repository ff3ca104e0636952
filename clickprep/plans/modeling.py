"""Jobs that train, compare and apply click models. Holdout splits are by date, never random."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.hours import DEFAULT_ZONE
from clickprep.models.evaluation import EvaluationMetrics, evaluate
from clickprep.models.examples import WeightedExamples
from clickprep.models.linear import DEFAULT_REG_PARAM, ClickModel, fit_click_model
from clickprep.models.store import ModelStore
from clickprep.operators.encoding import with_features
from clickprep.operators.enrichment import DimensionLookups
from clickprep.operators.events import extract_views
from clickprep.operators.refinement import derive_model_inputs
from clickprep.operators.resampling import oversample, remove_tomek_links
from clickprep.plans.training import Recipe, TrainingStore
from clickprep.session import ScratchTables, materialize, run_concurrently
from clickprep.sources import layouts
from clickprep.sources.warehouse import AtomicTable

CANDIDATE_REG_PARAMS = (0.1, 0.01, 0.001, 0.0001)

# Model names in the model store. Candidate names are suffixed with the candidate number.
BEST_MODEL_NAME = "best"
CANDIDATE_PREFIX = "candidate_"
RECALIBRATED_SUFFIX = "_recalibrated"


def train(
    examples: WeightedExamples,
    store: ModelStore,
    name: str,
    training_version: str,
    last_training_day: int | None = None,
    penalty: float = DEFAULT_REG_PARAM,
) -> None:
    """Fit one model and save it with its metrics on the days after ``last_training_day``."""
    if last_training_day is None:
        fit_result = fit_click_model(examples, penalty), EvaluationMetrics(
            examples.rows
        )
    else:
        fit_result = _fit_and_evaluate(
            *examples.split_after(last_training_day), penalty
        )
    store.save({name: fit_result}, training_version)


def select_best_model(
    examples: WeightedExamples,
    store: ModelStore,
    training_version: str,
    last_training_day: int,
    penalties: Sequence[float] = CANDIDATE_REG_PARAMS,
) -> str | None:
    """Save one candidate per penalty, and a copy of the one with the lowest holdout loss as ``best``.

    Returns the best candidate's name, or None if the training or holdout set is missing a class,
    in which case the candidates cannot be compared.
    """
    train_set, holdout_set = examples.split_after(last_training_day)
    if not (train_set.has_both_labels and holdout_set.has_both_labels):
        return None
    results = run_concurrently(
        store.spark, lambda p: _fit_and_evaluate(train_set, holdout_set, p), penalties
    )
    candidates = {
        f"{CANDIDATE_PREFIX}{number}": result
        for number, result in enumerate(results, start=1)
    }
    best_name = min(candidates, key=lambda name: candidates[name][1].log_loss)
    store.save({**candidates, BEST_MODEL_NAME: candidates[best_name]}, training_version)
    return best_name


def retrain_daily(
    examples: WeightedExamples,
    store: ModelStore,
    training_version: str,
    penalty: float = DEFAULT_REG_PARAM,
    max_workers: int = 6,
) -> list[int]:
    """For each day, train on all earlier days and evaluate on that day. Return the days processed.

    Each model is saved as ``<training_version>_daily_<day>`` as soon as it completes. Days that
    already have a saved model are skipped.
    """

    def get_model_name(day: int) -> str:
        return f"{training_version}_daily_{day}"

    def get_examples_before(day: int) -> WeightedExamples:
        return examples.on_days(lambda d: d < day)

    def retrain(day: int) -> None:
        train_set = get_examples_before(day)
        holdout_set = examples.on_days(lambda d: d == day)
        model = fit_click_model(train_set, penalty)
        metrics = evaluate(model, train_set, holdout_set, with_auc=False)
        store.save({get_model_name(day): (model, metrics)}, training_version)

    saved_names = store.names(training_version)
    pending_days = [
        day
        for day in examples.days
        if get_model_name(day) not in saved_names
        and get_examples_before(day).has_both_labels
    ]
    with ScratchTables(store.spark, "examples") as scratch:
        # Partition by day so that each fit and evaluation reads only the days it needs.
        examples = replace(examples, frame=scratch.write(examples.frame, "stats_dttm"))
        run_concurrently(store.spark, retrain, pending_days, max_workers)
    return pending_days


def compare_resampling(
    training_df: DataFrame,
    store: ModelStore,
    last_training_day: int,
    config: Recipe = Recipe(),
    seed: int = DEFAULT_SEED,
) -> None:
    """Train and save the ``plain``, ``oversampled`` and ``cleaned`` model variants.

    All are evaluated on the later days, which are not resampled. Training on balanced classes
    overestimates click probability, so each model is also saved as ``<name>_recalibrated``, with
    its intercept corrected to the original click odds. Variants missing a class are skipped.
    """
    training_df = materialize(training_df)
    layout = config.layout
    baseline_set, holdout_set = WeightedExamples.of(training_df, layout).split_after(
        last_training_day
    )
    train_split_df = training_df.filter(col("stats_dttm") <= last_training_day)
    oversampled_df = materialize(oversample(train_split_df, layout, seed=seed))
    variants = {
        "plain": lambda: baseline_set,
        "oversampled": lambda: WeightedExamples.of(oversampled_df, layout),
        "cleaned": lambda: WeightedExamples.of(
            remove_tomek_links(oversampled_df, layout), layout
        ),
    }

    def train_variant(name: str) -> None:
        train_set = variants[name]()
        if not train_set.has_both_labels:
            return
        model, metrics = _fit_and_evaluate(train_set, holdout_set, DEFAULT_REG_PARAM)
        recalibrated = replace(
            model,
            intercept=model.intercept + _log_odds(baseline_set) - _log_odds(train_set),
        )
        recalibrated_metrics = replace(
            evaluate(recalibrated, train_set, holdout_set, with_auc=False),
            auc=metrics.auc,
        )
        results = {
            name: (model, metrics),
            name + RECALIBRATED_SUFFIX: (recalibrated, recalibrated_metrics),
        }
        store.save(results, config.version)

    run_concurrently(store.spark, train_variant, variants)


def score_views(
    log_df: DataFrame,
    dimensions: DimensionLookups,
    model: ClickModel | None,
    table_name: str,
    config: Recipe = Recipe(),
    zone: str = DEFAULT_ZONE,
) -> AtomicTable:
    """Score the log's views using the training-time encoding, and overwrite their days in the table.

    Only views that cannot be encoded are dropped; the filters used to clean training data are not
    applied. If ``model`` is None, the probabilities are null.
    """
    views_df = extract_views(log_df, zone).filter(
        col("advrts_tp_code") == config.targeting
    )
    input_cols = [
        *(block.column for block in config.layout.blocks),
        *config.layout.numeric,
    ]
    inputs_df = derive_model_inputs(
        dimensions.attach(views_df), config.even_minute_bins
    )
    encodable_df = inputs_df.dropna(subset=input_cols)
    if model is None:
        scored_df = encodable_df.withColumn(
            "click_probability", lit(None).cast("double")
        )
    else:
        model.require_layout(config.layout)
        scored_df = model.score(with_features(encodable_df, config.layout))
    scores_table = AtomicTable(log_df.sparkSession, table_name, layouts.SCORED_VIEWS)
    scores_table.replace(scored_df)
    return scores_table


def score_training_sets(
    training_store: TrainingStore, config: Recipe, model: ClickModel
) -> DataFrame:
    """Add ``click_probability`` to a version's training sets. The model must use the same encoders."""
    model.require_layout(config.layout)
    training_store.require_layout(config)
    return model.score(training_store.load(config.version))


def _fit_and_evaluate(
    train_set: WeightedExamples, holdout_set: WeightedExamples, penalty: float
) -> tuple[ClickModel, EvaluationMetrics]:
    model = fit_click_model(train_set, penalty)
    return model, evaluate(model, train_set, holdout_set)


def _log_odds(examples: WeightedExamples) -> float:
    return math.log(examples.positives / (examples.rows - examples.positives))
