"""Evaluate candidate models on each newly labeled day and promote the best to the ad server."""

from collections.abc import Collection

from pyspark.sql.functions import col, max_by

from clickprep.models.evaluation import evaluate
from clickprep.models.examples import WeightedExamples
from clickprep.models.store import ModelStore, export_model
from clickprep.plans.modeling import BEST_MODEL_NAME, CANDIDATE_PREFIX
from clickprep.session import run_concurrently
from clickprep.sources import layouts
from clickprep.sources.warehouse import AtomicTable


def promote_daily(
    examples: WeightedExamples,
    store: ModelStore,
    training_version: str,
    table_name: str,
    export_path: str,
    days: Collection[int],
) -> AtomicTable:
    """Evaluate the saved candidates on each of ``days`` that has examples, and export the best.

    The candidate with the lowest log loss is promoted, with ties going to the lower candidate
    number. ``serving`` flags the previously promoted candidate, or initially the best model from
    model selection. No models are retrained.

    A day is recorded only after its model is exported, and recorded days are skipped, so an
    interrupted run can be resumed. Backfilling a day does not overwrite a later day's export.
    """
    spark = store.spark
    promotions = AtomicTable(store.spark, table_name, layouts.PROMOTIONS)
    candidate_names = [
        name
        for name in store.names(training_version)
        if name.startswith(CANDIDATE_PREFIX)
    ]
    candidate_ids = sorted(
        int(name.removeprefix(CANDIDATE_PREFIX)) for name in candidate_names
    )
    if not candidate_ids:
        return promotions
    models = {
        cid: store.load(f"{CANDIDATE_PREFIX}{cid}", training_version)
        for cid in candidate_ids
    }
    initial_id = candidate_ids[
        list(models.values()).index(store.load(BEST_MODEL_NAME, training_version))
    ]
    for model in models.values():
        model.require_layout(examples.layout)

    def promote(day: int, is_latest: bool) -> None:
        day_examples = examples.on_days(lambda d: d == day)
        all_metrics = run_concurrently(
            spark,
            lambda model: evaluate(model, day_examples, day_examples, False),
            models.values(),
        )
        _, best_id = min(
            zip((metrics.log_loss for metrics in all_metrics), candidate_ids)
        )
        prior_promotions_df = promotions.read().filter(
            col("promoted") & (col("stats_dttm") < day)
        )
        serving_id = (
            prior_promotions_df.agg(max_by("candidate", "stats_dttm")).first()[0]
            or initial_id
        )
        if is_latest:
            export_model(
                spark, models[best_id], examples.layout, export_path, replace=True
            )
        counts = day_examples.rows, day_examples.positives
        rows = [
            (
                day,
                cid,
                *counts,
                metrics.log_loss,
                metrics.mean_probability,
                cid == best_id,
                cid == serving_id,
            )
            for cid, metrics in zip(candidate_ids, all_metrics)
        ]
        promotions.replace(spark.createDataFrame(rows, layouts.PROMOTIONS.schema))

    processed_days = {day for (day,) in promotions.partitions()}
    for day in sorted(set(days).intersection(examples.days) - processed_days):
        promote(day, is_latest=day > max(processed_days, default=0))
    return promotions
