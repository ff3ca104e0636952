"""Streaming job that keeps the hourly training sets up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickprep.hours import Hour
from clickprep.operators.refinement import LOG_COLUMNS
from clickprep.plans.training import Recipe, TrainingStore, build_hours
from clickprep.streaming.batches import Feed, maintain_hourly_table
from clickprep.streaming.dimensions import DimensionCache


def maintain_training_sets(
    feed: Feed, snapshot_database: str, table: str, config: Recipe = Recipe()
) -> StreamingQuery:
    """Rebuild the training sets for the hours affected by each batch of labeled views.

    The views received so far are kept in ``<table>_<version>_rows``, because a row initially
    filtered out as too rare is included once enough similar rows have arrived.
    """
    targeted_df = feed.stream.filter(col("advrts_tp_code") == config.targeting).select(
        *LOG_COLUMNS
    )
    store = TrainingStore(feed.spark, table)
    dimension_cache = DimensionCache(feed.spark, snapshot_database)

    def rebuild_hours(
        views_df: DataFrame, affected_hours: set[Hour], batch_id: int
    ) -> None:
        build_hours(views_df, dimension_cache.get(), store.name, config, affected_hours)

    return maintain_hourly_table(
        feed.carrying(targeted_df), store, f"{config.version}_rows", rebuild_hours
    )
