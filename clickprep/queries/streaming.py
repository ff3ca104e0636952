"""Replay a stored log through each streaming job and return the job's output table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from clickprep.hours import HOUR_COLUMNS
from clickprep.operators.events import CORE_COLUMNS
from clickprep.operators.labeled_log import label_count_aggs
from clickprep.operators.refinement import LOG_COLUMNS
from clickprep.plans.training import TRAINING_TABLE
from clickprep.queries.defaults import RUN_TIME
from clickprep.queries.training import create_snapshot_database, example_columns
from clickprep.session import job_settings
from clickprep.sources import pieces
from clickprep.sources.batch_tables import PART_COLUMNS
from clickprep.sources.inputs import ParquetFolder
from clickprep.sources.warehouse import make_scratch_table_name
from clickprep.streaming import active_slots, counters, events, labeling, training
from clickprep.streaming.batches import Feed, replay


def stream_archive_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the event stream and aggregate the archive by day and log type."""
    table = make_scratch_table_name(spark, "raw_archive")
    with job_settings(spark, pieces.WRITE_SETTINGS):
        query = events.archive_events(_create_event_feed(spark, folder), table)
        by_day_and_type = _run_and_read_table(spark, query, table).groupBy(
            "stats_dttm", "log_type"
        )
    return by_day_and_type.agg(
        count("*").alias("row_count"),
        F.sum("cpoint").alias("cpoint_sum"),
        F.sum("mpoint").alias("mpoint_sum"),
        F.min("created_date").alias("first_event"),
        F.max("created_date").alias("last_event"),
    )


def stream_labeled_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the labeled table from the event stream and return counts per hour and slot."""
    table = make_scratch_table_name(spark, "labeled_log")
    query = labeling.keep_labeled(
        _create_event_feed(spark, folder), table, clock=lambda: RUN_TIME
    )
    labeled_df = _run_and_read_table(spark, query, table)
    return labeled_df.groupBy(*HOUR_COLUMNS, "media_script_no").agg(*label_count_aggs())


def stream_label_views(spark: SparkSession, folder: str) -> DataFrame:
    """Left join streamed views to clicks in the same or next hour; unmatched views are negatives."""
    table = make_scratch_table_name(spark, "matched_views")
    query = labeling.keep_matched(
        _create_event_feed(spark, folder, CORE_COLUMNS), table
    )
    return _run_and_read_table(spark, query, table).drop(*HOUR_COLUMNS)


def stream_active_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active slots in each hour of the stream, with their activation timestamps."""
    table = make_scratch_table_name(spark, "active_slots")
    query = active_slots.track_active_slots(
        _create_event_feed(spark, folder, CORE_COLUMNS), table
    )
    return _run_and_read_table(spark, query, table).select(
        active_slots.ACTIVE_SLOTS.schema.names
    )


def stream_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the event stream into hourly view and click counts."""
    table = make_scratch_table_name(spark, "hourly_traffic")
    query = counters.count_traffic(
        _create_event_feed(spark, folder, CORE_COLUMNS), table
    )
    return _run_and_read_table(spark, query, table).select(
        counters.HOURLY_TRAFFIC.schema.names
    )


def stream_enrich_views(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich streamed views with slot and advertiser attributes."""
    database = create_snapshot_database(spark, folder)
    table = f"{database}.enriched_views"
    query = events.enrich_views(
        _create_event_feed(spark, folder, CORE_COLUMNS), database, table
    )
    return _run_and_read_table(spark, query, table).drop("stats_dttm", *PART_COLUMNS)


def stream_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly training sets from a stream of labeled views."""
    database = create_snapshot_database(spark, folder)
    table = f"{database}.{TRAINING_TABLE}"
    stream_source = replay(ParquetFolder(spark, folder), "labeled_history", LOG_COLUMNS)
    query = training.maintain_training_sets(stream_source, database, table)
    return _run_and_read_table(spark, query, table).select(example_columns())


def _create_event_feed(
    spark: SparkSession, folder: str, columns: Sequence[str] = ("*",)
) -> Feed:
    return replay(ParquetFolder(spark, folder), "ad_log", columns)


def _run_and_read_table(
    spark: SparkSession, query: StreamingQuery, table: str
) -> DataFrame:
    query.awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)
