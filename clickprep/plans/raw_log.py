"""Jobs that load raw events into the warehouse: archiving, file ingestion and validation."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from clickprep import schemas
from clickprep.hours import DEFAULT_ZONE, hour_range
from clickprep.operators import events
from clickprep.session import ScratchTables, job_settings
from clickprep.sources import layouts
from clickprep.sources.log_files import read_log_lines
from clickprep.sources.warehouse import AtomicTable

# Maximum number of distinct days for which exact row counts are collected during parsing.
COUNTED_DAYS = 10_000

# One writer each for valid and corrupt lines, plus a spare, lets Spark skip the pre-write sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def archive_days(
    log_df: DataFrame,
    table: str,
    days: Collection[int] | None = None,
    zone: str = DEFAULT_ZONE,
) -> AtomicTable:
    """Archive the given days of the raw log (default: all) as is. Reruns overwrite those days."""
    archive = AtomicTable(log_df.sparkSession, table, layouts.RAW_ARCHIVE)
    if days is not None:
        log_df = events.filter_events_by_hours(
            log_df, [hour for day in days for hour in hour_range(day, day)], zone
        )
    # Days that are no longer in the source are intentionally retained in the archive.
    archive.replace(events.with_event_day(log_df, zone))
    return archive


def ingest_files(
    spark: SparkSession,
    path: str,
    table: str,
    quarantine_table: str,
    batch_id: int,
    zone: str = DEFAULT_ZONE,
) -> tuple[AtomicTable, AtomicTable]:
    """Load one batch of exported files, quarantining corrupt lines with their raw text.

    Each line is written to exactly one of the two tables. Reloading a ``batch_id`` overwrites it.
    """
    accepted = AtomicTable(spark, table, layouts.DELIVERED_LOG)
    quarantine = AtomicTable(spark, quarantine_table, layouts.QUARANTINE)
    parsed_df = read_log_lines(spark, path).select("event.*", "file", "line", "reason")
    flagged_df = events.with_event_day(parsed_df, zone).withColumn(
        "is_good", col("reason").isNull()
    )
    with ScratchTables(spark, "ingest") as scratch:
        staged_df, day_counts = _stage_valid_and_corrupt_lines(flagged_df, scratch)
        batch_df = staged_df.withColumn("batch_id", lit(batch_id).cast("long"))
        partition_sizes = day_counts and {
            (day, batch_id): count for day, count in day_counts.items()
        }
        quarantine.replace(
            batch_df.filter("NOT is_good"), scope=lambda part: part[-1] == batch_id
        )
        accepted.replace(
            batch_df.filter("is_good"),
            scope=lambda part: part[-1] == batch_id,
            sizes=partition_sizes,
        )
    return accepted, quarantine


def _stage_valid_and_corrupt_lines(
    lines_df: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, dict[int, int] | None]:
    """Stage valid and corrupt lines in separate partitions so that each can be read on its own.

    Valid lines are counted per day in the same pass. The counts are None if there are too many
    distinct days.
    """
    observation = Observation()
    day_counts_agg = expr(f"approx_top_k(stats_dttm, {COUNTED_DAYS})")
    observed_df = lines_df.observe(
        observation, day_counts_agg.alias("days"), count_if("is_good").alias("good")
    )
    with job_settings(lines_df.sparkSession, _CONCURRENT_WRITERS_CONF):
        staged_df = scratch.write(observed_df, partition_by="is_good")
    day_counts = {
        day: count for day, count in observation.get["days"] if day is not None
    }
    return staged_df, (
        day_counts if sum(day_counts.values()) == observation.get["good"] else None
    )


def validate_log(
    log_df: DataFrame, table: str, zone: str = DEFAULT_ZONE
) -> AtomicTable:
    """Validate the log's schema, then write every event in full with its ``verdict``.

    The table is partitioned by ``outcome`` (``view`` or ``click`` for valid events, otherwise
    ``rejected``) and then by day.
    """
    schemas.validate_schema(log_df, schemas.RAW_LOG, "the raw log")
    validated = AtomicTable(log_df.sparkSession, table, layouts.VALIDATED_LOG)
    outcome = when(col("verdict") == "valid", events.classify_event_type()).otherwise(
        "rejected"
    )
    classified_df = log_df.withColumn("verdict", events.verdict()).withColumn(
        "outcome", outcome
    )
    written_partitions = validated.replace(events.with_event_day(classified_df, zone))
    days = {day for _, day in written_partitions}
    validated.drop_partitions(
        part for part in validated.partitions() - written_partitions if part[1] in days
    )
    return validated
