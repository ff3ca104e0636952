"""Archive, validate, migrate, repair, reorganize and expire the stored logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.operators import events
from clickprep.operators.labeled_log import (
    union_labeled_tables,
    split_by_schema_version,
)
from clickprep.plans import raw_log, retention
from clickprep.plans.labeling import deduplicate_reruns
from clickprep.plans.migration import migrate_days
from clickprep.plans.reorganization import reorganize_for_sampling
from clickprep.queries.defaults import LOCAL_TZ
from clickprep.reports.labeling import count_labels_by_hour
from clickprep.reports.samples import build_sample_inventory
from clickprep.session import run_concurrently
from clickprep.sources import layouts
from clickprep.sources.inputs import ParquetFolder, read_input
from clickprep.sources.warehouse import (
    TableLayout,
    AtomicTable,
    make_scratch_table_name,
)


def archive_raw_log(
    spark: SparkSession, folder: str, rerun_day: int = 20240305
) -> DataFrame:
    """Archive the full raw log, then rerun one day. The rerun is idempotent."""
    log = read_input(spark, folder, "ad_log")
    table_name = make_scratch_table_name(spark, "raw_archive")
    raw_log.archive_days(log, table_name)
    return raw_log.archive_days(log, table_name, [rerun_day]).read()


def validate_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid views, valid clicks and rejected rows separately, and count verdicts per day."""
    log = ParquetFolder(spark, folder).read_as_stored("ad_log")
    validated = raw_log.validate_log(
        log, make_scratch_table_name(spark, "validated_log")
    ).read()
    by_verdict = validated.groupBy(
        "stats_dttm", events.classify_event_type().alias("kind"), "verdict"
    )
    return by_verdict.agg(count("*").alias("row_count"))


def expire_raw_log(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2024, 6, 3, 21, tzinfo=LOCAL_TZ),
) -> DataFrame:
    """Archive the raw log, expire events older than 90 days, and report daily row counts."""
    log = read_input(spark, folder, "ad_log")
    archive = raw_log.archive_days(log, make_scratch_table_name(spark, "raw_archive"))
    retention.expire_events(archive, now)
    counts_before = (
        events.with_event_day(log)
        .groupBy("stats_dttm")
        .agg(count("*").alias("rows_before"))
    )
    retained_aggs = [
        count("*").alias("rows_kept"),
        F.min("created_date").alias("oldest_kept"),
    ]
    counts_after = archive.read().groupBy("stats_dttm").agg(*retained_aggs)
    return counts_before.join(counts_after, "stats_dttm", "left").fillna(0)


def expire_labeled_log(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2024, 5, 27, 22, 15, tzinfo=LOCAL_TZ),
) -> DataFrame:
    """Store the labeled history, expire batches older than 90 days, and report hourly counts."""
    history = read_input(spark, folder, "labeled_history")
    labeled_table = _write_scratch_table(
        history, "labeled_history", layouts.LABELED_HISTORY
    )
    retention.expire_labeled(labeled_table, now)
    counts_before = history.groupBy(*HOUR_COLUMNS).agg(count("*").alias("rows_before"))
    counts_after = count_labels_by_hour(
        labeled_table.read(), "rows_kept", "positives_kept"
    )
    return counts_before.join(counts_after, list(HOUR_COLUMNS), "left").fillna(0)


def migrate_labeled_log(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate every day of the legacy labeled table to the new table, and return the new table."""
    legacy_table, new_table = _write_old_and_new_tables(spark, folder)
    if days := [day for (day,) in legacy_table.partitions()]:
        migrate_days(spark, legacy_table.name, new_table.name, min(days), max(days))
    return new_table.read()


def read_labeled_log(
    spark: SparkSession, folder: str, targeting: str = "AD", hour: Hour | None = None
) -> DataFrame:
    """Union the legacy and new labeled tables, optionally filtered to a single hour."""
    dfs = [table.read() for table in _write_old_and_new_tables(spark, folder)]
    return union_labeled_tables(dfs, targeting, None if hour is None else [hour])


def drop_rerun_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the labeled history by dropping batches superseded by a rerun."""
    history = read_input(spark, folder, "labeled_history")
    return deduplicate_reruns(
        history, make_scratch_table_name(spark, "repaired_history")
    ).read()


def reorganize_labeled_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the labeled history by day, rewrite it for sampling, and count each day's samples."""
    history = read_input(spark, folder, "labeled_history")
    labeled_table = _write_scratch_table(
        history, "labeled_history", layouts.LABELED_HISTORY
    )
    return build_sample_inventory(
        reorganize_for_sampling(spark, labeled_table.name).read()
    )


def _write_scratch_table(df: DataFrame, name: str, layout: TableLayout) -> AtomicTable:
    table = AtomicTable(
        df.sparkSession, make_scratch_table_name(df.sparkSession, name), layout
    )
    table.replace(df)
    return table


def _write_old_and_new_tables(spark: SparkSession, folder: str) -> list[AtomicTable]:
    """Split the labeled history into its legacy and new tables and write each in its own layout."""
    legacy_df, new_df = split_by_schema_version(
        read_input(spark, folder, "labeled_history")
    )
    write_args = [
        (legacy_df, "old_log", layouts.OLD_LABELED_LOG),
        (new_df, "labeled_log", layouts.LABELED_LOG),
    ]
    return run_concurrently(spark, lambda args: _write_scratch_table(*args), write_args)
