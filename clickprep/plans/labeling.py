"""Jobs that maintain the labeled table: backfill, automatic catch-up, late events and repairs."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickprep.hours import Hour, hour_range, hours_between, pad_hours
from clickprep.operators.events import find_hours_with_events
from clickprep.operators.labeled_log import keep_latest_loads
from clickprep.operators.labeling import LabelRules, find_affected_hours, label_log
from clickprep.plans.bucketed_views import BucketedViews
from clickprep.sources import layouts
from clickprep.sources.warehouse import AtomicTable

logger = logging.getLogger(__name__)

CATCH_UP_DAYS = 10


def label_hours(
    log_df: DataFrame,
    table_name: str,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
    hours: Collection[Hour] | None = None,
    views: BucketedViews | None = None,
) -> set[Hour]:
    """Label ``hours`` (default: all in the log) into the table and return the hours written.

    Hour partitions with output rows are overwritten, and those whose events no longer produce any
    are dropped. A requested hour with no events left in the raw log is unchanged. Labeling is
    deterministic, so rerunning after an interruption completes the work without losing,
    duplicating or partially updating an hour. If ``views`` is given, views are stored in that
    bucketed table and joined without a shuffle.
    """
    labeled_table = AtomicTable(log_df.sparkSession, table_name, layouts.LABELED_LOG)
    if hours is not None and not hours:
        return set()
    bucketed_views_df = views.current(log_df, hours, rules) if views else None
    written_partitions = labeled_table.replace(
        label_log(log_df, run_time, rules, hours, bucketed_views_df)
    )
    unwritten_hours = [
        Hour(*partition)
        for partition in labeled_table.partitions() - written_partitions
        if hours is None or partition in hours
    ]
    labeled_table.drop_partitions(
        find_hours_with_events(log_df, unwritten_hours, rules.zone)
    )
    return {Hour(*partition) for partition in written_partitions}


def upsert_hours(
    log_df: DataFrame,
    table_name: str,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
) -> set[Hour]:
    """Overwrite and return the hours that have output rows. All other hours are unchanged."""
    labeled_table = AtomicTable(log_df.sparkSession, table_name, layouts.LABELED_LOG)
    return {
        Hour(*partition)
        for partition in labeled_table.replace(label_log(log_df, run_time, rules))
    }


def backfill(
    log_df: DataFrame,
    table_name: str,
    first_day: int,
    last_day: int,
    run_time: datetime,
    start_hour: int = 0,
    rules: LabelRules = LabelRules(),
) -> set[Hour]:
    """Label an inclusive date range, starting at ``start_hour`` on each day."""
    return label_hours(
        log_df, table_name, run_time, rules, hour_range(first_day, last_day, start_hour)
    )


def catch_up(
    log_df: DataFrame,
    table_name: str,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
    lookback_days: int = CATCH_UP_DAYS,
) -> set[Hour]:
    """Label the hours found by :func:`find_unlabeled_hours` and return the hours added."""
    missing_hours = find_unlabeled_hours(
        log_df.sparkSession, table_name, run_time, rules, lookback_days
    )
    return label_hours(log_df, table_name, run_time, rules, missing_hours)


def find_unlabeled_hours(
    spark: SparkSession,
    table_name: str,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
    lookback_days: int = CATCH_UP_DAYS,
) -> set[Hour]:
    """Return the finished hours in the lookback window that are missing from the table.

    An hour is finished once every hour in its click attribution window has ended. It counts as
    labeled once its partition is in the catalog, which happens only after all its files are in place.
    """
    current_hour = Hour.containing(run_time, rules.zone)
    earliest_hour = Hour(current_hour.day, 0).shift(-24 * lookback_days)
    open_hours = pad_hours([current_hour], before=rules.look_ahead, zone=rules.zone)
    finished_hours = hours_between(earliest_hour, min(open_hours).shift(-1))
    missing_hours = (
        set(finished_hours)
        - AtomicTable(spark, table_name, layouts.LABELED_LOG).partitions()
    )
    logger.info(
        "%d of %d finished hours are not labeled yet",
        len(missing_hours),
        len(finished_hours),
    )
    return missing_hours


def relabel(
    log_df: DataFrame,
    late_events_df: DataFrame,
    table_name: str,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
) -> set[Hour]:
    """Relabel only the hours affected by ``late_events_df``. ``log_df`` must include those events."""
    return label_hours(
        log_df, table_name, run_time, rules, find_affected_hours(late_events_df, rules)
    )


def import_labeled(labeled_df: DataFrame, table_name: str) -> AtomicTable:
    """Initialize a labeled table from externally labeled views."""
    labeled_table = AtomicTable(
        labeled_df.sparkSession, table_name, layouts.LABELED_LOG
    )
    labeled_table.replace(labeled_df)
    return labeled_table


def deduplicate_reruns(history_df: DataFrame, table_name: str) -> AtomicTable:
    """Write a deduplicated copy of a log with appended reruns, keeping each slot's latest load."""
    deduplicated_table = AtomicTable(
        history_df.sparkSession, table_name, layouts.LABELED_HISTORY
    )
    deduplicated_table.replace(
        keep_latest_loads(history_df.to(deduplicated_table.layout.schema))
    )
    return deduplicated_table
