"""Data retention jobs. Raw events expire by event time, labeled views by load time."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if, lit, nvl

from clickprep.hours import DEFAULT_ZONE, HOUR_COLUMNS, Hour
from clickprep.sources.batch_tables import BatchTable, open_table
from clickprep.sources.warehouse import PlainTable, AtomicTable
from clickprep.streaming.batches import list_state_tables

DEFAULT_RETENTION = timedelta(days=90)

# Retention is based on the first of these columns present in the table.
_TIME_COLUMNS = ("created_date", "batch_dttm", "log_dttm")


def maintain(
    spark: SparkSession,
    table_name: str,
    now: datetime,
    retention_days: int = DEFAULT_RETENTION.days,
    zone: str = DEFAULT_ZONE,
) -> PlainTable:
    """Expire a fact table's old rows, and compact its batches if it was written by a stream.

    If the table has no time column, hour partitions that ended before the cutoff are dropped.
    Streaming state for an expired hour is dropped only once the table no longer contains that hour,
    so a late row never overwrites a stored hour with partial data. Stop the stream before running
    this; on restart it resumes where it left off.
    """
    table = open_table(spark, table_name)
    cutoff = now - timedelta(days=retention_days)
    cutoff_hour = Hour.containing(cutoff, zone)
    if isinstance(table, AtomicTable):
        table.sweep()
    if time_columns := [
        column for column in _TIME_COLUMNS if column in table.layout.schema.names
    ]:
        expire_rows(table, time_columns[0], cutoff)
    elif table.layout.partition_by[-2:] == HOUR_COLUMNS:
        table.drop_partitions(
            part for part in table.partitions() if part[-2:] < cutoff_hour
        )
    else:
        raise ValueError(f"the rows of {table_name} have neither a time nor an hour")

    retained_hours = {part[-2:] for part in table.partitions()}
    for state_table in (
        open_table(spark, state_name) for state_name in list_state_tables(table)
    ):
        expired_partitions = (
            part for part in state_table.partitions() if part[:2] < cutoff_hour
        )
        state_table.drop_partitions(
            part for part in expired_partitions if part[:2] not in retained_hours
        )
    return table


def expire_events(
    archive: AtomicTable, now: datetime, retention: timedelta = DEFAULT_RETENTION
) -> None:
    expire_rows(archive, "created_date", now - retention)


def expire_labeled(
    labeled_table: AtomicTable, now: datetime, retention: timedelta = DEFAULT_RETENTION
) -> None:
    expire_rows(labeled_table, "batch_dttm", now - retention)


def expire_rows(
    table: AtomicTable | BatchTable, time_column: str, cutoff: datetime
) -> None:
    """Delete rows whose ``time_column`` is at or before ``cutoff``.

    A single scan of the time column classifies the partitions. Those with no expired rows are
    skipped, fully expired ones are dropped, and only partially expired ones are rewritten.

    Each rewrite is atomic: after an interruption a partition contains either all its original rows
    or only the retained ones, and rerunning completes the job.
    """
    is_expired = nvl(col(time_column) <= lit(cutoff), lit(False))
    if isinstance(table, BatchTable):
        table.maintain(is_expired)
        return
    if not isinstance(table, AtomicTable):
        raise ValueError(
            f"{table.name} is overwritten in place, so a stop could lose its rows"
        )

    by_partition = table.read().groupBy(*table.layout.partition_by)
    partition_stats = by_partition.agg(count_if(is_expired) / count("*")).collect()
    expired_ratios = {tuple(partition): ratio for *partition, ratio in partition_stats}
    table.drop_partitions(
        partition for partition, ratio in expired_ratios.items() if ratio == 1
    )
    if partially_expired := [
        partition for partition, ratio in expired_ratios.items() if 0 < ratio < 1
    ]:
        table.replace(table.read().filter(table.among(partially_expired) & ~is_expired))
