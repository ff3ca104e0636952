"""Test that raw log rows per task stay bounded as a daily partition grows."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import broadcast, col, input_file_name

from clickprep import schemas
from clickprep.plans import raw_log, retention
from clickprep.sources import layouts
from clickprep.sources.batch_tables import open_table
from clickprep.streaming.batches import Feed
from clickprep.streaming.events import archive_events
from tests.support import (
    DAY,
    at,
    to_multiset,
    configured,
    frame,
    view,
    write_input_file,
)

BUSY_ROWS = 2000
FEW_LARGE_TASKS_SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


@pytest.fixture
def log(spark, monkeypatch):
    """Yield a raw log with a high-volume day and a low-volume day, read by a single task."""
    for name in ("RAW_ARCHIVE", "VALIDATED_LOG"):
        if (layout := getattr(layouts, name)).file_rows:
            monkeypatch.setattr(layouts, name, replace(layout, file_rows=50))
    busy_rows = [view(f"{10 + i % 2}:00:00", auid=str(i)) for i in range(BUSY_ROWS)]
    quiet_rows = [view("2024-03-06 10:00:00", auid=str(i)) for i in range(20)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield frame(spark, "ad_log", busy_rows + quiet_rows).coalesce(1)


def count_rows_per_file(table, day: int) -> list[int]:
    return list(
        to_multiset(
            table.read().filter(col("stats_dttm") == day), input_file_name()
        ).values()
    )


def test_archive_splits_large_partition_and_writes_small_partition_to_one_file(
    database, log
):
    archive = raw_log.archive_days(log, f"{database}.archive")
    assert to_multiset(archive.read(), *log.columns) == to_multiset(log)
    assert max(count_rows_per_file(archive, DAY)) < BUSY_ROWS / 3
    assert count_rows_per_file(archive, DAY + 1) == [20]


def test_expiry_splits_retained_rows_of_large_partition_across_tasks(database, log):
    archive = raw_log.archive_days(log, f"{database}.archive")
    retention.expire_rows(archive, "created_date", at("10:30:00"))
    row_counts = count_rows_per_file(archive, DAY)
    assert sum(row_counts) == BUSY_ROWS / 2 > 2 * max(row_counts)


def test_validation_splits_large_partition_across_tasks(database, log):
    validated = raw_log.validate_log(log, f"{database}.validated")
    assert to_multiset(validated.read(), *log.columns) == to_multiset(log)
    assert max(count_rows_per_file(validated, DAY)) < BUSY_ROWS / 3


def test_expiry_keeps_tasks_small_despite_aqe_coalescing(spark, database, log):
    with configured(spark, FEW_LARGE_TASKS_SETTINGS):
        archive = raw_log.archive_days(log, f"{database}.archive")
        counts_before = count_rows_per_file(archive, DAY)
        retention.expire_rows(archive, "created_date", at("10:30:00"))
    counts_after = count_rows_per_file(archive, DAY)
    assert (len(counts_before), sum(counts_before)) == (40, BUSY_ROWS)
    assert (len(counts_after), sum(counts_after)) == (20, BUSY_ROWS / 2)
    assert max(counts_before + counts_after) < 80
    assert count_rows_per_file(archive, DAY + 1) == [20]


def test_validation_splits_duplicate_events_across_tasks(spark, database, log):
    event_df = frame(spark, "ad_log", [view("10:00:00")])
    duplicates_df = (
        spark.range(600, numPartitions=12)
        .crossJoin(broadcast(event_df))
        .select(log.columns)
    )
    with configured(spark, FEW_LARGE_TASKS_SETTINGS):
        validated = raw_log.validate_log(duplicates_df, f"{database}.validated")
    assert to_multiset(validated.read(), *log.columns) == to_multiset(duplicates_df)
    assert count_rows_per_file(validated, DAY) == [50] * 12


@pytest.fixture
def stream_files(spark, database, tmp_path, monkeypatch):
    """Return a function that archives event lists in one micro-batch, with one read task per list."""
    monkeypatch.setattr(
        layouts, "RAW_ARCHIVE", replace(layouts.RAW_ARCHIVE, file_rows=50)
    )
    input_dir = tmp_path / "inbox"
    table_name = f"{database}.archive"
    input_dir.mkdir()
    settings = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def archive_files(files):
        for i, rows in enumerate(files):
            write_input_file(input_dir / f"{i}.parquet", "ad_log", rows)
        stream = spark.readStream.schema(schemas.RAW_LOG).parquet(str(input_dir))
        with configured(spark, settings):
            archive_events(
                Feed(stream, str(tmp_path / "progress")), table_name
            ).awaitTermination()
        archive = open_table(spark, table_name)
        assert to_multiset(archive.read(), *stream.columns) == to_multiset(
            spark.read.parquet(str(input_dir))
        )
        return archive

    return archive_files


def test_streaming_archive_preserves_input_partitioning_for_large_day(
    spark, stream_files
):
    def make_events(auid):
        busy_rows = [
            view("10:00:00", auid=auid, media_id=str(99 - i)) for i in range(40)
        ]
        return [*busy_rows, view("2024-03-06 10:00:00", auid=auid)]

    archive = stream_files(map(make_events, "abcdef"))
    busy_day_df = archive.read().filter(col("stats_dttm") == DAY)
    counts_by_file_and_auid = to_multiset(busy_day_df, input_file_name(), "auid")
    assert (
        list(counts_by_file_and_auid.values())
        == count_rows_per_file(archive, DAY)
        == [40] * 6
    )
    assert count_rows_per_file(archive, DAY + 1) == [6]
    for path, _ in counts_by_file_and_auid:
        sort_keys = spark.read.parquet(path).select("media_id").collect()
        assert sort_keys == sorted(sort_keys)


def test_streaming_archive_repartitions_oversized_input_file(stream_files):
    archive = stream_files([[view("10:00:00", auid=str(i)) for i in range(BUSY_ROWS)]])
    assert max(count_rows_per_file(archive, DAY)) < BUSY_ROWS / 3
