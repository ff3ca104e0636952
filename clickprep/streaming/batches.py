"""Run a handler on each micro-batch, and store batches so that replays are idempotent."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.session import make_scratch_path
from clickprep.sources.batch_tables import BatchTable
from clickprep.sources.inputs import ParquetFolder
from clickprep.sources.warehouse import TableLayout, PlainTable

# Maximum number of parts per hour in a state table before they are compacted into one.
MOST_PARTS = 8

_STATE_PROPERTY_PREFIX = "state."


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and the checkpoint location of the job that consumes it.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until stopped. Otherwise it
    processes all available data and exits; the next run resumes from the checkpoint.
    """

    stream: DataFrame
    checkpoint: str
    interval: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.stream.sparkSession

    def carrying(self, stream: DataFrame) -> Feed:
        """Return a copy of this source that uses ``stream``.

        Filters and projections on ``stream`` are pushed down to the scan, unlike those applied in
        a batch handler.
        """
        return replace(self, stream=stream)

    def for_each_batch(
        self, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # In update mode, an aggregation emits only the keys that changed in each batch.
        writer = self.stream.writeStream.outputMode("update").foreachBatch(handler)
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )


def with_hour_end(events_df: DataFrame, forget_after: timedelta | None) -> DataFrame:
    """Add an ``hour_end`` column, with a watermark if ``forget_after`` is set.

    Aggregations grouped by it then evict state for hours ``forget_after`` behind the latest hour.
    """
    hour_end = timestamp_seconds(3600 * (col("hour").cast("long") + 1))
    result_df = events_df.withColumn("hour_end", hour_end)
    if forget_after is None:
        return result_df
    return result_df.withWatermark(
        "hour_end", f"{forget_after.total_seconds():.0f} seconds"
    )


def maintain_hourly_table(
    feed: Feed,
    target: PlainTable,
    state_suffix: str,
    rebuild: Callable[[DataFrame, set[Hour], int], object],
    summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``target`` from the state table ``<target>_<state_suffix>``.

    Each batch is reduced by ``summarize`` and stored by hour. ``rebuild`` is then called with the
    full state, the affected hours and the batch ID. ``combine`` aggregates rows during compaction.
    """
    layout = TableLayout(summarize(feed.stream).schema.toNullable(), HOUR_COLUMNS)
    state_table = get_state_table(target, state_suffix, layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if affected_partitions := state_table.store(summarize(batch_df), batch_id):
            rebuild(
                state_table.read(),
                {Hour(*partition) for partition in affected_partitions},
                batch_id,
            )
            state_table.merge_crowded(MOST_PARTS, combine)

    return feed.for_each_batch(process_batch)


def get_state_table(target: PlainTable, suffix: str, layout: TableLayout) -> BatchTable:
    """Get or create the hourly state table ``<target>_<suffix>``, which expires with ``target``."""
    state_table = BatchTable(target.spark, f"{target.name}_{suffix}", layout)
    target.note({_STATE_PROPERTY_PREFIX + suffix: state_table.name})
    return state_table


def list_state_tables(target: PlainTable) -> list[str]:
    """Return the names of the streaming state tables registered for ``target``."""
    return [
        name
        for key, name in target.notes().items()
        if key.startswith(_STATE_PROPERTY_PREFIX)
    ]


def replay(
    source: ParquetFolder, name: str, columns: Sequence[str] = ("*",), batches: int = 3
) -> Feed:
    """Replay a stored table as a stream of about ``batches`` micro-batches.

    Use this to backfill or test a streaming job on historical data. Batches consist of whole files,
    so a table with too few files is first copied and split into more.
    """
    spark = source.spark
    df = source.read(name).select(*columns)
    path = source.path(name)
    scratch_dir = make_scratch_path(spark, "replay")
    if len(df.inputFiles()) <= batches:
        path = f"{scratch_dir}/files"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = max(math.ceil(len(df.inputFiles()) / batches), 1)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return Feed(reader.parquet(path), f"{scratch_dir}/checkpoint")
