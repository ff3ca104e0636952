"""Streaming job that tracks when slots become active, with counts kept in Spark's state store.

Each micro-batch reads and writes state only for the slots and hours of its own clicks, regardless
of total state size. Clicks are pre-aggregated within each task, so a high-traffic slot does not
cause key skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    flatten,
    get,
    least,
    lit,
    sort_array,
    timestamp_seconds,
    transform,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.local_time import hour_partition_columns, hour_partition_filter
from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.operators import events
from clickprep.operators.labeling import LabelRules
from clickprep.schemas import TIMESTAMP, INT, LONG, TEXT, columns, extend
from clickprep.session import materialize
from clickprep.sources.batch_tables import claim_table_for_stream
from clickprep.sources.warehouse import TableLayout, AtomicTable
from clickprep.streaming.batches import Feed, with_hour_end

_SLOT_HOUR_SCHEMA = columns(stats_dttm=INT, stats_hh=INT, media_script_no=TEXT)
ACTIVE_SLOTS = TableLayout(
    extend(_SLOT_HOUR_SCHEMA, click_count=LONG, active_since=TIMESTAMP), HOUR_COLUMNS
)

# Exceeds the number of seconds in an hour, even one repeated by DST, so sketch counts are exact.
_TRACKED_SECONDS = 10_000


def track_active_slots(
    feed: Feed,
    table: str,
    rules: LabelRules = LabelRules(),
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each hour's active slots and the time, to the second, at which each became active.

    By default, clicks are counted no matter how late they arrive. With ``forget_after``, state is
    evicted for hours that far behind the latest hour, and their stored rows become final.
    """
    min_clicks = max(rules.min_clicks, 1)
    target = AtomicTable(feed.spark, table, ACTIVE_SLOTS)
    clicks_df = with_hour_end(
        events.extract_clicks(feed.stream, rules.zone), forget_after
    )
    sketch_size = lit(_TRACKED_SECONDS)
    clicks_per_second = call_function(
        "approx_top_k", unix_seconds("click_dttm"), sketch_size, sketch_size
    )
    active_slots_df = (
        clicks_df.groupBy("hour_end", "hour", "media_script_no")
        .agg(count("*").alias("click_count"), clicks_per_second.alias("seconds"))
        .filter(col("click_count") >= min_clicks)
        .select(
            *hour_partition_columns(col("hour")),
            "media_script_no",
            "click_count",
            timestamp_seconds(_nth_smallest(col("seconds"), min_clicks)).alias(
                "active_since"
            ),
        )
    )
    return feed.carrying(active_slots_df).for_each_batch(
        lambda batch_df, _: _upsert(target, batch_df)
    )


def _nth_smallest(item_counts: Column, n: int) -> Column:
    def repeat_item(entry: Column) -> Column:
        return array_repeat(entry["item"], least(entry["count"], lit(n)).cast("int"))

    return get(
        flatten(transform(F.slice(sort_array(item_counts), 1, n), repeat_item)), n - 1
    )


def _upsert(target: AtomicTable, updates_df: DataFrame) -> None:
    """Upsert rows by hour and slot, rewriting only the affected hours.

    Rows hold running totals, so replays are idempotent.
    """
    claim_table_for_stream(target)
    updates_df = materialize(updates_df)
    if hours := [
        Hour(*row) for row in updates_df.select(*HOUR_COLUMNS).distinct().collect()
    ]:
        unchanged_df = (
            target.read()
            .filter(hour_partition_filter(hours))
            .join(updates_df, _SLOT_HOUR_SCHEMA.names, "anti")
        )
        target.replace(unchanged_df.unionByName(updates_df))
