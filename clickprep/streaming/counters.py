"""Streaming job that maintains hourly view and click counters.

Each batch is aggregated into partial counts, which are stored in ``<table>_batches``. Counters for
the affected hours are recomputed by summing the stored batches, so replays never double-count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.local_time import hour_partition_columns, hour_partition_filter
from clickprep.hours import DEFAULT_ZONE, HOUR_COLUMNS, Hour
from clickprep.operators import events
from clickprep.schemas import INT, LONG, TEXT, columns, extend
from clickprep.sources.warehouse import TableLayout, PlainTable
from clickprep.streaming.batches import Feed, maintain_hourly_table

_SLOT_HOUR_SCHEMA = columns(stats_dttm=INT, stats_hh=INT, media_script_no=TEXT)
_TRAFFIC_KEY_SCHEMA = extend(
    _SLOT_HOUR_SCHEMA, site_code=TEXT, adver_id=TEXT, pltfom_tp_code=TEXT
)

HOURLY_TRAFFIC = TableLayout(
    extend(_TRAFFIC_KEY_SCHEMA, view_count=LONG, click_count=LONG), HOUR_COLUMNS
)


def count_traffic(feed: Feed, table: str, zone: str = DEFAULT_ZONE) -> StreamingQuery:
    """Count views and clicks per hour, slot, campaign, advertiser and platform."""
    target = PlainTable(feed.spark, table, HOURLY_TRAFFIC)

    def count_events(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(_TRAFFIC_KEY_SCHEMA.names).agg(
            *events.event_count_aggs()
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("view_count", "click_count")]
        return counts_df.groupBy(_TRAFFIC_KEY_SCHEMA.names).agg(*sums)

    def rebuild_hours(
        counts_df: DataFrame, affected_hours: set[Hour], batch_id: int
    ) -> None:
        target.replace(
            sum_counts(counts_df.filter(hour_partition_filter(affected_hours)))
        )

    events_df = events.extract_valid_events(feed.stream, zone).select(
        "*", *hour_partition_columns(col("hour"))
    )
    traffic_feed = feed.carrying(
        events_df.select(*_TRAFFIC_KEY_SCHEMA.names, "is_view")
    )
    return maintain_hourly_table(
        traffic_feed, target, "batches", rebuild_hours, count_events, sum_counts
    )
