"""Streaming jobs that process each event independently: archiving and enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.local_time import epoch_hour_to_day
from clickprep.hours import DEFAULT_ZONE
from clickprep.operators.events import extract_valid_events, with_event_day
from clickprep.schemas import DOUBLE, TIMESTAMP, INT, TEXT, columns, extend
from clickprep.sources import layouts
from clickprep.sources.batch_tables import BatchTable
from clickprep.sources.warehouse import TableLayout
from clickprep.streaming.batches import Feed
from clickprep.streaming.dimensions import DimensionCache

_VIEW_SCHEMA = columns(
    log_dttm=TIMESTAMP,
    media_script_no=TEXT,
    site_code=TEXT,
    adver_id=TEXT,
    stats_dttm=INT,
)
ENRICHED_VIEW_SCHEMA = extend(
    _VIEW_SCHEMA,
    mediasite_no=TEXT,
    media_cate_info=TEXT,
    script_tp_code=TEXT,
    width=INT,
    height=INT,
    size_ratio=DOUBLE,
    ctgr_seq_1=TEXT,
    ctgr_seq_2=TEXT,
    ctgr_seq_3=TEXT,
)


def archive_events(feed: Feed, table: str, zone: str = DEFAULT_ZONE) -> StreamingQuery:
    """Archive every raw event exactly once, unmodified and partitioned by event date.

    A high-volume day needs no shuffle if it is read in small splits. A file source takes its split
    size from the session that created it, so keep :data:`clickprep.sources.pieces.WRITE_SETTINGS`
    applied to that session while the query runs.
    """
    archive_table = BatchTable(feed.spark, table, layouts.RAW_ARCHIVE)
    return feed.carrying(with_event_day(feed.stream, zone)).for_each_batch(
        archive_table.store
    )


def enrich_views(
    feed: Feed, snapshot_database: str, table: str, zone: str = DEFAULT_ZONE
) -> StreamingQuery:
    """Append views enriched with slot and advertiser attributes from the latest snapshots."""
    target = BatchTable(
        feed.spark, table, TableLayout(ENRICHED_VIEW_SCHEMA, ("stats_dttm",))
    )
    dimension_cache = DimensionCache(feed.spark, snapshot_database)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.store(dimension_cache.get().attach(batch_df), batch_id)

    valid_views_df = extract_valid_events(feed.stream, zone).filter("is_view")
    views_df = valid_views_df.withColumn(
        "stats_dttm", epoch_hour_to_day(col("hour"))
    ).select(_VIEW_SCHEMA.names)
    return feed.carrying(views_df).for_each_batch(process_batch)
