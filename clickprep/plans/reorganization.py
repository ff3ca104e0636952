"""Cluster labeled tables so that sampling queries can skip most of the data."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import median

from clickprep.functions.local_time import among
from clickprep.sources.layouts import SAMPLING_ORDER
from clickprep.sources.warehouse import AtomicTable, get_table_layout

# Two pages per 5% sampling band per tenth of an hour, so reading a band decodes about 2x its rows.
_PAGES_PER_PARTITION = 400
# Below the lower bound, headers dominate page size. The upper bound is Parquet's default limit.
_PAGE_ROW_BOUNDS = (100, 20_000)


def reorganize_for_sampling(
    spark: SparkSession,
    table_name: str,
    days: Collection[int] | None = None,
    keep_superseded: bool = False,
) -> AtomicTable:
    """Rewrite the given days of a labeled table (default: all), sorted by minute and random key.

    The table may be partitioned by day or by hour. Its rows are unchanged, and files of other days
    are not touched. Large days are range-partitioned into files on the sort key, so sampling can
    skip most files using footer statistics and most remaining pages using the page index.

    Each partition is swapped atomically, so an interrupted run does not affect readers and is safe
    to retry. ``keep_superseded`` retains the old files for in-flight queries until this job or the
    retention job next cleans up the table.
    """
    layout = get_table_layout(spark, table_name)
    table = AtomicTable(spark, table_name, layout, create=False)
    table.sweep()
    df = (
        table.read() if days is None else table.read().filter(among("stats_dttm", days))
    )
    (median_rows,) = (
        df.groupBy(*layout.partition_by).count().agg(median("count")).first()
    )
    if median_rows:
        page_rows = min(
            max(int(median_rows) // _PAGES_PER_PARTITION, _PAGE_ROW_BOUNDS[0]),
            _PAGE_ROW_BOUNDS[1],
        )
        sorted_layout = replace(
            layout, sort_by=SAMPLING_ORDER, page_rows=page_rows, in_ranges=True
        )
        AtomicTable(
            spark,
            table_name,
            sorted_layout,
            create=False,
            keep_superseded=keep_superseded,
        ).replace(df)
    return table
