"""Queries that refresh the dimension snapshots and the copy of the billing statistics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from clickprep import schemas
from clickprep.hours import Hour
from clickprep.operators import dimensions, hierarchy
from clickprep.plans import dimensions as jobs
from clickprep.queries.defaults import BILLING_DAYS, LOAD_HOUR, RUN_TIME
from clickprep.sources.inputs import ParquetFolder, read_input
from clickprep.sources.snapshots import LOAD_HOUR_COLUMN, SnapshotTable
from clickprep.sources.warehouse import (
    AtomicTable,
    create_scratch_database,
    make_scratch_table_name,
)

# Overlapping statistics loads, as (first day, last day, targeting code).
STATS_LOADS = (
    (20240219, 20240304, "01"),
    (20240219, 20240306, "02"),
    (20240301, 20240306, "01"),
)


def refresh_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the product snapshot: each linked product with its categories, name and price."""
    return _refresh_and_read_snapshot(spark, folder, "product")


def refresh_advertiser_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the advertiser snapshot: one three-level category path per advertiser."""
    return _refresh_and_read_snapshot(spark, folder, "advertiser")


def refresh_media_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the media snapshot: each slot with its site, site category and settings."""
    return _refresh_and_read_snapshot(spark, folder, "media")


def refresh_code_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the snapshot of the full code dictionary."""
    return _refresh_and_read_snapshot(spark, folder, "code")


def refresh_keyword_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the keyword snapshot."""
    return _refresh_and_read_snapshot(spark, folder, "keyword")


def refresh_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh for two consecutive load hours and summarize each resulting table."""
    source = ParquetFolder(spark, folder)
    database = create_scratch_database(spark)
    jobs.refresh_all(
        source, database, Hour.containing(RUN_TIME).shift(-1).key, *BILLING_DAYS
    )
    tables = jobs.refresh_all(source, database, LOAD_HOUR, *BILLING_DAYS)
    return reduce(
        DataFrame.unionByName, (_summarize_table(*item) for item in tables.items())
    )


def slot_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slot in the latest media snapshot with its width, height and aspect ratio."""
    database = create_scratch_database(spark)
    jobs.refresh_snapshots(
        ParquetFolder(spark, folder), database, LOAD_HOUR, ["media", "code"]
    )
    return jobs.newest(spark, database, "media")


def flatten_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete three-level category paths that can be assigned to advertisers."""
    return dimensions.build_category_paths(read_input(spark, folder, "category_tree"))


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's ancestors at any depth, flagging those that are part of a cycle."""
    return hierarchy.find_category_ancestors(read_input(spark, folder, "category_tree"))


def copy_hourly_stats(
    spark: SparkSession, folder: str, days: tuple[int, int] = BILLING_DAYS
) -> DataFrame:
    """Copy the billing statistics' banner rows that have clicks to a table, and return its rows."""
    stats_df = read_input(spark, folder, "hourly_stats")
    stats_table = jobs.copy_stats(
        stats_df, make_scratch_table_name(spark, jobs.STATS_TABLE), *days
    )
    return stats_table.read().select(schemas.STORED_STATS.names)


def upsert_stats_by_targeting(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert overlapping loads into one statistics table and aggregate by day and targeting code."""
    stats_df = read_input(spark, folder, "hourly_stats")
    table_name = make_scratch_table_name(spark, jobs.STATS_TABLE)
    for run_id, load in enumerate(STATS_LOADS, start=1):
        jobs.copy_stats(stats_df, table_name, *load, run_id)
    by_day_and_targeting = spark.table(table_name).groupBy(
        "stats_dttm", "advrts_tp_code"
    )
    return by_day_and_targeting.agg(
        F.max("run_id").alias("last_run"),
        count("*").alias("row_count"),
        *[
            F.sum(name).alias(name)
            for name in ("tot_eprs_cnt", "par_eprs_cnt", "click_cnt")
        ],
    )


def _refresh_and_read_snapshot(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    source = ParquetFolder(spark, folder)
    return jobs.refresh_snapshot(
        source, create_scratch_database(spark), name, LOAD_HOUR
    ).newest()


def _summarize_table(name: str, table: AtomicTable) -> DataFrame:
    if isinstance(table, SnapshotTable):
        snapshot_count = count_distinct(LOAD_HOUR_COLUMN)
        latest_load_hour = F.max(LOAD_HOUR_COLUMN)
    else:
        snapshot_count = latest_load_hour = lit(None)
    return table.read().agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        snapshot_count.cast("int").alias("snapshots"),
        latest_load_hour.cast("string").alias("newest_stamp"),
    )
