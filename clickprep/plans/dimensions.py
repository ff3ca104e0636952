"""Jobs that copy the operational tables into the warehouse: snapshots and billing statistics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickprep import schemas
from clickprep.functions.codes import BANNER_FORMAT
from clickprep.functions.local_time import among
from clickprep.hours import day_range
from clickprep.operators import dimensions
from clickprep.operators.enrichment import DimensionLookups
from clickprep.session import run_concurrently
from clickprep.sources import layouts
from clickprep.sources.inputs import Source
from clickprep.sources.snapshots import LOAD_HOUR_COLUMN, SnapshotTable
from clickprep.sources.warehouse import AtomicTable

STATS_TABLE = "stats"

# The integration type whose statistics are copied, and the targeting code copied by default.
COPIED_INTEGRATION_CODE = "01"
DEFAULT_TARGETING_CODE = "01"


@dataclass(frozen=True)
class DimensionSpec:
    """A snapshot's schema, the operator that builds it, and that operator's input tables."""

    schema: StructType
    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def build(self, source: Source) -> DataFrame:
        return self.operator(*map(source.read, self.inputs))


DIMENSIONS = {
    "product": DimensionSpec(
        schemas.PRODUCTS,
        dimensions.product_dimension,
        ("product_links", "standard_categories", "shop_products"),
    ),
    "advertiser": DimensionSpec(
        schemas.ADVERTISERS,
        dimensions.advertiser_dimension,
        ("advertiser_links", "category_tree"),
    ),
    "media": DimensionSpec(
        schemas.MEDIA,
        dimensions.media_dimension,
        ("ad_slots", "media_sites", "category_tree", "slot_params"),
    ),
    "code": DimensionSpec(schemas.CODES, lambda df: df, ("code_dictionary",)),
    "keyword": DimensionSpec(
        schemas.KEYWORDS, dimensions.keyword_dimension, ("code_dictionary",)
    ),
}

# Dimensions loaded by a regular refresh, and those required to build a training set.
DEFAULT_DIMENSIONS = ("product", "advertiser", "media", "code")
TRAINING_DIMENSIONS = ("advertiser", "media", "code")


def get_snapshot_table(spark: SparkSession, database: str, name: str) -> SnapshotTable:
    """Return the existing ``<database>.<name>`` table for one of the :data:`DIMENSIONS`."""
    return SnapshotTable(
        spark, f"{database}.{name}", DIMENSIONS[name].schema, create=False
    )


def refresh_snapshot(
    source: Source, database: str, name: str, load_hour: str
) -> SnapshotTable:
    """Build and publish one dimension. On failure, the previous snapshot is preserved."""
    table = SnapshotTable(source.spark, f"{database}.{name}", DIMENSIONS[name].schema)
    table.publish(DIMENSIONS[name].build(source), load_hour)
    return table


def refresh_snapshots(
    source: Source,
    database: str,
    load_hour: str,
    names: Sequence[str] = DEFAULT_DIMENSIONS,
) -> dict[str, SnapshotTable]:
    """Refresh several dimensions concurrently. Any failure fails the run."""
    tables = run_concurrently(
        source.spark,
        lambda name: refresh_snapshot(source, database, name, load_hour),
        names,
    )
    return dict(zip(names, tables))


def refresh_all(
    source: Source, database: str, load_hour: str, first_day: int, last_day: int
) -> dict[str, AtomicTable]:
    """Refresh the default snapshots, then copy the statistics for a date range."""
    snapshots = refresh_snapshots(source, database, load_hour)
    stats_df = source.read("hourly_stats")
    table_name = f"{database}.{STATS_TABLE}"
    return {
        **snapshots,
        STATS_TABLE: copy_stats(stats_df, table_name, first_day, last_day),
    }


def newest(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return a dimension's latest snapshot without the load hour. Media includes slot sizes."""
    snapshot_df = (
        get_snapshot_table(spark, database, name).newest().drop(LOAD_HOUR_COLUMN)
    )
    if name == "media":
        return dimensions.join_slot_sizes(snapshot_df, newest(spark, database, "code"))
    return snapshot_df


def load_snapshot_dimensions(spark: SparkSession, database: str) -> DimensionLookups:
    """Load the lookups that training and scoring join to views, using the latest snapshots."""
    return DimensionLookups.prepare(
        *(newest(spark, database, name) for name in ("media", "advertiser"))
    )


def live_geometry(source: Source) -> DataFrame:
    """Return ad slots with their sizes, read directly from the operational tables."""
    media_df, codes_df = (DIMENSIONS[name].build(source) for name in ("media", "code"))
    return dimensions.join_slot_sizes(media_df, codes_df)


def load_source_dimensions(source: Source) -> DimensionLookups:
    """Like :func:`load_snapshot_dimensions`, but read from the source, for ad hoc jobs."""
    return DimensionLookups.prepare(
        live_geometry(source), DIMENSIONS["advertiser"].build(source)
    )


def snapshot_source_table(
    source: Source, name: str, table_name: str, load_hour: str
) -> SnapshotTable:
    """Snapshot an operational table as is, so downstream jobs put no load on its database."""
    snapshot_table = SnapshotTable(
        source.spark, table_name, schemas.INPUT_SCHEMAS[name]
    )
    snapshot_table.publish(source.read(name), load_hour)
    return snapshot_table


def filter_clicked_banner_stats(
    stats_df: DataFrame, days: Sequence[int], targeting_code: str
) -> DataFrame:
    """Filter billing statistics to clicked banners. Predicates use raw columns to allow pushdown."""
    return stats_df.filter(
        among("stats_dttm", days)
        & col("stats_hh").isin([f"{hour:02d}" for hour in range(24)])
        & (col("advrts_prdt_code") == BANNER_FORMAT)
        & (col("itl_tp_code") == COPIED_INTEGRATION_CODE)
        & (col("advrts_tp_code") == targeting_code)
        & (col("click_cnt") > 0)
    ).withColumn("stats_hh", col("stats_hh").try_cast("int"))


def copy_stats(
    stats_df: DataFrame,
    table_name: str,
    first_day: int,
    last_day: int,
    targeting_code: str = DEFAULT_TARGETING_CODE,
    run_id: int | None = None,
) -> AtomicTable:
    """Overwrite the statistics for a date range and targeting code. Other codes are unaffected.

    Each row records the ``run_id`` that wrote it.
    """
    days = day_range(first_day, last_day)
    stats_table = AtomicTable(stats_df.sparkSession, table_name, layouts.HOURLY_STATS)
    filtered_df = filter_clicked_banner_stats(stats_df, days, targeting_code)
    stats_table.replace(
        filtered_df.withColumn("run_id", lit(run_id).cast("int")),
        scope=lambda partition: partition[0] in days and partition[1] == targeting_code,
    )
    return stats_table
