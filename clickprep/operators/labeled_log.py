"""Read and repair stored labeled views."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickprep import schemas
from clickprep.functions.addresses import clean_ip
from clickprep.functions.local_time import hour_partition_filter
from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.operators.joins import lookup


def label_count_aggs() -> list[Column]:
    """Return the ``row_count`` and ``positives`` aggregates for labeled rows."""
    return [
        count("*").alias("row_count"),
        count_if(col("click_yn") == 1).alias("positives"),
    ]


def split_by_schema_version(history_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into the legacy schema (null ``random_sample``) and the current schema."""
    is_legacy = col("random_sample").isNull()
    legacy_df = history_df.filter(is_legacy).select(schemas.LEGACY_LABELED_LOG.names)
    return legacy_df, history_df.filter(~is_legacy).select(schemas.LABELED_LOG.names)


def union_labeled_tables(
    tables: Sequence[DataFrame],
    targeting: str = "AD",
    hours: Collection[Hour] | None = None,
) -> DataFrame:
    """Union tables of either schema version, filter to one targeting type and clean IP addresses.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    read_schema = schemas.drop_fields(
        schemas.LABELED_HISTORY, "random_sample", "batch_dttm"
    )
    labeled_df = reduce(
        DataFrame.unionByName, (table.to(read_schema) for table in tables)
    )
    if hours is not None:
        labeled_df = labeled_df.filter(hour_partition_filter(hours))
    filtered_df = labeled_df.filter(col("advrts_tp_code") == targeting)
    return filtered_df.withColumn("remote_ip", clean_ip(col("remote_ip")))


def keep_latest_loads(labeled_df: DataFrame) -> DataFrame:
    """Keep only the rows from the latest load of each hour and slot.

    Duplicates within that load are preserved, since a view has one row per matching click. Only the
    slots that were loaded more than once are joined back to the log.
    """
    group_keys = [*HOUR_COLUMNS, "media_script_no"]
    reloaded_df = (
        labeled_df.groupBy(group_keys)
        .agg(
            F.min("batch_dttm").alias("first_load"),
            F.max("batch_dttm").alias("last_load"),
        )
        .filter(col("first_load") < col("last_load"))
        .drop("first_load")
    )
    is_latest = col("last_load").isNull() | (col("batch_dttm") == col("last_load"))
    joined_df = labeled_df.join(lookup(reloaded_df), group_keys, "left")
    return joined_df.filter(is_latest).select(labeled_df.columns)
