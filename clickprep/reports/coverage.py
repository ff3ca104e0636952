"""Coverage and completeness reports for the labeled log and the dimension tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_prepend,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    zeroifnull,
    zip_with,
)

from clickprep.functions.local_time import hour_key, local_epoch_hour
from clickprep.hours import DEFAULT_ZONE
from clickprep.operators.events import event_hour
from clickprep.operators.labeled_log import label_count_aggs


def list_work_units(product_links: DataFrame, labeled: DataFrame) -> DataFrame:
    """List the advertisers that have linked products, and the slots labeled on each day."""
    advertisers = product_links.select(
        lit("advertiser"), lit(None).cast("int"), "adver_id"
    )
    slots = labeled.select(lit("slot"), "stats_dttm", "media_script_no")
    return advertisers.union(slots).toDF("kind", "stats_dttm", "key_value").distinct()


def check_dimension_coverage(
    labeled: DataFrame, geometry: DataFrame, advertisers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find join keys that match zero or multiple dimension rows, and count the affected log rows.

    A dimension may be pre-aggregated, in which case ``listings`` holds the original row count.
    """

    def find_mismatches(
        name: str, log: DataFrame, dimension: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        match_count = (
            F.sum("listings") if "listings" in dimension.columns else count("*")
        )
        matches = dimension.groupBy(join_keys).agg(match_count.alias("match_count"))
        return (
            log.groupBy(join_keys)
            .agg(*label_count_aggs())
            .join(matches, join_keys, "left")
            .fillna({"match_count": 0})
            .filter(col("match_count") != 1)
            .select(
                lit(name).alias("dimension"),
                col(join_keys[0]).alias("key_value"),
                (col("pcode") if "pcode" in join_keys else lit("")).alias("pcode"),
                "match_count",
                col("row_count").alias("log_rows"),
                "positives",
            )
        )

    with_product = labeled.filter(col("pcode") != "")
    mismatch_dfs = [
        find_mismatches("media", labeled, geometry, ["media_script_no"]),
        find_mismatches("advertiser", labeled, advertisers, ["adver_id"]),
        find_mismatches("product", with_product, products, ["adver_id", "pcode"]),
    ]
    return reduce(DataFrame.unionByName, mismatch_dfs)


def find_missing_hours(
    labeled: DataFrame, log: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Find contiguous ranges of hours missing from the labeled log, from its first to last day.

    ``raw_events`` is the number of raw log events still available to backfill each gap.
    """
    # The set has one element per hour, so its size is bounded by the date range, not data volume.
    distinct_hours = collect_set(local_epoch_hour(col("log_dttm"), zone))
    labeled_hours = labeled.agg(sort_array(distinct_hours).alias("held"))
    earliest = array_min("held")
    latest = array_max("held")
    before_first_day = earliest - pmod(earliest, 24) - 1
    after_last_day = latest - pmod(latest, 24) + 24
    candidate_gaps = zip_with(
        array_prepend("held", before_first_day),
        array_append("held", after_last_day),
        lambda prev_hour, next_hour: struct(
            (prev_hour + 1).alias("first"), (next_hour - 1).alias("last")
        ),
    )
    gaps = labeled_hours.select(inline(candidate_gaps)).filter(
        col("first") <= col("last")
    )
    return (
        gaps.withColumn("hour", explode(sequence("first", "last")))
        .join(log.groupBy(event_hour(zone)).count(), "hour", "left")
        .groupBy(
            *[
                hour_key(col(bound)).alias(f"{bound}_hour")
                for bound in ("first", "last")
            ]
        )
        .agg(
            count("*").cast("int").alias("hour_count"),
            F.sum(zeroifnull("count")).alias("raw_events"),
        )
    )
