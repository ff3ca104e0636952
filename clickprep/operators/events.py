"""Extract valid views and clicks from the raw log and map their columns to the stored schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, nvl, when

from clickprep.functions import codes
from clickprep.functions.local_time import (
    among,
    hour_partition_columns,
    event_time_filter,
    local_epoch_hour,
    local_day,
    local_minute,
    hour_partition_filter,
)
from clickprep.hours import DEFAULT_ZONE, Hour

VIEW_LOG_TYPE = "V"
CLICK_LOG_TYPE = "C"

# The join key for attributing clicks to views: slot, campaign and client IP address.
MATCH_KEY = ("media_script_no", "site_code", "remote_ip")

# The raw columns read by `extract_valid_events`.
CORE_COLUMNS = (
    "log_type",
    "created_date",
    "inventory_id",
    "ad_campaign",
    "remote_ip",
    "ad_type",
    "adver_id",
    "platform",
)

# The raw columns read for labeling: the core columns plus those needed by `extract_views`.
LABELING_COLUMNS = (
    *CORE_COLUMNS,
    "ad_product",
    "product_code",
    "browser",
    "freq_log",
    "t_time",
    "kwrd_seq",
    "gender",
    "age",
    "os_code",
    "frame_combi_key",
)

_HAS_MATCH_KEY = "inventory_id <> '' AND ad_campaign <> '' AND remote_ip <> ''"


def is_valid_view() -> Column:
    return expr(f"log_type = '{VIEW_LOG_TYPE}' AND {_HAS_MATCH_KEY} AND ad_type <> ''")


def is_valid_click() -> Column:
    return expr(f"log_type = '{CLICK_LOG_TYPE}' AND {_HAS_MATCH_KEY}")


def is_valid_event() -> Column:
    return is_valid_view() | is_valid_click()


def classify_event_type() -> Column:
    """Classify an event as ``view``, ``click`` or ``other``, regardless of validity."""
    log_type = col("log_type")
    return (
        when(log_type == VIEW_LOG_TYPE, "view")
        .when(log_type == CLICK_LOG_TYPE, "click")
        .otherwise("other")
    )


def verdict() -> Column:
    """Return an event's validation status: ``valid``, or the first rejection reason."""

    def is_null_or_empty(col_name: str) -> Column:
        return nvl(col(col_name), lit("")) == ""

    return (
        when(classify_event_type() == "other", "other_type")
        .when(is_null_or_empty("inventory_id"), "no_slot")
        .when(is_null_or_empty("ad_campaign"), "no_campaign")
        .when(is_null_or_empty("remote_ip"), "no_address")
        .when(
            is_null_or_empty("ad_type") & (col("log_type") == VIEW_LOG_TYPE),
            "no_targeting",
        )
        .otherwise("valid")
    )


def event_hour(zone: str = DEFAULT_ZONE) -> Column:
    """Return a raw event's local epoch hour as the ``hour`` column."""
    return local_epoch_hour(col("created_date"), zone).alias("hour")


def with_event_day(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``stats_dttm``, the local date by event time, regardless of arrival time."""
    return log_df.withColumn("stats_dttm", local_day(col("created_date"), zone))


def filter_events_by_hours(
    log_df: DataFrame, hours: Collection[Hour], zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Filter raw events to the given hours, pruning day or hour partitions if present."""
    if "stats_hh" in log_df.columns:
        log_df = log_df.filter(hour_partition_filter(hours))
    elif "stats_dttm" in log_df.columns:
        log_df = log_df.filter(among("stats_dttm", (hour.day for hour in hours)))
    return log_df.filter(event_time_filter("created_date", hours, zone))


def find_hours_with_events(
    log_df: DataFrame, hours: Collection[Hour] | None, zone: str = DEFAULT_ZONE
) -> set[Hour]:
    """Return the hours with at least one raw event, restricted to ``hours`` unless it is None."""
    if hours is not None:
        if not hours:
            return set()
        log_df = filter_events_by_hours(log_df, hours, zone)
    hours_df = log_df.select(event_hour(zone)).distinct()
    return {Hour.from_number(epoch_hour) for (epoch_hour,) in hours_df.collect()}


def extract_valid_events(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return valid views and clicks with an ``is_view`` flag and their local epoch ``hour``."""
    return log_df.filter(is_valid_event()).select(
        (col("log_type") == VIEW_LOG_TYPE).alias("is_view"),
        col("created_date").alias("log_dttm"),
        event_hour(zone),
        col("inventory_id").alias("media_script_no"),
        col("ad_campaign").alias("site_code"),
        "remote_ip",
        "adver_id",
        codes.platform_code(col("platform")).alias("pltfom_tp_code"),
    )


def event_count_aggs() -> list[Column]:
    """Return the ``view_count`` and ``click_count`` aggregates for :func:`extract_valid_events`."""
    is_view = col("is_view")
    return [
        count_if(is_view).alias("view_count"),
        count_if(~is_view).alias("click_count"),
    ]


def extract_clicks(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return ``click_dttm``, ``hour`` and the join key of valid clicks, without deduplicating."""
    clicks = extract_valid_events(
        log_df.filter(col("log_type") == CLICK_LOG_TYPE), zone
    )
    return clicks.select(col("log_dttm").alias("click_dttm"), "hour", *MATCH_KEY)


def extract_views(log_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return valid views with the labeled log's columns, followed by their local epoch ``hour``."""
    event_time = col("created_date")
    views = log_df.filter(is_valid_view()).select("*", event_hour(zone))
    return views.select(
        event_time.alias("log_dttm"),
        *hour_partition_columns(col("hour")),
        local_minute(event_time, zone).alias("stats_minute"),
        col("inventory_id").alias("media_script_no"),
        col("ad_campaign").alias("site_code"),
        "adver_id",
        "remote_ip",
        codes.ad_format_code(col("ad_product")).alias("advrts_prdt_code"),
        col("ad_type").alias("advrts_tp_code"),
        codes.platform_code(col("platform")).alias("pltfom_tp_code"),
        col("product_code").alias("pcode"),
        codes.browser_code(col("browser")).alias("browser_code"),
        col("freq_log").alias("freqlog"),
        "t_time",
        "kwrd_seq",
        "gender",
        "age",
        "os_code",
        "frame_combi_key",
        "hour",
    )
