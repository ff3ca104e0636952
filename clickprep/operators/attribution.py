"""Attribute clicks to views with an as-of join on pre-aggregated events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds, when, xxhash64

from clickprep.functions.local_time import elapsed_hour_index
from clickprep.hours import DEFAULT_ZONE
from clickprep.operators import events
from clickprep.operators.copies import repeat
from clickprep.operators.events import MATCH_KEY
from clickprep.operators.joins import lookup
from clickprep.session import materialize


def attribute_clicks(
    log_df: DataFrame, look_ahead: int = 1, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return one row per click with the number of views it labels and the latest preceding view.

    ``labeled_views`` counts views with the same match key in the click's hour and the previous
    ``look_ahead`` hours. ``last_view_dttm`` is the latest view at or before the click, with no
    lookback limit, and ``delay_seconds`` is the time since that view. Both are null if there is no
    such view.

    Events are first aggregated per second. The latest view is looked up within the click's hour,
    falling back to hourly aggregates for earlier hours. Even for a hot key, a window partition
    therefore holds at most one row per second of an hour, or one row per hour of the log.
    """
    key_hash = xxhash64(*MATCH_KEY).alias("key_hash")
    clicked_keys_df = lookup(
        events.extract_clicks(log_df, zone).select(key_hash).distinct()
    )
    per_second_df = materialize(
        events.extract_valid_events(log_df, zone)
        .select("*", key_hash)
        .join(clicked_keys_df, "key_hash", "left_semi")
        .groupBy(
            *MATCH_KEY,
            elapsed_hour_index(col("log_dttm"), zone).alias("hour"),
            "log_dttm",
        )
        .agg(*events.event_count_aggs())
    )
    view_time = when(col("view_count") > 0, col("log_dttm"))

    within_hour_window = Window.partitionBy(*MATCH_KEY, "hour").orderBy("log_dttm")
    with_last_view_df = per_second_df.withColumn(
        "view_in_hour", F.max(view_time).over(within_hour_window)
    )

    hourly_window = Window.partitionBy(*MATCH_KEY).orderBy("hour")
    prior_hours_window = hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_df = (
        per_second_df.groupBy(*MATCH_KEY, "hour")
        .agg(F.sum("view_count").alias("views"), F.max(view_time).alias("last_view"))
        .select(
            *MATCH_KEY,
            "hour",
            F.sum("views")
            .over(hourly_window.rangeBetween(-look_ahead, 0))
            .alias("labeled_views"),
            F.max("last_view").over(prior_hours_window).alias("view_before_hour"),
        )
    )

    attributed_df = with_last_view_df.filter(col("click_count") > 0).join(
        hourly_df, [*MATCH_KEY, "hour"]
    )
    last_view = coalesce("view_in_hour", "view_before_hour")
    return repeat(materialize(attributed_df), count="click_count").select(
        col("log_dttm").alias("click_dttm"),
        *MATCH_KEY,
        "labeled_views",
        last_view.alias("last_view_dttm"),
        (unix_seconds("log_dttm") - unix_seconds(last_view)).alias("delay_seconds"),
    )
