"""Raw traffic reports: date range, reach, click delays, client IPs and billing reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from clickprep.functions.addresses import clean_ip, ipv4_number
from clickprep.functions.local_time import epoch_hour_to_day, local_day
from clickprep.hours import DEFAULT_ZONE
from clickprep.operators import events
from clickprep.operators.attribution import attribute_clicks
from clickprep.operators.geolocation import parse_ip_ranges, with_region
from clickprep.operators.joins import lookup
from clickprep.sources.inputs import Source

ALL_DAYS = 0

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and exact.
_HLL_LG_CONFIG_K = 14

# Use this many hash buckets per ``min_share`` of traffic, so typical buckets stay well below it.
_CELLS_PER_SHARE = 32


def date_bounds(source: Source, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the first and last day of the raw log and of the billing statistics; null if empty."""
    bound_cols = col("least"), col("greatest")
    log_bounds = source.bounds("ad_log", "created_date").select(
        lit("ad_log"), *(local_day(bound, zone) for bound in bound_cols)
    )
    billing_bounds = source.bounds("hourly_stats", "stats_dttm").select(
        lit("hourly_stats"), *bound_cols
    )
    return log_bounds.union(billing_bounds).toDF("source", "first_day", "last_day")


def reconcile_with_billing(
    log: DataFrame, stats: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare logged and billed view and click counts per day and slot."""
    logged = (
        events.extract_valid_events(log, zone)
        .groupBy(epoch_hour_to_day(col("hour")).alias("stats_dttm"), "media_script_no")
        .agg(*events.event_count_aggs())
        .withColumnsRenamed({"view_count": "log_views", "click_count": "log_clicks"})
    )
    slot_id = col("media_script_no").cast("string").alias("media_script_no")
    billed = stats.groupBy("stats_dttm", slot_id).agg(
        F.sum("tot_eprs_cnt").alias("billed_views"),
        F.sum("click_cnt").alias("billed_clicks"),
    )
    status = (
        when(col("billed_views").isNull(), "log_only")
        .when(col("log_views").isNull(), "stats_only")
        .when(expr("log_views = billed_views AND log_clicks = billed_clicks"), "equal")
        .otherwise("differs")
    )
    joined = logged.join(billed, ["stats_dttm", "media_script_no"], "full")
    return joined.withColumn("status", status).fillna(0)


def estimate_campaign_reach(log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count views and estimate distinct IPs per campaign and day, with overall totals as day 0.

    The overall estimate merges the daily HyperLogLog sketches, so the log is aggregated only once.
    """
    by_campaign_day = events.extract_views(log, zone).groupBy("site_code", "stats_dttm")
    daily_sketches = by_campaign_day.agg(
        count("*").alias("views"),
        hll_sketch_agg("remote_ip", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    return (
        daily_sketches.withColumn(
            "stats_dttm", explode(array("stats_dttm", lit(ALL_DAYS)))
        )
        .groupBy("site_code", "stats_dttm")
        .agg(
            F.sum("views").alias("view_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )


def estimate_click_delay_quantiles(
    log: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate daily percentiles of the view-to-click delay in seconds, within 0.01% rank error."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], accuracy=10_000
    )
    quantile_cols = [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
    return (
        attribute_clicks(log, zone=zone)
        .filter(col("delay_seconds").isNotNull())
        .groupBy(local_day(col("click_dttm"), zone).alias("stats_dttm"))
        .agg(count("*").alias("click_count"), *quantile_cols)
    )


def find_heavy_hitter_ips(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the IPs that account for at least ``min_share`` of views or clicks, with exact counts.

    Grouping by IP would shuffle most of the log, so a first pass counts a fixed number of hash
    buckets instead. Any bucket containing a heavy hitter also meets the threshold, so the second
    pass only counts the IPs in those few buckets (Fang et al., 1998). The window runs only over
    the bucket counts.
    """
    bucket = pmod(xxhash64("remote_ip"), round(_CELLS_PER_SHARE / min_share))
    hashed_events = log.filter(events.is_valid_event()).select(
        "log_type", "remote_ip", bucket.alias("cell")
    )
    event_count = count("*").alias("event_count")
    meets_min_share = col("event_count") / col("total_events") >= min_share
    candidate_buckets = (
        hashed_events.groupBy("log_type", "cell")
        .agg(event_count)
        .withColumn(
            "total_events", F.sum("event_count").over(Window.partitionBy("log_type"))
        )
        .filter(meets_min_share)
        .drop("event_count")
    )
    return (
        hashed_events.join(lookup(candidate_buckets), ["log_type", "cell"])
        .groupBy("log_type", "remote_ip")
        .agg(event_count, F.max("total_events").alias("total_events"))
        .filter(meets_min_share)
    )


def locate_addresses(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each distinct logged IP with its cleaned and numeric forms, region and event count."""
    ip_counts = (
        log.groupBy("remote_ip")
        .agg(count("*").alias("event_count"))
        .withColumn("clean_ip", clean_ip(col("remote_ip")))
        .withColumn("ip_number", ipv4_number(col("clean_ip")))
    )
    geolocated = with_region(ip_counts, parse_ip_ranges(codes))
    return geolocated.select(
        "remote_ip", "clean_ip", "ip_number", "region", "event_count"
    )
