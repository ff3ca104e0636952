"""Read-only reports on traffic, click rates and coverage."""

from pyspark.sql import DataFrame, SparkSession

from clickprep.operators.dimensions import summarize_products
from clickprep.plans.dimensions import DIMENSIONS, live_geometry
from clickprep.reports import click_rates, coverage, traffic
from clickprep.sources.inputs import ParquetFolder


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last day of the raw log and of the billing statistics."""
    return traffic.date_bounds(ParquetFolder(spark, folder))


def reconcile_log_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile logged view and click counts with billed counts per day and slot."""
    return traffic.reconcile_with_billing(
        *_tables(spark, folder, "ad_log", "hourly_stats")
    )


def geolocate_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the region of every IP address in the raw log."""
    return traffic.locate_addresses(
        *_tables(spark, folder, "ad_log", "code_dictionary")
    )


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct IP addresses each campaign reached, per day and overall."""
    return traffic.estimate_campaign_reach(*_tables(spark, folder, "ad_log"))


def approx_click_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the view-to-click delay, for tuning the look-ahead window."""
    return traffic.estimate_click_delay_quantiles(*_tables(spark, folder, "ad_log"))


def approx_hot_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter IPs, such as gateways and bots, with a large share of views or clicks."""
    return traffic.find_heavy_hitter_ips(*_tables(spark, folder, "ad_log"))


def click_rate_by_advertiser_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the click rate at each level of the advertiser category hierarchy."""
    source = ParquetFolder(spark, folder)
    advertisers_df = DIMENSIONS["advertiser"].build(source)
    return click_rates.by_advertiser_category(
        source.read("labeled_history"), advertisers_df
    )


def category_subtree_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up view and click counts to every node of the category tree."""
    table_names = ("labeled_history", "advertiser_links", "category_tree")
    return click_rates.click_rate_by_category_subtree(
        *_tables(spark, folder, *table_names)
    )


def click_rate_by_media_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the click rate per slot size within each site category."""
    source = ParquetFolder(spark, folder)
    return click_rates.by_media_size(
        source.read("labeled_history"), live_geometry(source)
    )


def click_rate_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the click rate by month phase, weekday, hour and minute bin."""
    return click_rates.by_calendar(*_tables(spark, folder, "labeled_history"))


def click_rate_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the click rate per keyword and look up each keyword's name."""
    return click_rates.by_keyword(
        *_tables(spark, folder, "labeled_history", "code_dictionary")
    )


def click_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily click rate per region."""
    return click_rates.by_region(
        *_tables(spark, folder, "labeled_history", "code_dictionary")
    )


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most clicked products in each top-level category."""
    source = ParquetFolder(spark, folder)
    return click_rates.rank_top_products(
        source.read("labeled_history"), _load_product_summary(source)
    )


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct advertisers with linked products and the distinct labeled slots per day."""
    return coverage.list_work_units(
        *_tables(spark, folder, "product_links", "labeled_history")
    )


def dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find slot, advertiser and product join keys that match zero or multiple dimension rows."""
    source = ParquetFolder(spark, folder)
    return coverage.check_dimension_coverage(
        source.read("labeled_history"),
        live_geometry(source),
        DIMENSIONS["advertiser"].build(source),
        _load_product_summary(source),
    )


def missing_labeled_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the labeled log and count the raw events available to backfill them."""
    return coverage.find_missing_hours(
        *_tables(spark, folder, "labeled_history", "ad_log")
    )


def _load_product_summary(source: ParquetFolder) -> DataFrame:
    return summarize_products(*map(source.read, DIMENSIONS["product"].inputs))


def _tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    return [ParquetFolder(spark, folder).read(name) for name in table_names]
