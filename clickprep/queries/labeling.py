"""Queries that label the raw log and report labeling diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from clickprep.functions.local_time import hour_partition_columns, hour_partition_filter
from clickprep.hours import HOUR_COLUMNS, hour_range
from clickprep.operators import events, labeling
from clickprep.operators.attribution import attribute_clicks
from clickprep.operators.labeled_log import label_count_aggs
from clickprep.operators.labeling import LabelRules
from clickprep.plans import labeling as jobs
from clickprep.plans.bucketed_views import BucketedViews
from clickprep.queries.defaults import RUN_TIME
from clickprep.reports import labeling as reports
from clickprep.sources import layouts
from clickprep.sources.inputs import read_input
from clickprep.sources.warehouse import AtomicTable, make_scratch_table_name


def extract_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid views with local time fields and format, platform and browser codes."""
    return events.extract_views(read_input(spark, folder, "ad_log")).drop("hour")


def extract_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid clicks with their local hour and the join key used to match them to views."""
    clicks_df = events.extract_clicks(read_input(spark, folder, "ad_log"))
    return clicks_df.select(
        "click_dttm", *hour_partition_columns(col("hour")), *events.MATCH_KEY
    )


def build_labeled_log(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Label every hour of the raw log, write the result to a table and return its rows."""
    table_name = make_scratch_table_name(spark, "labeled_log")
    jobs.label_hours(read_input(spark, folder, "ad_log"), table_name, run_time, rules)
    return AtomicTable(spark, table_name, layouts.LABELED_LOG).read()


def label_bucketed_views(spark: SparkSession, folder: str) -> DataFrame:
    """Label views via a table bucketed by join key, and return label counts per hour and slot."""
    bucketed_views = BucketedViews(spark, make_scratch_table_name(spark, "views"))
    table_name = make_scratch_table_name(spark, "labeled_log")
    jobs.label_hours(
        read_input(spark, folder, "ad_log"), table_name, RUN_TIME, views=bucketed_views
    )
    return (
        spark.table(table_name)
        .groupBy(*HOUR_COLUMNS, "media_script_no")
        .agg(*label_count_aggs())
    )


def label_hour_range(
    spark: SparkSession,
    folder: str,
    days: tuple[int, int] = (20240304, 20240306),
    start_hour: int = 9,
    rules: LabelRules = LabelRules(budget=300, sample_size=100),
) -> DataFrame:
    """Backfill a date range with user-specified limits and return a per-hour report."""
    log_df = read_input(spark, folder, "ad_log")
    table_name = make_scratch_table_name(spark, "labeled_log")
    jobs.backfill(log_df, table_name, *days, RUN_TIME, start_hour, rules)
    return reports.build_backfill_report(
        log_df, spark.table(table_name), hour_range(*days, start_hour), rules
    )


def label_catch_up(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Label recent completed hours missing from the labeled history and return their row counts."""
    labeled_table = _import_labeled_history(spark, folder)
    added_hours = jobs.catch_up(
        read_input(spark, folder, "ad_log"), labeled_table.name, run_time
    )
    return reports.count_labels_by_hour(
        labeled_table.read().filter(hour_partition_filter(added_hours))
    )


def upsert_labeled_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly labeled hours into the labeled history and report the outcome for each hour."""
    labeled_table = _import_labeled_history(spark, folder)
    written_hours = jobs.upsert_hours(
        read_input(spark, folder, "ad_log"), labeled_table.name, RUN_TIME
    )
    counts_before_df = (
        read_input(spark, folder, "labeled_history").groupBy(*HOUR_COLUMNS).count()
    )
    outcome = (
        when(~hour_partition_filter(written_hours), "kept")
        .when(col("count").isNull(), "inserted")
        .otherwise("replaced")
    )
    counts_after_df = reports.count_labels_by_hour(labeled_table.read())
    return counts_after_df.join(counts_before_df, list(HOUR_COLUMNS), "left").select(
        *HOUR_COLUMNS,
        outcome.alias("outcome"),
        zeroifnull("count").alias("rows_before"),
        "row_count",
        "positives",
    )


def label_views_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per active-slot view, with labels for any matching click and for a later one."""
    return labeling.match_views(read_input(spark, folder, "ad_log")).select(
        "log_dttm",
        *events.MATCH_KEY,
        "adver_id",
        "matching_clicks",
        labeling.is_clicked().alias("click_yn"),
        labeling.is_clicked_after_view().alias("click_after_yn"),
    )


def active_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the slots in each hour that meet the click threshold for labeling."""
    return reports.rank_slots(read_input(spark, folder, "ad_log"))


def slot_row_budget(
    spark: SparkSession,
    folder: str,
    budgets: tuple[int, ...] = (100, 1_000, 10_000, 2_000_000),
) -> DataFrame:
    """Return the slots selected under each of the given hourly row budgets."""
    return reports.select_slots_within_budgets(
        read_input(spark, folder, "ad_log"), budgets
    )


def label_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly funnel from raw events to labeled rows."""
    return reports.label_funnel(read_input(spark, folder, "ad_log"))


def label_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 join keys whose fan-out produces the most duplicate positives."""
    return reports.find_top_fan_out_keys(read_input(spark, folder, "ad_log"))


def labeling_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the click threshold and look-ahead window affect the labeled log."""
    return reports.run_parameter_sweep(read_input(spark, folder, "ad_log"))


def click_rate_by_slot_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Return the click-through rate of views in active slots, by slot and platform."""
    return reports.click_rate_by_slot_platform(read_input(spark, folder, "ad_log"))


def match_clicks_to_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return each click with the views it labels and the most recent preceding view."""
    return attribute_clicks(read_input(spark, folder, "ad_log"))


def _import_labeled_history(spark: SparkSession, folder: str) -> AtomicTable:
    history_df = read_input(spark, folder, "labeled_history")
    return jobs.import_labeled(
        history_df, make_scratch_table_name(spark, "labeled_log")
    )
