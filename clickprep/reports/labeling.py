"""Labeling diagnostics: which slots are selected, and where rows are dropped or fan out.

These reports count matches without materializing the labeled rows.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from clickprep.functions.local_time import among, hour_partition_columns
from clickprep.hours import DEFAULT_ZONE, HOUR_COLUMNS, Hour, pad_hours
from clickprep.operators import events, labeling
from clickprep.operators.events import MATCH_KEY
from clickprep.operators.labeled_log import label_count_aggs
from clickprep.operators.labeling import SLOT_HOUR_KEY, LabelRules
from clickprep.session import materialize


def rank_slots(log: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Rank each hour's active slots, with ``slot_rank`` giving the selection order."""
    candidate_events = (
        log.filter(F.col("log_type") == events.CLICK_LOG_TYPE)
        if rules.min_clicks > 0
        else log
    )
    slots = materialize(labeling.active_slots(candidate_events, rules))
    return labeling.with_preceding_slot_total(slots, lit(1), "ahead").select(
        *hour_partition_columns(F.col("hour")),
        "media_script_no",
        "click_count",
        (F.col("ahead") + 1).cast("int").alias("slot_rank"),
    )


def select_slots_within_budgets(
    log: DataFrame, budgets: Sequence[int], rules: LabelRules = LabelRules()
) -> DataFrame:
    """Return the slots selected per hour under each of the given row budgets."""
    slots = materialize(labeling.aggregate_slot_activity(log, rules))
    selected_slots = labeling.filter_slots_within_budget(
        slots, F.col("joined_rows"), max(budgets)
    )
    return selected_slots.select(
        explode(lit(list(budgets)).cast("array<long>")).alias("budget"),
        *hour_partition_columns(F.col("hour")),
        "media_script_no",
        "click_count",
        "joined_rows",
        "rows_before",
    ).filter(F.col("rows_before") < F.col("budget"))


def build_backfill_report(
    log: DataFrame,
    labeled: DataFrame,
    hours: Collection[Hour],
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Compare the slots and rows within budget with the stored rows for each requested hour."""
    events_in_range = events.filter_events_by_hours(
        log, pad_hours(hours, 0, rules.look_ahead, rules.zone), rules.zone
    )
    slots = materialize(labeling.aggregate_slot_activity(events_in_range, rules))
    within_budget = F.col("rows_before") < rules.budget
    planned = (
        labeling.with_preceding_slot_total(slots, F.col("joined_rows"), "rows_before")
        .groupBy(*hour_partition_columns(F.col("hour")))
        .agg(
            count("*").alias("active_slots"),
            count_if(within_budget).alias("slots_taken"),
            F.sum(when(within_budget, F.col("joined_rows"))).alias("joined_rows"),
        )
    )
    stored = count_labels_by_hour(labeled, "stored_rows", "stored_positives")
    requested = _build_hours_df(log.sparkSession, hours)
    join_keys = list(HOUR_COLUMNS)
    return (
        requested.join(planned, join_keys, "left")
        .join(stored, join_keys, "left")
        .fillna(0)
    )


def count_labels_by_hour(
    labeled: DataFrame, rows_col: str = "row_count", positives_col: str = "positives"
) -> DataFrame:
    """Count the rows and positives per hour of a labeled log, using the given column names."""
    counts = labeled.groupBy(*HOUR_COLUMNS).agg(*label_count_aggs())
    return counts.toDF(*HOUR_COLUMNS, rows_col, positives_col)


def label_funnel(log: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Return hourly counts for each stage from raw events to labeled rows, ignoring the budget."""
    raw_counts = log.groupBy(events.event_hour(rules.zone)).agg(
        count("*").alias("raw_events"),
        count_if(events.is_valid_view()).alias("valid_views"),
        count_if(events.is_valid_click()).alias("valid_clicks"),
    )
    slots_by_hour = labeling.aggregate_slot_activity(log, rules).groupBy("hour")
    slot_counts = slots_by_hour.agg(
        count("*").alias("active_slots"),
        F.sum("view_count").alias("active_views"),
        F.sum("matched_views").alias("matched_views"),
        F.sum("joined_rows").alias("joined_rows"),
    )
    funnel = raw_counts.join(slot_counts, "hour", "left").fillna(0)
    return funnel.select(*hour_partition_columns(F.col("hour")), "*").drop("hour")


def find_top_fan_out_keys(
    log: DataFrame, top_n: int = 100, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Find the hours and join keys whose repeated clicks add the most duplicate positives."""
    key_counts = labeling.aggregate_key_activity(log, rules).select(
        (-F.col("view_count") * (F.col("matching_clicks") - 1)).alias("fewer_rows"),
        "hour",
        *MATCH_KEY,
        "view_count",
        "matching_clicks",
    )
    top_keys = (
        key_counts.filter(F.col("fewer_rows") < 0)
        .orderBy(key_counts.columns)
        .limit(top_n)
    )
    sorted_keys = top_keys.agg(sort_array(collect_list(struct("*"))).alias("keys"))
    return sorted_keys.select(posexplode("keys").alias("place", "key")).select(
        (F.col("place") + 1).alias("key_rank"),
        *hour_partition_columns(F.col("key.hour")),
        *[f"key.{name}" for name in MATCH_KEY],
        "key.view_count",
        F.col("key.matching_clicks").alias("click_count"),
        (-F.col("key.fewer_rows")).alias("extra_rows"),
    )


def run_parameter_sweep(
    log: DataFrame,
    thresholds: Sequence[int] = (0, 1, 5, 20),
    look_aheads: Sequence[int] = (0, 1, 2),
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute labeled log size and click rate per click threshold and look-ahead, in one scan."""
    is_click = ~F.col("is_view")
    view_count = F.col("view_count")
    by_key = labeling.assign_events_to_view_hours(log, max(look_aheads), zone).groupBy(
        labeling.HOURLY_MATCH_KEY
    )
    key_counts = by_key.agg(
        count_if("is_view").alias("view_count"),
        *[
            count_if(is_click & (F.col("hours_back") <= look_ahead)).alias(
                f"clicks_{look_ahead}"
            )
            for look_ahead in {0, *look_aheads}
        ],
    )
    metrics = {"view_count": view_count, "click_count": F.col("clicks_0")}
    for look_ahead in look_aheads:
        metrics[f"matched_{look_ahead}"] = when(
            F.col(f"clicks_{look_ahead}") > 0, view_count
        )
        metrics[f"positives_{look_ahead}"] = view_count * F.col(f"clicks_{look_ahead}")
    slots = key_counts.groupBy(SLOT_HOUR_KEY).agg(
        *[F.sum(col).alias(name) for name, col in metrics.items()]
    )

    def build_result(threshold: int, look_ahead: int) -> Column:
        def sum_active_slots(name: str) -> Column:
            return expr(
                f"nvl(sum({name}) FILTER (WHERE click_count >= {threshold}), 0)"
            )

        return struct(
            lit(threshold).alias("min_clicks"),
            lit(look_ahead).alias("look_ahead"),
            sum_active_slots("view_count").alias("view_count"),
            sum_active_slots(f"matched_{look_ahead}").alias("matched_views"),
            sum_active_slots(f"positives_{look_ahead}").alias("positives"),
        )

    results = array(
        *[
            build_result(threshold, look_ahead)
            for threshold in thresholds
            for look_ahead in look_aheads
        ]
    )
    row_count = F.col("positives") + view_count - F.col("matched_views")
    totals = slots.agg(results.alias("settings")).select(inline("settings"))
    return totals.select(
        "min_clicks",
        "look_ahead",
        "view_count",
        "matched_views",
        row_count.alias("row_count"),
        "positives",
        try_divide("positives", row_count).alias("click_rate"),
    )


def click_rate_by_slot_platform(
    log: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Compute the click rate of labeled rows by slot and platform, ignoring the budget."""
    return (
        labeling.match_views(log, rules)
        .groupBy("media_script_no", "pltfom_tp_code")
        .agg(
            F.sum(labeling.rows_per_view()).alias("row_count"),
            F.sum("matching_clicks").alias("positives"),
        )
        .withColumn("click_rate", F.col("positives") / F.col("row_count"))
    )


def _build_hours_df(spark: SparkSession, hours: Collection[Hour]) -> DataFrame:
    epoch_hours = [hour.number for hour in hours]
    hour_range = spark.range(
        min(epoch_hours, default=0), max(epoch_hours, default=0) + 1, numPartitions=1
    )
    return hour_range.filter(among("id", epoch_hours)).select(
        hour_partition_columns(F.col("id").cast("int"))
    )
