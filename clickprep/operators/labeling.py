"""Label views by matching them to clicks.

A view matches every click with the same slot, campaign and address in its own hour or the
look-ahead hours, even if the click precedes the view. It produces one positive row per match, or
one negative row if there is none. Gateways and bots create hot keys with many views and clicks, so
views are never joined to individual clicks: clicks are pre-aggregated per key, and rows are
replicated last, after sampling.

The hour is an ordinary column. One run can label any number of hours, and the output for each hour
is the same as if it had been labeled separately.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from clickprep import schemas
from clickprep.functions.codes import strip_quotes
from clickprep.functions.hashing import DEFAULT_SEED
from clickprep.functions.local_time import among, local_epoch_hour
from clickprep.hours import DEFAULT_ZONE, Hour, pad_hours
from clickprep.operators import events
from clickprep.operators.copies import (
    COPY_COUNT_COL,
    ROW_HASH_COL,
    collapse,
    repeat,
    get_shuffle_partition_count,
)
from clickprep.operators.events import MATCH_KEY
from clickprep.operators.joins import lookup, build_lookup_with_metrics, split_lookup
from clickprep.operators.running import with_exclusive_running_sum
from clickprep.operators.sampling import draw_copies, random_key
from clickprep.session import job_settings, materialize, materialize_measured

SLOT_HOUR_KEY = ["hour", "media_script_no"]
HOURLY_MATCH_KEY = ["hour", *MATCH_KEY]
BUCKET_KEY = [*HOURLY_MATCH_KEY, "salt"]

# A key with more clicks than this is a hot key: each of its views fans out into many pairs.
SMALL_CLICK_COUNT = 16
CLICK_TIMES_PER_SALT = 128
VIEWS_PER_SALT = 4096

# Allow a bucketed join even when the join keys are a superset of the bucket columns.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class LabelRules:
    """Settings that control which views are labeled and stored for each hour.

    Attributes:
        min_clicks: Minimum clicks within the hour for a slot to be active. Inactive slots produce
            no rows, so the labeled log has a higher click rate than the raw traffic.
        look_ahead: Number of subsequent hours to search for a view's clicks.
        budget: Row budget per hour. Active slots are included in full, in descending order of
            clicks, until the budget is reached. The slot that crosses the budget is included.
        sample_size: An hour with more rows is uniformly downsampled to exactly this many.
        zone: Time zone that defines day and hour boundaries.
        seed: Random seed for sampling and for the stored random keys.
        one_row_per_view: Emit a single row for a view with multiple clicks. It also counts as one
            row toward the budget and sample size.
        click_must_follow: Match only clicks at or after the view. Earlier clicks still count
            toward making the slot active.
        unquote_browser: Strip the enclosing quotes from the stored browser code.
    """

    min_clicks: int = 5
    look_ahead: int = 1
    budget: int = 2_000_000
    sample_size: int = 500_000
    zone: str = DEFAULT_ZONE
    seed: int = DEFAULT_SEED
    one_row_per_view: bool = False
    click_must_follow: bool = False
    unquote_browser: bool = False

    def __post_init__(self) -> None:
        if min(self.min_clicks, self.look_ahead, self.budget, self.sample_size) < 0:
            raise ValueError(f"counts must not be negative: {self}")


def label_log(
    log: DataFrame,
    run_time: datetime,
    rules: LabelRules = LabelRules(),
    hours: Collection[Hour] | None = None,
    bucketed_views: DataFrame | None = None,
    candidate_slots: DataFrame | None = None,
) -> DataFrame:
    """Build the labeled log for ``hours``, or for every hour in the raw log if omitted.

    ``bucketed_views`` optionally supplies the output of :func:`build_salted_views` from a table
    bucketed by :data:`BUCKET_KEY`. The result is the same, but matching shuffles only keys and
    counts.

    ``candidate_slots`` optionally lists, by :data:`SLOT_HOUR_KEY`, the active slots that fit the
    budget based on view counts alone. This avoids an extra scan of the views to count them.
    """
    view_log, click_log = _get_view_and_click_logs(log, hours, rules)
    if candidate_slots is None:
        slots = _get_candidate_slots(view_log, rules)
    else:
        slots = _filter_active_slots(candidate_slots, view_log, rules)

    if bucketed_views is None:
        views = collapse(_filter_by_slots(_prepare_views(view_log, rules), slots))
        matched = _with_click_matches(views, click_log, slots, rules)
    else:
        matched = _match_bucketed_views(bucketed_views, click_log, slots, rules)
    label_cols = {
        "click_yn": is_clicked(),
        COPY_COUNT_COL: col(COPY_COUNT_COL) * rows_per_view(),
    }
    with job_settings(
        log.sparkSession, None if bucketed_views is None else _BUCKETED_JOIN_CONF
    ):
        labeled, metrics = materialize_measured(
            matched.withColumns(label_cols), rows=F.sum(COPY_COUNT_COL)
        )
    total_rows = metrics["rows"] or 0
    if total_rows > rules.budget:
        slot_sizes = labeled.groupBy(SLOT_HOUR_KEY).agg(
            F.sum(COPY_COUNT_COL).alias("joined_rows")
        )
        slot_sizes = materialize(slot_sizes.join(slots, SLOT_HOUR_KEY))
        selected_slots = filter_slots_within_budget(
            slot_sizes, col("joined_rows"), rules.budget
        )
        labeled = _filter_by_slots(
            labeled, lookup(selected_slots.select(SLOT_HOUR_KEY))
        )

    if total_rows > rules.sample_size:
        rows = draw_copies(labeled, rules.sample_size, "hour", rules.seed)
    else:
        rows = repeat(labeled)
    metadata_cols = {
        "random_sample": random_key(rules.seed),
        "batch_dttm": lit(run_time),
    }
    return rows.withColumns(metadata_cols).select(schemas.LABELED_LOG.names)


def build_salted_views(log: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Return deduplicated valid views with a ``copies`` count and a ``salt`` to split hot keys."""
    views = _prepare_views(log, rules)
    salt_counts = views.groupBy(HOURLY_MATCH_KEY).agg(
        ceil(count("*") / VIEWS_PER_SALT).alias("salts")
    )
    return (
        collapse(views)
        .join(lookup(salt_counts.filter(col("salts") > 1)), HOURLY_MATCH_KEY, "left")
        .withColumn("salt", zeroifnull(pmod(ROW_HASH_COL, "salts")))
        .drop("salts")
    )


def match_views(log: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Return one row per view in an active slot, with ``matching_clicks`` and ``last_click_dttm``.

    The row budget and sampling are not applied.
    """
    slots = lookup(active_slots(log, rules))
    views = _filter_by_slots(_prepare_views(log, rules), slots)
    return _with_click_matches(views, log, slots, rules)


def is_clicked() -> Column:
    """Return 1 if the view's ``matching_clicks`` is positive, otherwise 0."""
    return (col("matching_clicks") > 0).cast("int")


def is_clicked_after_view() -> Column:
    """Return 1 if a matching click occurred at or after the view, otherwise 0."""
    return when(col("last_click_dttm") >= col("log_dttm"), 1).otherwise(0)


def rows_per_view() -> Column:
    """Return a view's output row count: one per match, or one if it has no matches."""
    return greatest(col("matching_clicks"), lit(1))


def pair_views_with_clicks(
    log: DataFrame,
    rules: LabelRules = LabelRules(),
    hours: Collection[Hour] | None = None,
) -> DataFrame:
    """Return one row per view-click pair, with the click time, and one per unmatched view.

    All slots are included, and the row budget and sampling are not applied. Keys with many clicks
    are salted, and their duplicate views are collapsed before the join and replicated afterwards.
    These keys have few input rows but a very large fan-out, so adaptive query execution, which
    detects skew by input size, would leave each in a single task. All other views are joined
    directly, with at most one shuffle.
    """
    view_log, click_log = _get_view_and_click_logs(log, hours, rules)
    valid_views = events.extract_valid_events(
        view_log.filter(col("log_type") == events.VIEW_LOG_TYPE), rules.zone
    )
    views = valid_views.select("log_dttm", "adver_id", *HOURLY_MATCH_KEY)
    clicks = _assign_clicks_to_view_hours(click_log, rules)
    if hours is not None:
        clicks = clicks.filter(among("hour", (hour.number for hour in hours)))
    # Window partitions are bounded: a key has at most one row per second of the searched hours.
    time_index = (
        row_number().over(Window.partitionBy(HOURLY_MATCH_KEY).orderBy("click_dttm"))
        - 1
    )
    is_hot_key = (
        F.sum("matching_clicks").over(Window.partitionBy(HOURLY_MATCH_KEY))
        > SMALL_CLICK_COUNT
    )
    hot_click_times, regular_click_times = split_lookup(
        clicks.groupBy(*HOURLY_MATCH_KEY, "click_dttm")
        .agg(count("*").alias("matching_clicks"))
        .withColumns(
            {"salt": floor(time_index / CLICK_TIMES_PER_SALT), "is_busy": is_hot_key}
        ),
        col("is_busy"),
    )
    hot_keys, metrics = build_lookup_with_metrics(
        hot_click_times.groupBy(HOURLY_MATCH_KEY).agg(F.max("salt").alias("salt")),
        keys=count("*"),
    )
    regular_views = views.join(hot_keys, HOURLY_MATCH_KEY, "left_anti").withColumn(
        COPY_COUNT_COL, lit(1)
    )
    pairs = regular_views.join(regular_click_times, HOURLY_MATCH_KEY, "left")
    if metrics["keys"]:
        exploded_salt = explode(sequence(lit(0), "salt"))
        join_key = [*HOURLY_MATCH_KEY, "salt"]
        salted = collapse(views.join(hot_keys, HOURLY_MATCH_KEY)).withColumn(
            "salt", exploded_salt
        )
        hot_pairs = salted.repartition(
            get_shuffle_partition_count(log.sparkSession), *join_key
        ).join(hot_click_times, join_key)
        pairs = pairs.union(hot_pairs.select(pairs.columns))

    rows = repeat(
        materialize(
            pairs.withColumn(COPY_COUNT_COL, col(COPY_COUNT_COL) * rows_per_view())
        )
    )
    click_yn = col("click_dttm").isNotNull().cast("int").alias("click_yn")
    return rows.select(
        "hour", "log_dttm", *MATCH_KEY, "adver_id", "click_dttm", click_yn
    )


def find_affected_hours(
    new_events: DataFrame, rules: LabelRules = LabelRules()
) -> set[Hour]:
    """Return the hours whose labels may change because of ``new_events``.

    A view affects only its own hour. A click also affects earlier hours whose look-ahead window
    includes it. Collects one row per hour to the driver.
    """
    event_hours = (
        events.extract_valid_events(new_events, rules.zone)
        .groupBy("hour")
        .agg(every("is_view"))
    )
    affected_hours: set[Hour] = set()
    for hour_number, only_views in event_hours.collect():
        lookback_hours = 0 if only_views else rules.look_ahead
        affected_hours |= pad_hours(
            [Hour.from_number(hour_number)], lookback_hours, zone=rules.zone
        )
    return affected_hours


def active_slots(log: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Return ``view_count`` and ``click_count`` for each hour and slot that meets ``min_clicks``."""
    traffic = (
        events.extract_valid_events(log, rules.zone)
        .groupBy(SLOT_HOUR_KEY)
        .agg(*events.event_count_aggs())
    )
    return traffic.filter(col("click_count") >= rules.min_clicks)


def assign_events_to_view_hours(
    log: DataFrame, look_ahead: int, zone: str
) -> DataFrame:
    """Assign each view to its own ``hour``, and each click to every hour whose views it can match.

    This turns the time-range join into an equi-join. ``hours_back`` is the offset from the event's
    own hour in elapsed hours, so no matches are lost across daylight saving time transitions.
    """

    def hour_before(hours: Column) -> Column:
        return local_epoch_hour(
            timestamp_seconds(unix_seconds("log_dttm") - 3600 * hours), zone
        )

    offset = col("hours_back")
    offsets = sequence(lit(0), when(col("is_view"), 0).otherwise(look_ahead))
    exploded = events.extract_valid_events(log, zone).withColumn(
        "hours_back", explode(offsets)
    )
    is_distinct_hour = (offset == 0) | (hour_before(offset) != hour_before(offset - 1))
    return exploded.filter(is_distinct_hour).withColumn("hour", hour_before(offset))


def aggregate_key_activity(
    log: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Compute ``view_count``, same-hour ``click_count`` and ``matching_clicks`` per hour and key.

    This replaces the label join with a single aggregation for reports that only need counts.
    """
    if rules.click_must_follow:
        raise ValueError("counts per key cannot tell which clicks follow which views")
    is_click = ~col("is_view")
    per_key = assign_events_to_view_hours(log, rules.look_ahead, rules.zone).groupBy(
        HOURLY_MATCH_KEY
    )
    return per_key.agg(
        count_if("is_view").alias("view_count"),
        count_if(is_click & (col("hours_back") == 0)).alias("click_count"),
        _effective_match_count(count_if(is_click), rules).alias("matching_clicks"),
    )


def aggregate_slot_activity(
    log: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Return the :func:`active_slots` counts plus ``matched_views`` and ``joined_rows`` per slot."""
    view_count = col("view_count")
    per_slot = aggregate_key_activity(log, rules).groupBy(SLOT_HOUR_KEY)
    return per_slot.agg(
        F.sum(view_count).alias("view_count"),
        F.sum("click_count").alias("click_count"),
        F.sum(view_count * is_clicked()).alias("matched_views"),
        F.sum(view_count * rows_per_view()).alias("joined_rows"),
    ).filter(col("click_count") >= rules.min_clicks)


def with_preceding_slot_total(slots: DataFrame, amount: Column, name: str) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over the preceding slots in the same hour.

    Slots are ordered by click count descending, then lexicographically by slot ID.
    """
    # Partition slots with equal click counts further by ID prefix, which preserves the sort order.
    coarse_order = [-col("click_count"), substring("media_script_no", 1, 3)]
    return with_exclusive_running_sum(
        slots, ["hour"], coarse_order, ["media_script_no"], amount, name
    )


def filter_slots_within_budget(
    slots: DataFrame, rows: Column, budget: int
) -> DataFrame:
    """Keep slots whose preceding row total, ``rows_before``, is below the budget."""
    return with_preceding_slot_total(slots, rows, "rows_before").filter(
        col("rows_before") < budget
    )


def _get_view_and_click_logs(
    log: DataFrame, hours: Collection[Hour] | None, rules: LabelRules
) -> tuple[DataFrame, DataFrame]:
    """Return the events in ``hours``, and the events in the extended range to search for clicks."""
    if hours is None:
        return log, log
    click_hours = pad_hours(hours, after=rules.look_ahead, zone=rules.zone)
    return events.filter_events_by_hours(
        log, hours, rules.zone
    ), events.filter_events_by_hours(log, click_hours, rules.zone)


def _get_candidate_slots(log: DataFrame, rules: LabelRules) -> DataFrame:
    slots = active_slots(log, rules).filter(col("view_count") > 0)
    slots, metrics = build_lookup_with_metrics(slots, views=F.sum("view_count"))
    if (metrics["views"] or 0) > rules.budget:
        # Every view produces at least one row, so a slot excluded by view counts alone can never
        # be selected. Pruning it here drops its views at scan time, before any shuffle.
        eligible_slots = filter_slots_within_budget(
            slots, col("view_count"), rules.budget
        )
        slots = lookup(eligible_slots.select(slots.columns))
    return slots


def _filter_active_slots(
    slots: DataFrame, log: DataFrame, rules: LabelRules
) -> DataFrame:
    """Keep active slots, recounting clicks from the log as running totals include expired ones."""
    click_counts = active_slots(
        log.filter(col("log_type") == events.CLICK_LOG_TYPE), rules
    ).drop("view_count")
    slot_counts = (
        slots.select(SLOT_HOUR_KEY)
        .join(click_counts, SLOT_HOUR_KEY, "left")
        .fillna({"click_count": 0})
    )
    return lookup(slot_counts.filter(col("click_count") >= rules.min_clicks))


def _prepare_views(log: DataFrame, rules: LabelRules) -> DataFrame:
    views = events.extract_views(log, rules.zone)
    if rules.unquote_browser:
        return views.withColumn("browser_code", strip_quotes(col("browser_code")))
    return views


def _effective_match_count(matches: Column, rules: LabelRules) -> Column:
    """Return the match count, capped at one if ``one_row_per_view`` is set."""
    return least(matches, lit(1)) if rules.one_row_per_view else matches


def _filter_by_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    return rows.join(slots.select(SLOT_HOUR_KEY), SLOT_HOUR_KEY, "left_semi")


def _assign_clicks_to_view_hours(log: DataFrame, rules: LabelRules) -> DataFrame:
    clicks = log.filter(col("log_type") == events.CLICK_LOG_TYPE)
    assigned_clicks = assign_events_to_view_hours(clicks, rules.look_ahead, rules.zone)
    return assigned_clicks.select(
        *HOURLY_MATCH_KEY, col("log_dttm").alias("click_dttm")
    )


def _with_click_matches(
    views: DataFrame, log: DataFrame, slots: DataFrame, rules: LabelRules
) -> DataFrame:
    clicks = _filter_by_slots(_assign_clicks_to_view_hours(log, rules), slots)
    click_stats = lookup(
        clicks.groupBy(HOURLY_MATCH_KEY).agg(
            count("*").alias("matching_clicks"),
            F.max("click_dttm").alias("last_click_dttm"),
        )
    )
    matched = views.join(click_stats, HOURLY_MATCH_KEY, "left")
    match_count = zeroifnull("matching_clicks")
    if rules.click_must_follow and rules.one_row_per_view:
        match_count = is_clicked_after_view().cast("long")
    elif rules.click_must_follow:
        subsequent_counts = lookup(
            _count_subsequent_clicks(
                views.join(click_stats, HOURLY_MATCH_KEY, "left_semi"), clicks
            )
        )
        matched = matched.drop("matching_clicks").join(
            subsequent_counts, [*HOURLY_MATCH_KEY, "log_dttm"], "left"
        )
    return matched.withColumn(
        "matching_clicks", _effective_match_count(match_count, rules)
    )


def _match_bucketed_views(
    views: DataFrame, log: DataFrame, slots: DataFrame, rules: LabelRules
) -> DataFrame:
    """Filter and match on distinct view keys, then join the counts back to the bucketed views."""
    join_key = [*BUCKET_KEY, *(["log_dttm"] if rules.click_must_follow else [])]
    key_matches = _with_click_matches(
        _filter_by_slots(views.select(join_key).distinct(), slots), log, slots, rules
    )
    return views.join(
        lookup(key_matches.select(*join_key, "matching_clicks")), join_key
    )


def _count_subsequent_clicks(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count the clicks at or after each timestamp per key. A key has at most one row per second."""
    timeline = views.select(
        *HOURLY_MATCH_KEY, "log_dttm", lit(0).alias("clicks")
    ).union(clicks.select(*HOURLY_MATCH_KEY, "click_dttm", lit(1)))
    latest_first_window = Window.partitionBy(HOURLY_MATCH_KEY).orderBy(desc("log_dttm"))
    return timeline.groupBy(*HOURLY_MATCH_KEY, "log_dttm").agg(
        F.sum(F.sum("clicks")).over(latest_first_window).alias("matching_clicks")
    )
