"""Streaming jobs that label views.

A view is stored with a negative label as soon as it arrives, and its hour is rewritten when a
matching click arrives, however late. All events received so far are kept in ``<table>_events``.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickprep.functions.local_time import (
    hour_partition_columns,
    local_epoch_hour,
    hour_partition_filter,
)
from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.operators import events
from clickprep.operators.labeling import (
    LabelRules,
    find_affected_hours,
    label_log,
    pair_views_with_clicks,
)
from clickprep.schemas import TIMESTAMP, INT, TEXT, columns
from clickprep.session import materialize
from clickprep.sources import layouts
from clickprep.sources.warehouse import TableLayout, AtomicTable
from clickprep.streaming.batches import (
    MOST_PARTS,
    Feed,
    maintain_hourly_table,
    get_state_table,
)
from clickprep.streaming.slot_totals import (
    plan_relabeling,
    newest_totals,
    aggregate_slot_totals,
)

# Rows per Parquet page of stored events. Sorting by type and slot lets scans skip pages.
EVENT_PAGE_ROWS = 2048

MATCHED_VIEWS = TableLayout(
    columns(
        log_dttm=TIMESTAMP,
        media_script_no=TEXT,
        site_code=TEXT,
        remote_ip=TEXT,
        adver_id=TEXT,
        click_dttm=TIMESTAMP,
        click_yn=INT,
        stats_dttm=INT,
        stats_hh=INT,
    ),
    partition_by=HOUR_COLUMNS,
)


def keep_labeled(
    feed: Feed,
    table: str,
    rules: LabelRules = LabelRules(),
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Keep the labeled table equal to the batch job's output for the events received so far.

    Running totals determine which hours to relabel and which slots' events to read; see
    :mod:`clickprep.streaming.slot_totals`. Totals for active slots are kept in ``<table>_slots``.
    With ``forget_after``, hours that far behind the latest hour are evicted from the state store,
    and their stored rows become final.
    """
    target = AtomicTable(feed.spark, table, layouts.LABELED_LOG)
    valid_events_df = _get_usable_events_with_hour(
        feed.stream.select(*events.LABELING_COLUMNS), rules
    )
    totals_df = aggregate_slot_totals(feed.stream, rules, forget_after)
    events_layout = TableLayout(
        valid_events_df.schema.toNullable(),
        HOUR_COLUMNS,
        sort_by=("log_type", "inventory_id"),
        page_rows=EVENT_PAGE_ROWS,
        in_ranges=True,
    )
    events_table = get_state_table(target, "events", events_layout)
    totals_table = get_state_table(
        target, "slots", TableLayout(totals_df.schema.toNullable(), HOUR_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch, or every action on it would update the state store again.
        batch_df = materialize(batch_df)
        is_event = col("log_type").isNotNull()
        events_table.store(batch_df.filter(is_event), batch_id)
        # Stateful streams ignore rebalance hints, so repartition to avoid one file per task per hour.
        updated_totals_df = batch_df.filter(~is_event).repartition(*HOUR_COLUMNS)
        if affected_hours := [
            Hour(*partition)
            for partition in totals_table.store(updated_totals_df, batch_id)
        ]:
            plan = plan_relabeling(
                totals_table.read().filter(hour_partition_filter(affected_hours)),
                batch_id,
                rules,
            )
            if plan.hours:
                log_df = plan.events(events_table.read())
                target.replace(
                    label_log(log_df, clock(), rules, plan.hours, None, plan.contenders)
                )
        events_table.merge_crowded(MOST_PARTS)
        totals_table.merge_crowded(MOST_PARTS, newest_totals)

    combined_df = valid_events_df.unionByName(totals_df, allowMissingColumns=True)
    return feed.carrying(combined_df).for_each_batch(process_batch)


def keep_matched(
    feed: Feed, table: str, rules: LabelRules = LabelRules()
) -> StreamingQuery:
    """Maintain a table of all views joined to their clicks, with no threshold, budget or sampling."""
    target = AtomicTable(feed.spark, table, MATCHED_VIEWS)

    def rebuild_hours(
        events_df: DataFrame, batch_hours: set[Hour], batch_id: int
    ) -> None:
        affected_hours = find_affected_hours(
            events_df.filter(col("batch_id") == batch_id), rules
        )
        matched_df = pair_views_with_clicks(events_df, rules, affected_hours)
        target.replace(matched_df.select("*", *hour_partition_columns(col("hour"))))

    valid_events_df = _get_usable_events_with_hour(
        feed.stream.select(*events.CORE_COLUMNS), rules
    )
    return maintain_hourly_table(
        feed.carrying(valid_events_df), target, "events", rebuild_hours
    )


def _get_usable_events_with_hour(log_df: DataFrame, rules: LabelRules) -> DataFrame:
    hour = local_epoch_hour(col("created_date"), rules.zone)
    return log_df.filter(events.is_valid_event()).select(
        "*", *hour_partition_columns(hour)
    )
