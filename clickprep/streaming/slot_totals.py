"""Running totals per hour and slot, used to decide what a stream must relabel.

An hour's labeled rows come only from its candidate slots (``contenders``): the active slots that
fit within its budget based on view counts alone. Spark's state store holds event counts for every
slot, and each batch reads and updates only its own keys. An hour is relabeled only if the batch
changed a candidate, and only from the candidates' events. The work per hour therefore scales with
the budget rather than with traffic.

No update is missed. Counts only increase, so a slot never drops in rank below an unchanged slot.
If unchanged slots exhaust the budget ahead of every changed slot, they also did before the batch.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when

from clickprep.functions.local_time import among, hour_partition_columns
from clickprep.hours import HOUR_COLUMNS, Hour
from clickprep.operators.labeling import (
    SLOT_HOUR_KEY,
    LabelRules,
    assign_events_to_view_hours,
    filter_slots_within_budget,
)
from clickprep.session import materialize_measured
from clickprep.streaming.batches import with_hour_end

# Maximum number of slot IDs in an IN filter. With many more, the scan could skip few pages.
NAMED_SLOTS = 1000

_COUNT_COLUMNS = ("view_count", "click_count")


@dataclass(frozen=True)
class RelabelPlan:
    """The ``hours`` to relabel and their candidate slots (``contenders``).

    ``slots`` lists the candidates' IDs, or is ``None`` if there are too many to filter on.
    """

    hours: set[Hour]
    contenders: DataFrame
    slots: list[str] | None

    def events(self, log_df: DataFrame) -> DataFrame:
        """Filter raw events to ``slots``, if set. This allows data skipping when sorted by slot."""
        return (
            log_df
            if self.slots is None
            else log_df.filter(col("inventory_id").isin(self.slots))
        )


def aggregate_slot_totals(
    log_df: DataFrame, rules: LabelRules, forget_after: timedelta | None
) -> DataFrame:
    """Count views and clicks per hour for active slots that have views.

    On a stream, this emits updates for the slots whose labels may change. A click also triggers
    updates for earlier hours whose look-ahead window includes it, but is not counted in them.
    """
    is_same_hour_click = ~col("is_view") & (col("hours_back") == 0)
    return (
        with_hour_end(
            assign_events_to_view_hours(log_df, rules.look_ahead, rules.zone),
            forget_after,
        )
        .groupBy("hour_end", *SLOT_HOUR_KEY)
        .agg(count_if("is_view"), count_if(is_same_hour_click))
        .drop("hour_end")
        .toDF(*SLOT_HOUR_KEY, *_COUNT_COLUMNS)
        .filter((col("click_count") >= rules.min_clicks) & (col("view_count") > 0))
        .select("*", *hour_partition_columns(col("hour")))
    )


def newest_totals(updates: DataFrame, *further: str) -> DataFrame:
    """Return one row per hour and slot, with the maximum of each count and ``further`` column."""
    max_aggs = (F.max(name).alias(name) for name in (*_COUNT_COLUMNS, *further))
    return updates.groupBy(*HOUR_COLUMNS, *SLOT_HOUR_KEY).agg(*max_aggs)


def plan_relabeling(
    updates: DataFrame, batch_id: int, rules: LabelRules
) -> RelabelPlan:
    """Determine which hours and slots to relabel after a batch.

    ``updates`` must hold all stored :func:`aggregate_slot_totals` rows for the hours that the batch
    updated.
    """
    changed_hours = collect_set(when(col("batch_id") == batch_id, col("hour")))
    candidates_df, metrics = materialize_measured(
        newest_totals(updates, "batch_id"),
        hours=changed_hours,
        views=F.sum("view_count"),
    )
    if (metrics["views"] or 0) > rules.budget:
        within_budget_df = filter_slots_within_budget(
            candidates_df, col("view_count"), rules.budget
        )
        candidates_df, metrics = materialize_measured(
            within_budget_df, hours=changed_hours
        )
    candidates_df = candidates_df.filter(among("hour", metrics["hours"]))
    slots_df = candidates_df.select("media_script_no").distinct()
    slot_ids = [slot_id for (slot_id,) in slots_df.limit(NAMED_SLOTS + 1).collect()]
    hours = set(map(Hour.from_number, metrics["hours"]))
    return RelabelPlan(
        hours, candidates_df, slot_ids if len(slot_ids) <= NAMED_SLOTS else None
    )
