"""Store valid views bucketed by join key, for hours that are labeled more than once.

Late clicks and new thresholds change labels but not views. Once stored, the wide view rows are
not shuffled again: each labeling run shuffles only keys and click counts. Duplicate views are
stored once with a count, and hot keys are salted across multiple buckets.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickprep import schemas
from clickprep.functions.local_time import among
from clickprep.hours import Hour
from clickprep.operators import events
from clickprep.operators.copies import COPY_COUNT_COL, get_shuffle_partition_count
from clickprep.operators.labeling import BUCKET_KEY, LabelRules, build_salted_views
from clickprep.schemas import INT, LONG
from clickprep.sources.warehouse import TableLayout, AtomicTable, get_table_layout

_VIEW_SCHEMA = schemas.drop_fields(
    schemas.LABELED_LOG, "random_sample", "click_yn", "batch_dttm"
)
_SCHEMA = schemas.extend(_VIEW_SCHEMA, hour=INT, salt=LONG, row_hash=LONG, copies=LONG)


class BucketedViews(AtomicTable):
    """Views partitioned by day. New tables use ``buckets`` (default: the shuffle partition count)."""

    def __init__(
        self, spark: SparkSession, name: str, buckets: int | None = None
    ) -> None:
        if spark.catalog.tableExists(name):
            buckets = get_table_layout(spark, name).buckets
        bucketing = {
            "bucket_by": tuple(BUCKET_KEY),
            "buckets": buckets or get_shuffle_partition_count(spark),
        }
        super().__init__(
            spark, name, TableLayout(_SCHEMA, ("stats_dttm",), ("hour",), **bucketing)
        )

    def current(
        self, log_df: DataFrame, hours: Collection[Hour] | None, rules: LabelRules
    ) -> DataFrame:
        """Refresh any stale hours, then return the views for ``hours`` (all hours if ``None``).

        The log is append-only, so a row count over its narrow columns identifies stale hours. Other
        hours in the same day partitions are carried over, because ``log_df`` may not contain them.
        """
        self._require_same_views(rules)
        stored_counts_df = (
            self._of_hours(hours).groupBy("hour").agg(F.sum(COPY_COUNT_COL))
        )
        events_df = (
            log_df
            if hours is None
            else events.filter_events_by_hours(log_df, hours, rules.zone)
        )
        log_counts_df = (
            events.extract_views(events_df, rules.zone).groupBy("hour").count()
        )
        if stale_hour_numbers := {
            number
            for number, _ in set(log_counts_df.collect())
            - set(stored_counts_df.collect())
        }:
            stale_hours = [Hour.from_number(number) for number in stale_hour_numbers]
            refreshed_df = build_salted_views(
                events.filter_events_by_hours(log_df, stale_hours, rules.zone), rules
            )
            day_filter = among("stats_dttm", (hour.day for hour in stale_hours))
            self.replace(
                refreshed_df.unionByName(
                    self.read().filter(day_filter & ~among("hour", stale_hour_numbers))
                )
            )
        return self._of_hours(hours)

    def _of_hours(self, hours: Collection[Hour] | None) -> DataFrame:
        if hours is None:
            return self.read()
        days = (hour.day for hour in hours)
        hour_numbers = (hour.number for hour in hours)
        return self.read().filter(
            among("stats_dttm", days) & among("hour", hour_numbers)
        )

    def _require_same_views(self, rules: LabelRules) -> None:
        requested_settings = (
            f"zone {rules.zone}, unquote_browser {rules.unquote_browser}"
        )
        stored_settings = self.notes().get("views")
        if stored_settings is None:
            self.note({"views": requested_settings})
        elif stored_settings != requested_settings:
            raise ValueError(
                f"{self.name} holds views for {stored_settings}, not for {requested_settings}"
            )
