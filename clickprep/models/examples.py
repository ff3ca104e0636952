"""A training set that is materialized once and reused across fits and evaluations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickprep.functions.local_time import among
from clickprep.operators.encoding import STANDARD_LAYOUT, FeatureLayout
from clickprep.session import materialize


@dataclass(frozen=True)
class WeightedExamples:
    """Labeled feature vectors deduplicated per day, with the duplicate count as ``weight``.

    Weighting leaves fits and metrics unchanged, but each optimizer iteration reads fewer rows. The
    DataFrame is checkpointed, so losing an executor does not recompute it from the labeled log.
    """

    frame: DataFrame
    layout: FeatureLayout
    counts: Mapping[tuple[int, int], int]

    @classmethod
    def of(
        cls, training_df: DataFrame, layout: FeatureLayout = STANDARD_LAYOUT
    ) -> WeightedExamples:
        grouped = training_df.groupBy("stats_dttm", "features", "label")
        weighted_df = materialize(grouped.agg(F.count("*").alias("weight")))
        daily_counts = (
            weighted_df.groupBy("stats_dttm", "label").sum("weight").collect()
        )
        return cls(
            weighted_df,
            layout,
            {(day, label): count for day, label, count in daily_counts},
        )

    @property
    def days(self) -> list[int]:
        return sorted({day for day, _ in self.counts})

    @property
    def rows(self) -> int:
        return sum(self.counts.values())

    @property
    def positives(self) -> int:
        return sum(count for (_, label), count in self.counts.items() if label == 1)

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.positives < self.rows

    def on_days(self, predicate: Callable[[int], bool]) -> WeightedExamples:
        counts = {
            (day, label): count
            for (day, label), count in self.counts.items()
            if predicate(day)
        }
        filtered_df = self.frame.filter(among("stats_dttm", (day for day, _ in counts)))
        return WeightedExamples(filtered_df, self.layout, counts)

    def split_after(
        self, last_training_day: int
    ) -> tuple[WeightedExamples, WeightedExamples]:
        """Return a train/test split that holds out the days after ``last_training_day``."""
        return (
            self.on_days(lambda day: day <= last_training_day),
            self.on_days(lambda day: day > last_training_day),
        )
