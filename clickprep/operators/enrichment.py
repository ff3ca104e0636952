"""Enrich views with slot and advertiser attributes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickprep.operators.joins import lookup
from clickprep.session import run_concurrently


@dataclass(frozen=True)
class DimensionLookups:
    """The slot and advertiser lookup tables that training and scoring join to every view.

    They are materialized and sized once, so an instance can be reused across joins or batches.
    """

    slots: DataFrame
    advertisers: DataFrame

    @classmethod
    def prepare(cls, geometry: DataFrame, advertisers: DataFrame) -> DimensionLookups:
        return cls(
            *run_concurrently(geometry.sparkSession, lookup, [geometry, advertisers])
        )

    def attach(self, views: DataFrame) -> DataFrame:
        """Inner join views to both lookups, dropping unmatched views. Duplicate slots fan out."""
        return views.join(self.slots, "media_script_no").join(
            self.advertisers, "adver_id"
        )
