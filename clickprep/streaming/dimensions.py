"""Dimension caching for long-running jobs that span snapshot refreshes."""

from pyspark.sql import SparkSession

from clickprep.operators.enrichment import DimensionLookups
from clickprep.plans.dimensions import (
    TRAINING_DIMENSIONS,
    get_snapshot_table,
    load_snapshot_dimensions,
)


class DimensionCache:
    """Cache of the latest snapshots, reloaded only when a refresh publishes a new load hour."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark, self._database = spark, database
        self._tables = [
            get_snapshot_table(spark, database, name) for name in TRAINING_DIMENSIONS
        ]
        self._stamps: list[str | None] = []
        self._dimensions: DimensionLookups | None = None

    def get(self) -> DimensionLookups:
        latest_versions = [table.newest_stamp() for table in self._tables]
        if latest_versions != self._stamps:
            self._dimensions = load_snapshot_dimensions(self._spark, self._database)
            self._stamps = latest_versions
        return self._dimensions
