"""Dimension tables that store full snapshots of their source, partitioned by load hour."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickprep import schemas
from clickprep.sources.warehouse import TableLayout, AtomicTable

LOAD_HOUR_COLUMN = "stats_dttm"


class SnapshotTable(AtomicTable):
    """A table with one partition per load hour. Use :meth:`newest` to read a single snapshot."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, create: bool = True
    ) -> None:
        super().__init__(
            spark,
            name,
            TableLayout(
                build_snapshot_schema(schema), partition_by=(LOAD_HOUR_COLUMN,)
            ),
            create,
        )

    def newest_stamp(self) -> str | None:
        """Return the latest load hour, regardless of write order, or None if the table is empty."""
        return max(
            (load_hour for (load_hour,) in self.partitions()), key=int, default=None
        )

    def newest(self) -> DataFrame:
        return self.read().filter(col(LOAD_HOUR_COLUMN) == self.newest_stamp())

    def add(self, df: DataFrame, load_hour: str) -> None:
        """Add a snapshot, overwriting only an existing snapshot with the same load hour."""
        self.replace(
            with_load_hour(df, load_hour),
            scope=lambda partition: partition == (load_hour,),
        )

    def prune(self) -> None:
        """Drop all but the latest snapshot. Keys that exist only in older snapshots are lost."""
        self.drop_partitions(self.partitions() - {(self.newest_stamp(),)})

    def publish(self, df: DataFrame, load_hour: str) -> None:
        """Write a snapshot, then drop the snapshots it supersedes once the write is complete.

        An empty snapshot also supersedes earlier ones.
        """
        self.replace(
            with_load_hour(df, load_hour),
            scope=lambda partition: partition <= (load_hour,),
        )
        self.prune()


def build_snapshot_schema(schema: StructType) -> StructType:
    return StructType([*schemas.columns(stats_dttm=schemas.TEXT), *schema])


def with_load_hour(df: DataFrame, load_hour: str) -> DataFrame:
    if not re.fullmatch("[0-9]{10}", load_hour):
        raise ValueError(f"a load hour is written YYYYMMDDHH, not {load_hour!r}")
    return df.withColumn(LOAD_HOUR_COLUMN, lit(load_hour))
