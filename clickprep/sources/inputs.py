"""Read input tables from Parquet (one file or directory per table) or from multiple systems."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickprep import schemas
from clickprep.hours import Hour
from clickprep.session import resolve_hadoop_path
from clickprep.sources.footers import get_column_bounds


class Source(Protocol):
    """Interface for reading the tables in :data:`clickprep.schemas.INPUT_SCHEMAS` by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read a full table with its declared schema."""

    def read_events(
        self,
        hours: Collection[Hour] | None,
        click_hours: Collection[Hour],
        timezone: str,
    ) -> DataFrame:
        """Read at least the raw events in ``hours`` (all if None) and clicks in ``click_hours``.

        The result is cheap to read repeatedly and returns the same rows each time.
        """

    def bounds(self, name: str, column: str) -> DataFrame:
        """Return one row with a column's ``least`` and ``greatest`` value, avoiding a full scan."""


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_parquet_with_schema(
            self.spark, self.path(name), schemas.INPUT_SCHEMAS[name]
        )

    def read_events(
        self,
        hours: Collection[Hour] | None,
        click_hours: Collection[Hour],
        timezone: str,
    ) -> DataFrame:
        # No filtering is needed here, as each job's filters are pushed down to the files.
        return self.read("ad_log")

    def bounds(self, name: str, column: str) -> DataFrame:
        stored_df = self.read_as_stored(name)
        declared_field = schemas.INPUT_SCHEMAS[name][column]
        schemas.validate_schema(
            stored_df, StructType([declared_field]), self.path(name)
        )
        return get_column_bounds(stored_df, self.path(name), column)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class RoutingSource:
    """Routes each read to the source configured for that table."""

    spark: SparkSession
    sources: Mapping[str, Source]

    def read(self, name: str) -> DataFrame:
        return self._holder(name).read(name)

    def read_events(
        self,
        hours: Collection[Hour] | None,
        click_hours: Collection[Hour],
        timezone: str,
    ) -> DataFrame:
        return self._holder("ad_log").read_events(hours, click_hours, timezone)

    def bounds(self, name: str, column: str) -> DataFrame:
        return self._holder(name).bounds(name, column)

    def _holder(self, name: str) -> Source:
        if name not in self.sources:
            raise ValueError(f"no source is given for the table {name}")
        return self.sources[name]


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with ``schema``, raising on missing columns that Spark would read as null."""
    df = spark.read.schema(schema).parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = file_system.globStatus(hadoop_path)
    version = tuple(
        (status.getModificationTime(), status.getLen()) for status in statuses
    )
    _validate_schema_once(spark, path, schema, version)
    return df


@lru_cache(maxsize=256)
def _validate_schema_once(
    spark: SparkSession, path: str, schema: StructType, version: tuple
) -> None:
    """Validate the schema once per ``version`` of a path, as schema inference runs a Spark job."""
    schemas.validate_schema(spark.read.parquet(path), schema, path)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a single table from a :class:`ParquetFolder`."""
    return ParquetFolder(spark, input_dir).read(name)
