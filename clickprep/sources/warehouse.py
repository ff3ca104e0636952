"""Partitioned Parquet tables in Spark's catalog.

Jobs update tables one whole partition at a time. Spark writes new files to a staging directory and
commits them only after every task has succeeded, so a failed job leaves the table unchanged and
the catalog never lists a partially written partition. An :class:`AtomicTable` also avoids in-place
overwrites: new rows go to a new directory, and a single catalog update switches readers to it. Old
rows are removed with ``DROP PARTITION``; the library never deletes table files directly.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType, UserDefinedType

from clickprep import schemas
from clickprep.session import job_settings, make_scratch_path
from clickprep.sources import pieces
from clickprep.sources.pieces import PartitionSizes

logger = logging.getLogger(__name__)

# Partition column values, in partition column order.
Partition = tuple

_TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}")
_OVERWRITE_MODE = "partitionOverwriteMode"
_PROPERTY_PREFIX = "clickprep."

_LOAD_COLUMN = "load_no"
# Load number for rows appended to a partition that does not exist yet, including manual inserts.
_APPEND_LOAD_NO = 0


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and sort order within files.

    ``defaults`` maps columns that a manual insert may omit to their default SQL expressions.
    ``sort_by`` also holds SQL expressions. Filters on them can skip Parquet pages, which hold at
    most ``page_rows`` rows each. ``in_ranges`` range-partitions rows across a partition's files so
    that whole files can be skipped, at the cost of an extra pass over the data. ``bucket_by``
    splits each partition into ``buckets`` files, so joins on those columns avoid shuffling the
    table. With ``file_rows``, rows are counted first and larger partitions are split into chunks of
    about that size, which bounds how much each task reads and sorts.
    """

    schema: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    page_rows: int | None = None
    in_ranges: bool = False
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    file_rows: int | None = None

    @property
    def stored_order(self) -> list[str]:
        """Column names in catalog order, with partition columns last."""
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        return [*data_columns, *self.partition_by]


class PlainTable:
    """A table that is overwritten in place. It is checked if present, and created if absent.

    Spark overwrites a partition by deleting it and then moving the new files in, so a stop between
    the two leaves it empty. That suits tables whose partitions are written once or can be rebuilt.

    A job that only reads passes ``create=False``, so that a wrong name fails instead of being
    taken for an empty input.
    """

    def __init__(
        self, spark: SparkSession, name: str, layout: TableLayout, create: bool = True
    ) -> None:
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a table name")
        self.spark = spark
        self.name = name
        self.layout = layout
        if create and not spark.catalog.tableExists(name):
            self._create()
        else:
            self._check()

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(self.layout.schema.names)

    def partitions(self) -> set[Partition]:
        """Return the committed partitions from the catalog, without scanning any data."""
        return set(self.folders())

    def folders(self) -> dict[Partition, str]:
        """Map each committed partition to its relative directory path."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {self._parse_partition(path): path for (path,) in partition_rows}

    def among(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that matches the given partitions and allows partition pruning."""
        paths = ["/".join(map(str, partition)) for partition in partitions]
        return concat_ws("/", *self.layout.partition_by).isin(paths)

    def notes(self) -> dict[str, str]:
        """Return the table properties set by clickprep jobs, without their key prefix."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in properties
            if key.startswith(_PROPERTY_PREFIX)
        }

    def note(self, properties: Mapping[str, object]) -> None:
        """Set table properties atomically."""
        assignments = [
            f"{_quote_literal(_PROPERTY_PREFIX + key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        ]
        if assignments:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({', '.join(assignments)})"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._write(df, overwrite=False)

    def replace(
        self,
        df: DataFrame,
        scope: Callable[[Partition], bool] | None = None,
        sizes: PartitionSizes | None = None,
    ) -> set[Partition]:
        """Overwrite the partitions present in ``df`` and return them.

        ``scope`` selects the partitions this run is responsible for. Any of them that received no
        rows are dropped afterwards, so a rerun leaves no stale data.
        ``sizes`` optionally gives row counts per partition, avoiding the count for ``file_rows``.
        """
        written_partitions = self._overwrite(df, sizes)
        if scope is not None:
            self.drop_partitions(filter(scope, self.partitions() - written_partitions))
        return written_partitions

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        clauses = [
            self._partition_clause(partition) for partition in sorted(partitions)
        ]
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}"
            )
            logger.info("dropped %d partitions of %s", len(clauses), self.name)

    def add_partitions(self, partitions: Iterable[Partition]) -> None:
        """Register partitions whose files already exist at the default location."""
        if clauses := [self._partition_clause(partition) for partition in partitions]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _overwrite(self, df: DataFrame, sizes: PartitionSizes | None) -> set[Partition]:
        return self._write(df, overwrite=True, sizes=sizes)

    def _write(
        self,
        df: DataFrame,
        overwrite: bool,
        as_read: bool = False,
        sizes: PartitionSizes | None = None,
    ) -> set[Partition]:
        layout, observation = self.layout, Observation()
        schemas.validate_schema(df, layout.schema, f"the input of {self.name}")
        # Include the bucket ID in the sort, or Spark re-sorts by bucket and discards this order.
        bucket_keys = (
            [pmod(F.hash(*layout.bucket_by), layout.buckets)]
            if layout.bucket_by
            else []
        )
        sorted_df = (
            self._dealt_to_files(df.select(layout.stored_order), as_read, sizes)
            .observe(
                observation,
                collect_set(struct(*layout.partition_by)).alias("partitions"),
            )
            .sortWithinPartitions(
                *layout.partition_by, *bucket_keys, *map(expr, layout.sort_by)
            )
        )
        page_settings = (
            {"parquet.page.row.count.limit": str(layout.page_rows)}
            if layout.page_rows
            else {}
        )
        with job_settings(
            df.sparkSession,
            page_settings | (pieces.WRITE_SETTINGS if layout.file_rows else {}),
        ):
            sorted_df.write.insertInto(self.name, overwrite=overwrite)
        written_partitions = {
            tuple(partition) for partition in observation.get["partitions"]
        }
        logger.info("wrote %d partitions of %s", len(written_partitions), self.name)
        return written_partitions

    def _dealt_to_files(
        self, df: DataFrame, as_read: bool, sizes: PartitionSizes | None
    ) -> DataFrame:
        """Repartition ``df`` for writing.

        Unless the table is bucketed, a small partition is written as one file and a skewed one is
        spread across many tasks.
        """
        layout = self.layout
        if layout.bucket_by:
            return df.repartition(layout.buckets, *layout.bucket_by)
        if layout.in_ranges:
            sort_keys = [*layout.partition_by, *map(expr, layout.sort_by)]
            return df.repartitionByRange(*sort_keys, xxhash64(*df.columns))
        partition_columns = list(layout.partition_by)
        if layout.file_rows and as_read:
            return pieces.repartition_small_partitions(
                df, partition_columns, layout.file_rows
            )
        if layout.file_rows:
            return pieces.repartition_into_chunks(
                df, partition_columns, layout.file_rows, sizes
            )
        return df.hint("rebalance", *partition_columns)

    def _create(self, location: str | None = None) -> None:
        """Create the table. With a ``location``, it is external and does not own its files."""
        layout = self.layout
        options = {
            _OVERWRITE_MODE: "dynamic",
            **({"path": location} if location else {}),
        }
        try:
            if any(
                isinstance(column.dataType, UserDefinedType) for column in layout.schema
            ):
                # SQL DDL cannot express user-defined types such as vectors.
                writer = self.spark.range(0).to(layout.schema).write.options(**options)
                writer.partitionBy(*layout.partition_by).saveAsTable(
                    self.name, "parquet", "ignore"
                )
            else:
                self.spark.sql(_build_create_table_sql(self.name, layout, options))
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            raise RuntimeError(
                f"{self.name} has files from an earlier session, and only that session's catalog "
                "knew which of them are complete; keep tables in a lasting catalog, for example "
                "with session_builder(lasting=True)"
            ) from error
        for column, value in layout.defaults.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} ALTER COLUMN {column} SET DEFAULT {value}"
            )
        logger.info("created table %s", self.name)

    def _check(self) -> dict:
        """Validate the existing table against the layout and return its metadata.

        An incompatible table is rejected because an overwrite could delete all of its data.
        """
        table_df = self.spark.table(self.name)
        schemas.validate_schema(table_df, self.layout.schema, f"table {self.name}")
        metadata = _describe_table(self.spark, self.name)
        options = {
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        }
        if (
            table_df.columns != self.layout.stored_order
            or tuple(metadata.get("partition_columns", ())) != self.layout.partition_by
            or options.get(_OVERWRITE_MODE.lower()) != "dynamic"
        ):
            raise ValueError(
                f"table {self.name} must have exactly the columns {self.layout.stored_order}, "
                f"be partitioned by {self.layout.partition_by} "
                f"and have the option {_OVERWRITE_MODE} 'dynamic'"
            )
        return metadata

    def _parse_partition(self, path: str) -> Partition:
        """Parse ``a=1/b=x`` into ``(1, 'x')`` using schema types, so ``'01'`` can stay a string."""
        pairs = (segment.split("=", 1) for segment in path.split("/"))
        return tuple(
            (
                unquote(value)
                if self.layout.schema[name].dataType == schemas.TEXT
                else int(value)
            )
            for name, value in pairs
        )

    def _partition_clause(self, partition: Partition) -> str:
        pairs = zip(self.layout.partition_by, partition)
        return f"PARTITION ({', '.join(f'{name} = {_quote_literal(value)}' for name, value in pairs)})"


class AtomicTable(PlainTable):
    """A table whose partitions are each replaced atomically, even if the writer crashes.

    The files are owned by the backing table ``<name>_loads``, where every write (a *load*) adds new
    partitions. This table only references each partition's current load, and can be queried with
    plain SQL. Unreferenced loads are dropped from the backing table, which deletes their files.
    ``keep_superseded`` defers that cleanup until :meth:`sweep`, so running queries can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        create: bool = True,
        keep_superseded: bool = False,
    ) -> None:
        self._keep_superseded = keep_superseded
        super().__init__(spark, name, layout, create)

    def append(self, df: DataFrame) -> None:
        # Clean up first, or dropped rows still on disk would reappear when their directory is reused.
        if any(load[0] == _APPEND_LOAD_NO for load in self._loads.partitions()):
            self.sweep()
        super().append(df)

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        if partitions_to_drop := set(partitions):
            loads = self._all_loads(self.partitions() & partitions_to_drop)
            super().drop_partitions(partitions_to_drop)
            self._retire({load for load in loads if load[1:] in partitions_to_drop})

    def sweep(self) -> None:
        """Drop unreferenced loads, whether retained on purpose or orphaned by an interrupted run."""
        existing_partitions = self.partitions()
        loads = self._loads.partitions()
        load_counts = Counter(load[1:] for load in loads)
        referenced_loads = {
            load
            for load in loads
            if load[1:] in existing_partitions
            and (load_counts[load[1:]] == 1 or self._points_at(load))
        }
        self._loads.drop_partitions(loads - referenced_loads)

    def _overwrite(self, df: DataFrame, sizes: PartitionSizes | None) -> set[Partition]:
        existing_partitions = self.partitions()
        previous_loads = self._all_loads(existing_partitions)
        load_no = time.time_ns() // 1000
        sizes = sizes and {
            (load_no, *partition): size for partition, size in sizes.items()
        }
        new_loads = self._loads.replace(
            df.withColumn(_LOAD_COLUMN, lit(load_no)), sizes=sizes
        )
        load_paths = self._loads.folders()
        locations = {
            load[1:]: f"LOCATION {_quote_literal(self._root + load_paths[load])}"
            for load in new_loads
        }

        for partition in sorted(locations.keys() & existing_partitions):
            clause = self._partition_clause(partition)
            self.spark.sql(
                f"ALTER TABLE {self.name} {clause} SET {locations[partition]}"
            )
        if new_partitions := locations.keys() - existing_partitions:
            clauses = (
                f"{self._partition_clause(partition)} {locations[partition]}"
                for partition in new_partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(clauses)}")
        self._retire({load for load in previous_loads if load[1:] in locations})
        return set(locations)

    def _all_loads(self, partitions: set[Partition]) -> set[Partition]:
        """Register loads for any ``partitions`` created by an append, then return all loads."""
        registered_loads = self._loads.partitions()
        append_loads = {
            (_APPEND_LOAD_NO, *partition)
            for partition in partitions - {load[1:] for load in registered_loads}
        }
        self._loads.add_partitions(append_loads)
        return registered_loads | append_loads

    def _retire(self, loads: set[Partition]) -> None:
        if not self._keep_superseded:
            self._loads.drop_partitions(loads)

    def _points_at(self, load: Partition) -> bool:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} {self._partition_clause(load[1:])}"
        )
        location = next(
            value for key, value, _ in metadata_df.collect() if key == "Location"
        )
        return f"/{_LOAD_COLUMN}={load[0]}/" in location

    def _open_loads(self, create: bool) -> None:
        loads_layout = replace(
            self.layout,
            schema=schemas.extend(self.layout.schema, **{_LOAD_COLUMN: schemas.LONG}),
            partition_by=(_LOAD_COLUMN, *self.layout.partition_by),
            defaults={},
        )
        self._loads = PlainTable(
            self.spark, get_loads_table_name(self.name), loads_layout, create
        )

    def _create(self) -> None:
        self._open_loads(create=True)
        self._root = f"{_describe_table(self.spark, self._loads.name)['location']}/"
        super()._create(f"{self._root}{_LOAD_COLUMN}={_APPEND_LOAD_NO}")

    def _check(self) -> None:
        self._root, separator, suffix = (
            super()._check()["location"].rpartition(_LOAD_COLUMN)
        )
        if not separator or suffix != f"={_APPEND_LOAD_NO}":
            raise ValueError(
                f"{self.name} is overwritten in place; copy its rows into a new table"
            )
        self._open_loads(create=False)


def get_loads_table_name(name: str) -> str:
    """Return the name of the backing table that owns the files of an :class:`AtomicTable`."""
    return f"{name}_loads"


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def _build_create_table_sql(
    name: str, layout: TableLayout, options: Mapping[str, str]
) -> str:
    options_sql = ", ".join(
        f"{key} {_quote_literal(value)}" for key, value in options.items()
    )
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(layout.bucket_by)}) INTO {layout.buckets} BUCKETS"
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({layout.schema.toNullable().toDDL()}) "
        f"USING parquet OPTIONS ({options_sql}) PARTITIONED BY ({', '.join(layout.partition_by)}) "
        f"{bucket_clause if layout.bucket_by else ''}"
    )


def _quote_literal(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def get_table_layout(spark: SparkSession, name: str) -> TableLayout:
    """Read an existing table's schema, partitioning and bucketing from the catalog."""
    metadata = _describe_table(spark, name)
    return TableLayout(
        spark.table(name).schema,
        tuple(metadata.get("partition_columns", ())),
        bucket_by=tuple(metadata.get("bucket_columns", ())),
        buckets=metadata.get("num_buckets", 0),
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory, for runs that must not touch real tables."""
    name = f"clickprep_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION '{make_scratch_path(spark, 'warehouse')}'"
    )
    return name


def make_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Qualify ``name`` with a new database from :func:`create_scratch_database`.

    The table itself is not created.
    """
    return f"{create_scratch_database(spark)}.{name}"
