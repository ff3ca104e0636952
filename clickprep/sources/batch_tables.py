"""Tables written in micro-batches by a single stream, with support for compaction and retention.

Each logical partition (a *unit*, such as a day or an hour) has one subpartition (a *part*) per
micro-batch. Compaction writes a new part that supersedes all parts of its unit up to its own batch
ID. The new part is registered in the catalog only once it is complete, and from then on readers
skip the superseded parts. A run can therefore fail at any point without losing or duplicating rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from clickprep.operators.joins import lookup
from clickprep.schemas import INT, LONG, extend, drop_fields
from clickprep.sources import layouts
from clickprep.sources.warehouse import (
    TableLayout,
    Partition,
    PlainTable,
    AtomicTable,
    get_loads_table_name,
    get_table_layout,
)

# The latest batch ID in a part, and the number of times its rows have been compacted.
PART_COLUMNS = ("batch_id", "merges")

# A logical partition key: the values of the partition columns that precede PART_COLUMNS.
Unit = tuple

# The local property through which Spark exposes the streaming query ID to a batch handler. The ID
# is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class BatchTable(PlainTable):
    """A table with the given ``layout`` whose partitions are subpartitioned by micro-batch."""

    def __init__(
        self, spark: SparkSession, name: str, layout: TableLayout, create: bool = True
    ) -> None:
        self._unit_columns = layout.partition_by
        schema = extend(layout.schema, batch_id=LONG, merges=INT)
        physical_layout = replace(
            layout, schema=schema, partition_by=(*layout.partition_by, *PART_COLUMNS)
        )
        super().__init__(spark, name, physical_layout, create)

    def read(self) -> DataFrame:
        df = super().read()
        superseded = self._superseded()
        return df.filter(~self.among(superseded)) if superseded else df

    def store(self, df: DataFrame, batch_id: int) -> set[Unit]:
        """Write a micro-batch idempotently and return the logical partitions it affects.

        A partition with more rows than the layout's ``file_rows`` is written without a shuffle,
        unless one of its input tasks holds too many rows. Compaction later evens out file sizes.
        """
        if batch_id > int(claim_table_for_stream(self).get("last_batch", -1)):
            part_columns = {"batch_id": lit(batch_id).cast("long"), "merges": lit(0)}
            self._write(df.withColumns(part_columns), overwrite=True, as_read=True)
            self.note({"last_batch": batch_id})
        return {part[:-2] for part in self.partitions() if part[-2] == batch_id}

    def merge_crowded(
        self,
        max_parts: int,
        aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact units with more than ``max_parts`` parts, applying ``aggregate_fn`` if given."""
        parts_by_unit = self._finished_parts()
        to_compact = {
            unit: parts
            for unit, parts in parts_by_unit.items()
            if len(parts) > max_parts
        }
        self._merge(to_compact, aggregate_fn or (lambda df: df))

    def maintain(self, is_expired: Column) -> None:
        """Compact each unit into one part and delete expired rows. Stop the stream first.

        Units that already have a single part and no expired rows are not rewritten.
        """
        self.drop_partitions(self._superseded())
        parts_by_unit = self._finished_parts()
        grouped = self._rows_of(parts_by_unit.values()).groupBy(*self._unit_columns)
        ratio_rows = grouped.agg(count_if(is_expired) / count("*")).collect()
        expired_ratios = {tuple(unit): ratio for *unit, ratio in ratio_rows}
        self.drop_partitions(
            part
            for unit in expired_ratios
            if expired_ratios[unit] == 1
            for part in parts_by_unit[unit]
        )
        to_compact = [
            unit
            for unit, ratio in expired_ratios.items()
            if ratio < 1 and (ratio or parts_by_unit[unit][1:])
        ]
        self._merge(
            {unit: parts_by_unit[unit] for unit in to_compact},
            lambda df: df.filter(~is_expired),
        )

    def _merge(
        self,
        parts_by_unit: dict[Unit, list[Partition]],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        if parts_by_unit:
            latest_parts = [parts[-1] for parts in parts_by_unit.values()]
            target_parts_df = self.spark.createDataFrame(
                [(*part[:-1], part[-1] + 1) for part in latest_parts],
                super().read().select(*self.layout.partition_by).schema,
            )
            compacted_df = transform_fn(
                self._rows_of(parts_by_unit.values()).drop(*PART_COLUMNS)
            )
            self.replace(
                compacted_df.join(lookup(target_parts_df), list(self._unit_columns))
            )
        self.drop_partitions(self._superseded())

    def _rows_of(self, part_groups: Iterable[list[Partition]]) -> DataFrame:
        return (
            super()
            .read()
            .filter(self.among(part for parts in part_groups for part in parts))
        )

    def _superseded(self) -> set[Partition]:
        parts = sorted(self.partitions())
        latest_compacted = {part[:-2]: part for part in parts if part[-1] > 0}
        return {part for part in parts if part < latest_compacted.get(part[:-2], part)}

    def _finished_parts(self) -> dict[Unit, list[Partition]]:
        """Return each unit's active parts, oldest first, excluding any uncommitted batch."""
        last_batch_id = int(self.notes().get("last_batch", -1))
        parts_by_unit = defaultdict(list)
        for part in sorted(self.partitions() - self._superseded()):
            if part[-2] <= last_batch_id:
                parts_by_unit[part[:-2]].append(part)
        return parts_by_unit


def claim_table_for_stream(table: PlainTable) -> dict[str, str]:
    """Claim the table for the current streaming query and return the table's metadata.

    The first query to write owns the table. Any other query raises ``ValueError``, because it
    would restart its batch IDs and counts from 0.
    """
    metadata = table.notes()
    query_id = table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY) or ""
    if "stream" not in metadata:
        table.note({"stream": query_id})
    elif metadata["stream"] != query_id:
        raise ValueError(
            f"{table.name} holds another checkpoint's batches, which would be lost"
        )
    return metadata


def open_table(spark: SparkSession, name: str) -> PlainTable:
    """Open an existing warehouse table, whether it is written by a batch job or a stream."""
    layout = get_table_layout(spark, name)
    is_streaming = layout.partition_by[-2:] == PART_COLUMNS
    if is_streaming:
        layout = TableLayout(
            drop_fields(layout.schema, *PART_COLUMNS), layout.partition_by[:-2]
        )
    # The catalog does not record the sort order within files, so recover it from known layouts.
    for sorted_layout in (layouts.RAW_ARCHIVE, layouts.LABELED_LOG):
        if layout.stored_order == sorted_layout.stored_order:
            layout = sorted_layout
    if is_streaming:
        return BatchTable(spark, name, layout, create=False)
    has_loads_table = spark.catalog.tableExists(get_loads_table_name(name))
    return (AtomicTable if has_loads_table else PlainTable)(
        spark, name, layout, create=False
    )
