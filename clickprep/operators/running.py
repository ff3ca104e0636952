"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def with_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    coarse_order: Sequence[Column],
    fine_order: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``amount`` over the preceding rows in the same group.

    Rows are ordered by ``coarse_order`` and then by ``fine_order``. A plain window would sort a
    whole group in one task. Instead, each value of ``coarse_order`` forms a segment that is sorted
    independently, and the group-level window processes only one subtotal per segment.

    The group columns must not be null. ``df`` is read twice, so materialize it first.
    """
    segmented = df.withColumns({"_stretch": struct(*coarse_order), "_amount": amount})
    segment_key = [*group_cols, "_stretch"]

    def exclusive_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(cumulative_window) - col("_amount")

    offsets = (
        segmented.groupBy(segment_key)
        .agg(F.sum("_amount").alias("_amount"))
        .select(*segment_key, exclusive_sum(group_cols, ["_stretch"]).alias("_offset"))
    )
    running_sum = col("_offset") + exclusive_sum(segment_key, fine_order)
    return segmented.join(offsets, segment_key).select(
        *df.columns, running_sum.alias(output_col)
    )
