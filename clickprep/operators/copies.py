"""Collapse duplicate rows into one row with a count, and expand them again.

Duplicates are common: the log has no event id, bots repeat the same event, and labeling emits a
view once per matching click. Carrying a count avoids shuffling those duplicates. The pair
``(row_hash, copy)`` then uniquely identifies each copy, regardless of input order or partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from clickprep.functions.hashing import hash_columns

ROW_HASH_COL = "row_hash"
COPY_COUNT_COL = "copies"
COPY_INDEX_COL = "copy"

# Maximum number of copies of a row generated from a single block.
_COPY_BLOCK_SIZE = 10_000


def collapse(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``row_hash`` and the number of occurrences as ``copies``."""
    counted_df = rows.groupBy(rows.columns).agg(F.count("*").alias(COPY_COUNT_COL))
    return counted_df.withColumn(ROW_HASH_COL, hash_columns(rows.columns))


def repeat(
    counted_df: DataFrame, count: str = COPY_COUNT_COL, index: str = COPY_INDEX_COL
) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 0 in the new column ``index``.

    To avoid skew, rows with very large counts are first split into blocks and repartitioned. Other
    rows are not shuffled. ``counted_df`` is scanned twice.
    """
    num_copies = col(count).cast("long")
    unskewed_df = counted_df.filter(num_copies.between(1, _COPY_BLOCK_SIZE)).withColumn(
        "_first", lit(0).cast("long")
    )
    skewed_df = (
        counted_df.filter(num_copies > _COPY_BLOCK_SIZE)
        .withColumn(
            "_first", explode(sequence(lit(0), num_copies - 1, lit(_COPY_BLOCK_SIZE)))
        )
        .repartition(get_shuffle_partition_count(counted_df.sparkSession))
    )
    last_index = least(col("_first") + _COPY_BLOCK_SIZE, num_copies) - 1
    exploded_df = unskewed_df.unionByName(skewed_df).withColumn(
        index, explode(sequence("_first", last_index))
    )
    return exploded_df.drop("_first")


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return a fixed partition count for small, compute-heavy shuffles that AQE must not coalesce."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)
