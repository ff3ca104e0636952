"""Repartition rows before a write so that each task's sort stays bounded as the table grows."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, pmod, spark_partition_id

# Row count of each partition, keyed by its partition column values.
PartitionSizes = Mapping[tuple, int]

WRITE_SETTINGS = {
    # Avoid splitting a partition that fits in one file.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "48m",
    # Wide rows are about twenty times larger in memory than in Parquet.
    "spark.sql.files.maxPartitionBytes": "16m",
}

# The most rows a task may sort without repartitioning, as a multiple of the rows per file.
_FILES_PER_READER = 4


def repartition_into_chunks(
    df: DataFrame,
    partition_cols: Sequence[str],
    file_rows: int,
    known_sizes: PartitionSizes | None = None,
) -> DataFrame:
    """Split each partition into chunks of up to roughly ``file_rows`` rows, with one task per chunk.

    Chunks are assigned to tasks explicitly, because with hash partitioning the number of chunks
    per task would depend on the session's settings. Unless ``known_sizes`` is given, an extra scan
    counts the rows in each partition.
    """
    if known_sizes is None:
        sizes = df.groupBy(_path(partition_cols)).count().collect()
    else:
        sizes = [
            ("/".join(map(str, partition)), size)
            for partition, size in known_sizes.items()
        ]
    if sum(size for _, size in sizes) <= file_rows:
        return df.hint("rebalance", *partition_cols)
    assignments, num_tasks = [], 0
    for path, size in sizes:
        num_chunks = math.ceil(size / file_rows)
        assignments.append({"_path": path, "_first": num_tasks, "_pieces": num_chunks})
        num_tasks += num_chunks
    assignments_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    joined_df = df.join(
        broadcast(assignments_df), _path(partition_cols) == col("_path"), "left"
    )
    # Adding the input partition ID spreads duplicate rows from different tasks across chunks.
    # The salt does not depend on row order, so it is deterministic across task retries.
    salt = F.hash(*df.columns).cast("long") + spark_partition_id()
    task_id = col("_first") + pmod(salt, "_pieces")
    return joined_df.repartitionById(num_tasks, task_id.cast("int")).select(df.columns)


def repartition_small_partitions(
    df: DataFrame, partition_cols: Sequence[str], file_rows: int
) -> DataFrame:
    """Rebalance partitions of at most ``file_rows`` rows, and leave larger ones unshuffled.

    Falls back to :func:`repartition_into_chunks` if a task that reads a large partition has too
    many rows to sort.
    """
    group_cols = [
        _path(partition_cols).alias("path"),
        spark_partition_id().alias("reader"),
    ]
    counts_df = df.select(group_cols).groupBy("path", "reader").count()
    large_partitions = (
        counts_df.withColumn("read", F.sum("count").over(Window.partitionBy("reader")))
        .groupBy("path")
        .agg(F.sum("count").alias("size"), F.max("read").alias("most_read"))
        .filter(col("size") > file_rows)
        .collect()
    )
    if any(
        partition.most_read > _FILES_PER_READER * file_rows
        for partition in large_partitions
    ):
        return repartition_into_chunks(df, partition_cols, file_rows)
    is_large = _path(partition_cols).isin(
        [partition.path for partition in large_partitions]
    )
    return df.filter(is_large).union(
        df.filter(~is_large).hint("rebalance", *partition_cols)
    )


def _path(partition_cols: Sequence[str]) -> Column:
    """Concatenate a row's partition values into a single non-null string."""
    return concat_ws("/", *partition_cols)
