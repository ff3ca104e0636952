"""Join helpers for large, skewed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from clickprep.operators.copies import (
    COPY_INDEX_COL,
    ROW_HASH_COL,
    collapse,
    repeat,
    get_shuffle_partition_count,
)
from clickprep.session import materialize_measured

BROADCAST_THRESHOLD_KEY = "spark.clickprep.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

# Hash table overhead per row, excluding variable-length data: a header and a padded word per column.
_BYTES_PER_ROW = 32
_BYTES_PER_COLUMN = 12

# Target number of rows from each side in one tile of a hot key's cross product.
_TILE_ROWS = 128


def lookup(frame: DataFrame) -> DataFrame:
    """Materialize ``frame``, estimate its size, and add a broadcast hint only if it is small.

    Spark cannot estimate the size of a join or an aggregate, so without a hint it would shuffle the
    log before discovering that the other side is tiny. Above the threshold, a regular shuffle join
    is used. The checkpoint matters there too: adaptive query execution (AQE) splits a skewed key
    only when there is no aggregate between the shuffle and the join.
    """
    return build_lookup_with_metrics(frame)[0]


def build_lookup_with_metrics(
    frame: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`lookup`, but also compute aggregate metrics in the same pass."""
    materialized_df, metrics = materialize_measured(
        frame, _bytes=F.sum(_estimate_row_bytes(frame)), **metric_exprs
    )
    return _apply_join_hint(materialized_df, metrics.pop("_bytes")), metrics


def split_lookup(frame: DataFrame, condition: Column) -> list[DataFrame]:
    """Build two lookups in one pass: rows where ``condition`` is true, and where it is false."""
    predicates = {"meeting": condition, "others": ~condition}
    row_bytes = _estimate_row_bytes(frame)
    size_aggs = {
        name: F.sum(when(predicate, row_bytes))
        for name, predicate in predicates.items()
    }
    materialized_df, metrics = materialize_measured(frame, **size_aggs)
    return [
        _apply_join_hint(materialized_df.filter(predicate), metrics[name])
        for name, predicate in predicates.items()
    ]


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Like :func:`lookup`, but for a DataFrame that is already materialized."""
    return _apply_join_hint(
        materialized_df,
        materialized_df.agg(F.sum(_estimate_row_bytes(materialized_df))).first()[0],
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    A small input can then produce a very large output, which AQE cannot detect because it only
    considers input size. Rows are therefore counted per key on both sides, and each hot key's cross
    product is salted into a grid of tiles that are distributed across the cluster.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(keys).agg(
        count_if("is_left").alias("_down"), count_if(~col("is_left")).alias("_across")
    )
    is_hot = col("_down").cast("double") * col("_across") > _TILE_ROWS**2
    hot_keys, metrics = build_lookup_with_metrics(
        key_counts.filter(is_hot), keys=count("*")
    )
    if metrics["keys"] == 0:
        return left.join(right, keys)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Index duplicate rows, since hashing alone would give them all the same salt.
        indexed_df = repeat(collapse(df.join(hot_keys, keys)))
        salt = pmod(
            xxhash64(ROW_HASH_COL, COPY_INDEX_COL), ceil(col(salt_col) / _TILE_ROWS)
        )
        replica_id = explode(sequence(lit(0), ceil(col(replica_col) / _TILE_ROWS) - 1))
        salted_df = indexed_df.select(
            *df.columns, salt.alias(salt_col), replica_id.alias(replica_col)
        )
        return salted_df.repartition(
            get_shuffle_partition_count(df.sparkSession), *keys, "_down", "_across"
        )

    skewed_df = salt_and_replicate(left, "_down", "_across").join(
        salt_and_replicate(right, "_across", "_down"), [*keys, "_down", "_across"]
    )
    non_skewed_df = left.join(hot_keys, keys, "left_anti").join(
        right.join(hot_keys, keys, "left_anti"), keys
    )
    return non_skewed_df.unionByName(skewed_df.drop("_down", "_across"))


def _apply_join_hint(frame: DataFrame, size_bytes: int | None) -> DataFrame:
    threshold = int(
        frame.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    # Without the merge hint, Spark could underestimate the size and still broadcast.
    return broadcast(frame) if (size_bytes or 0) <= threshold else frame.hint("merge")


def _estimate_row_bytes(frame: DataFrame) -> Column:
    return _BYTES_PER_ROW + sum(
        _bytes(col(f"`{f.name}`"), f.dataType) for f in frame.schema
    )


def _bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(_BYTES_PER_COLUMN).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return fixed_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, AtomicType):
        return fixed_bytes
    if isinstance(data_type, StructType):
        return fixed_bytes + sum(
            _bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        total_bytes = aggregate(
            value, fixed_bytes, lambda acc, x: acc + _bytes(x, data_type.elementType)
        )
        return coalesce(total_bytes, fixed_bytes)
    raise TypeError(f"cannot bound the size of a {data_type.simpleString()} column")
