"""Look up the region of an IP address in a table of IP ranges, using only equi-joins.

Each range is split into aligned blocks of 1, 16, 256, ... addresses, at most 30 of each size. An
address falls in exactly one block of each size, regardless of range width or overlap. Wide blocks
are reduced to one best match for each of the 65,536 /16 networks, which is small enough to
broadcast. Narrow blocks are grouped by /24 network, at most 274 per network. As a result, the
addresses are shuffled at most once, regardless of the number of ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
)

from clickprep.functions.addresses import ipv4_number
from clickprep.functions.hashing import hash_columns
from clickprep.operators.copies import get_shuffle_partition_count
from clickprep.operators.joins import split_lookup

IP_RANGE_CODE_TYPE = "IP_RANGE"

_BLOCK_FANOUT = 16
_BLOCK_SIZES = [_BLOCK_FANOUT**exponent for exponent in range(8)]
_WIDE_NETWORK_SIZE = 1 << 16
_NARROW_NETWORK_SIZE = 1 << 8


def parse_ip_ranges(codes: DataFrame) -> DataFrame:
    """Parse the code dictionary's valid IP ranges into ``first``, ``last`` and ``region``."""
    bounds = split("code_id", "-")
    range_codes = codes.filter(
        (col("code_tp_id") == IP_RANGE_CODE_TYPE) & (F.size(bounds) == 2)
    )
    ranges = range_codes.select(
        ipv4_number(get(bounds, 0)).alias("first"),
        ipv4_number(get(bounds, 1)).alias("last"),
        col("code_val").alias("region"),
    )
    return ranges.filter(col("region").isNotNull() & (col("first") <= col("last")))


def with_region(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the ``region`` for each ``ip_number``, or null. No rows are dropped or duplicated.

    If ranges overlap, the narrowest takes precedence, with ties broken by ascending region name.
    """
    # Repartition first: the ranges are often one small file, but each explodes into dozens of blocks.
    repartitioned_df = ranges.repartition(
        get_shuffle_partition_count(ranges.sparkSession)
    )
    wide_df, narrow_df = split_lookup(
        _build_network_lookup(_split_ranges_into_blocks(repartitioned_df)),
        col("is_wide"),
    )
    lookups_by_size = {
        _WIDE_NETWORK_SIZE: wide_df.select("network", "winner"),
        _NARROW_NETWORK_SIZE: narrow_df.select("network", "blocks"),
    }

    # Salt null addresses with negative keys that never match, to avoid skew on a null join key.
    salted_key = -1 - shiftrightunsigned(hash_columns(df.columns), 2)
    joined_df, address = df, col("ip_number")
    for size, lookup_df in lookups_by_size.items():
        keyed_df = joined_df.withColumn(
            "network", coalesce(address - address % size, salted_key)
        )
        joined_df = keyed_df.join(lookup_df, "network", "left")
    matching_blocks = F.filter(
        "blocks", lambda block: address - address % block["size"] == block["start"]
    )
    best_match = least("winner", array_min(matching_blocks["winner"]))
    return joined_df.select(*df.columns, best_match["region"].alias("region"))


def _build_network_lookup(blocks: DataFrame) -> DataFrame:
    """Group by network address: the best match (``winner``) per /16 and the ``blocks`` per /24."""
    start = col("start")
    is_wide = col("size") >= _WIDE_NETWORK_SIZE
    network_size = when(is_wide, _WIDE_NETWORK_SIZE).otherwise(_NARROW_NETWORK_SIZE)
    overlapping_networks = sequence(
        start - start % network_size, start + col("size") - 1, network_size
    )
    narrow_blocks = collect_list(when(~is_wide, struct("start", "size", "winner")))
    return (
        blocks.withColumn("network", explode(overlapping_networks))
        .groupBy(is_wide.alias("is_wide"), "network")
        .agg(narrow_blocks.alias("blocks"), F.min("winner").alias("winner"))
    )


def _split_ranges_into_blocks(ranges: DataFrame) -> DataFrame:
    """Split ranges into aligned blocks, keeping each block's narrowest range as ``winner``."""
    first, last, size, start = (
        col(name) for name in ("first", "last", "size", "start")
    )

    def is_within_range(block_size: Column) -> Column:
        aligned_start = start - start % block_size
        return (aligned_start >= first) & (aligned_start + block_size - 1 <= last)

    # A block is needed only if its parent block extends beyond the range, which is possible only
    # for the parent blocks at either end of the range.
    parent_size = size * _BLOCK_FANOUT
    boundary_parents = array_distinct(
        array(first - first % parent_size, last - last % parent_size)
    )
    blocks_df = (
        ranges.withColumn("size", explode(lit(_BLOCK_SIZES).cast("array<long>")))
        .filter(size <= last - first + 1)
        .withColumn("end", explode(boundary_parents))
        .withColumn(
            "start", explode(sequence("end", col("end") + parent_size - 1, size))
        )
        .filter(
            is_within_range(size)
            & (~is_within_range(parent_size) | (size == _BLOCK_SIZES[-1]))
        )
    )
    best_match = F.min(struct((last - first).alias("range_width"), "region"))
    return blocks_df.groupBy("start", "size").agg(best_match.alias("winner"))
