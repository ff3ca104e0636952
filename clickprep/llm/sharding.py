"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots of a prime-sized lookup table. In round-robin order,
each shard claims the next free slot in its permutation. Slot counts differ by at most one between
shards, and adding or removing a shard moves few documents among the others. The table depends only
on the shard names, so it is broadcast and shard assignment needs no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, when, xxhash64

from clickprep.llm import corpus
from clickprep.session import job_settings

TABLE_SIZE = 65_537
# Caps the size of the broadcast table while still allowing 100 slots each for 10,000 shards.
_MAX_TABLE_SIZE = 1 << 20


def shard_names(count: int) -> list[str]:
    return [f"shard-{shard_index:05d}" for shard_index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``."""
    if not 2 <= size <= _MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table size must be a prime up to {_MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"give 1 to {size} different shard names")

    table: list = [None] * size
    permutations = {shard: _slot_permutation(shard, size) for shard in sorted(shards)}
    for shard in islice(cycle(permutations), size):
        table[next(slot for slot in permutations[shard] if table[slot] is None)] = shard
    return table


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Yield every slot exactly once. This relies on any step being coprime to the prime size."""
    offset = xxhash.xxh64_intdigest(shard.encode(), seed=0) % size
    step = xxhash.xxh64_intdigest(shard.encode(), seed=1) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))


def assign_shards(
    docs: DataFrame, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Add a ``shard`` column to the documents, replacing any existing column of that name.

    The slot is a hash of ``doc_id``, so editing a document's text does not change its shard, and
    neither a hot source nor heavily duplicated text causes skew. Rows with the same id go to the
    same shard. Rows with a null id are assigned by a hash of their text.
    """
    lookup_table = pa.table(
        {"slot": range(size), "shard": build_lookup_table(shards, size)}
    )
    shard_key = when(corpus.doc_id().isNull(), xxhash64(corpus.text())).otherwise(
        xxhash64(corpus.doc_id())
    )
    keyed_df = docs.drop("shard").select(
        pmod(shard_key, size).alias("slot"), corpus.row_as_struct()
    )
    lookup_df = broadcast(docs.sparkSession.createDataFrame(lookup_table))
    return keyed_df.join(lookup_df, "slot").select("row.*", "shard")


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new ``folder`` and return the written data.

    Each non-empty shard becomes a Parquet partition. Large shards are written by multiple tasks.
    """
    with job_settings(sharded_df.sparkSession):
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
