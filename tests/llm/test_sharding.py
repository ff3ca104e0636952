from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit, xxhash64

from clickprep.llm import queries
from clickprep.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    expected_per_document,
    with_clashing_columns,
)
from tests.support import to_multiset


def brute_force_lookup_table(shards: list[str], size: int) -> list[str]:
    """Build a Maglev table: shards, sorted by name, take turns probing for their next free slot."""
    table, shards = {}, sorted(shards)
    positions = [
        xxhash.xxh64_intdigest(shard.encode(), seed=0) % size for shard in shards
    ]
    steps = [
        xxhash.xxh64_intdigest(shard.encode(), seed=1) % (size - 1) + 1
        for shard in shards
    ]
    while len(table) < size:
        shard_idx = len(table) % len(shards)
        while positions[shard_idx] in table:
            positions[shard_idx] = (positions[shard_idx] + steps[shard_idx]) % size
        table[positions[shard_idx]] = shards[shard_idx]
    return [table[slot] for slot in range(size)]


def test_document_shards_matches_brute_force(spark, tables):
    table = brute_force_lookup_table(shard_names(64), 65_537)
    assignments = (
        queries.document_shards(spark, tables)
        .select("shard", xxhash64("doc_id"))
        .collect()
    )
    assert build_lookup_table(shard_names(64)) == table
    assert assignments and all(
        shard == table[id_hash % len(table)] for shard, id_hash in assignments
    )


def test_lookup_table_is_balanced_and_order_independent():
    names = shard_names(50)
    table = build_lookup_table(names)
    assert set(Counter(table).values()) == {1310, 1311}
    assert table == build_lookup_table(names[::-1])


def test_removing_shard_reassigns_few_slots_of_other_shards():
    names = shard_names(50)
    before = build_lookup_table(names)
    after = build_lookup_table(names[1:])
    assert sum(
        old not in (new, names[0]) for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [("ab", 9), ("", 7), ("aa", 7), ("abc", 2), ("a", 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(list(shards), size)


def test_document_shards_writes_each_document_once(spark, folder):
    actual = to_multiset(queries.document_shards(spark, folder), "doc_id", "n_bytes")
    assert actual == expected_per_document(folder, lambda text: [len(text.encode())])


def test_assign_shards_distributes_duplicate_texts_without_shuffle(spark):
    docs_df = spark.range(4000).select(
        col("id").alias("doc_id"), lit("the same").alias("text")
    )
    sharded_df = assign_shards(docs_df, shard_names(4), 101)
    table = build_lookup_table(shard_names(4), 101)
    rows = sharded_df.select("shard", xxhash64("doc_id")).collect()
    assert all(shard == table[id_hash % 101] for shard, id_hash in rows)
    assert all(
        850 < count < 1150 for count in Counter(shard for shard, _ in rows).values()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_preserves_columns_and_replaces_existing_shard_column(spark, tmp_path):
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + make_document_rows("abcdefgh"))
    )
    sharded_df = assign_shards(docs_df.withColumn("shard", lit(9)), ["00", "01"])
    written_df = write_shards(sharded_df, str(tmp_path / "corpus"))
    assert written_df.columns == [*docs_df.columns, "shard"]
    assert to_multiset(written_df.drop("shard")) == to_multiset(
        docs_df
    ) and to_multiset(written_df) == to_multiset(sharded_df)
    assert {path.name for path in tmp_path.glob("corpus/shard=*")} == {
        "shard=00",
        "shard=01",
    }
