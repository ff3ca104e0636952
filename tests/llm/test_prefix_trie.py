"""All conversations in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm import centroids
from clickprep.llm.prefix_trie import prefix_trie
from tests.llm.support import with_clashing_columns
from tests.support import configured

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_ends ends_sha256 "
    "n_children n_leaves n_chars saved_chars"
).split()


def make_turns_table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_turns_df(spark, rows):
    return spark.createDataFrame(make_turns_table(rows)).repartition(3)


def brute_force_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build an in-memory trie of the conversations and aggregate its node statistics bottom-up."""
    all_nodes = [
        {"parent": None, "depth": 0, "chars": 0, "members": [], "ends": [], "next": {}}
    ]
    for conv_id, turns in sorted(conversations.items()):
        node = all_nodes[0]
        node["members"].append(conv_id)
        for role, text in turns:
            if (role, text) not in node["next"]:
                child = {"parent": node, "depth": node["depth"] + 1, "chars": len(text)}
                all_nodes.append(child | {"members": [], "ends": [], "next": {}})
                node["next"][role, text] = all_nodes[-1]
            node = node["next"][role, text]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)

    rows = []
    for node in reversed(all_nodes if conversations else []):
        members, ends, children = node["members"], node["ends"], node["next"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * node["chars"] + sum(
            c["saved"] for c in children
        )
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        position = (
            members[0],
            node["depth"],
            node["parent"] and node["parent"]["members"][0],
        )
        stats = len(children), node["leaves"], node["chars"], node["saved"]
        rows.append((*position, len(members), len(ends), digest, *stats))
    return sorted(rows)


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    def sort_key(row):
        _, turn, role, text = row
        return (
            turn is not None,
            turn,
            hashlib.md5(f"{len(role)}:{role}:{text}".encode()).digest(),
        )

    conversations = defaultdict(list)
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(filled_rows, key=sort_key):
        if conv_id is not None:
            conversations[conv_id].append((role, text))
    return conversations


def nodes(trie_df) -> list[tuple]:
    return sorted(map(tuple, trie_df.select(COLUMNS).collect()))


def generate_branching_conversations(
    seed: int, count: int, max_turns: int
) -> list[tuple]:
    """Generate conversations from a few distinct texts so they share prefixes of every length."""
    rng = random.Random(seed)
    return [
        (
            7 * conv_id - 100,
            turn,
            "user",
            rng.choices(["hi", "더 말해", ""], [8, 2, 1])[0],
        )
        for conv_id in range(count)
        for turn in range(rng.randint(1, max_turns))
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 9), st.integers(-9, 9)), min_size=1
    )
)
def test_local_subtree_sums_match_bottom_up_accumulation(node_specs):
    parent_offsets, weights, values = np.array(node_specs).T
    parents = np.maximum(np.arange(len(node_specs)) - 1 - parent_offsets, -1)
    subtree_weights = weights.copy()
    expected = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        subtree_weights[parents[node]] += subtree_weights[node]
        expected[parents[node]] += expected[node]
    assert (
        centroids.local_subtree_sums(parents, subtree_weights, values[:, None])[
            :, 0
        ].tolist()
        == expected.tolist()
    )


def test_trie_matches_brute_force_on_sample_data(spark, tables):
    path = f"{tables}/conversations.parquet"
    rows = [
        tuple(row.values())
        for row in pq.read_table(path, columns=SCHEMA.names).to_pylist()
    ]
    assert nodes(prefix_trie(spark.read.parquet(path))) == brute_force_trie_nodes(
        in_order(rows)
    )


@pytest.mark.parametrize(("count", "longest", "task_nodes"), [(300, 14, 40), (6, 4, 1)])
def test_distributed_splitting_matches_brute_force(spark, count, longest, task_nodes):
    rows = generate_branching_conversations(count, count, longest)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        trie_df = prefix_trie(make_turns_df(spark, rows), task_nodes=task_nodes)
    assert nodes(trie_df) == brute_force_trie_nodes(in_order(rows))


def test_long_chain_needs_logarithmic_number_of_splits(spark, monkeypatch):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    rows = [(1, turn - 3000, "user", "again") for turn in range(7900)]
    rows += [(2, 3 * turn, "user", "again") for turn in range(50)]
    assert nodes(prefix_trie(make_turns_df(spark, rows))) == brute_force_trie_nodes(
        in_order(rows)
    )
    assert len(split_calls) == 3


def test_ids_of_heavily_duplicated_conversation_are_hashed_in_sorted_order(spark):
    ids = [*range(-5000, 20_000, 3), 2**62, -(2**62)]
    rows = [(conv_id, 0, "user", "hello") for conv_id in ids] + [
        (2, 0, "user", "other")
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert nodes(prefix_trie(make_turns_df(spark, rows))) == brute_force_trie_nodes(
            in_order(rows)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 5, None, None),
        (1, None, "user", "first \U0001f600"),
        (2, 0, "user", "first \U0001f600"),
        (2, 1, "", ""),
        (3, 0, "userf", "irst \U0001f600"),
        *[(4, 0, "user", "twice")] * 2,
        *[(conv_id, 0, "user", text) for conv_id, text in zip((5, 5, 6, 6), "abba")],
        (7, 0, "user", "=" * 4_000_000),
        (None, 0, "user", "nobody's"),
    ]
    conv_ids_df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id long")
    trie_df = prefix_trie(
        with_clashing_columns(make_turns_df(spark, rows)), conv_ids_df
    )
    assert nodes(trie_df) == brute_force_trie_nodes({0: [], **in_order(rows)})
    assert trie_df.filter("n_ends = 2").count() == 2

    rows_by_node = {row.node: row for row in trie_df.collect()}
    for row in rows_by_node.values():
        assert (row.parent and rows_by_node[row.parent].conv_id) == row.parent_conv_id


def test_empty_input_returns_empty_trie(spark):
    trie_df = prefix_trie(make_turns_df(spark, []))
    assert trie_df.columns == ["node", "parent", *COLUMNS] and trie_df.isEmpty()
