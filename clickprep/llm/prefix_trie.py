"""Build a trie of shared conversation prefixes and compute the savings from deduplicating them.

Each node is a prefix of turns. Its 128-bit id is the XOR of per-turn hashes of depth, role and
text. Texts are therefore hashed map-side and never shuffled, and the whole trie is a single
aggregation in which hot keys, such as a common system prompt, are partially aggregated before the
shuffle. Subtree totals are computed by :mod:`clickprep.llm.centroids`.
"""

import hashlib
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    lpad,
    md5,
    row_number,
    shiftright,
    sort_array,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clickprep.llm import corpus
from clickprep.llm.arrays import Batches
from clickprep.llm.centroids import MAX_NODES_PER_TASK, subtree_sums
from clickprep.session import ScratchTables, materialize

# Log2 chunk sizes for sorting turn numbers and for collecting conversation ids.
_TURN_CHUNK_BITS = 10
_ID_CHUNK_BITS = 12

_TURN_CHUNK_KEY = ["conv_id", "stretch"]
_HASH_HALVES = ("high", "low")
_ROOT_NODE_ID = bytes(16)
_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    task_nodes: int = MAX_NODES_PER_TASK,
) -> DataFrame:
    """Return one row per trie node, given ``turns`` with columns ``conv_id, turn, role, text``.

    The root has no text. A conversation is a member of every node that is one of its prefixes.

    * ``node``, ``parent``: ids that depend only on turn content. The root's parent is null.
    * ``conv_id``, ``depth``: the minimum member id, and the number of turns in the prefix.
    * ``parent_conv_id``: the parent's ``conv_id``.
    * ``n_convs``, ``n_ends``: the number of members, and how many of them end at this node.
    * ``ends_sha256``: a digest of the sorted, comma-separated ids of the members that end here.
    * ``n_children``, ``n_leaves``: the number of children, and of leaves in this node's subtree.
    * ``n_chars``: the length of the last turn's text, in code points.
    * ``saved_chars``: the code points saved in this subtree by storing each node only once.

    Null turn numbers sort first, and a null role or text is treated as empty. Ties on turn number
    are broken by content hash, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` are dropped. ``conversations`` can supply the ids of conversations with no turns.
    The result is empty if there are no conversations. Extra columns are ignored.
    """
    with ScratchTables(turns.sparkSession, "prefix-trie") as scratch:
        steps = scratch.write(_build_turn_steps(turns, scratch))
        paths = steps.unionByName(_build_root_steps(steps, conversations, scratch))
        node_metrics = {
            "n_leaves": (col("n_ends") == col("n_convs")).cast("long"),
            "saved_chars": (col("n_convs") - 1) * col("n_chars"),
        }
        nodes, totals = scratch.write_measured(
            _aggregate_nodes(paths),
            **{name: F.sum(metric) for name, metric in node_metrics.items()},
        )
        # Each first turn roots its own tree. The trie root is an isolated node with the totals.
        value_cols = {
            name: when(col("depth") > 0, metric).otherwise(totals[name])
            for name, metric in node_metrics.items()
        }
        forest = nodes.withColumns({**value_cols, "path": col("conv_id")})
        edges = steps.withColumnRenamed("conv_id", "path")
        subtree_totals = subtree_sums(
            forest, edges, list(value_cols), scratch, task_nodes
        )
        parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
        child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
        return materialize(
            nodes.join(parents, "parent", "left")
            .join(subtree_totals, "node")
            .join(child_counts, "node", "left")
            .join(_compute_end_digests(paths), "node", "left")
            .select(
                "node",
                when(col("depth") > 0, col("parent")).alias("parent"),
                *"conv_id depth parent_conv_id n_convs n_ends".split(),
                coalesce("ends_sha256", lit(_EMPTY_SHA256)).alias("ends_sha256"),
                zeroifnull("n_children").alias("n_children"),
                *"n_leaves n_chars saved_chars".split(),
            )
        )


def _node_id(high: Column, low: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in (high, low))))


def _conv_id() -> Column:
    return col("conv_id").cast("long").alias("conv_id")


def _build_root_steps(
    steps: DataFrame, conversations: DataFrame | None, scratch: ScratchTables
) -> DataFrame:
    """Return one root row per conversation, with the same columns as :func:`_build_turn_steps`."""
    turn_counts = steps.filter(col("depth") == 1).select(
        "conv_id", (col("left") + 1).alias("left")
    )
    if conversations is not None:
        all_conversations = turn_counts.union(
            conversations.select(_conv_id(), lit(0)).dropna()
        )
        turn_counts = scratch.write(
            all_conversations.groupBy("conv_id").agg(F.max("left").alias("left"))
        )
    zero = lit(0).cast("long")
    id_cols = {
        "node": lit(_ROOT_NODE_ID),
        "root": lit(_ROOT_NODE_ID),
        "parent": lit(b""),
    }
    return turn_counts.withColumns({"depth": zero, "n_chars": zero, **id_cols})


def _build_turn_steps(turns: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Compute each turn's ``node``, ``root`` (the first turn's node) and number of turns ``left``.

    A conversation may be too long for one task, so it is sorted in chunks of turn numbers. If there
    are multiple chunks, the conversation-wide window sees only one aggregated row per chunk.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    chunk_id = shiftright(col("turn").cast("long"), _TURN_CHUNK_BITS)
    df, metrics = scratch.write_measured(
        turns.filter(_conv_id().isNotNull()).select(
            _conv_id(),
            "turn",
            coalesce(chunk_id, lit(-(2**63))).alias("stretch"),
            unhex(md5(concat_ws(":", F.length(role), role, corpus.text()))).alias(
                "content"
            ),
            F.length(corpus.text()).cast("long").alias("n_chars"),
        ),
        several=F.min("stretch") != F.max("stretch"),
    )
    chunk_window = Window.partitionBy(_TURN_CHUNK_KEY)
    conv_window = Window.partitionBy("conv_id")
    turn_window = chunk_window.orderBy("turn", "content")
    preceding_chunks = conv_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )

    depth = row_number().over(turn_window).cast("long")
    length = count("*").over(chunk_window)
    if metrics["several"]:
        counts = (
            zeroifnull(F.sum(count("*")).over(window))
            for window in (preceding_chunks, conv_window)
        )
        chunk_offsets = (
            df.groupBy(_TURN_CHUNK_KEY)
            .agg(*counts)
            .toDF(*_TURN_CHUNK_KEY, "before", "length")
        )
        df = df.join(chunk_offsets, _TURN_CHUNK_KEY)
        depth = depth + col("before")
        length = col("length")
    df = df.withColumns({"depth": depth, "left": length - depth})

    hashes = {half: xxhash64(lit(half), "depth", "content") for half in _HASH_HALVES}
    is_first = col("depth") == 1
    hashes |= {
        f"first_{half}": when(is_first, hashes[half]).otherwise(0)
        for half in _HASH_HALVES
    }
    df = df.withColumns(hashes)
    prefix_hashes = [
        bit_xor(name).over(chunk_window.orderBy("depth")) for name in hashes
    ]
    if metrics["several"]:
        df, new_cols = scratch.write(df), [f"carried_{name}" for name in hashes]
        carried_hashes = (
            zeroifnull(bit_xor(bit_xor(name)).over(preceding_chunks)) for name in hashes
        )
        df = df.join(
            df.groupBy(_TURN_CHUNK_KEY)
            .agg(*carried_hashes)
            .toDF(*_TURN_CHUNK_KEY, *new_cols),
            _TURN_CHUNK_KEY,
        )
        prefix_hashes = [
            prefix_hash.bitwiseXOR(col(name))
            for prefix_hash, name in zip(prefix_hashes, new_cols)
        ]
    parent_hashes = (
        prefix_hash.bitwiseXOR(col(half))
        for prefix_hash, half in zip(prefix_hashes, _HASH_HALVES)
    )
    new_cols = {
        "node": _node_id(*prefix_hashes[:2]),
        "root": _node_id(*prefix_hashes[2:]),
        "parent": _node_id(*parent_hashes),
    }
    return df.withColumns(new_cols).select(
        "conv_id", "depth", "left", "n_chars", *new_cols
    )


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    """Aggregate member counts per node. ``below`` counts the path rows in the node's subtree."""
    remaining_turns = col("left")
    return paths.groupBy("node", "root", "parent", "depth", "n_chars").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if(remaining_turns == 0).alias("n_ends"),
        F.sum(remaining_turns + 1).alias("below"),
    )


def _compute_end_digests(paths: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each node where a conversation ends.

    A node's ids are sorted and serialized in bounded chunks across the cluster. SHA-256 cannot be
    parallelized, so the chunks are then streamed through it in order. No task holds more than one
    batch of chunks in memory.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    return (
        paths.filter(col("left") == 0)
        .groupBy("node", shiftright("conv_id", _ID_CHUNK_BITS).alias("piece"))
        .agg(joined_ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
        .mapInArrow(_digest_batches, "node binary, ends_sha256 string")
    )


def _digest_batches(batches: Batches) -> Batches:
    def to_record_batch(digests: dict) -> pa.RecordBatch:
        hex_digests = pa.array(
            [digest.hexdigest() for digest in digests.values()], pa.string()
        )
        return pa.record_batch(
            {"node": pa.array([*digests], pa.binary()), "ends_sha256": hex_digests}
        )

    digests = {}
    for batch in filter(len, batches):
        chunks = zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            ids = b",".join(map(itemgetter(1), node_chunks))
            if node in digests:
                digests[node].update(b"," + ids)
            else:
                digests[node] = hashlib.sha256(ids)
        pending = dict([digests.popitem()])
        yield to_record_batch(digests)
        digests = pending
    yield to_record_batch(digests)
