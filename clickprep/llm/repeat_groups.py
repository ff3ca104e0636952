"""Enumerate every maximal repeat at its full length, with all its occurrences.

The suffix arrays in :mod:`clickprep.llm.repeats` only see individual segments, which is enough to
find candidate start positions. From there, suffixes are extended in passes with an increasing
lookahead (``reach``). Occurrences that match so far form a *node* of the LCP interval tree. Its
distinct continuations (*branches*) are counted, sorted and scanned for maximal intervals. A branch
that still has several occurrences with different preceding bytes becomes a node in the next pass.

If a node's continuations are too large for one task, its lookahead is reduced until they fit, but
always includes the next branching point so that the node splits. This bounds the size of every
group without truncating any.

Occurrences are shuffled as hashes; only distinct continuations are shuffled as text. A repeat is
stored as an interval of its node's sorted continuations and is expanded to its occurrences only
when the result is read. Storage therefore scales with repeats plus positions, not their product.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickprep.llm import corpus
from clickprep.llm.arrays import (
    Batches,
    slice_by_cost,
    rebatch_by_size,
    list_parent_indices,
)
from clickprep.llm.corpus import DOC_KEY_COLUMNS
from clickprep.llm.repeats import SubstringDedupConfig, repeat_starts
from clickprep.llm.suffix_array import LEFT_DIVERSE, iter_left_diverse_intervals
from clickprep.operators.copies import get_shuffle_partition_count
from clickprep.operators.joins import lookup, build_lookup_with_metrics
from clickprep.session import ScratchTables, materialize

# Maximum total size of one node's distinct continuations sent to a task.
NODE_BYTES = 8 << 20
# Per-tile limits: a hard limit on adjacent branches and an approximate limit on their positions.
TILE_BRANCHES = 512
TILE_PLACES = 4096
_BATCH_BYTES = 4 << 20
_BATCH_ENTRIES = 1 << 15
_TASK_BYTES = 32 << 20
# Nodes that start in the same range of this many bytes in a text go to the same partition.
_LOOKAHEAD_BYTES = 128

_POSITION_COLUMNS = ["text_no", "start"]
_SPAN_COLUMNS = [*_POSITION_COLUMNS, "length", "reach"]
_BRANCH_TYPE = pa.struct(
    {"branch": pa.binary(), "rank": pa.int32(), "goes_on": pa.bool_()}
)
_REPEAT_TYPE = pa.struct(
    {
        "repeat_id": pa.string(),
        **dict.fromkeys(["n_bytes", "n_occurrences"], pa.int64()),
        **dict.fromkeys(["first", "last"], pa.int32()),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "branches": pa.list_(_BRANCH_TYPE),
        "repeats": pa.list_(_REPEAT_TYPE),
        "tiles": pa.int64(),
    }
)


def repeat_groups(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat.

    The columns are ``repeat_id``, ``n_bytes``, ``n_occurrences``, ``doc_id`` and ``start``.

    A maximal repeat is a substring of at least ``config.min_bytes`` whose occurrences differ in both
    the preceding and the following byte; a text boundary differs from everything. Together, the
    repeats cover exactly what :func:`clickprep.llm.repeats.remove_repeats` removes. Duplicate rows
    count toward ``n_occurrences`` but are listed once. Null, empty and short texts have no repeats.

    Repeats nest, so the output can be much larger than the corpus: a pattern repeated ``n`` times in
    a row yields ``n`` repeats with up to ``n`` occurrences each. Collapse periodic text and
    near-duplicates first.
    """
    with ScratchTables(docs.sparkSession, "repeat-groups") as scratch:
        holders, active_spans = _find_candidate_starts(docs, config, scratch)
        tiles, lookahead = [], config.min_bytes
        while True:
            occurrences, scanned = _follow_branches(
                active_spans.withColumn("reach", lit(lookahead)), holders, scratch
            )
            ranks = scanned.select("block", "tiles", inline("branches"))
            ranked, metrics = scratch.write_measured(
                occurrences.join(ranks.hint("merge"), "branch").select(
                    *_SPAN_COLUMNS, "doc_id", "block", "tiles", "rank", "goes_on"
                ),
                going_on=count_if("goes_on"),
            )
            scratch.discard(occurrences, active_spans)
            tiles.append(scratch.write(_build_tiles(ranked, scanned)))
            if not metrics["going_on"]:
                break

            extended_length = (col("length") + col("reach")).alias("length")
            active_spans = scratch.write(
                ranked.where("goes_on").select(*_POSITION_COLUMNS, extended_length)
            )
            active_holders = holders.join(
                active_spans.select("text_no").distinct(), "text_no", "semi"
            )
            previous_holders, holders = holders, scratch.write(active_holders)
            scratch.discard(previous_holders, scanned, ranked)
            lookahead = min(8 * lookahead, _BATCH_BYTES)

        num_partitions = get_shuffle_partition_count(docs.sparkSession)
        all_tiles = materialize(
            reduce(DataFrame.union, tiles).repartition(num_partitions, "block", "tile")
        )
    return (
        all_tiles.select(inline("repeats"), "places")
        .select("*", inline("places"))
        .where(col("rank").between(col("first"), col("last")))
        .select("repeat_id", "n_bytes", "n_occurrences", "doc_id", "start")
    )


def _find_candidate_starts(
    docs: DataFrame, config: SubstringDedupConfig, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the texts with candidate starts (``holders``), keyed by ``text_no``, and the initial spans."""
    with ScratchTables(docs.sparkSession, "repeat-starts") as search_scratch:
        starts = scratch.write(repeat_starts(docs, config, search_scratch))
    holders = scratch.write(
        corpus.select_keyed_texts(docs)
        .join(
            lookup(starts.select(DOC_KEY_COLUMNS).distinct()), DOC_KEY_COLUMNS, "semi"
        )
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", col("text").cast("binary").alias("text"))
        .agg(F.count("*").alias("copies"))
        .withColumn("text_no", monotonically_increasing_id())
    )
    positions = starts.join(
        lookup(holders.select(*DOC_KEY_COLUMNS, "text_no")), DOC_KEY_COLUMNS
    ).select(_POSITION_COLUMNS)
    initial_spans = scratch.write(
        positions.withColumn("length", lit(config.min_bytes).cast("long"))
    )
    scratch.discard(starts)
    return holders, initial_spans


def _follow_branches(
    spans: DataFrame, holders: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return each occurrence with its ``branch`` within the lookahead, and the scanned nodes."""
    occurrences, branches, total_bytes = _assign_branches(spans, holders, scratch)
    node_sizes = branches.groupBy("node").agg(F.sum("size").alias("size"))
    oversized_nodes, skew_metrics = build_lookup_with_metrics(
        scratch.write(node_sizes.where(col("size") > NODE_BYTES).select("node")),
        nodes=F.count("*"),
    )
    if skew_metrics["nodes"]:
        bytes_to_split = (
            _common_prefix_length_column(F.min("after"), F.max("after")) + 1
        )
        budget_per_branch = floor(NODE_BYTES / F.count("*"))
        lookahead_limits = scratch.write(
            _with_continuations(branches.join(oversized_nodes, "node"), holders)
            .groupBy("node")
            .agg(greatest(bytes_to_split, budget_per_branch).alias("shortened"))
        )
        lookahead = least("shortened", "reach").cast("int")
        spans = occurrences.join(lookup(lookahead_limits), "node", "left").withColumn(
            "reach", lookahead
        )
        stale_tables = occurrences, branches
        occurrences, branches, total_bytes = _assign_branches(spans, holders, scratch)
        scratch.discard(*stale_tables)

    # Co-locate nearby nodes: their continuations overlap, so they compress well in the shuffle.
    first_position = F.min(struct(*_POSITION_COLUMNS)).over(Window.partitionBy("node"))
    partition_key = xxhash64(
        first_position["text_no"], floor(first_position["start"] / _LOOKAHEAD_BYTES)
    )
    num_partitions = max(
        spans.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _TASK_BYTES),
    )
    scanned = scratch.write(
        _with_continuations(branches.withColumn("home", partition_key), holders)
        .drop(*_POSITION_COLUMNS, "size")
        .repartition(num_partitions, "home")
        .sortWithinPartitions("node", "after")
        .mapInArrow(
            partial(_scan_batches, TILE_BRANCHES, TILE_PLACES),
            from_arrow_schema(_SCAN_SCHEMA),
        )
        .withColumn("block", monotonically_increasing_id())
    )
    scratch.discard(branches)
    return occurrences, scanned


def _assign_branches(
    spans: DataFrame, holders: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame, int]:
    """Return the occurrences, the distinct branches with one position each, and total branch bytes."""
    added_schema = (
        "doc_id long, copies long, before int, node binary, branch binary, size long"
    )
    occurrences = scratch.write(
        _with_text_columns(
            spans.select(_SPAN_COLUMNS), holders, _lookahead_batches, added_schema
        )
    )
    same_preceding_byte = F.min("before") == F.max("before")
    branches, metrics = scratch.write_measured(
        occurrences.groupBy("branch", "node", "length", "reach", "size").agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("listed"),
            when(same_preceding_byte, F.min("before"))
            .otherwise(LEFT_DIVERSE)
            .alias("before"),
            F.min("text_no").alias("text_no"),
            min_by("start", "text_no").alias("start"),
        ),
        size=F.sum("size"),
    )
    return occurrences, branches, metrics["size"] or 0


def _with_continuations(branches: DataFrame, holders: DataFrame) -> DataFrame:
    """Add an ``after`` column with each branch's continuation bytes."""
    return _with_text_columns(
        branches, holders, _fetch_continuation_batches, "after binary"
    )


def _with_text_columns(
    positions: DataFrame, holders: DataFrame, map_fn: Callable, added_schema: str
) -> DataFrame:
    """Join positions to their texts and add the ``added_schema`` columns computed by ``map_fn``."""
    positions_by_text = positions.groupBy("text_no").agg(
        collect_list(struct("*")).alias("places")
    )
    texts_with_positions = holders.join(positions_by_text.hint("merge"), "text_no")
    return texts_with_positions.mapInArrow(
        map_fn, f"{positions.schema.toNullable().toDDL()}, {added_schema}"
    )


def _build_tiles(ranked: DataFrame, scanned: DataFrame) -> DataFrame:
    """Group positions into bounded ``places`` arrays and attach their block's ``repeats``."""
    tile = pmod(xxhash64(*_POSITION_COLUMNS), "tiles").alias("tile")
    return (
        ranked.where(col("tiles") > 0)
        .groupBy("block", tile)
        .agg(
            sort_array(collect_list(struct("rank", "doc_id", "start"))).alias("places")
        )
        .join(scanned.select("block", "repeats").hint("merge"), "block")
    )


def _common_prefix_length_column(min_value: Column, max_value: Column) -> Column:
    """Return the common prefix length of a group's min and max, which applies to the whole group."""

    def compute_prefix_lengths(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            map(_common_prefix_length, min_values.to_pylist(), max_values.to_pylist()),
            pa.int64(),
        )

    return arrow_udf(compute_prefix_lengths, "long")(min_value, max_value)


def _common_prefix_length(one: bytes, other: bytes) -> int:
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (diff_bits.bit_length() + 7) // 8


def _flatten_positions(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, list]]:
    """Yield flattened positions in small batches, with each position's document metadata and text."""
    for chunk in rebatch_by_size(batches, 1 << 18):
        rows = list_parent_indices(chunk["places"].value_lengths().to_numpy())
        texts = list(map(memoryview, chunk["text"].to_pylist()))
        positions = pa.RecordBatch.from_struct_array(chunk["places"].flatten())
        yield positions, chunk.select(["doc_id", "copies"]).take(rows), [
            texts[row] for row in rows
        ]


def _iter_spans(positions: pa.RecordBatch, texts: list) -> Iterator[tuple]:
    """Return an iterator of (text, start, node end, lookahead end), one per position."""
    start, length, lookahead = (
        positions[name].to_numpy() for name in ("start", "length", "reach")
    )
    return zip(
        texts,
        start.tolist(),
        (start + length).tolist(),
        (start + length + lookahead).tolist(),
    )


def _lookahead_batches(batches: Batches) -> Batches:
    """Add each position's preceding byte, node and branch hashes, and continuation size."""
    for positions, doc_metadata, texts in _flatten_positions(batches):
        records = (
            (
                text[start - 1] if start else LEFT_DIVERSE,
                xxhash.xxh3_128_digest(text[start:end]),
                xxhash.xxh3_128_digest(text[start:lookahead_end], end - start),
                min(lookahead_end, len(text)) - end,
            )
            for text, start, end, lookahead_end in _iter_spans(positions, texts)
        )
        added_columns = map(
            pa.array, zip(*records), (pa.int32(), pa.binary(), pa.binary(), pa.int64())
        )
        names = [
            *positions.schema.names,
            *doc_metadata.schema.names,
            "before",
            "node",
            "branch",
            "size",
        ]
        yield pa.record_batch(
            [*positions.columns, *doc_metadata.columns, *added_columns], names
        )


def _fetch_continuation_batches(batches: Batches) -> Batches:
    for positions, _, texts in _flatten_positions(batches):
        for row_slice in slice_by_cost(positions["size"].to_numpy(), _BATCH_BYTES):
            spans = _iter_spans(positions[row_slice], texts[row_slice])
            continuations = [
                bytes(text[end:lookahead_end]) for text, _, end, lookahead_end in spans
            ]
            yield positions[row_slice].append_column(
                "after", pa.array(continuations, pa.binary())
            )


def _scan_batches(tile_branches: int, tile_places: int, batches: Batches) -> Batches:
    blocks, n_entries = [], 0
    branches = (branch for batch in batches for branch in batch.to_pylist())
    for _, node_branches in groupby(branches, itemgetter("node")):
        for block in _scan_node(list(node_branches), tile_branches, tile_places):
            blocks.append(block)
            n_entries += len(block["branches"]) + len(block["repeats"])
            if n_entries >= _BATCH_ENTRIES:
                yield pa.RecordBatch.from_pylist(blocks, _SCAN_SCHEMA)
                blocks, n_entries = [], 0
    yield pa.RecordBatch.from_pylist(blocks, _SCAN_SCHEMA)


def _scan_node(
    branches: list[dict], tile_branches: int, tile_places: int
) -> Iterator[dict]:
    """Yield blocks of a node's sorted branches, each with the repeats whose intervals overlap it."""
    node, length, lookahead = itemgetter("node", "length", "reach")(branches[0])
    continuations = [branch.pop("after") for branch in branches]
    lcp = [*(_common_prefix_length(*pair) for pair in pairwise(continuations)), -1]
    # The interval scan treats 0 as "no common prefix", so offset the lengths by one for the call.
    preceding_bytes = [branch["before"] for branch in branches]
    intervals = iter_left_diverse_intervals([size + 1 for size in lcp], preceding_bytes)
    repeats = [(size - 1, first, count) for size, first, count in intervals]
    for rank, branch in enumerate(branches):
        size = len(continuations[rank])
        is_repeated = branch["copies"] > 1 and branch["before"] == LEFT_DIVERSE
        branch.update(rank=rank, goes_on=is_repeated and size == lookahead)
        if is_repeated and max(lcp[rank - 1], lcp[rank]) < size < lookahead:
            repeats.append((size, rank, 1))

    cumulative_copies = [0, *accumulate(branch["copies"] for branch in branches)]
    blocks = [
        branches[offset : offset + tile_branches]
        for offset in range(0, len(branches), tile_branches)
    ]
    repeats_by_block = [[] for _ in blocks]
    for size, first, count in repeats:
        last = first + count - 1
        repeat_id = xxhash.xxh3_128_hexdigest(node + continuations[first][:size])
        repeat = (
            repeat_id,
            length + size,
            cumulative_copies[last + 1] - cumulative_copies[first],
            first,
            last,
        )
        for block_repeats in repeats_by_block[
            first // tile_branches : last // tile_branches + 1
        ]:
            block_repeats.append(repeat)
    for block_branches, block_repeats in zip(blocks, repeats_by_block):
        if block_repeats or any(branch["goes_on"] for branch in block_branches):
            n_positions = (
                sum(branch["listed"] for branch in block_branches)
                if block_repeats
                else 0
            )
            n_tiles = math.ceil(n_positions / tile_places)
            yield {
                "branches": block_branches,
                "repeats": block_repeats,
                "tiles": n_tiles,
            }
