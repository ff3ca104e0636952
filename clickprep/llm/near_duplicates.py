"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Two texts are linked if they share an LSH band and their exact weighted Jaccard similarity meets
the threshold. Clusters are the connected components of these links. IDF weighting keeps shared
boilerplate from linking unrelated texts. Small edits get weights similar to the surrounding text,
so a near duplicate is found regardless of how many other copies exist.

Identical texts map to one node. To avoid all-pairs comparison within a band, members with too much
unique content to match any other are pruned, and the rest are verified against a single pivot.
This resolves templated pages and very large near-duplicate groups in linear time. Only members
still in different clusters are then compared. If there are many, an exact prefix filter first
splits their bands by their rarest shingles. Candidate pairs are never materialized: texts are
verified in bounded-size tiles, each returning at most one link per text. Band sizes are not capped,
so false negatives come only from sampling: about 1 in 20,000 pairs exactly at the threshold.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from clickprep.llm import corpus, shingles
from clickprep.llm.arrays import (
    Batches,
    rebatch_by_size,
    lengths_to_offsets,
    list_parent_indices,
    pack,
    unpack_binary,
)
from clickprep.llm.components import connected_components
from clickprep.llm.shingles import (
    smoothed_idf,
    merge_frequencies,
    build_shingles,
    compute_tfidf_weights,
)
from clickprep.llm.weighted_minhash import (
    SKETCH_BITS,
    WeightedMinHashSampler,
    compute_band_keys,
    compute_sketches,
    weighted_jaccard,
)
from clickprep.operators.joins import join_many_to_many
from clickprep.session import ScratchTables, materialize, materialize_measured

logger = logging.getLogger(__name__)

_PROFILE_SCHEMA = (
    "node binary, text string, idf binary, weight double, shareable double, rarity double, "
    "bands array<long>, sketch array<long>"
)
_BAND_MEMBER_SCHEMA = (
    "node binary, rarity double, weight double, shareable double, band long"
)
# Keeps floating-point rounding from rejecting a similarity exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9
# Skip verification if sketch agreement is more than this many standard deviations below expected.
_SKETCH_DEVIATIONS = 4.5
# Target maximum number of texts and bytes on each side of a tile.
_TILE = 512
_TILE_BYTES = 3 << 19
# Repeat pivot rounds while more than this many sketch comparisons per band member remain.
_COMPARISONS_PER_MEMBER = 256


@dataclass(frozen=True)
class NearDedupConfig:
    """MinHash LSH settings: ``shingle_words`` per shingle, ``bands`` of ``rows`` samples each.

    With the defaults, about 1 in 20,000 pairs exactly at the threshold shares no band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5
    seed: int = 0

    @property
    def samples(self) -> int:
        return 64 * math.ceil(self.bands * self.rows / 64)


def cluster_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each input row's key, ``doc_id``, ``class_id``, ``class_size`` and ``keep`` flag.

    ``class_id`` is the minimum id in the cluster, and ``keep`` marks exactly one row with that id;
    a null id is kept only if the cluster has no other. Case and ASCII punctuation are ignored.
    Identical texts always share a cluster, including duplicate rows and all null and empty texts.
    Other texts with no words match only identical texts.
    """
    texts = corpus.select_keyed_texts(docs).withColumn("node", unhex(md5("text")))
    with ScratchTables(docs.sparkSession, "near-duplicates") as scratch:
        blocks, metrics = scratch.write_measured(
            shingles.assign_blocks(texts).withColumn(
                "row", monotonically_increasing_id()
            ),
            documents=count("*"),
            size=F.sum(octet_length("text")),
        )
        profiles = _build_profiles(
            blocks, metrics["documents"], metrics["size"] or 1, config, scratch
        )
        clusters = _find_similar_components(profiles, config, scratch)

        members = scratch.write(
            _with_cluster_labels(blocks.drop("text", "block"), clusters)
        )
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key", "row")
        representatives = members.groupBy("label").agg(
            F.min(sort_key).alias("head"), count("*").alias("class_size")
        )
        return materialize(
            members.join(scratch.write(representatives), "label").select(
                *corpus.DOC_KEY_COLUMNS,
                "doc_id",
                col("head.doc_id").alias("class_id"),
                "class_size",
                (col("row") == col("head.row")).alias("keep"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one full row per cluster, choosing arbitrarily among rows with the same id and text."""
    grouped = cluster_near_duplicates(docs, config).groupBy(corpus.DOC_KEY_COLUMNS)
    keys = grouped.agg(
        bool_or("keep").alias("keep"), (count("*") > 1).alias("repeated")
    )
    unique_rows = corpus.filter_by_keys(
        docs, keys.filter("repeated OR NOT keep"), listed=False
    )
    duplicate_keys, metrics = materialize_measured(
        keys.filter("repeated AND keep"), keys=count("*")
    )
    if not metrics["keys"]:
        return unique_rows
    duplicate_rows = corpus.filter_by_keys(docs, duplicate_keys, listed=True)
    deduplicated = duplicate_rows.select(
        *corpus.key_columns(), corpus.row_as_struct()
    ).dropDuplicates(corpus.DOC_KEY_COLUMNS)
    return unique_rows.union(deduplicated.select("row.*"))


def _build_profiles(
    blocks: DataFrame,
    documents: int,
    size: int,
    config: NearDedupConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Compute weights, band keys and a sketch for each distinct near-duplicate candidate text."""
    num_buckets = math.ceil(size / shingles.BLOCK_BYTES)
    frequencies = shingles.compute_block_frequencies(
        blocks, config.shingle_words, num_buckets, scratch
    )
    sampler = WeightedMinHashSampler(config.samples, config.seed)
    profiles = scratch.write(
        blocks.select("block", "node", "text")
        .groupBy("block")
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(
            lambda block, block_freqs: _profile_block(
                block, block_freqs, documents, sampler, config
            ),
            _PROFILE_SCHEMA,
        )
        .dropDuplicates(["node"])
    )
    scratch.discard(frequencies)
    return profiles


def _profile_block(
    block: pa.Table,
    frequencies: pa.Table,
    documents: int,
    sampler: WeightedMinHashSampler,
    config: NearDedupConfig,
) -> pa.Table:
    shingled = build_shingles(block["text"].combine_chunks(), config.shingle_words)
    doc_freqs = merge_frequencies(frequencies)[shingled.indices]
    idf = smoothed_idf(doc_freqs, documents)
    weights = compute_tfidf_weights(shingled, idf, config.shingle_words)
    text_indices = list_parent_indices(shingled.per_text)
    offsets = lengths_to_offsets(shingled.per_text)
    weight, shareable, rarity = (
        np.bincount(text_indices, values, len(block)).astype(float)
        for values in (weights, weights * (doc_freqs > 1), 1 / doc_freqs)
    )
    # Shingles unique to one document cannot overlap, which safely prunes most texts.
    candidates = np.flatnonzero(
        (weight > 0) & (shareable >= (config.threshold - _FLOAT_TOLERANCE) * weight)
    )
    signatures = np.zeros((len(candidates), config.samples), np.uint64)
    for signature, start, end in zip(
        signatures, offsets[candidates], offsets[candidates + 1]
    ):
        signature[:] = sampler.signature(
            shingled.hashes[shingled.indices[start:end]], weights[start:end]
        )

    long_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "node": block["node"].take(candidates),
            "text": block["text"].take(candidates),
            "idf": pack(idf, offsets).take(candidates),
            "weight": weight[candidates],
            "shareable": shareable[candidates],
            "rarity": rarity[candidates] / shingled.per_text[candidates],
            "bands": pa.array(
                list(compute_band_keys(signatures, config.bands, config.rows)),
                long_list_type,
            ),
            "sketch": pa.array(list(compute_sketches(signatures)), long_list_type),
        }
    )


def _with_cluster_labels(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    return nodes.join(clusters, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _find_similar_components(
    profiles: DataFrame, config: NearDedupConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the components of the verified links, in :func:`connected_components` format."""
    banded = profiles.withColumn("band", explode("bands"))
    members = _filter_candidate_members(banded, config, scratch).withColumn(
        "label", col("node")
    )
    clusters = members.select("node", "label").limit(0)
    cohorts, prev_comparisons = None, math.inf
    while True:
        members, remaining = _materialize_unresolved_bands(members, scratch)
        if not remaining["members"]:
            return clusters
        within_budget = (
            remaining["comparisons"] <= _COMPARISONS_PER_MEMBER * remaining["members"]
        )
        stalled = 2 * remaining["comparisons"] > prev_comparisons
        is_final_round = cohorts is not None and (within_budget or stalled)
        if is_final_round and not within_budget:
            split_members = _with_cluster_labels(
                _split_skewed_bands(members, profiles, config, scratch), clusters
            )
            split_members, after_split = _materialize_unresolved_bands(
                scratch.write(split_members), scratch
            )
            logger.info(
                "prefixes leave %d of %d pairs",
                after_split["comparisons"],
                remaining["comparisons"],
            )
            if not after_split["members"]:
                return clusters
            if after_split["comparisons"] < remaining["comparisons"]:
                members, cohorts = split_members, None
        if cohorts is None:
            cohorts = _assign_cohorts(members, profiles, scratch)
        if is_final_round:
            tiles = _build_remaining_tiles(members, cohorts, config, scratch)
        else:
            tiles = _build_pivot_tiles(members, cohorts)
        links = _verified(tiles, profiles, config, scratch)
        clusters = connected_components(clusters.union(links), scratch)
        if is_final_round:
            return clusters
        members = scratch.write(
            _with_cluster_labels(members.select("node", "rarity", "band"), clusters)
        )
        prev_comparisons = remaining["comparisons"]


def _filter_candidate_members(
    members: DataFrame, config: NearDedupConfig, scratch: ScratchTables
) -> DataFrame:
    """Return ``node``, ``rarity`` and ``band`` wherever the node could have a near duplicate.

    Another member adds to the union at least the weight of its unique shingles, and at least its
    total weight minus the node's shareable weight. The per-band minimum of each gives a similarity
    bound for all pairs in the band at once.
    """
    weight = col("weight")
    shareable = col("shareable")
    band_stats = scratch.write(
        members.groupBy("band")
        .agg(
            count("*").alias("size"),
            F.min(weight).alias("least_weight"),
            F.min(weight - shareable).alias("least_own"),
        )
        .filter(col("size") > 1)
    )
    min_union = weight + greatest("least_own", col("least_weight") - shareable)
    return scratch.write(
        members.join(band_stats, "band")
        .filter(shareable >= (config.threshold - _FLOAT_TOLERANCE) * min_union)
        .select("node", "rarity", "band")
    )


def _split_skewed_bands(
    members: DataFrame,
    profiles: DataFrame,
    config: NearDedupConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Replace skewed bands with one band per prefix (rarest) shingle of their members.

    With shingles sorted by rarity, two texts can overlap only from their first common shingle
    onward (Xiao et al., 2008). In that shingle's band, a similar pair therefore passes the bound in
    :func:`_filter_candidate_members`. Pages with too much non-template weight fail it for every
    template shingle, even if their non-template content also appears in other texts. Smaller bands
    containing members of a skewed band are replaced as well.
    """
    skewed_nodes = (
        members.filter(col("outsiders") > _COMPARISONS_PER_MEMBER)
        .select("node")
        .distinct()
    )
    affected_bands = scratch.write(
        members.join(skewed_nodes, "node").select("band").distinct()
    )
    affected_nodes = scratch.write(
        members.join(affected_bands, "band").select("node").distinct()
    )
    texts = profiles.join(affected_nodes, "node").select(
        "node", "rarity", "text", "idf"
    )
    prefixes = scratch.write(
        texts.mapInArrow(
            lambda batches: _prefix_batches(batches, config), _BAND_MEMBER_SCHEMA
        )
    )
    candidates = _filter_candidate_members(prefixes, config, scratch)
    scratch.discard(prefixes)
    retained_bands = scratch.write(
        members.join(affected_nodes, "node", "anti").select("band").distinct()
    )
    return (
        members.join(retained_bands, "band")
        .select(candidates.columns)
        .union(candidates)
    )


def _prefix_batches(batches: Batches, config: NearDedupConfig) -> Batches:
    """Yield the prefix shingles whose suffix weight (``shareable``) can still meet the threshold."""
    for batch in rebatch_by_size(batches):
        shingled = build_shingles(batch["text"], config.shingle_words)
        idf = unpack_binary(batch["idf"], np.float32)[0]
        text_indices, offsets = list_parent_indices(
            shingled.per_text
        ), lengths_to_offsets(shingled.per_text)
        order = np.lexsort((shingled.indices, -idf, text_indices))
        cum_weights = np.append(
            0,
            np.cumsum(
                compute_tfidf_weights(shingled, idf, config.shingle_words)[order]
            ),
        )
        weight = np.diff(cum_weights[offsets])[text_indices]
        shareable = cum_weights[offsets[1:]][text_indices] - cum_weights[:-1]
        prefix_indices = np.flatnonzero(
            shareable >= (config.threshold - _FLOAT_TOLERANCE) * weight
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(text_indices[prefix_indices])
                    for name in ("node", "rarity")
                },
                "weight": weight[prefix_indices],
                "shareable": shareable[prefix_indices],
                "band": shingled.hashes[shingled.indices[order[prefix_indices]]].view(
                    np.int64
                ),
            }
        )


def _materialize_unresolved_bands(
    members: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, dict]:
    """Return the members of unresolved bands, plus ``members`` and ``comparisons`` counts."""
    bands, metrics = scratch.write_measured(
        _find_unresolved_bands(members),
        members=F.sum("size"),
        comparisons=zeroifnull(F.sum(col("size").cast("double") * col("outsiders"))),
    )
    return members.join(bands, "band"), metrics


def _find_unresolved_bands(members: DataFrame) -> DataFrame:
    """Find bands with multiple clusters. The pivot is the largest cluster's lowest-rarity text."""
    center = F.max(struct((-col("rarity")).alias("ordinary"), "node")).alias("center")
    return (
        members.groupBy("band", "label")
        .agg(count("*").alias("size"), center)
        .groupBy("band")
        .agg(
            F.sum("size").alias("size"),
            F.max(struct("size", "center", "label")).alias("top"),
        )
        .select(
            "band",
            "size",
            (col("size") - col("top.size")).alias("outsiders"),
            col("top.label").alias("largest"),
            col("top.center.node").alias("pivot"),
        )
        .filter(col("outsiders") > 0)
    )


def _assign_cohorts(
    members: DataFrame, profiles: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return each node's sketch and ``cohort``, a bounded group with the same largest band."""
    largest_band = max_by("band", struct("size", "band")).alias("band")
    size = octet_length("text").alias("size")
    nodes = scratch.write(
        members.groupBy("node")
        .agg(largest_band)
        .join(profiles.select("node", "weight", "shareable", "sketch", size), "node")
    )
    num_cohorts = ceil(greatest(count("*") / _TILE, F.sum("size") / _TILE_BYTES))
    cohort_counts = scratch.write(
        nodes.groupBy("band").agg(num_cohorts.alias("cohorts"))
    )
    cohort = xxhash64("band", pmod(xxhash64("node"), "cohorts")).alias("cohort")
    return nodes.join(cohort_counts, "band").select(
        "node", "weight", "shareable", "sketch", cohort
    )


def _tile_key() -> Column:
    return xxhash64("cohort", "other_cohort").alias("tile")


def _build_pivot_tiles(members: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build tiles pairing each node with its most frequent pivot from another cluster."""
    return (
        members.filter(col("label") != col("largest"))
        .groupBy("node", "pivot")
        .count()
        .groupBy("node")
        .agg(max_by("pivot", struct("count", "pivot")).alias("other_node"))
        .join(cohorts, "node")
        .join(cohorts.select(_alias_as_other("node", "cohort")), "other_node")
        .select(
            _tile_key(), posexplode(array("node", "other_node")).alias("side", "node")
        )
        .distinct()
    )


def _build_remaining_tiles(
    members: DataFrame,
    cohorts: DataFrame,
    config: NearDedupConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Build tiles comparing nodes outside a band's largest cluster with all other band members.

    Each pair of cohorts forms one tile, regardless of how many bands they share. A node is kept if
    its sketch is close to that of a node from another cluster on the opposite side. The semi join
    stops at the first match, so pairs are never materialized.
    """
    cohort_members = scratch.write(
        members.join(cohorts, "node").select(
            "band", "cohort", "node", "label", "largest"
        )
    )
    outsiders = cohort_members.filter(col("label") != col("largest"))
    cohort_pairs = join_many_to_many(
        outsiders.select("band", "cohort").distinct(),
        cohort_members.select("band", *_alias_as_other("cohort")).distinct(),
        ["band"],
    )
    tiles = scratch.write(
        cohort_pairs.select(_tile_key(), "cohort", "other_cohort").distinct()
    )

    def build_side(nodes: DataFrame, cohort_col: str) -> DataFrame:
        with_sketches = nodes.select("node", "label").distinct().join(cohorts, "node")
        cohort_tiles = tiles.select("tile", col(cohort_col).alias("cohort"))
        return scratch.write(with_sketches.join(cohort_tiles, "cohort"))

    left = build_side(outsiders, "cohort")
    right = build_side(cohort_members, "other_cohort")
    labels_differ = col("label") != col("other_label")
    join_condition = (
        (col("tile") == col("other_tile"))
        & labels_differ
        & _similarity_prefilter(config)
    )

    def filter_candidates(df: DataFrame, other_df: DataFrame, side: int) -> DataFrame:
        matched = df.join(
            other_df.select(_alias_as_other(*other_df.columns)), join_condition, "semi"
        )
        return matched.select("tile", lit(side).alias("side"), "node")

    return filter_candidates(left, right, 0).union(filter_candidates(right, left, 1))


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]


def _similarity_prefilter(config: NearDedupConfig) -> Column:
    max_overlap = least("shareable", "other_shareable")
    min_union = col("weight") + col("other_weight") - max_overlap

    num_words = config.samples // 64
    sketch = col("sketch")
    other_sketch = col("other_sketch")
    bit_diffs = [
        sketch[index].bitwiseXOR(other_sketch[index])
        for index in range(num_words * SKETCH_BITS)
    ]
    mismatch_masks = [
        reduce(lambda a, b: a.bitwiseOR(b), bit_diffs[word::num_words])
        for word in range(num_words)
    ]
    mismatches = sum(map(bit_count, mismatch_masks))
    expected_mismatches = config.samples * (1 - config.threshold)
    max_mismatches = expected_mismatches + _SKETCH_DEVIATIONS * math.sqrt(
        expected_mismatches * config.threshold
    )
    return (max_overlap >= (config.threshold - _FLOAT_TOLERANCE) * min_union) & (
        mismatches <= max_mismatches
    )


def _verified(
    tiles: DataFrame,
    profiles: DataFrame,
    config: NearDedupConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return links connecting each ``node`` to all similar nodes on its tile's other ``side``."""
    return (
        scratch.write(tiles)
        .join(profiles.select("node", "text", "idf"), "node")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_tile(tile, config), "node binary, other_node binary"
        )
    )


def _verify_tile(tile: pa.Table, config: NearDedupConfig) -> pa.Table:
    (batch,) = tile.sort_by("side").combine_chunks().to_batches()
    num_left = np.searchsorted(batch["side"].to_numpy(), 1)
    shingled, (idf, _) = build_shingles(
        batch["text"], config.shingle_words
    ), unpack_binary(batch["idf"], np.float32)
    weights = compute_tfidf_weights(shingled, idf, config.shingle_words)
    is_similar = (
        weighted_jaccard(shingled, weights, num_left)
        >= config.threshold - _FLOAT_TOLERANCE
    )

    # Propagate labels to link each text to the lowest-index left-side text in its component.
    roots, prev_roots = np.arange(num_left), None
    while not np.array_equal(roots, prev_roots):
        right_roots = np.where(is_similar, roots[:, None], num_left).min(axis=0)
        roots, prev_roots = (
            np.minimum(roots, np.where(is_similar, right_roots, num_left).min(axis=1)),
            roots,
        )
    roots = np.concatenate([roots, right_roots])
    linked = np.flatnonzero(roots < np.minimum(np.arange(len(batch)), num_left))
    nodes = batch["node"]
    return pa.table(
        {"node": nodes.take(linked), "other_node": nodes.take(roots[linked])}
    )
