import logging
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from clickprep.llm import near_duplicates, queries, shingles
from clickprep.llm.arrays import splitmix64
from clickprep.llm.components import connected_components
from clickprep.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from clickprep.llm.weighted_minhash import WeightedMinHashSampler, weighted_jaccard
from clickprep.session import ScratchTables
from tests.llm.support import (
    documents,
    replace_random_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        component
        for node, component in component_by_node.items()
        if node == min(component)
    ]


def brute_force_weights(keys: list[tuple], idf: dict) -> Counter:
    """Sum the IDF of each shingle over its occurrences, clipping local spikes.

    An interior position whose IDF is more than 1 above the highest minimum of the 11-position
    windows covering it is clipped to that value.
    """
    idf_values = [idf[key] for key in keys]
    weights = Counter()
    rolling_min = [
        min(idf_values[max(pos - 5, 0) : pos + 6]) for pos in range(len(idf_values))
    ]
    for pos, key in enumerate(keys):
        baseline = max(rolling_min[max(pos - 5, 0) : pos + 6])
        weights[key] += (
            baseline
            if 5 <= pos < len(keys) - 5 and idf_values[pos] - baseline > 1
            else idf_values[pos]
        )
    return weights


def brute_force_classes(rows) -> Counter:
    """Cluster documents by exact weighted Jaccard similarity over all pairs sharing a shingle."""
    texts = [text or "" for _, text, *_ in rows]
    doc_shingles = []
    inverted_index = defaultdict(list)
    for doc_idx, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        doc_shingles.append([tuple(words[start : start + 5]) for start in starts])
        for key in {text, *doc_shingles[-1]}:
            inverted_index[key].append(doc_idx)
    inverse_freqs = {
        key: (1 + len(rows)) / (1 + len(postings))
        for key, postings in inverted_index.items()
    }
    idf = {key: 1 + math.log(ratio) for key, ratio in inverse_freqs.items()}
    weights = [brute_force_weights(keys, idf) for keys in doc_shingles]

    def is_similar(left: int, right: int) -> bool:
        intersection = (weights[left] & weights[right]).total()
        union = weights[left].total() + weights[right].total() - intersection
        return texts[left] == texts[right] or intersection >= 0.8 * union

    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    expected = Counter()
    for component in find_connected_components(
        range(len(rows)), [pair for pair in candidate_pairs if is_similar(*pair)]
    ):
        ids = sorted(
            (rows[doc_idx][0] for doc_idx in component),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


def assert_classes(spark, texts) -> Counter:
    rows = make_document_rows(texts)
    actual = to_multiset(
        cluster_near_duplicates(documents(spark, rows)),
        "doc_id",
        "class_id",
        "class_size",
        "keep",
    )
    assert actual == brute_force_classes(rows)
    return Counter(class_id for _, class_id, *_ in actual)


@pytest.mark.parametrize("features", [8, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(features):
    rng = np.random.default_rng(features)
    hashes = splitmix64(np.arange(1, features + 1, dtype=np.uint64))
    weights_a = rng.uniform(0.5, 12, features)
    weights_b = weights_a * rng.choice([0.3, 1, 1, 2], features)
    sampler = WeightedMinHashSampler(1024)
    collision_rate = np.mean(
        sampler.signature(hashes, weights_a) == sampler.signature(hashes, weights_b)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.05)


def test_query_matches_brute_force(spark, folder):
    expected = brute_force_classes(read_rows(folder))
    assert to_multiset(queries.near_duplicate_classes(spark, folder)) == expected


def test_no_false_negatives_with_large_clusters_chains_or_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE", 7)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    original = generate_text(1, 300)
    chain = [generate_text(2, 300)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], 500 + step, 4))
    variants = [replace_random_words(original, seed, seed % 6) for seed in range(120)]
    sizes = assert_classes(
        spark,
        [*variants, *chain, *(generate_text(seed, 20) for seed in range(10, 900))],
    )
    assert (sizes[0], sizes[120], len(sizes)) == (120, 31, 892)


def test_downweights_boilerplate_and_ignores_formatting(spark):
    boilerplate = generate_text(3, 200)
    article = generate_text(4, 80)
    boilerplate_pages = [
        f"{boilerplate} {generate_text(100 + seed, 18)}" for seed in range(30)
    ]
    sizes = assert_classes(
        spark,
        [*boilerplate_pages, article, article.upper().replace(" ", ",\n"), "?", "!"],
    )
    assert sizes == {**dict.fromkeys([*range(30), 32, 33], 1), 30: 2}


def test_clusters_near_duplicates_but_not_templated_pages_in_large_corpus(spark):
    page = generate_text(6, 200)
    template = generate_text(8, 200)
    copies = [replace_random_words(page, seed, 2) for seed in range(60)]
    templated_pages = [
        f"{template} {generate_text(300 + seed, 22)}" for seed in range(30)
    ]
    filler_texts = [f"note {i}" for i in range(40_000)]
    sizes = assert_classes(spark, [page, *copies, *templated_pages, *filler_texts])
    assert sizes[0] == 61 and len(sizes) == 1 + 30 + 40_000


@pytest.mark.parametrize("edits, originals", [(6, 50), (3, 0)])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, edits, originals):
    page = generate_text(10, 400)
    copies = [page] * originals + [
        replace_random_words(page, seed, edits) for seed in range(100)
    ]
    sizes = assert_classes(spark, [*copies, *(f"note {i}" for i in range(1000))])
    assert sizes[0] == len(copies) and len(sizes) == 1 + 1000


def test_weighted_jaccard_is_exact_with_per_document_shingle_weights():
    shingle_sets = shingles.build_shingles(
        pa.array(
            [replace_random_words(generate_text(11, 40), seed, 1) for seed in range(7)]
        ),
        5,
    )
    weights = np.random.default_rng(0).choice(
        [0.5, 2.0, 3.5], len(shingle_sets.indices)
    )
    dense = np.zeros((7, len(shingle_sets.hashes)))
    dense[np.repeat(range(7), shingle_sets.per_text), shingle_sets.indices] = weights
    left, right = dense[:3, None], dense[3:]
    expected = np.minimum(left, right).sum(axis=2) / np.maximum(left, right).sum(axis=2)
    assert weighted_jaccard(shingle_sets, weights, 3) == pytest.approx(expected)


def test_document_frequencies_are_exact_and_row_count_is_linear_with_limited_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "FAN_OUT", 5)
    for num_blocks in (10, 100):
        texts = [
            f"{generate_text(0, 9)} {generate_text(i % 7, 20)} {generate_text(i, 60)}"
            for i in range(num_blocks)
        ]
        blocks_df = spark.createDataFrame(
            pa.table({"block": range(num_blocks), "text": texts})
        )
        with ScratchTables(spark, "test") as scratch:
            frequency_table = shingles.compute_block_frequencies(
                blocks_df, 5, num_blocks, scratch
            ).toArrow()
        assert len(frequency_table) <= 5 * num_blocks

        block_hashes = [
            shingles.build_shingles(pa.array([text]), 5).hashes.tolist()
            for text in texts
        ]
        doc_frequencies = Counter(value for hashes in block_hashes for value in hashes)
        for block, hashes in enumerate(block_hashes):
            actual = shingles.merge_frequencies(
                frequency_table.filter(pc.field("block") == block)
            )
            assert actual.tolist() == [doc_frequencies[value] for value in hashes]


def test_separates_templated_pages_without_pairwise_comparison(spark, monkeypatch):
    template = generate_text(7, 200)
    pages = [f"{template} page{i} {generate_text(i, 5)}" for i in range(150)]
    with monkeypatch.context() as patch:
        patch.delattr(near_duplicates, "_verified")
        assert len(assert_classes(spark, pages)) == 150
    # Every page is similar to the bare template, so adding it merges them into one cluster.
    assert assert_classes(spark, [*pages, template]) == {0: 151}


@pytest.fixture
def pairs_left(caplog):
    """Return a callable giving the (remaining, input) pair counts of the last prefix filter run."""
    caplog.set_level(logging.INFO, near_duplicates.logger.name)
    return lambda: [
        record.args for record in caplog.records if "prefixes" in record.msg
    ][-1]


def make_near_duplicate_pages(count: int) -> list[str]:
    """Build templated pages whose similarity is just below the threshold.

    Each page also has one near-duplicate that shares its suffix.
    """
    template = generate_text(9, 300)
    suffixes = (
        " ".join(f"own{i // 2}x{pos}" for pos in range(10)) for i in range(count)
    )
    return [f"{template} {suffix} end{i}" for i, suffix in enumerate(suffixes)]


@pytest.mark.parametrize("count", [1000, 10_000])
def test_comparisons_scale_linearly_for_pages_just_below_threshold(
    spark, pairs_left, count
):
    clusters_df = cluster_near_duplicates(
        documents(spark, make_document_rows(make_near_duplicate_pages(count)))
    )
    assert to_multiset(clusters_df, "doc_id", "class_id") == Counter(
        (i, i - i % 2) for i in range(count)
    )
    remaining_pairs, input_pairs = pairs_left()
    assert remaining_pairs <= 10 * count and input_pairs > count**2


def test_prefix_filter_has_no_false_negatives(spark, pairs_left, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_COMPARISONS_PER_MEMBER", 0)
    pages = make_near_duplicate_pages(160)
    variants = [
        replace_random_words(page, seed, 1 + seed % 3)
        for seed, page in enumerate(pages[:40])
    ]
    repeated_suffix_pages = [
        page + page[-60:] * (1 + seed % 3) for seed, page in enumerate(pages[40:60])
    ]
    sizes = assert_classes(spark, [*pages, *variants, *repeated_suffix_pages])
    remaining_pairs, input_pairs = pairs_left()
    assert 0 < remaining_pairs < input_pairs and {1, 2, 3} <= set(sizes.values())


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(5, 200)
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *make_document_rows([replace_random_words(text, 0, 1), text]),
                *make_edge_case_rows(),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df) <= to_multiset(docs_df)
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        zip([0, 1000, 1002, 1003, 1004, 1005, 1005, None, -7])
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(20)] + [
        (199, node) for node in range(100, 200)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchTables(spark, "test") as scratch:
        actual = to_multiset(
            connected_components(spark.createDataFrame(edges), scratch)
        )
    assert actual == Counter(
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    )
