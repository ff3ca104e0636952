import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from clickprep.llm import queries
from clickprep.llm.mixing import MixConfig, mix_documents, compute_mix_counts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        word_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: word_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def sources(**doc_counts) -> list[tuple]:
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    return [
        (doc_id, generate_text(doc_id, 10), "en", name)
        for doc_id, name in enumerate(names)
    ]


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, folder):
    rows = read_rows(folder)
    sizes, max_doc_sizes = Counter(), Counter()
    for (_, text, _, source), count in Counter(rows).items():
        sizes[source] += count * count_words(text)
        max_doc_sizes[source] = max(max_doc_sizes[source], count * count_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, {name: i % 3 + 1 for i, name in enumerate(sorted_sources)}
    )

    result = queries.source_mix(spark, folder).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in result) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, _, source in rows
    )
    sampled_sizes = Counter()
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2 + 1e-6
        for name in sizes
    )


def test_redistributes_excess_of_capped_sources_and_excludes_unweighted_sources(spark):
    docs_df = documents(spark, sources(tiny=2, small=20, large=150, unwanted=28))
    counts_df = compute_mix_counts(
        docs_df, make_weights_df(spark, tiny=2.0, small=1.0, large=1.0, absent=5.0)
    )
    assert to_multiset(counts_df.groupBy("source", "target").sum("taken")) == Counter(
        [
            ("tiny", 60, 60),
            ("small", 600, 600),
            ("large", 1340, 1340),
            ("unwanted", 0, 0),
        ]
    )


def test_inclusion_probability_is_proportional_to_preference(spark):
    docs_df = documents(spark, sources(web=6000)).withColumn("score", col("doc_id") % 4)
    counts_df = compute_mix_counts(
        docs_df,
        make_weights_df(spark, web=1.0),
        MixConfig(share=0.45, preference="score"),
    )
    copies_by_score = defaultdict(int)
    for row in counts_df.collect():
        copies_by_score[row.doc_id % 4] += row.copies
    assert sum(copies_by_score.values()) == 2700 and copies_by_score[0] == 0
    assert [copies_by_score[score] / 1500 for score in (1, 2, 3)] == pytest.approx(
        [0.3, 0.6, 0.9], abs=0.04
    )


def test_mix_replicates_full_rows_and_is_deterministic_per_seed(spark):
    rows = sources(web=60, news=9) + make_edge_case_rows()
    weights_df = make_weights_df(spark, web=1.0, news=1.0)
    docs_df = with_clashing_columns(documents(spark, rows))
    rules = MixConfig(share=0.025)
    mixed_df = mix_documents(docs_df, weights_df, rules)
    counts = compute_mix_counts(
        documents(spark, rows[::-1], 5), weights_df, rules
    ).collect()
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and to_multiset(mixed_df).keys() <= to_multiset(docs_df).keys()
    )
    assert to_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in counts for _ in range(row.copies)
    )
    assert to_multiset(mixed_df) != to_multiset(
        mix_documents(docs_df, weights_df, MixConfig(share=0.025, seed=1))
    )


def test_extra_copies_match_pareto_order_sampling(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 40), "en", "web")
        for doc_id in range(300)
    ]
    docs_df = documents(spark, rows).withColumn("score", 1 + col("doc_id") % 3)
    hashes_df = docs_df.select(
        "doc_id", shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 12)
    )
    uniform = {doc_id: (bits + 0.5) / 2**52 for doc_id, bits in hashes_df.collect()}
    sizes = {doc_id: count_words(text) for doc_id, text, *_ in rows}
    remaining_budget = sum(sizes.values()) / 4
    prob_per_score = remaining_budget / sum(
        size * (1 + doc_id % 3) for doc_id, size in sizes.items()
    )

    def pareto_rank(doc_id: int) -> float:
        inclusion_prob = prob_per_score * (1 + doc_id % 3)
        return (
            uniform[doc_id]
            / (1 - uniform[doc_id])
            / (inclusion_prob / (1 - inclusion_prob))
        )

    expected, cumulative_size = {}, 0
    for doc_id in sorted(sizes, key=pareto_rank):
        expected[doc_id] = 1 + (cumulative_size + sizes[doc_id] / 2 <= remaining_budget)
        cumulative_size += sizes[doc_id]
    counts_df = compute_mix_counts(
        docs_df,
        queries.round_robin_weights(docs_df),
        MixConfig(1.25, preference="score"),
    )
    assert dict(counts_df.select("doc_id", "copies").collect()) == expected
