import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm import qgram_search, queries
from clickprep.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    find_skipped_items,
)
from clickprep.llm.qgram_search import PassageIndex, normalize
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_multiset

JOIN_STRATEGY_RULES = [
    DecontaminationConfig(),
    DecontaminationConfig(broadcast_passages=0),
]


def min_edit_distance(passage: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (text_char != passage_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` random single-character edits."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "c"]) + text[pos + rng.randint(0, 1) :]
    return text


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@settings(deadline=None, max_examples=150)
@given(st.integers(0, 10**6), st.sampled_from([40, 1 << 20]))
def test_qgram_search_matches_brute_force(seed, hit_batch_size):
    rng = random.Random(seed)

    def random_string(min_len: int, max_len: int) -> str:
        return "".join(rng.choices("abcé", k=rng.randint(min_len, max_len)))

    passages = [random_string(15, 30) for _ in range(3)]
    texts = [
        random_string(0, 12)
        + add_typos(rng.choice(passages), rng, rng.randint(0, 8))
        + random_string(0, 12)
        for _ in range(5)
    ] + ["", passages[0][:-2], passages[1][2:]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(qgram_search, "_HITS_AT_ONCE", hit_batch_size)
        actual = PassageIndex(passages, q=3, edit_rate=0.2).search(texts).T.tolist()
    assert actual == [
        [text_idx, passage_idx, distance]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (distance := min_edit_distance(passage, text)) <= len(passage) // 5
    ]


def test_query_flags_all_exact_matches_and_no_unrelated_documents(spark, folder):
    benchmark = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    normalized_items = [normalize(item) for item in benchmark]
    texts = {doc_id: normalize(text or "") for doc_id, text, *_ in read_rows(folder)}
    flags = to_multiset(
        queries.benchmark_leaks(spark, folder), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in flags if contaminated}
    assert flags.total() == len(read_rows(folder))
    assert flagged_ids >= {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in normalized_items)
    }
    substrings = {
        item[start : start + 30]
        for item in normalized_items
        for start in range(0, len(item) - 29, 5)
    }
    assert all(
        any(substring in texts[doc_id] for substring in substrings)
        for doc_id in flagged_ids
    )


@pytest.mark.parametrize("rules", JOIN_STRATEGY_RULES, ids=["broadcast", "join"])
def test_detects_reformatted_edited_and_partial_leaks(spark, rules):
    long_item = generate_text(1, 60)
    short_item = generate_text(2, 10)
    texts = [
        f"{generate_text(3, 50)} {long_item} {generate_text(4, 50)}",
        long_item.upper().replace(" ", " |\n"),
        add_typos(long_item, random.Random(0), 14),
        f"{generate_text(5, 50)} {long_item[90:250]}",
        f"{generate_text(6, 50)} {long_item[90:150]}",
        short_item,
        short_item[:30],
        short_item[30:],
        "yes",
    ]
    benchmark_df = items(spark, [long_item, short_item, "yes", "", None])
    docs_df = documents(spark, make_document_rows(texts), 1).sortWithinPartitions(
        "doc_id"
    )
    leaks_df = find_leaks(docs_df, benchmark_df.union(benchmark_df), rules)
    assert to_multiset(leaks_df, "doc_id", "item_id") == Counter(
        [(0, 0), (1, 0), (2, 0), (3, 0), (5, 1)]
    )


@pytest.mark.parametrize("rules", JOIN_STRATEGY_RULES, ids=["broadcast", "join"])
def test_leaks_match_brute_force_across_item_lengths(spark, rules):
    rng = random.Random(1)
    benchmark = [
        generate_text(length, 40)[:length]
        for length in (12, 17, 20, 24, 30, 31, 45, 100, 170)
    ]
    benchmark += [
        "Who wrote Pride and Prejudice?",
        "小明有三个苹果，吃了一个，还剩几个？",
    ]
    texts = [
        f"{generate_text(seed, rng.choice([0, 66]))} {add_typos(item, rng, len(item) * typo_pct // 100)} end"
        for seed, item in enumerate(benchmark, 500)
        for typo_pct in (0, 10, 18)
    ]
    expected = Counter()
    for item_id, item in enumerate(map(normalize, benchmark)):
        last_start = max(len(item) - 100, 0)
        passages = [
            item[start : start + 100]
            for start in {*range(0, last_start, 50), last_start}
        ]
        for doc_id, text in enumerate(normalize(text, strip=False) for text in texts):
            distances = [min_edit_distance(passage, text) for passage in passages]
            match_distances = [
                distance for distance in distances if distance <= len(passages[0]) // 10
            ]
            if match_distances and len(item.encode()) >= 16:
                expected[
                    doc_id, item_id, len(match_distances), min(match_distances)
                ] += 1

    leaks_df = find_leaks(
        documents(spark, make_document_rows(texts)), items(spark, benchmark), rules
    )
    assert to_multiset(leaks_df, "doc_id", "item_id", "n_passages", "edits") == expected
    assert {item_id for _, item_id, *_ in expected} == set(range(1, len(benchmark)))


def test_reports_short_items_as_skipped(spark):
    benchmark_df = items(spark, ["Yes!", None, "Who wrote Emma, then?"])
    assert to_multiset(find_skipped_items(benchmark_df)) == {(0, "yes"): 1, (1, ""): 1}


def test_7mb_benchmark_uses_single_scan(spark, tmp_path, capsys):
    benchmark = [random.Random(seed).randbytes(250).hex() for seed in range(14_000)]
    folder = write_corpus(
        tmp_path,
        make_document_rows([generate_text(1, 99), benchmark[-1][70:290]]),
        benchmark,
    )
    flags_df = queries.benchmark_leaks(spark, folder)
    flags_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert to_multiset(flags_df, "doc_id", "n_items") == {(0, 0): 1, (1, 1): 1}


def test_drops_only_contaminated_rows_and_preserves_schema(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    leaked_items = [
        generate_text(1003, 60_000)[-150:],
        generate_text(1004, 90),
        generate_text(1005, 70),
        generate_text(1007, 80),
    ]
    clean_df = drop_contaminated(docs_df, items(spark, leaked_items))
    assert clean_df.dtypes == docs_df.dtypes
    expected_rows = [
        row
        for row in docs_df.collect()
        if not any(item in (row.text or "") for item in leaked_items)
    ]
    assert (
        to_multiset(clean_df) == Counter(map(tuple, expected_rows))
        and len(expected_rows) == 6
    )


def test_rejects_edit_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        DecontaminationConfig(edit_rate=0.2)
