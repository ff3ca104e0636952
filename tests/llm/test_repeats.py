import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm import queries, repeat_groups
from clickprep.llm.repeats import SubstringDedupConfig, remove_repeats
from clickprep.llm.suffix_array import (
    RollingHasher,
    split_segments,
    collapse_periodic_segments,
    find_maximal_repeats,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    read_rows,
)
from tests.support import to_multiset, get_checkpoint_file_sizes

small_alphabet_bytes = st.lists(st.sampled_from(b"ab\x00"), max_size=30).map(bytes)


def brute_force_removal(texts: list[bytes], min_bytes: int) -> list[tuple[list, bytes]]:
    hashes_per_text = [
        [hash(text[pos : pos + min_bytes]) for pos in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    results = []
    for text, hashes in zip(texts, hashes_per_text):
        removed_mask = np.zeros(len(text), bool)
        for pos, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removed_mask[pos : pos + min_bytes] = True
        spans = [
            match.span() for match in re.finditer(b"\x01+", removed_mask.tobytes())
        ]
        results.append((spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()))
    return results


def brute_force_maximal_repeats(texts: list[bytes], min_bytes: int) -> dict[bytes, set]:
    occurrences = defaultdict(set)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_bytes, len(text) + 1):
                occurrences[text[start:end]].add((text_idx, start))

    def is_extensible(positions: set, offset: int) -> bool:
        adjacent_bytes = {
            texts[i][pos + offset :][:1] if pos + offset >= 0 else b""
            for i, pos in positions
        }
        return len(adjacent_bytes) == 1 and adjacent_bytes != {b""}

    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and not is_extensible(positions, -1)
        and not is_extensible(positions, len(repeat))
    }


def assert_removal(spark, texts: list[str], config: SubstringDedupConfig) -> None:
    result = (
        remove_repeats(documents(spark, make_document_rows(texts)), config)
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_removal([text.encode() for text in texts], config.min_bytes)
    assert [(list(map(tuple, row.spans)), row.kept) for row in result] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(small_alphabet_bytes, st.integers(1, 2)), min_size=1, max_size=4
    ),
    st.integers(1, 5),
)
def test_find_maximal_repeats_matches_brute_force(text_counts, width):
    strings = [text for text, _ in text_counts]
    copy_counts = np.array([count for _, count in text_counts])
    actual = {}
    for batch in find_maximal_repeats(strings, copy_counts, RollingHasher(width)):
        for length, first, size in zip(batch.lengths, batch.firsts, batch.sizes):
            positions = set(
                zip(
                    batch.strings[first : first + size],
                    batch.starts[first : first + size],
                )
            )
            repeat = strings[batch.strings[first]][batch.starts[first] :][:length]
            assert repeat not in actual
            actual[repeat] = positions

    source_indices = np.repeat(np.arange(len(strings)), copy_counts)
    expected = brute_force_maximal_repeats([strings[i] for i in source_indices], width)
    assert actual == {
        key: {(source_indices[i], pos) for i, pos in value}
        for key, value in expected.items()
    }


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=5), st.integers(1, 6))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(texts, width):
    anchor_offsets, windows = defaultdict(set), []
    for row, start, end, anchor in zip(*split_segments(texts, 6, RollingHasher(width))):
        for pos in range(start, end - 5):
            windows.append((row, pos))
            anchor_offsets[texts[row][pos : pos + 6]].add(anchor - pos)
    assert windows == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 5)
    ]
    assert all(len(offsets) == 1 for offsets in anchor_offsets.values())


def test_texts_without_repeats_matches_brute_force(spark, folder):
    rows = read_rows(folder)
    texts = [(text or "").encode() for _, text, *_ in rows]
    expected = Counter(
        (
            row[0],
            len(text),
            len(text) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for row, text, (spans, deduped) in zip(
            rows, texts, brute_force_removal(texts, 200)
        )
    )
    assert to_multiset(queries.texts_without_repeats(spark, folder)) == expected


def test_handles_boundaries_overlaps_and_intra_document_repeats(spark):
    digits = "".join(str(number) for number in range(1000, 1200))
    at_threshold = digits[:200]
    below_threshold = digits[200:399]
    intra_doc = digits[400:700]
    texts = [
        f"a{at_threshold}b",
        f"c{at_threshold}d",
        f"e{below_threshold}f",
        f"g{below_threshold}h",
        f"{intra_doc}|{intra_doc}",
        "z" * 201,
        "y" * 200,
        "xw" * 400,
        at_threshold[:100],
        at_threshold[100:],
        f"é{at_threshold[::-1]}é",
        f"©{at_threshold[::-1]}è",
    ]
    assert_removal(spark, texts, SubstringDedupConfig())


def test_second_pass_over_skewed_anchor_finds_all_repeats(spark):
    line = generate_text(1, 8)
    passage = generate_text(2, 30)
    texts = [
        f"{generate_text(i % 23, 6)} {line if i % 2 else passage} {generate_text(100 + i, 9)}"
        for i in range(60)
    ]
    assert_removal(
        spark,
        texts + texts[:5],
        SubstringDedupConfig(60, anchor_bytes=8, max_segments=3),
    )


def collect_repeat_groups(
    spark, texts: list[str], config: SubstringDedupConfig
) -> dict[bytes, set]:
    occurrences, groups = defaultdict(set), set()
    for row in repeat_groups.repeat_groups(
        documents(spark, make_document_rows(texts)), config
    ).collect():
        repeat = texts[row.doc_id].encode()[row.start :][: row.n_bytes]
        assert (row.doc_id, row.start) not in occurrences[repeat]
        occurrences[repeat].add((row.doc_id, row.start))
        groups.add((repeat, row.repeat_id, row.n_occurrences))
    assert (
        len(groups)
        == len(occurrences)
        == len({repeat_id for _, repeat_id, _ in groups})
    )
    assert all(count == len(occurrences[repeat]) for repeat, _, count in groups)
    return occurrences


def test_groups_are_maximal_and_list_every_occurrence(spark):
    long_text = generate_text(3, 40).replace(" ", "_")
    short_text = generate_text(4, 12).replace(" ", "_")
    texts = [
        f"A{long_text}B",
        f"C{long_text}D{short_text}E",
        f"F{long_text[:70]}G",
        f"{short_text}H{short_text}",
        generate_text(5, 30),
    ]
    expected = brute_force_maximal_repeats([text.encode() for text in texts], 30)
    assert len(expected) == 3
    assert (
        collect_repeat_groups(spark, texts, SubstringDedupConfig(30, anchor_bytes=8))
        == expected
    )


def test_groups_include_repeat_covered_by_two_more_frequent_repeats(spark):
    shared = "".join(map(str, range(1000, 1250)))
    texts = [f"a{shared}b", f"c{shared}d", f"e{shared[:700]}f", f"g{shared[300:]}h"]
    counts_by_length = {
        len(repeat): len(positions)
        for repeat, positions in collect_repeat_groups(
            spark, texts, SubstringDedupConfig()
        ).items()
    }
    assert counts_by_length == {1000: 2, 700: 3, 400: 4}


@pytest.mark.parametrize("node_bytes", [repeat_groups.NODE_BYTES, 150])
def test_groups_match_brute_force_on_random_and_periodic_texts(
    spark, monkeypatch, node_bytes
):
    rng = random.Random(node_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    texts += [f"{i}common line{generate_text(i, 3)}" for i in range(40)]
    texts += [*texts[:3], "x" * 18, "é" + "xyz" * 9]
    monkeypatch.setattr(repeat_groups, "NODE_BYTES", node_bytes)
    expected = brute_force_maximal_repeats([text.encode() for text in texts], 10)
    assert (
        collect_repeat_groups(spark, texts, SubstringDedupConfig(10, anchor_bytes=8))
        == expected
    )


def test_groups_cover_exactly_the_removed_bytes(spark, folder):
    rows = read_rows(folder)
    covered_offsets = defaultdict(set)
    grouped = queries.maximal_repeat_groups(spark, folder).groupBy("doc_id", "start")
    for doc_id, start, max_bytes in grouped.max("n_bytes").collect():
        covered_offsets[doc_id].update(range(start, start + max_bytes))
    expected = brute_force_removal([(text or "").encode() for _, text, *_ in rows], 200)
    assert covered_offsets == {
        row[0]: {pos for span in spans for pos in range(*span)}
        for row, (spans, _) in zip(rows, expected)
        if spans
    }


@settings(deadline=None)
@given(
    st.lists(
        st.builds(
            lambda pattern, count: pattern[:3] * count,
            small_alphabet_bytes,
            st.integers(0, 12),
        )
    )
)
def test_collapse_periodic_segments_round_trips(periodic_texts):
    texts = [b"".join(periodic_texts), *periodic_texts]
    rows, starts, ends, _ = split_segments(texts, 6, RollingHasher(4))
    segments = [
        (row, start, texts[row][start:end])
        for row, start, end in zip(rows, starts, ends)
    ]
    assert segments == [
        (row, start + i * stride, content)
        for first, count, stride in zip(
            *collapse_periodic_segments(texts, rows, starts, ends)
        )
        for row, start, content in [segments[first]]
        for i in range(count)
    ]


@pytest.mark.parametrize("filler", [b"=", b"0,", b" ", b"-", b"ab c"])
def test_periodic_texts_and_padded_lines_collapse_to_few_segments(filler):
    for text in (
        filler * 500_000,
        b"".join(filler * 150 + b"%d" % n for n in range(3000)),
    ):
        rows, starts, ends, _ = split_segments([text], 200, RollingHasher(64))
        assert (
            len(collapse_periodic_segments([text], rows, starts, ends)[0])
            < len(text) / 25
        )


def test_removes_multi_megabyte_periodic_runs(spark):
    texts = ["=" * 8_000_000, f"head {'0,' * 4_000_000} tail"]
    result = (
        remove_repeats(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [([(0, 8_000_000)], b""), ([(5, 8_000_005)], b"head  tail")]
    assert [(row.spans, row.kept) for row in result] == expected


def test_removes_only_shared_spans_from_near_duplicates(spark):
    original = generate_text(6, 300)
    assert_removal(
        spark,
        [replace_random_words(original, seed, 4) for seed in range(40)],
        SubstringDedupConfig(),
    )


def test_rejects_anchor_longer_than_min_bytes():
    with pytest.raises(ValueError, match="anchors"):
        SubstringDedupConfig(min_bytes=50)


def test_groups_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(repeat_groups, "TILE_BRANCHES", 3)
    monkeypatch.setattr(repeat_groups, "TILE_PLACES", 2)
    texts = [f"{i % 4}a common line{i:b}" for i in range(30)] + ["x" * 19] * 3
    expected = brute_force_maximal_repeats([text.encode() for text in texts], 12)
    assert (
        collect_repeat_groups(spark, texts, SubstringDedupConfig(12, anchor_bytes=8))
        == expected
    )


def test_periodic_occurrences_are_returned_without_being_checkpointed(spark):
    docs_df = documents(spark, make_document_rows(["=" * 1900]))
    existing_files = get_checkpoint_file_sizes(spark)
    groups_df = repeat_groups.repeat_groups(docs_df, SubstringDedupConfig(1000))
    checkpoint_bytes = sum(
        size
        for path, size in get_checkpoint_file_sizes(spark).items()
        if path not in existing_files
    )
    assert groups_df.count() == sum(range(2, 902)) > checkpoint_bytes
