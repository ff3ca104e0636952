import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm.corpus import read_table
from clickprep.llm.periodic_runs import PeriodicRunConfig, collapse_runs, find_runs
from tests.llm.support import documents, make_document_rows, generate_text, read_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, rules=PeriodicRunConfig()) -> list[tuple[int, int, int]]:
    """Return the (start, length, period) of each run by exhaustively checking every period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rules.min_repeats + 1):
        is_match = np.concatenate(
            [[False], symbols[:-period] == symbols[period:], [False]]
        )
        starts, ends = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long_enough = lengths >= max(rules.min_words, rules.min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_span.setdefault(span, period)
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def get_remaining_words(words, runs) -> list[str]:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def collect_detected_runs(
    symbols, rules=PeriodicRunConfig()
) -> list[tuple[int, int, int]]:
    starts, periods, lengths = find_runs(np.array(symbols, np.int64), rules).tolist()
    return list(zip(starts, lengths, periods))


def collect_collapsed_docs(spark, texts) -> list:
    return sorted(
        collapse_runs(documents(spark, make_document_rows(texts), 1)).collect()
    )


periodic_sequences = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
    lambda children: st.builds(
        lambda parts, repeats, trim: (sum(parts, []) * (repeats + 1))[: -trim or None],
        st.lists(children, min_size=1, max_size=3),
        st.integers(0, 5),
        st.integers(0, 3),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None)
@given(periodic_sequences, st.integers(1, 30), st.integers(3, 6))
def test_nested_runs_match_brute_force(symbols, min_words, min_repeats):
    rules = PeriodicRunConfig(min_words, min_repeats)
    assert collect_detected_runs(symbols, rules) == brute_force_runs(symbols, rules)


def test_detects_every_period_at_exact_minimum_length():
    for period in range(1, 200):
        min_length = max(6, 4 * period)
        run = [2 + pos % period for pos in range(min_length)]
        assert collect_detected_runs([0, *run, 1]) == [(1, min_length, period)]
        assert collect_detected_runs([0, *run[:-1], 1]) == []


def test_nearly_periodic_sequences_match_brute_force():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [pos.bit_count() % 2 for pos in range(4096)]
    random_bits = random.Random(0).choices([0, 1], k=5000)
    for symbols in (fibonacci, thue_morse, random_bits):
        for rules in (PeriodicRunConfig(), PeriodicRunConfig(min_repeats=3)):
            assert collect_detected_runs(symbols, rules) == brute_force_runs(
                symbols, rules
            )


def test_seed_lengths_match_guaranteed_length_per_band():
    assert list(islice(PeriodicRunConfig().bands(), 3)) == [(1, 5), (6, 18), (19, 57)]
    with pytest.raises(ValueError):
        PeriodicRunConfig(min_repeats=2)


def test_collapse_runs_matches_brute_force_on_full_tables(spark, folder):
    expected = Counter()
    for doc_id, text, *_ in read_rows(folder):
        runs = brute_force_runs(words := split_words(text))
        remaining_words = get_remaining_words(words, runs)
        expected[
            doc_id,
            len(words),
            tuple(runs),
            len(words) - len(remaining_words),
            tuple(remaining_words),
        ] += 1
    assert expected == Counter(
        (
            *row[:2],
            tuple(map(tuple, row.runs)),
            row.n_dropped,
            tuple(split_words(row.text)),
        )
        for row in collapse_runs(read_table(spark, folder)).collect()
    )


def test_collapse_preserves_surrounding_whitespace(spark):
    text = "\n Menu:\tä b\nä b  ä b ä b ä\n\nend of it it it it it "
    (row,) = collect_collapsed_docs(spark, [text])
    assert row.runs == [(1, 9, 2)]
    assert (row.text, row.n_dropped) == ("\n Menu:\tä b\n\nend of it it it it it ", 7)


def test_collapses_run_nested_in_first_period_of_outer_run(spark):
    (row,) = collect_collapsed_docs(spark, [" ".join(["x x x x x x y"] * 4)])
    assert row.runs[:3] == [(0, 6, 1), (0, 28, 7), (7, 6, 1)] and row.text == "x y"


def test_runs_are_case_sensitive_and_do_not_span_documents(spark):
    rows = collect_collapsed_docs(
        spark, ["go go go", "go go go", "go Go go go go go", "a " * 9]
    )
    assert [row.runs for row in rows] == [[]] * 4


def test_collapses_multi_megabyte_runs_in_linear_time(spark):
    passage = generate_text(1, 5000)
    rows = collect_collapsed_docs(
        spark, ["0 " * 2_000_000, f"{passage} " * 100, "=" * 4_000_000]
    )
    assert [row.runs for row in rows] == [[(0, 2_000_000, 1)], [(0, 500_000, 5000)], []]
    assert [row.text for row in rows] == ["0 ", f"{passage} ", "=" * 4_000_000]
