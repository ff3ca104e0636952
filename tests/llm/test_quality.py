import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from clickprep.llm import queries
from clickprep.llm.quality import (
    SCRIPT_THRESHOLDS,
    ScriptThresholds,
    QualityConfig,
    drop_low_quality,
    evaluate_quality,
)
from clickprep.llm.tokenizing import (
    SentencePieceEncoder,
    TiktokenEncoder,
    resolve_vocabulary_path,
)
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    expected_per_document,
    generate_text,
    read_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def base_by_brute_force(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def compute_full_text_fertility(encoder, text: str) -> tuple[float, float, float]:
    """Return characters per token, share of byte tokens and evenness (normalized token entropy)."""
    words = WORD_PATTERN.findall(text)
    ids = encoder.encode_texts([encoder.word_prefix + " ".join(words)])[0].tolist()
    windows = [ids[: start + 128][-128:] for start in range(0, len(ids), 128)]
    probs = [
        count / len(window) for window in windows for count in Counter(window).values()
    ]
    entropy = -sum(p * math.log2(p) for p in probs) / len(windows)
    evenness = entropy / math.log2(len(windows[0]))
    return sum(map(len, words)) / len(ids), encoder.byte_tokens[ids].mean(), evenness


def brute_force_passing_ids(rows, scripts: dict[int, str]) -> set[int]:
    encoder_specs = zip(
        (SentencePieceEncoder, TiktokenEncoder), QualityConfig().vocabularies
    )
    encoders = [
        encoder_cls(resolve_vocabulary_path(name).read_bytes())
        for encoder_cls, name in encoder_specs
    ]
    groups, passing = defaultdict(dict), set()
    for doc_id, text, lang, _ in rows:
        if not base_by_brute_force(text or "")[-1]:
            metrics = [
                compute_full_text_fertility(encoder, text) for encoder in encoders
            ]
            groups[scripts[doc_id], lang][text] = np.array(metrics)

    for (script, lang), metrics_by_text in groups.items():
        q1, median, q3 = np.quantile(
            np.round(list(metrics_by_text.values()), 3), [0.25, 0.5, 0.75], 0
        )
        min_tolerance = median * [0.1, 0, 0.05] + [0, 0.1, 0]
        tolerance = np.maximum(4 * (q3 - q1) / 1.349, min_tolerance) * (
            1 + 20 / len(metrics_by_text)
        )
        thresholds = SCRIPT_THRESHOLDS[script]
        for text, text_metrics in metrics_by_text.items():
            (min_chars, byte_share, _), (max_chars, _, evenness) = text_metrics.min(
                axis=0
            ), text_metrics.max(axis=0)
            if (
                (text_metrics >= median - tolerance)[:, [0, 2]].all()
                and (text_metrics <= median + tolerance)[:, [0, 1]].all()
                and thresholds.min_chars_per_token <= max_chars
                and min_chars <= thresholds.max_chars_per_token
                and byte_share <= thresholds.max_byte_share
                and evenness >= thresholds.min_evenness
            ):
                passing.add((text, lang))
    return {doc_id for doc_id, text, lang, _ in rows if (text, lang) in passing}


def generate_text_from_chars(characters: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(characters, k=4)) for _ in range(120))


def test_base_rules_match_brute_force(spark, folder):
    quality_df = queries.quality_verdicts(spark, folder)
    assert to_multiset(quality_df, *BASE_COLUMNS) == expected_per_document(
        folder, base_by_brute_force
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_base_rule_boundaries(spark):
    half_repeated = " ".join(["a b c d e"] * 6 + [f"w{i}" for i in range(30)])
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        f"e {half_repeated}",
        "a a a a",
        "x\n \nx\n \nx \n<#>",
    ]
    expected = Counter(
        (doc_id, *base_by_brute_force(text)) for doc_id, text in enumerate(texts)
    )
    assert (
        to_multiset(
            evaluate_quality(documents(spark, make_document_rows(texts))), *BASE_COLUMNS
        )
        == expected
    )
    assert [row[-1] for row in sorted(expected)] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]


def test_keeps_labeled_good_documents_and_drops_most_junk(spark, tables):
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    is_good = {row["doc_id"]: row["quality"] == 1 for row in labels}
    results = (
        queries.quality_verdicts(spark, tables).filter("NOT base_failed").collect()
    )
    confusion = Counter(
        (is_good[row.doc_id], row.kept) for row in results if row.doc_id in is_good
    )
    assert (
        confusion[True, True] > 100 * confusion[True, False]
        and confusion[False, False] > confusion[False, True]
    )


def test_fertility_matches_reference_tokenizer(spark):
    text = f"{generate_text(2, 80)} \U00013000\U00013001"
    model_bytes = resolve_vocabulary_path(QualityConfig().vocabularies[0]).read_bytes()
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    ids = model.encode(text)
    counts = [*Counter(ids[:128]).values(), *Counter(ids[-128:]).values()]
    entropy = sum(n / 128 * math.log2(128 / n) for n in counts) / 2
    assert 128 < len(ids) <= 256
    row = evaluate_quality(documents(spark, make_document_rows([text]))).first()
    assert row.chars_per_token == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert row.byte_share == pytest.approx(8 / len(ids))
    assert row.token_entropy == pytest.approx(entropy)


@pytest.mark.parametrize("second", ["byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"])
def test_thresholds_are_computed_per_language_and_script(spark, second):
    korean_chars = "가나다라마바사아자차"
    rows = make_document_rows(generate_text(seed, 120) for seed in range(40))
    rows += [
        (100 + seed, generate_text_from_chars(korean_chars, seed), "ko", "web")
        for seed in range(25)
    ]
    rows += [
        (200 + seed, generate_text_from_chars("qxzjkvw", seed), "xx", "web")
        for seed in range(25)
    ]
    # Two synthetic junk documents, a Korean text with a null language and a single Greek text.
    rows += [
        (300, generate_text_from_chars("qxzjkvw", 99), "en", "web"),
        (301, generate_text(50, 120).replace(" ", "\U00013000 "), "en", "web"),
        (302, generate_text_from_chars(korean_chars, 99), None, "web"),
        (303, generate_text_from_chars("αβγδεζηθ", 0), "el", "web"),
    ]
    quality_df = evaluate_quality(
        documents(spark, rows), QualityConfig(("piece_bpe_32k.model", second))
    )
    rejected = to_multiset(quality_df.filter("NOT kept"), "doc_id", "reason")
    assert rejected == Counter([(300, "short tokens"), (301, "byte fallback")])
    assert to_multiset(quality_df, "script") == {
        ("Latin",): 67,
        ("Hangul",): 26,
        ("Greek",): 1,
    }


def test_kept_documents_match_brute_force(spark, tables):
    results = queries.quality_verdicts(spark, tables).collect()
    expected = brute_force_passing_ids(
        read_rows(tables), {row.doc_id: row.script for row in results}
    )
    assert {row.doc_id for row in results if row.kept} == expected


def test_drops_junk_regardless_of_group_size_or_duplication(spark):
    # Both the junk and the Korean sentences are synthetic test data.
    private_use_chars = "".join(map(chr, range(0xE000, 0xF000)))
    korean_text = (
        "위원회는 화요일에 모여 내년 예산을 논의했고 긴 토론 끝에 이를 승인했다. 도서관은 봄부터 주말에도 "
        "문을 열고, 오래된 다리는 여름에 고친다. 주민들은 버스 노선을 늘려 달라고 요청했으며 시장은 "
        "가을까지 답하겠다고 약속했다. 학교 급식에는 가까운 농장의 채소가 더 많이 쓰일 예정이다. 다음 "
        "회의는 두 달 뒤 같은 장소에서 열리며 누구나 참석해 의견을 말할 수 있다."
    )
    rows = [(0, generate_text(seed, 120), "en", "web") for seed in range(40)]
    rows += [
        (1, generate_text_from_chars(private_use_chars, seed), "rare", "web")
        for seed in range(19)
    ]
    rows += [
        (2, generate_text_from_chars(private_use_chars, seed), "common", "web")
        for seed in range(60)
    ]
    rows += [(3, generate_text_from_chars("qxzjkvw", 0), "en", "web")] * 60
    rows += [
        (4, korean_text, "ko", "web"),
        (5, generate_text_from_chars(private_use_chars, 0), None, "web"),
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    assert to_multiset(quality_df.filter("kept"), "doc_id") == {(0,): 40, (4,): 1}
    assert quality_df.filter("base_failed").isEmpty()


def test_thresholds_are_inclusive(spark):
    text = generate_text(3, 90)
    vocabulary = QualityConfig().vocabularies[0]
    chars_per_token, *_ = compute_full_text_fertility(
        SentencePieceEncoder(resolve_vocabulary_path(vocabulary).read_bytes()), text
    )
    for threshold, reason in [
        (chars_per_token, None),
        (math.nextafter(chars_per_token, 9), "short tokens"),
    ]:
        config = QualityConfig(
            (vocabulary,),
            (("Latin", ScriptThresholds(threshold, 0.0, chars_per_token)),),
        )
        assert (
            evaluate_quality(documents(spark, make_document_rows([text]), 1), config)
            .first()
            .reason
            == reason
        )


def test_drop_low_quality_preserves_schema_and_row_values(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (1005, "short", "en", "web")])
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df
    ) <= to_multiset(docs_df)
    assert to_multiset(filtered_df, "doc_id") == Counter(
        zip([1003, 1004, 1004, 1005, 1005, None])
    )
