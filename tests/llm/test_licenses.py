import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from clickprep.llm import license_texts, queries
from clickprep.llm.licenses import LicenseScanConfig, scan_licenses
from tests.llm.support import (
    documents,
    make_document_rows,
    expected_per_document,
    generate_text,
)
from tests.support import to_multiset


def split_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def to_bigrams(words: list[str]) -> list[tuple]:
    return list(zip(words, words[1:]))


@cache
def templates_of(rules: LicenseScanConfig) -> list[tuple[str, set, int]]:
    tokenized = [
        (label, to_bigrams(split_words(notice))) for label, notice in rules.templates
    ]
    return [
        (label, set(bigrams), 2 ** math.ceil(math.log2(len(bigrams))))
        for label, bigrams in tokenized
    ]


def brute_force_matches(text: str, rules: LicenseScanConfig) -> list[tuple]:
    bigrams = to_bigrams(split_words(text))
    distinct_bigrams = set(bigrams)
    matches = [
        (label, template_idx, start, containment)
        for template_idx, (label, template_bigrams, stride) in enumerate(
            templates_of(rules)
        )
        if template_bigrams & distinct_bigrams
        for start in range(0, len(bigrams), stride)
        for block in [bigrams[start : start + 2 * stride]]
        if (
            containment := len(template_bigrams.intersection(block))
            / len(template_bigrams)
        )
        >= rules.containment
    ]
    return sorted(matches, key=lambda match: match[2])


def report_by_brute_force(text: str) -> tuple:
    words = split_words(text)
    phrase_matches = [
        (pos, label)
        for label, phrase in license_texts.PHRASES
        for phrase_words in [phrase.split()]
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    template_matches = brute_force_matches(text, LicenseScanConfig())
    starts = [pos for pos, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | {label for label, *_ in template_matches})),
        max((containment for *_, containment in template_matches), default=0.0),
        len(template_matches),
    )


def test_query_matches_brute_force(spark, folder):
    assert to_multiset(queries.license_labels(spark, folder)) == expected_per_document(
        folder, report_by_brute_force
    )


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(7)

    def random_text(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(2, max_words))
        )

    rules = LicenseScanConfig(
        tuple((f"t{i}", random_text(12)) for i in range(25)), (), containment
    )
    texts = [random_text(80) for _ in range(150)]
    actual = (
        scan_licenses(documents(spark, make_document_rows(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    expected = [brute_force_matches(text, rules) for text in texts]
    assert [row.matches for row in actual] == expected
    assert sum(map(len, expected)) > 100


def test_detects_wrapped_and_edited_notices_but_not_across_documents(spark):
    mit_notice = (
        "// PERMISSION is hereby granted, free of charge, to anyone obtaining a copy\n"
        '// of this software and associated documentation files (the "Software"), to deal\n'
        "// in the Software without restriction"
    )
    texts = [
        f"{generate_text(1, 45)} {mit_notice} {generate_text(2, 45)}",
        "Licensed under CC BY-NC 4.0.",
        "all rights",
        "reserved, mit the license under",
    ]
    actual = scan_licenses(
        documents(spark, make_document_rows(texts), 1).sortWithinPartitions("doc_id")
    ).collect()
    assert [row.labels for row in actual] == [["mit"], ["cc-by", "cc-by-nc"], [], []]
    assert 0.8 <= actual[0].score < 1 == actual[1].score
    assert Counter(row.score for row in actual)[0.0] == 2


def test_labels_spdx_identifiers_variants_and_full_texts(spark):
    expected = {
        "// SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "/* SPDX-License-Identifier: MPL-2.0 */": ["mpl-2.0"],
        "Photo: CC BY-NC-ND 4.0": ["cc-by", "cc-by-nc", "cc-by-nc-nd"],
    }
    for label, text in license_texts.FULL_TEXTS.items():
        # Drop the opening words so that only the full-text template can identify the license.
        expected[
            f"{generate_text(1, 333)} {text.split(maxsplit=7)[-1]} {generate_text(2, 50)}"
        ] = [label]
    actual = (
        scan_licenses(documents(spark, make_document_rows(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(expected.values())


def test_long_template_does_not_increase_block_size_of_short_templates(spark):
    rules = LicenseScanConfig(
        (*license_texts.TEMPLATES, ("long", generate_text(3, 1500)))
    )
    fragmented_notice = (
        f"under the {generate_text(4, 300)} the MIT {generate_text(5, 300)} mit License"
    )
    docs_df = documents(
        spark,
        make_document_rows(
            [fragmented_notice, f"{generate_text(6, 2000)} {generate_text(3, 1400)}"]
        ),
    )
    assert [row.labels for row in sorted(scan_licenses(docs_df, rules).collect())] == [
        [],
        ["long"],
    ]


def test_rejects_invalid_config(spark):
    with pytest.raises(ValueError, match="containment"):
        LicenseScanConfig(containment=0)
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(
            documents(spark, []), LicenseScanConfig(templates=(("mit", "MIT"),))
        )
