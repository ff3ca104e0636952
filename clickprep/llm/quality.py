"""Document quality filtering based on tokenizer fertility.

A tokenizer trained on clean text encodes clean text with few, diverse tokens. Markup, all-caps
text, mojibake and repetition show up as few characters per token, byte-fallback tokens, or low
token entropy. Several vocabularies are used because script coverage differs between them.

Every document must satisfy the fixed thresholds for its script. In addition, tighter thresholds are
fitted per language and script on all of that group's distinct texts. Only one row of metrics per
document is materialized; no text is shuffled.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    create_map,
    forall,
    greatest,
    isnull,
    least,
    lit,
    log2,
    percentile,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from clickprep.llm import corpus
from clickprep.llm.arrays import (
    Batches,
    rebatch_by_size,
    list_sums,
    build_struct_lists,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    to_bytes,
)
from clickprep.llm.tokenizing import Encoder, Vocabulary
from clickprep.llm.words import WHITESPACE_TRANSLATION, to_code_points, split_words
from clickprep.operators.joins import lookup
from clickprep.session import materialize

_SYMBOLS = b"#*$%&|<>"

# Maps the first code point of each Unicode range to the script it is counted as.
_SCRIPTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Indic",
    0x0E00: "Thai",
    0x0E80: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Symbols",
    0x2C00: "Other",
    0x2E00: "Symbols",
    0x3040: "Kana",
    0x3100: "Other",
    0x3200: "Symbols",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Symbols",
    0xF900: "Han",
    0xFB00: "Other",
    0xFFF0: "Symbols",
    0x10000: "Other",
    0x1D000: "Symbols",
    0x1E000: "Other",
    0x1F000: "Symbols",
    0x20000: "Han",
    0x40000: "Symbols",
}


class ScriptThresholds(NamedTuple):
    """Fixed thresholds that natural text in a script meets with its best-suited vocabulary."""

    min_chars_per_token: float
    max_byte_share: float
    max_chars_per_token: float = 8.0
    min_evenness: float = 0.25


# Loose thresholds for the default vocabularies. Emoji and private-use characters don't count as text.
SCRIPT_THRESHOLDS = {
    "Latin": ScriptThresholds(0.8, 0.4),
    "Cyrillic": ScriptThresholds(0.8, 0.4),
    "Greek": ScriptThresholds(0.5, 0.6),
    "Armenian": ScriptThresholds(0.5, 0.6),
    "Hebrew": ScriptThresholds(0.5, 0.6),
    "Arabic": ScriptThresholds(0.5, 0.6),
    "Thai": ScriptThresholds(0.5, 0.6),
    "Kana": ScriptThresholds(0.4, 0.8),
    "Han": ScriptThresholds(0.4, 0.8),
    "Hangul": ScriptThresholds(0.4, 0.8),
    "Indic": ScriptThresholds(0.25, 1.0),
    "Other": ScriptThresholds(0.2, 1.0),
    "Symbols": ScriptThresholds(2.0, 0.1),
}

# Entropy grows with length, so it is averaged over windows of this many tokens.
_ENTROPY_WINDOW_TOKENS = 128
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_METRICS_SCHEMA = (
    f"{corpus.DOC_KEY_SCHEMA}, doc_id long, lang string, script string, n_words long, word_chars long, "
    "n_symbols long, n_dup_lines long, n_repeat_words long, "
    "fertility array<struct<n_tokens long, n_byte_tokens long, token_entropy double>>"
)
_FITTED_METRICS = ("chars_per_token", "byte_share", "evenness")


@dataclass(frozen=True)
class QualityConfig:
    """Settings that determine when a document is rejected.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` percent of them
    in repeated trigrams. Fitted thresholds lie ``deviations`` robust standard deviations from the
    median, with a minimum margin given by the fraction ``tolerance``. Entropy is logarithmic, so it
    uses ``entropy_tolerance`` instead. Small samples are unreliable, so the margin for a group of
    ``n`` texts is scaled by ``1 + caution / n``.
    """

    vocabularies: tuple[str, ...] = (
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    )
    outer_bands: tuple[tuple[str, ScriptThresholds], ...] = tuple(
        SCRIPT_THRESHOLDS.items()
    )
    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    tolerance: float = 0.1
    entropy_tolerance: float = 0.05
    caution: float = 20.0


def evaluate_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each document's metrics, ``base_failed``, ``kept`` and rejection ``reason``, if any.

    ``fertility`` holds the metrics for each vocabulary, with every word encoded as if preceded by
    one space. The first vocabulary's metrics are also top-level columns. A document is rejected if
    all vocabularies violate a fixed threshold for its script, or if any vocabulary violates a
    threshold fitted for its group.

    ``docs`` must also have a ``lang`` column; null is treated as its own language. Thresholds are
    inclusive. Null and empty texts have no words and fail the base rules. Duplicate texts count
    once during fitting and get the same result.
    """
    metrics = materialize(_compute_metrics(docs, config))
    group_key = to_json(struct("script", "lang")).alias("group")
    valid_metrics = (
        metrics.where(~col("base_failed"))
        .select(group_key, "text_key", "fertility")
        .distinct()
    )
    with_thresholds = metrics.select("*", group_key).join(
        lookup(_fit_thresholds(valid_metrics, config)), "group", "left"
    )

    def get_script_threshold(threshold_name: str) -> Column:
        entries = [
            (script, getattr(thresholds, threshold_name))
            for script, thresholds in config.outer_bands
        ]
        return try_element_at(create_map(*map(lit, chain(*entries))), col("script"))

    def violates(threshold_name: str) -> Column:
        bound_type, metric = threshold_name.split("_", 1)
        sign = 1 if bound_type == "max" else -1
        values = col("fertility")[metric]
        fitted_violations = zip_with(
            values, threshold_name, lambda value, bound: sign * value > sign * bound
        )
        violates_fixed = forall(
            values,
            lambda value: sign * value > sign * get_script_threshold(threshold_name),
        )
        return violates_fixed | array_contains(fitted_violations, True)

    reason = (
        when(col("n_words") < config.min_words, "few words")
        .when(col("base_failed"), "repeated words")
        .when(violates("max_byte_share"), "byte fallback")
        .when(violates("min_chars_per_token"), "short tokens")
        .when(violates("max_chars_per_token"), "long tokens")
        .when(violates("min_evenness"), "low entropy")
    )
    first_vocab_metrics = (
        col("fertility")[0][name].alias(name)
        for name in (*_FITTED_METRICS, "token_entropy")
    )
    evaluated = with_thresholds.select(
        *metrics.columns, *first_vocab_metrics, reason.alias("reason")
    )
    return evaluated.withColumn("kept", isnull("reason"))


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all their columns."""
    rejected = evaluate_quality(docs, config).where(~col("kept"))
    return corpus.filter_by_keys(docs, rejected, listed=False)


def _fit_thresholds(valid_metrics: DataFrame, config: QualityConfig) -> DataFrame:
    """Fit the four thresholds for each group, as arrays with one element per vocabulary."""

    def compute_quartiles(metric: str, vocab_index: int) -> Column:
        # Rounding bounds the histogram size, and each task pre-aggregates it before the shuffle.
        return percentile(
            F.round(col("fertility")[vocab_index][metric], 3), [0.25, 0.5, 0.75]
        )

    def compute_bounds(
        metric: str, sign: int, tolerance: float, relative: bool = True
    ) -> Column:
        def compute_bound(quartiles: Column) -> Column:
            q1, median, q3 = (quartiles[index] for index in range(3))
            spread = config.deviations * (q3 - q1) / _IQR_PER_STDDEV
            margin = greatest(spread, tolerance * (median if relative else lit(1)))
            return median + sign * margin * (1 + config.caution / col("texts"))

        return transform(metric, compute_bound)

    vocab_indices = range(len(config.vocabularies))
    quartile_aggs = [
        array(*(compute_quartiles(name, i) for i in vocab_indices)).alias(name)
        for name in _FITTED_METRICS
    ]
    return (
        valid_metrics.groupBy("group")
        .agg(count("*").alias("texts"), *quartile_aggs)
        .select(
            "group",
            compute_bounds("chars_per_token", -1, config.tolerance).alias(
                "min_chars_per_token"
            ),
            compute_bounds("chars_per_token", 1, config.tolerance).alias(
                "max_chars_per_token"
            ),
            compute_bounds("byte_share", 1, config.tolerance, relative=False).alias(
                "max_byte_share"
            ),
            compute_bounds("evenness", -1, config.entropy_tolerance).alias(
                "min_evenness"
            ),
        )
    )


def _compute_metrics(docs: DataFrame, config: QualityConfig) -> DataFrame:
    texts = docs.select(
        *corpus.key_columns(),
        corpus.doc_id(),
        col("lang").cast("string"),
        corpus.text(),
    )
    vocabularies = [Vocabulary(docs.sparkSession, name) for name in config.vocabularies]

    def compute_ratios(token_stats: Column) -> Column:
        n_tokens = token_stats["n_tokens"]
        entropy = token_stats["token_entropy"]
        max_entropy = log2(least(n_tokens, lit(_ENTROPY_WINDOW_TOKENS)))
        return struct(
            try_divide("word_chars", n_tokens).alias("chars_per_token"),
            try_divide(token_stats["n_byte_tokens"], n_tokens).alias("byte_share"),
            entropy.alias("token_entropy"),
            try_divide(entropy, max_entropy).alias("evenness"),
        )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > config.max_repeat_percent * n_words
    return texts.mapInArrow(
        partial(_compute_metrics_batches, vocabularies), _METRICS_SCHEMA
    ).withColumns(
        {
            "fertility": transform("fertility", compute_ratios),
            "base_failed": (n_words < config.min_words) | is_repetitive,
        }
    )


def _compute_metrics_batches(
    vocabularies: list[Vocabulary], batches: Batches
) -> Batches:
    encoders = [vocabulary.encoder() for vocabulary in vocabularies]
    for chunk in rebatch_by_size(batches, 1 << 19):
        split = split_words(chunk["text"], WHITESPACE_TRANSLATION)
        words = pc.dictionary_encode(split.strings())
        word_ids = words.indices.to_numpy()
        word_chars = list_sums(
            pc.utf8_length(words.dictionary).to_numpy()[word_ids], split.per_text
        )
        token_stats = [
            _compute_token_stats(encoder, words, split.per_text) for encoder in encoders
        ]
        fertility = {
            name: np.stack([stats[name] for stats in token_stats], 1).ravel()
            for name in token_stats[0]
        }
        texts = to_bytes(chunk["text"])
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in chunk.schema.names if name != "text"},
                "script": _detect_dominant_scripts(chunk["text"], word_chars),
                "n_words": split.per_text,
                "word_chars": word_chars,
                "n_symbols": [
                    len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
                ],
                "n_dup_lines": list(map(_count_duplicate_lines, texts)),
                "n_repeat_words": _count_repeated_words(word_ids, split.per_text),
                "fertility": build_struct_lists(
                    fertility,
                    list_parent_indices([len(encoders)] * len(chunk)),
                    len(chunk),
                ),
            }
        )


def _compute_token_stats(
    encoder: Encoder, words: pa.DictionaryArray, word_counts: np.ndarray
) -> dict:
    prefixed_words = pc.utf8_replace_slice(words.dictionary, 0, 0, encoder.word_prefix)
    words = pa.DictionaryArray.from_arrays(words.indices, prefixed_words, safe=False)
    tokens, n_tokens = encoder.encode_words(words, word_counts)
    return {
        "n_tokens": n_tokens,
        "n_byte_tokens": list_sums(encoder.byte_tokens[tokens], n_tokens),
        "token_entropy": _mean_window_entropy(tokens, n_tokens),
    }


def _detect_dominant_scripts(texts: pa.Array, word_chars: np.ndarray) -> list[str]:
    """Return the most frequent script among each text's word characters. ASCII counts as Latin."""
    script_names, script_ids = np.unique(list(_SCRIPTS.values()), return_inverse=True)
    scripts = ["Latin"] * len(texts)
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    for index in np.flatnonzero(2 * continuation_bytes > word_chars):
        code_points = to_code_points(texts[index].as_py())
        range_indices = (
            np.searchsorted(
                list(_SCRIPTS), code_points[code_points > ord(" ")], "right"
            )
            - 1
        )
        scripts[index] = str(
            script_names[np.bincount(script_ids[range_indices]).argmax()]
        )
    return scripts


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Count, per text, the words covered by a trigram that occurs more than once in that text."""
    text_indices = list_parent_indices(word_counts)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    vocab_size = int(word_ids.max(initial=0)) + 1
    unigram_ids = text_indices[starts] * vocab_size + word_ids[starts]
    bigram_ids = pd.factorize(unigram_ids * vocab_size + word_ids[starts + 1])[0]
    trigram_ids = pd.factorize(bigram_ids * vocab_size + word_ids[starts + 2])[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return list_sums(covered, word_counts)


def _mean_window_entropy(tokens: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return each text's mean window entropy in bits. The last window is aligned to the text's end."""
    window_counts = -(-token_counts // _ENTROPY_WINDOW_TOKENS)
    text_indices = list_parent_indices(window_counts)
    sizes = np.minimum(token_counts[text_indices], _ENTROPY_WINDOW_TOKENS)
    starts = np.minimum(
        ranges(0, window_counts) * _ENTROPY_WINDOW_TOKENS,
        token_counts[text_indices] - sizes,
    )
    window_tokens = tokens[
        ranges(lengths_to_offsets(token_counts)[text_indices] + starts, sizes)
    ]
    packed_keys, counts = np.unique(
        list_parent_indices(sizes) << 32 | window_tokens, return_counts=True
    )
    probs = counts / sizes[packed_keys >> 32]
    entropy_sums = np.bincount(
        text_indices[packed_keys >> 32], -probs * np.log2(probs), len(token_counts)
    )
    return entropy_sums / np.maximum(window_counts, 1)
