"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram. A block matches a template if it contains at least a given fraction of
the template's tokens. Tokens are sorted by ascending corpus frequency, and prefix, length and
positional filters (Xiao et al., 2008) prune candidate pairs with no false negatives. Templates are
bucketed by length, and each bucket has its own block width, so a short notice never matches words
that are far apart. The templates are shipped to every task, so only token counts are shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_sort, array_union, coalesce, lit

from clickprep.llm import corpus, license_texts
from clickprep.llm.arrays import (
    Batches,
    rebatch_by_size,
    search_sorted,
    list_sums,
    locate_in_lists,
    build_struct_lists,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    run_bounds,
)
from clickprep.llm.words import LOWER_ALNUM_TRANSLATION, split_words

# Caps the data shipped to each task. All well-known licenses combined use about a tenth of this.
_MAX_TEMPLATE_CHARS = 32 << 20

_SCAN_SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<label string, start long>>, "
    "matches array<struct<label string, template long, start long, containment double>>"
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Templates and phrases as (label, text) pairs, and the containment threshold for a match."""

    templates: tuple[tuple[str, str], ...] = license_texts.TEMPLATES
    phrases: tuple[tuple[str, str], ...] = license_texts.PHRASES
    containment: float = 0.8

    def __post_init__(self):
        if not 0 < self.containment <= 1:
            raise ValueError("the containment must be above 0 and at most 1")
        if not 0 < sum(len(text) for _, text in self.templates) <= _MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"give templates of 1 to {_MAX_TEMPLATE_CHARS} characters in all"
            )


def scan_licenses(
    docs: DataFrame, rules: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license matches for each row of ``docs``.

    ``phrases`` lists every exact phrase occurrence, and ``matches`` lists every (block, template)
    pair at or above the containment threshold. Both report ``start`` as a word offset.
    A template's blocks start every ``stride`` words and span two strides, where ``stride`` is its
    token count rounded up to a power of two. Matching ignores line breaks, punctuation and ASCII
    case. ``labels`` is the sorted union of the labels in both lists, and ``score`` is the highest
    containment, or 0 if no template matches. Null and empty texts have zero words.
    """
    texts_df = docs.select(corpus.doc_id(), corpus.text())
    lexicon = _Lexicon(rules)
    counts_df = texts_df.mapInArrow(
        partial(_count_tokens, lexicon), "token long, n long"
    )
    frequencies = np.zeros(len(lexicon.pairs), np.int64)
    for token, frequency in counts_df.groupBy("token").sum("n").collect():
        frequencies[token] = frequency

    indexes = [
        _TemplateIndex(lexicon, stride, frequencies, rules.containment)
        for stride in np.unique(lexicon.strides)
    ]
    labels = array_sort(array_union("phrases.label", "matches.label"))
    score = coalesce(array_max("matches.containment"), lit(0.0))
    scanned_df = texts_df.mapInArrow(
        partial(_scan_batches, rules, lexicon, indexes), _SCAN_SCHEMA
    )
    return scanned_df.withColumns({"labels": labels, "score": score})


class _Lexicon:
    """Integer IDs for the configured words and tokens. Other tokens cannot affect an overlap."""

    def __init__(self, rules: LicenseScanConfig):
        texts = pa.array([text for _, text in (*rules.templates, *rules.phrases)])
        self.words = pc.unique(split_words(texts, LOWER_ALNUM_TRANSLATION).strings())
        word_ids, word_counts = self.number_words(texts)
        encoded = np.split(word_ids, lengths_to_offsets(word_counts)[1:-1])
        templates = encoded[: len(rules.templates)]
        self.phrases = encoded[len(rules.templates) :]
        if min(map(len, templates)) < 2 or not word_counts.all():
            raise ValueError("a template needs two words, and a phrase one")

        bigrams = [self._pair(words[:-1], words[1:]) for words in templates]
        self.pairs = np.unique(np.concatenate(bigrams))
        self.templates = [
            np.unique(np.searchsorted(self.pairs, codes)) for codes in bigrams
        ]
        self.strides = np.array(
            [1 << (len(codes) - 1).bit_length() for codes in bigrams]
        )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.words) + second

    def number_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID of each word (-1 if out of vocabulary) and the word count of each text."""
        words = split_words(texts, LOWER_ALNUM_TRANSLATION)
        return (
            pc.index_in(words.strings(), self.words).fill_null(-1).to_numpy(),
            words.per_text,
        )

    def find_tokens(
        self, word_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, word offset and ID of each token that occurs in any template."""
        starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        tokens, is_known = search_sorted(
            self.pairs, self._pair(word_ids[starts], word_ids[starts + 1])
        )
        text_idx, positions = locate_in_lists(starts, word_counts)
        is_valid = is_known & (positions + 1 < word_counts[text_idx])
        return text_idx[is_valid], positions[is_valid], tokens[is_valid]

    def find_phrases(self, word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return a 3 x N array with the text index, word offset and phrase ID of each match."""
        matches = [np.zeros((3, 0), np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            starts = np.flatnonzero(word_ids == phrase[0])
            text_idx, positions = locate_in_lists(starts, word_counts)
            windows = word_ids.take(
                starts[:, None] + np.arange(len(phrase)), mode="clip"
            )
            is_match = (windows == phrase).all(axis=1) & (
                positions + len(phrase) <= word_counts[text_idx]
            )
            matches.append(
                np.stack([text_idx, positions, np.full_like(text_idx, phrase_id)])[
                    :, is_match
                ]
            )
        all_matches = np.concatenate(matches, axis=1)
        return all_matches[:, np.lexsort(all_matches[::-1])]


class _TemplateIndex:
    """Templates of one stride as sorted token ranks, with an inverted index on their prefixes.

    A block that contains ``needed`` of a template's tokens must contain one of its first
    ``size - needed + 1``, so only those rarest tokens are indexed.
    """

    def __init__(
        self,
        lexicon: _Lexicon,
        stride: int,
        frequencies: np.ndarray,
        containment: float,
    ):
        self.stride = stride
        self.numbers = np.flatnonzero(lexicon.strides == stride)
        templates = [lexicon.templates[template_id] for template_id in self.numbers]
        self.rank_of = np.argsort(np.argsort(frequencies, kind="stable"))
        self.ranks = np.concatenate(
            [np.sort(self.rank_of[tokens]) for tokens in templates]
        )
        self.is_used = np.isin(self.rank_of, self.ranks)
        self.sizes = np.array([len(tokens) for tokens in templates])
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        self.needed = np.array(
            [math.ceil(round(containment * size, 9)) for size in self.sizes]
        )

        prefix_lengths = self.sizes - self.needed + 1
        prefix_ranks = self.ranks[ranges(self.starts, prefix_lengths)]
        order = np.argsort(prefix_ranks, kind="stable")
        self.listed_template = list_parent_indices(prefix_lengths)[order]
        self.listed_position = ranges(0, prefix_lengths)[order]
        self.list_sizes = np.bincount(prefix_ranks, minlength=len(frequencies))
        self.list_starts = lengths_to_offsets(self.list_sizes)

    def matches(
        self,
        text_idx: np.ndarray,
        positions: np.ndarray,
        tokens: np.ndarray,
        word_counts: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start offset, template ID and containment of each match."""
        text_idx, positions, tokens = (
            array[self.is_used[tokens]] for array in (text_idx, positions, tokens)
        )
        # Blocks overlap: each token belongs to the block starting in its stride and the previous one.
        blocks_per_text = word_counts // self.stride + 1
        first_block = lengths_to_offsets(blocks_per_text)[text_idx]
        local_block = positions // self.stride
        blocks = np.concatenate(
            [first_block + local_block, first_block + np.maximum(local_block - 1, 0)]
        )
        block, template, containment = self._join(blocks, np.tile(tokens, 2))
        match_text_idx, block = locate_in_lists(block, blocks_per_text)
        return match_text_idx, block * self.stride, self.numbers[template], containment

    def _join(self, blocks: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the block, template and containment of each match, sorted by block and template."""
        entries = np.unique(blocks * len(self.rank_of) + self.rank_of[tokens])
        block, template = self._candidates(*np.divmod(entries, len(self.rank_of)))

        sizes = self.sizes[template]
        ranks = self.ranks[ranges(self.starts[template], sizes)]
        _, in_block = search_sorted(
            entries, np.repeat(block, sizes) * len(self.rank_of) + ranks
        )
        overlap = list_sums(in_block, sizes)
        is_match = overlap >= self.needed[template]
        return block[is_match], template[is_match], (overlap / sizes)[is_match]

    def _candidates(
        self, blocks: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_sizes = np.diff(run_bounds(blocks))
        entry_idx = list_parent_indices(self.list_sizes[ranks])
        size = np.repeat(block_sizes, block_sizes)[entry_idx]
        position = ranges(0, block_sizes)[entry_idx]
        posting_idx = ranges(self.list_starts[ranks], self.list_sizes[ranks])
        template = self.listed_template[posting_idx]
        min_overlap = self.needed[template]
        template_remaining = self.sizes[template] - self.listed_position[posting_idx]
        max_remaining_overlap = np.minimum(size - position, template_remaining) - 1

        pair_key = blocks[entry_idx] * len(self.sizes) + template
        length_filtered_idx = np.flatnonzero(size >= min_overlap)
        hits = length_filtered_idx[
            np.argsort(pair_key[length_filtered_idx], kind="stable")
        ]
        bounds = run_bounds(pair_key[hits])
        first = hits[bounds[:-1]]
        last = hits[bounds[1:] - 1]
        passes_prefix_filter = position[first] <= (size - min_overlap)[first]
        passes_positional_filter = (
            np.diff(bounds) + max_remaining_overlap[last] >= min_overlap[last]
        )
        return np.divmod(
            pair_key[first[passes_prefix_filter & passes_positional_filter]],
            len(self.sizes),
        )


def _count_tokens(lexicon: _Lexicon, batches: Batches) -> Batches:
    counts = np.zeros(len(lexicon.pairs), np.int64)
    for batch in rebatch_by_size(batches):
        *_, tokens = lexicon.find_tokens(*lexicon.number_words(batch["text"]))
        counts += np.bincount(tokens, minlength=len(counts))
    yield pa.record_batch({"token": np.flatnonzero(counts), "n": counts[counts > 0]})


def _scan_batches(
    rules: LicenseScanConfig,
    lexicon: _Lexicon,
    indexes: list[_TemplateIndex],
    batches: Batches,
) -> Batches:
    phrase_labels = pa.array([label for label, _ in rules.phrases], pa.string())
    template_labels = pa.array([label for label, _ in rules.templates])
    for batch in rebatch_by_size(batches):
        word_ids, word_counts = lexicon.number_words(batch["text"])
        phrase_text_idx, phrase_start, phrase_ids = lexicon.find_phrases(
            word_ids, word_counts
        )

        tokens = lexicon.find_tokens(word_ids, word_counts)
        matches_per_stride = [index.matches(*tokens, word_counts) for index in indexes]
        match_columns = list(map(np.concatenate, zip(*matches_per_stride)))
        order = np.lexsort(match_columns[2::-1])
        match_text_idx, start, template, containment = (
            column[order] for column in match_columns
        )

        phrases = {"label": phrase_labels.take(phrase_ids), "start": phrase_start}
        matches = {
            "label": template_labels.take(template),
            "template": template,
            "start": start,
            "containment": containment,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "phrases": build_struct_lists(phrases, phrase_text_idx, len(batch)),
                "matches": build_struct_lists(matches, match_text_idx, len(batch)),
            }
        )
