"""Detect and collapse periodic runs of words, as found in scraped menus and looping model output.

A run is a diagonal in the text's self-alignment, at a lag equal to its period. Runs are found by
seed-and-extend. A run of period ``q`` overlaps its own shifted copy in at least
:meth:`PeriodicRunConfig.overlap` words, so each band of periods is seeded with k-grams as long as
the band's guaranteed overlap. Occurrences of a seed within a text are paired, and each pair is
extended along its diagonal. The furthest position covered at each lag is tracked to skip pairs that
would only find the same match again.

The maximum period in a band is ``k``. A seed therefore contains a full period, and by the Fine and
Wilf theorem its *next* occurrence is exactly one period later. Only consecutive occurrences need to
be paired, so a text of ``n`` identical words costs ``n`` pairs per band rather than ``n * n``. Seeds
get exact ids rather than hashes. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickprep.llm import corpus
from clickprep.llm.arrays import (
    Batches,
    rebatch_by_size,
    locate_in_lists,
    build_struct_lists,
    list_parent_indices,
    run_bounds,
    to_bytes,
)
from clickprep.llm.words import WHITESPACE_TRANSLATION, split_words, word_end_offsets

_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, "
    "n_dropped long, text string"
)
_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run needs at least three repeats")

    def overlap(self, period: int) -> int:
        """Return the minimum number of words in a run that match the word one period later."""
        return max(self.min_words, self.min_repeats * period) - period

    def bands(self) -> Iterator[tuple[int, int]]:
        """Yield each band's minimum period and seed length, which is also its maximum period."""
        min_period = 1
        while True:
            seed_length = self.overlap(min_period)
            # While ``min_words`` is the binding constraint, longer periods guarantee less overlap.
            while any(
                self.overlap(period) < seed_length
                for period in self._short_periods(min_period, seed_length)
            ):
                seed_length -= 1
            yield min_period, seed_length
            min_period = seed_length + 1

    def _short_periods(self, min_period: int, max_period: int) -> range:
        return range(min_period, min(max_period, self.min_words) + 1)


def collapse_runs(
    docs: DataFrame, rules: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``text`` for each input row.

    Words are split on ASCII whitespace and compared exactly. Each run has a ``start`` (the index of
    its first word), a ``length`` and its smallest ``period``. Runs are maximal, may overlap or nest,
    and are sorted by start and then by period.

    Words after the first period of any run are removed from ``text``, along with their preceding
    whitespace. The rest is unchanged. Null text is treated as empty, and a text with no words has
    no runs.
    """
    texts = docs.select(corpus.doc_id(), corpus.text())
    return texts.mapInArrow(partial(_collapse_batches, rules), _RESULT_SCHEMA)


def find_runs(
    symbols: np.ndarray, rules: PeriodicRunConfig = PeriodicRunConfig()
) -> np.ndarray:
    """Find runs in small nonnegative integers. Return three rows: starts, periods and lengths."""
    seeds = _Seeds.recurring(1, np.arange(len(symbols)), symbols)
    runs = []
    for min_period, seed_length in rules.bands():
        seeds = seeds.grown_to(seed_length)
        if not len(seeds.starts):
            break
        starts, lags = seeds.neighboring_pairs()
        in_band = (min_period <= lags) & (lags <= seed_length)
        for start, lag, overlap in _extend_matches(
            symbols, starts[in_band], lags[in_band], seed_length
        ):
            if overlap >= rules.overlap(lag):
                runs.append((start, lag, overlap + lag))
    return np.array(sorted(runs), np.int64).reshape(-1, 3).T


@dataclass(frozen=True)
class _Seeds:
    """Sorted ``starts`` of all repeated k-grams. Identical k-grams share an id in ``names``."""

    length: int
    starts: np.ndarray
    names: np.ndarray

    @classmethod
    def recurring(cls, length: int, starts: np.ndarray, ids: np.ndarray) -> "_Seeds":
        is_repeated = np.bincount(ids)[ids] > 1
        return cls(length, starts[is_repeated], ids[is_repeated])

    def grown_to(self, length: int) -> "_Seeds":
        """Extend seeds by prefix doubling. Both k-grams covering a longer one must be repeated."""
        seeds = self
        while seeds.length < length and len(seeds.starts):
            step = min(seeds.length, length - seeds.length)
            id_by_position = np.full(seeds.starts[-1] + step + 1, -1)
            id_by_position[seeds.starts] = seeds.names
            suffix_ids = id_by_position[seeds.starts + step]
            has_suffix = suffix_ids >= 0
            ids = pd.factorize(seeds.names[has_suffix] << 32 | suffix_ids[has_suffix])[
                0
            ]
            seeds = _Seeds.recurring(seeds.length + step, seeds.starts[has_suffix], ids)
        return seeds

    def neighboring_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each start and the lag to its k-gram's next occurrence, or 0 if there is none."""
        order = np.argsort(self.names, kind="stable")
        same_kgram = self.names[order[:-1]] == self.names[order[1:]]
        lags = np.zeros(len(order), np.int64)
        lags[order[:-1]] = np.diff(self.starts[order]) * same_kgram
        return self.starts, lags


def _extend_matches(
    symbols: np.ndarray, starts: np.ndarray, lags: np.ndarray, seed_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, lag and length of each maximal match that contains a seed pair.

    Pairs are sorted by start and every match begins with one, so no left extension is needed.
    """
    end_by_lag: dict[int, int] = {}
    for offset in range(0, len(starts), _PAIR_BATCH_SIZE):
        batch = slice(offset, offset + _PAIR_BATCH_SIZE)
        for start, lag in zip(starts[batch].tolist(), lags[batch].tolist()):
            if start >= end_by_lag.get(lag, 0):
                end_by_lag[lag] = _first_mismatch(symbols, start + seed_length, lag)
                yield start, lag, end_by_lag[lag] - start


def _first_mismatch(symbols: np.ndarray, position: int, lag: int) -> int:
    """Return the first index at or after ``position`` whose symbol does not repeat at ``lag``."""
    width = 16
    while len(shifted := symbols[position + lag : position + lag + width]):
        mismatches = symbols[position : position + len(shifted)] != shifted
        if mismatches.any():
            return position + int(mismatches.argmax())
        position = position + len(shifted)
        width = 4 * width
    return position


def _collapse_batches(rules: PeriodicRunConfig, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, 1 << 18):
        words = split_words(batch["text"], WHITESPACE_TRANSLATION)
        word_ids = pc.dictionary_encode(words.strings()).indices.to_numpy()
        # Encode each (text, word) as its own symbol so pairs and runs never cross text boundaries.
        symbols = pd.factorize(list_parent_indices(words.per_text) << 32 | word_ids)[0]
        starts, periods, lengths = find_runs(symbols, rules)
        rows, starts = locate_in_lists(starts, words.per_text)

        texts = to_bytes(batch["text"])
        n_dropped = np.zeros(len(batch), np.int64)
        bounds = run_bounds(rows)
        for row, row_runs in zip(rows[bounds[:-1]], map(slice, bounds, bounds[1:])):
            drop_ranges = (
                starts[row_runs] + periods[row_runs],
                starts[row_runs] + lengths[row_runs],
            )
            texts[row], n_dropped[row] = _remove_word_ranges(texts[row], *drop_ranges)
        runs = {"start": starts, "length": lengths, "period": periods}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.per_text,
                "runs": build_struct_lists(runs, rows, len(batch)),
                "n_dropped": n_dropped,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _remove_word_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int]:
    """Return the text with these word index ranges removed, and the number of words removed."""
    # Segment i is word i plus its preceding whitespace. The last is whatever follows the last word.
    segment_lengths = np.diff(
        word_end_offsets(text, WHITESPACE_TRANSLATION), prepend=0, append=len(text)
    )
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(segment_lengths)) for bounds in (starts, ends)
    )
    drop_mask = np.cumsum(start_counts - end_counts) > 0
    return (
        np.frombuffer(text, np.uint8)[np.repeat(~drop_mask, segment_lengths)].tobytes(),
        drop_mask.sum(),
    )
