"""Find and remove long duplicate substrings using enhanced suffix arrays.

A single suffix array over the corpus would shuffle every suffix. Instead, each text is split into
short overlapping segments, such that identical windows always fall in segments with the same anchor:

1. Shuffle only the segment fingerprints. Segments whose anchor occurs once cannot contain a repeat.
2. Deduplicate the segments and keep a count, so any number of copies costs the same as two. For
   periodic text, this happens before the first shuffle.
3. Fetch the distinct segments and partition them by anchor. Each task sorts their suffixes and
   scans the longest common prefix (LCP) interval tree for maximal repeats.
4. Join the repeats back to every occurrence of their segments.

A skewed anchor with too many distinct segments for one task, such as a common boilerplate line, is
never truncated. Its segments go through the same steps again, with each full window as the anchor.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
)

from clickprep.llm import corpus
from clickprep.llm.arrays import (
    Batches,
    rebatch_by_size,
    build_struct_lists,
    list_parent_indices,
)
from clickprep.llm.corpus import DOC_KEY_COLUMNS
from clickprep.llm.suffix_array import (
    RollingHasher,
    split_segments,
    collapse_periodic_segments,
    find_maximal_repeats,
    iter_candidate_suffixes,
)
from clickprep.operators.joins import build_lookup_with_metrics
from clickprep.session import ScratchTables, materialize

# Together, these columns form a segment's 128-bit fingerprint.
_SEGMENT_KEY = ["anchor", "content"]
_POSITION_SCHEMA = "anchor long, content long, start long, length long"
_BUCKET_BYTES = 1 << 19


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. ``min_bytes`` is the minimum length of a repeat.

    The other two only affect performance. Shorter anchors produce fewer segments but more chance
    matches. ``max_segments`` limits the number of distinct segments per anchor sent to one task.
    """

    min_bytes: int = 200
    anchor_bytes: int = 64
    max_segments: int = 5_000

    def __post_init__(self):
        if not 0 < self.anchor_bytes <= self.min_bytes or self.max_segments < 2:
            raise ValueError(
                "anchors must fit into min_bytes, and max_segments must be at least 2"
            )


def remove_repeats(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove all occurrences of every repeat from the UTF-8 texts, including the first.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``spans`` (the ``start`` and ``end``
    of each maximal removed range) and ``kept`` (the remaining bytes, which may be cut mid-character).
    Repeats may overlap or occur within a single document, but never cross document boundaries.
    Duplicate rows count as repeats of their text. Null, empty and short texts have nothing removed.
    Use :mod:`clickprep.llm.repeat_groups` to list the repeats themselves.
    """
    texts = _select_binary_texts(docs)
    with ScratchTables(docs.sparkSession, "repeats") as scratch:
        covered_spans = _search_repeats(
            texts, config, scratch, _find_covered_spans, _cover_series
        )
        sorted_spans = sort_array(collect_list(struct("start", "length")))
        spans_by_text = materialize(
            _merged(covered_spans)
            .groupBy(DOC_KEY_COLUMNS)
            .agg(sorted_spans.alias("covered"))
        )
    return (
        texts.join(spans_by_text, DOC_KEY_COLUMNS, "left")
        .select("doc_id", "text", "covered")
        .mapInArrow(
            _remove_batches,
            "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
        )
    )


def repeat_starts(
    docs: DataFrame, config: SubstringDedupConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the document key and ``start`` of all occurrences of windows that may begin a repeat.

    Only these windows have two occurrences with different preceding bytes.
    """
    candidates = _search_repeats(
        _select_binary_texts(docs),
        config,
        scratch,
        _find_candidate_starts,
        _explode_series,
    )
    return candidates.select(*DOC_KEY_COLUMNS, "start").distinct()


def _cover_series(placed: DataFrame) -> DataFrame:
    """Extend each span over its whole periodic series, whose segments are identical and overlap."""
    return placed.withColumn("length", expr("length + stride * (times - 1)"))


def _explode_series(placed: DataFrame) -> DataFrame:
    exploded = placed.withColumn("times", explode(sequence(lit(0), col("times") - 1)))
    return exploded.withColumn("start", expr("start + stride * times"))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    start = col("start")
    end = col("start") + col("length")
    window_spec = Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start", "length")
    previous_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", start > previous_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(F.min(start).alias("start"), (F.max(end) - F.min(start)).alias("length"))
    )


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    columns = {"text": col("text").cast("binary"), "copies": lit(1).cast("long")}
    return corpus.select_keyed_texts(docs).withColumns(columns)


def _search_repeats(
    texts: DataFrame,
    config: SubstringDedupConfig,
    scratch: ScratchTables,
    find_spans: Callable,
    expand_series: Callable,
) -> DataFrame:
    """Run ``find_spans`` on the distinct segments and map the results to document keys and offsets.

    ``expand_series`` propagates a result from the first of ``times`` identical segments to the rest.
    """
    segment_fn = partial(
        _segment_batches, config.min_bytes, RollingHasher(config.anchor_bytes)
    )
    segments = scratch.write(
        texts.select(*DOC_KEY_COLUMNS, "copies", "text").mapInArrow(
            segment_fn,
            f"{corpus.DOC_KEY_SCHEMA}, copies long, {_POSITION_SCHEMA}, times long, stride long",
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    repeated_anchors = scratch.write(
        anchor_counts.filter(col("copies") > 1).select("anchor")
    )
    candidate_segments = scratch.write(
        segments.join(repeated_anchors, "anchor", "semi")
    )
    scratch.discard(segments, repeated_anchors)

    distinct_segments, metrics = scratch.write_measured(
        _distinct_segments(candidate_segments, texts), size=F.sum(octet_length("text"))
    )
    anchor_counts = (
        distinct_segments.groupBy("anchor")
        .count()
        .filter(col("count") > config.max_segments)
    )
    skewed_anchors, skew_metrics = build_lookup_with_metrics(
        anchor_counts.select("anchor"), anchors=count("*")
    )
    num_buckets = math.ceil((metrics["size"] or 1) / _BUCKET_BYTES)
    window_hasher = RollingHasher(config.min_bytes)
    matches = (
        distinct_segments.join(skewed_anchors, "anchor", "anti")
        .groupBy(pmod("anchor", num_buckets))
        .applyInArrow(
            lambda bucket: find_spans(bucket, window_hasher), _POSITION_SCHEMA
        )
    )
    if skew_metrics["anchors"]:
        skewed_texts = distinct_segments.join(
            skewed_anchors, "anchor"
        ).withColumnsRenamed(dict(zip(_SEGMENT_KEY, DOC_KEY_COLUMNS)))
        skewed_matches = _search_repeats(
            skewed_texts,
            replace(config, anchor_bytes=config.min_bytes),
            scratch,
            find_spans,
            expand_series,
        )
        matches = matches.unionByName(
            skewed_matches.withColumnsRenamed(dict(zip(DOC_KEY_COLUMNS, _SEGMENT_KEY)))
        )

    positions = candidate_segments.drop("copies", "length").withColumnRenamed(
        "start", "segment_start"
    )
    return (
        positions.join(scratch.write(matches), _SEGMENT_KEY)
        .withColumn("start", col("segment_start") + col("start"))
        .transform(expand_series)
        .drop(*_SEGMENT_KEY, "segment_start", "times", "stride")
    )


def _distinct_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``copies`` and the ``text`` of its first occurrence.

    Any occurrence would work, but the choice must be deterministic across task retries.
    """
    first_occurrence = F.min(struct(*DOC_KEY_COLUMNS, "start", "length")).alias("place")
    segments_by_text = (
        segments.groupBy(_SEGMENT_KEY)
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .select(*_SEGMENT_KEY, "copies", "place.*")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            collect_list(struct(*_SEGMENT_KEY, "copies", "start", "length")).alias(
                "wanted"
            )
        )
    )
    return (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        .join(segments_by_text, DOC_KEY_COLUMNS)
        .select("text", "wanted")
        .mapInArrow(
            _fetch_batches, "anchor long, content long, copies long, text binary"
        )
    )


def _pieces(
    texts: list[bytes], rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return [texts[row][start:end] for row, start, end in spans]


def _hash_segments(segments: list[bytes], seed: int) -> np.ndarray:
    hashes = [xxhash.xxh3_64_intdigest(segment, seed) for segment in segments]
    return np.array(hashes, np.uint64).view(np.int64)


def _segment_batches(window: int, anchors: RollingHasher, batches: Batches) -> Batches:
    for chunk in rebatch_by_size(batches, 1 << 19):
        texts = chunk["text"].to_pylist()
        segments = split_segments(texts, window, anchors)
        first_indices, repeat_counts, strides = collapse_periodic_segments(
            texts, *segments[:3]
        )
        rows, starts, ends, anchor_starts = (
            column[first_indices] for column in segments
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(rows) for name in DOC_KEY_COLUMNS},
                "copies": chunk["copies"].to_numpy()[rows] * repeat_counts,
                "anchor": _hash_segments(
                    _pieces(texts, rows, anchor_starts, anchor_starts + anchors.width),
                    seed=0,
                ),
                "content": _hash_segments(_pieces(texts, rows, starts, ends), seed=1),
                "start": starts,
                "length": ends - starts,
                "times": repeat_counts,
                "stride": strides,
            }
        )


def _flatten_spans(
    column: pa.ListArray,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans and return them with their parent rows, starts and ends."""
    spans = pa.RecordBatch.from_struct_array(column.flatten())
    rows = list_parent_indices(column.value_lengths().fill_null(0).to_numpy())
    starts = spans["start"].to_numpy()
    return spans, rows, starts, starts + spans["length"].to_numpy()


def _fetch_batches(batches: Batches) -> Batches:
    for chunk in rebatch_by_size(batches):
        segments, *positions = _flatten_spans(chunk["wanted"])
        segment_texts = pa.array(
            _pieces(chunk["text"].to_pylist(), *positions), pa.binary()
        )
        yield segments.select([*_SEGMENT_KEY, "copies"]).append_column(
            "text", segment_texts
        )


def _find_covered_spans(bucket: pa.Table, windows: RollingHasher) -> pa.Table:
    """Return the span covered by repeats in each segment.

    A segment is shorter than two windows, so it has at most one such span.
    """
    starts = np.full(len(bucket), 2 * windows.width)
    ends = np.zeros(len(bucket), np.int64)
    for repeats in find_maximal_repeats(
        bucket["text"].to_pylist(), bucket["copies"].to_numpy(), windows
    ):
        max_lengths = repeats.longest_repeats()
        has_repeat = max_lengths > 0
        np.minimum.at(starts, repeats.strings[has_repeat], repeats.starts[has_repeat])
        np.maximum.at(
            ends,
            repeats.strings[has_repeat],
            (repeats.starts + max_lengths)[has_repeat],
        )
    span_columns = {"start": starts, "length": ends - starts}
    return pa.table(
        {name: bucket[name] for name in _SEGMENT_KEY} | span_columns
    ).filter(ends > 0)


def _find_candidate_starts(bucket: pa.Table, windows: RollingHasher) -> pa.Table:
    candidates = iter_candidate_suffixes(
        bucket["text"].to_pylist(), bucket["copies"].to_numpy(), windows
    )
    tables = [
        pa.table(
            {name: bucket[name].take(rows) for name in _SEGMENT_KEY}
            | {"start": starts, "length": np.full(len(rows), windows.width)}
        )
        for rows, starts, _ in candidates
    ]
    return pa.concat_tables(tables) if tables else pa.table({})


def _remove_batches(batches: Batches) -> Batches:
    for chunk in rebatch_by_size(batches):
        texts = chunk["text"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        _, rows, starts, ends = _flatten_spans(chunk["covered"])
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        for row in np.flatnonzero(np.diff(offsets)):
            span_slice, text = slice(offsets[row], offsets[row + 1]), texts[row]
            gaps = zip([0, *ends[span_slice]], [*starts[span_slice], len(text)])
            texts[row] = b"".join(text[start:end] for start, end in gaps)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "spans": build_struct_lists(
                    {"start": starts, "end": ends}, rows, len(texts)
                ),
                "kept": pa.array(texts, pa.binary()),
            }
        )
