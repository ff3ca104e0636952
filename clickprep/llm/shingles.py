"""Build word shingles and compute their exact document frequencies across a corpus.

Shuffling one row per shingle would inflate the corpus tenfold. Instead, documents are grouped into
blocks, and each block sends one packed row of sorted shingle hashes to each bucket (hash range).
The response holds only the frequencies, in the same order. A hot shingle is therefore sent only
once per block.

Block and bucket counts both grow with the corpus, so beyond a few gigabytes requests are aggregated
through multiple levels of relays. A relay merges one bucket's requests from a bounded number of
senders and repartitions them into a bounded number of finer buckets. The row count therefore grows
linearly with the corpus, while group sizes stay bounded.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from clickprep.llm.arrays import (
    Batches,
    rebatch_by_size,
    lengths_to_offsets,
    list_parent_indices,
    pack,
    ranges,
    estimate_row_bytes,
    run_bounds,
    runs,
    splitmix64,
    unpack_binary,
)
from clickprep.llm.words import LOWER_ALNUM_TRANSLATION, hash_words, split_words
from clickprep.session import ScratchTables

# Small enough that a block's document count fits in 16 bits.
BLOCK_BYTES = 3 << 20
# Maximum number of buckets per sender, and approximate maximum number of senders per group.
FAN_OUT = 1024
# A shingle counts as an edit only if its IDF exceeds that of its context by more than this margin.
_EDIT_MARGIN = 1.0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_REQUEST_SCHEMA = "bucket long, block long, hashes binary, holders binary"
_RESPONSE_SCHEMA = "block long, bucket long, holders binary"


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingles, as ascending indices into sorted ``hashes``, with counts.

    ``in_order`` holds the indices in text order, and ``lengths`` is their number per text.
    """

    hashes: np.ndarray
    indices: np.ndarray
    counts: np.ndarray
    per_text: np.ndarray
    in_order: np.ndarray
    lengths: np.ndarray


def build_shingles(texts: pa.Array, size: int) -> Shingles:
    """Build shingles of ``size`` words. A shorter text yields one, or none if it has no words."""
    batch_results = [
        _shingle_hashes(batch["text"], size) for batch in _iter_text_batches(texts)
    ]
    hashes, shingles_per_text = map(np.concatenate, zip(*batch_results))
    distinct_hashes, indices = np.unique(hashes, return_inverse=True)
    pairs, counts = np.unique(
        list_parent_indices(shingles_per_text) << 32 | indices, return_counts=True
    )
    distinct_per_text = np.bincount(pairs >> 32, minlength=len(texts))
    return Shingles(
        distinct_hashes,
        pairs & 0xFFFFFFFF,
        counts,
        distinct_per_text,
        indices,
        shingles_per_text,
    )


def _iter_text_batches(texts: pa.Array) -> Batches:
    return rebatch_by_size([pa.record_batch({"text": texts})], 1 << 16)


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, LOWER_ALNUM_TRANSLATION)
    offsets = lengths_to_offsets(words.per_text + size - 1)
    padded = np.zeros(offsets[-1] + size - 1, np.uint64)
    padded[ranges(offsets[:-1], words.per_text)] = splitmix64(
        hash_words(words.strings())
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    shingles_per_text = np.maximum(words.per_text - size + 1, words.per_text > 0)
    return (
        splitmix64(hashes[ranges(offsets[:-1], shingles_per_text)]),
        shingles_per_text,
    )


def assign_blocks(texts_df: DataFrame) -> DataFrame:
    """Lowercase ``text`` and group consecutive rows under ``block`` ids, stable once persisted."""
    return texts_df.mapInArrow(
        _assign_block_ids, f"{texts_df.schema.toDDL()}, block long"
    )


def _assign_block_ids(batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_seen = 0
    for batch in rebatch_by_size(batches):
        byte_offsets = bytes_seen + lengths_to_offsets(estimate_row_bytes(batch))
        bytes_seen = byte_offsets[-1]
        updated_columns = {
            "text": pc.utf8_lower(batch["text"]),
            "block": first_block_id + byte_offsets[:-1] // BLOCK_BYTES,
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | updated_columns
        )


def smoothed_idf(holders: np.ndarray, documents: int) -> np.ndarray:
    """Compute the IDF, smoothed so that a shingle found in every document has nonzero weight."""
    return np.float32(1 + np.log((1 + documents) / (1 + holders.astype(float))))


def compute_tfidf_weights(shingles: Shingles, idf: np.ndarray, size: int) -> np.ndarray:
    """Compute TF-IDF weights of each text's distinct shingles, giving edits their context's IDF.

    Duplicates make their own shingles common, so plain TF-IDF penalizes an edit more heavily the
    more duplicates a text has. An edit is a span of at most ``2 * size`` shingles that is much
    rarer than its context. Longer passages keep their full weight, as do a text's first and last
    ``size`` shingles, where there is too little context to distinguish an edit from a passage.
    """
    text_indices = list_parent_indices(shingles.lengths)
    entry_indices = np.unique(
        text_indices << 32 | shingles.in_order, return_inverse=True
    )[1]
    shingle_idf = idf[entry_indices]
    width = 2 * size + 1

    # A window may extend ``size`` positions past its text. A zero sentinel separates the texts.
    padded = np.full(
        len(shingle_idf) + width * len(shingles.lengths) + 2 * size, np.inf, np.float32
    )
    padded[lengths_to_offsets(shingles.lengths + width) + size - 1] = 0
    positions = np.arange(len(shingle_idf)) + width * text_indices
    padded[positions + 2 * size] = shingle_idf
    context_idf = _sliding_reduce(
        np.maximum, _sliding_reduce(np.minimum, padded, width), width
    )[positions]
    offset_in_text = ranges(0, shingles.lengths)
    is_interior = (offset_in_text >= size) & (
        offset_in_text + size < shingles.lengths[text_indices]
    )
    is_edit = is_interior & (shingle_idf - context_idf > _EDIT_MARGIN)
    return np.bincount(
        entry_indices, np.where(is_edit, context_idf, shingle_idf), len(idf)
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(values) - width + 1, 0)
    return reduce(
        ufunc, (values[shift : shift + num_windows] for shift in range(width))
    )


def compute_block_frequencies(
    blocks: DataFrame, size: int, buckets: int, scratch: ScratchTables
) -> DataFrame:
    """Return persisted ``block``, ``bucket`` and ``holders`` rows for :func:`merge_frequencies`."""
    num_levels = max(math.ceil(math.log2(buckets) / math.log2(FAN_OUT)), 1)
    fan_out = math.ceil(buckets ** (1 / num_levels))

    def resolve_requests(requests: DataFrame, level: int) -> DataFrame:
        if level == num_levels:
            return scratch.write(
                requests.groupBy("bucket").applyInArrow(
                    _count_frequencies, _RESPONSE_SCHEMA
                )
            )
        relays_per_bucket = fan_out ** (num_levels - level)
        relay_id = col("bucket") * relays_per_bucket + pmod(
            xxhash64("block"), relays_per_bucket
        )
        staged_df = scratch.write(requests.withColumn("relay", relay_id))
        by_relay = staged_df.groupBy("relay")
        next_buckets = fan_out ** (level + 1)
        forwarded_df = by_relay.applyInArrow(
            lambda group: _forward_requests(group, next_buckets), _REQUEST_SCHEMA
        )
        totals = resolve_requests(forwarded_df, level + 1)
        relayed_df = by_relay.cogroup(totals.groupBy("block")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )
        responses_df = scratch.write(relayed_df)
        scratch.discard(staged_df, totals)
        return responses_df

    texts_df = blocks.select("block", "text")
    return resolve_requests(
        texts_df.mapInArrow(
            partial(_partition_shingles, size, fan_out), _REQUEST_SCHEMA
        ),
        1,
    )


def merge_frequencies(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide document frequency of each of a sender's sorted hashes."""
    return unpack_binary(responses.sort_by("bucket")["holders"], np.float32)[0]


def _partition_shingles(size: int, buckets: int, batches: Batches) -> Batches:
    for block in runs(batches, "block"):
        shingles = build_shingles(block["text"], size)
        holders = np.bincount(shingles.indices).astype(np.uint16)
        yield _requests(block["block"][0], shingles.hashes, holders, buckets)


def _requests(
    sender_id: pa.Scalar, hashes: np.ndarray, holders: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)
    bounds = run_bounds(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "block": pa.repeat(sender_id, len(bounds) - 1),
            "hashes": pack(hashes, bounds),
            "holders": pack(holders, bounds),
        }
    )


class _MergedRequests:
    """One group's requests: sorted distinct ``hashes`` and summed document counts (``holders``)."""

    def __init__(self, requests: pa.Table):
        requested_hashes, self._lengths = unpack_binary(requests["hashes"], np.uint64)
        self.hashes, self._indices = np.unique(requested_hashes, return_inverse=True)
        # Counts from a block are uint16, while counts from a relay need float32.
        counts, _ = unpack_binary(requests["holders"], np.uint8)
        counts = counts.view(
            np.uint16 if len(counts) == 2 * len(requested_hashes) else np.float32
        )
        self.holders = np.bincount(self._indices, counts).astype(np.float32)
        self._requests = requests

    def answers(self, totals: np.ndarray) -> pa.Table:
        # A block split across two tasks sends two request rows, but gets a single response.
        blocks, sender_indices = np.unique(
            self._requests["block"].to_numpy(), return_inverse=True
        )
        pairs = np.sort(np.repeat(sender_indices, self._lengths) << 32 | self._indices)
        pairs = pairs[run_bounds(pairs)[:-1]]
        return pa.table(
            {
                "block": blocks,
                "bucket": pa.repeat(self._requests["bucket"][0], len(blocks)),
                "holders": pack(totals[pairs & 0xFFFFFFFF], run_bounds(pairs >> 32)),
            }
        )


def _count_frequencies(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(merged.holders)


def _forward_requests(requests: pa.Table, buckets: int) -> pa.Table:
    merged = _MergedRequests(requests)
    return pa.table(
        _requests(requests["relay"][0], merged.hashes, merged.holders, buckets)
    )


def _relay_responses(requests: pa.Table, totals: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answers(merge_frequencies(totals))
