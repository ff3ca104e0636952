"""Store a corpus as token ids in Arrow stream files that a trainer can memory-map.

Documents are concatenated in ``doc_id`` order and packed into fixed-length sequences. Each row of a
file is one sequence:

* ``input_ids`` and ``attention_mask`` are fixed-size lists. The mask is false only for the padding
  in a file's last sequence.
* ``doc_ids`` and ``doc_ends`` hold the ids and end offsets of documents that end in the sequence.

Every batch in a file except the last has the same number of sequences, which allows zero-copy
random access to any sequence. The Parquet table ``manifest`` lists the files. Spark commits it
last, and readers rely on it alone, so they never see partial output from an unfinished run.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickprep.llm import corpus
from clickprep.llm.arrays import Batches, rebatch_by_size, lengths_to_offsets, pack
from clickprep.llm.tokenizing import Encoder, Vocabulary
from clickprep.llm.words import WHITESPACE_TRANSLATION, split_words
from clickprep.operators.copies import get_shuffle_partition_count
from clickprep.session import resolve_hadoop_path, job_settings

_MANIFEST_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"


@dataclass(frozen=True)
class TokenLayout:
    """Settings for tokenizing texts and packing them into sequences.

    ``end_id`` is appended to every document. Token ids are stored as uint16 if they all fit. A
    vocabulary configured to drop whitespace produces the same ids when encoding word by word, so
    that faster path is used for it.
    """

    vocabulary: str
    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(docs: DataFrame, folder: str, layout: TokenLayout) -> DataFrame:
    """Tokenize documents into a new ``folder`` shared by all executors and return its manifest.

    Each task streams one ``doc_id`` range to one file, which a retry simply overwrites. A null or
    empty text produces only the end id, and a long text spans as many sequences as it needs. Null
    document ids sort first. Rows with duplicate ids are all written, ordered by a hash of their
    text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, layout.vocabulary)
    write_partition = partial(
        _write_file, _resolve_uri(spark, folder), vocabulary, layout
    )
    sort_cols = ["doc_id", "text_key"]
    sorted_df = (
        corpus.select_keyed_texts(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
    )
    manifest_df = sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    with job_settings(spark):
        manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its counts and its global token offset as ``first_token``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    running_total = F.sum("n_tokens").over(Window.orderBy("file"))
    return manifest_df.withColumn("first_token", running_total - col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end id.
    """
    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partition_count(spark)
    )
    return manifest_df.mapInArrow(
        partial(_read_files, _resolve_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class MappedSequences:
    """Random access to the sequences of one local file, for a trainer's data loader."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        if index < 0:
            raise IndexError("sequences are counted from 0")
        batch_index, row = divmod(index, len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    return resolve_hadoop_path(spark, folder)[1].toUri().toASCIIString()


def _write_file(
    uri: str, vocabulary: Vocabulary, layout: TokenLayout, rows: Batches
) -> Batches:
    batches = _sequence_batches(_encode(rows, vocabulary.encoder(), layout), layout)
    first_batch = next(batches, None)
    if first_batch is None:
        return

    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    file_name = f"tokens-{TaskContext.get().partitionId():09d}.arrows"
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    entry = {"file": file_name, "n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    metadata = {"vocabulary": vocabulary.name, "end_id": str(layout.end_id)}
    schema = first_batch.schema.with_metadata(metadata)
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_documents"] += len(batch["doc_ids"].values)
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    fs.move(temp_path, f"{folder}/{file_name}")
    yield pa.RecordBatch.from_pylist([entry])


@dataclass(frozen=True)
class _Stretch:
    """A contiguous span of token ids, with the end offsets and ids of documents that end in it."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    def then(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def cut(self, offset: int) -> tuple["_Stretch", "_Stretch"]:
        doc_split = np.searchsorted(self.ends, offset, "right")
        return (
            _Stretch(
                self.ids[:offset], self.ends[:doc_split], self.doc_ids[:doc_split]
            ),
            _Stretch(
                self.ids[offset:],
                self.ends[doc_split:] - offset,
                self.doc_ids[doc_split:],
            ),
        )


def _encode(rows: Batches, encoder: Encoder, layout: TokenLayout) -> Iterator[_Stretch]:
    fits_uint16 = max(encoder.size - 1, layout.end_id, layout.pad_id) < 1 << 16
    for batch in rebatch_by_size(rows, 4 << 20):
        if encoder.drops_white_space:
            words = split_words(batch["text"], WHITESPACE_TRANSLATION)
            ids, counts = encoder.encode_words(
                pc.dictionary_encode(words.strings()), words.per_text
            )
        else:
            ids, counts = encoder.encode_texts(batch["text"].to_pylist())
        terminated_ids = np.insert(ids, lengths_to_offsets(counts)[1:], layout.end_id)
        output_ids = terminated_ids.astype(np.uint16 if fits_uint16 else np.uint32)
        yield _Stretch(output_ids, lengths_to_offsets(counts + 1)[1:], batch["doc_id"])


def _sequence_batches(spans: Iterator[_Stretch], layout: TokenLayout) -> Batches:
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    buffer = None
    for span in spans:
        buffer = buffer.then(span) if buffer else span
        while len(buffer.ids) > tokens_per_batch:
            head, buffer = buffer.cut(tokens_per_batch)
            yield _to_sequence_batch(head, layout)
    if buffer:
        yield _to_sequence_batch(buffer, layout)


def _to_sequence_batch(span: _Stretch, layout: TokenLayout) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    ids = np.pad(span.ids, (0, -len(span.ids) % seq_len), constant_values=layout.pad_id)
    mask = np.arange(len(ids)) < len(span.ids)
    list_offsets = np.searchsorted(
        span.ends, np.arange(0, len(ids) + 1, seq_len), "right"
    )
    doc_ends = ((span.ends - 1) % seq_len + 1).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, span.doc_ids),
            "doc_ends": pa.ListArray.from_arrays(list_offsets, doc_ends),
        }
    )


def _read_files(uri: str, manifest: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with fs.open_input_stream(f"{folder}/{entry['file']}") as source:
            end_offset = yield from _iter_documents(
                pa.ipc.open_stream(source), entry["first_token"]
            )
        if end_offset != entry["first_token"] + entry["n_tokens"]:
            raise OSError(
                f"{entry['file']} does not hold the ids that the manifest lists"
            )


def _iter_documents(batches: Batches, start: int):
    """Yield the documents of one file and return the token offset after the last one."""
    carryover_ids = np.zeros(0, "<u4")
    for batch in batches:
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        sequence_starts = (
            pc.list_parent_indices(doc_ends).to_numpy() * sequences.type.list_size
        )
        bounds = np.append(
            0, len(carryover_ids) + sequence_starts + doc_ends.values.to_numpy()
        )
        unpadded_ids = sequences.values.filter(batch["attention_mask"].values)
        ids = np.concatenate([carryover_ids, unpadded_ids.to_numpy()], dtype="<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].values,
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pack(ids, bounds),
            }
        )
        carryover_ids = ids[bounds[-1] :]
        start = start + bounds[-1]
    return start
