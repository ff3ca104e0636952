import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from clickprep.llm import queries
from clickprep.llm.token_files import (
    MappedSequences,
    TokenLayout,
    read_token_files,
    write_token_files,
)
from clickprep.llm.tokenizing import HuggingFaceEncoder, resolve_vocabulary_path
from clickprep.llm.words import WHITESPACE_TRANSLATION, split_words
from tests.llm.support import documents, make_document_rows, generate_text, read_rows
from tests.support import configured

SMALL_LAYOUT = TokenLayout(
    "byte_bpe_50k.json", end_id=70_000, sequence_length=4, sequences_per_batch=3
)
TEXTS = [generate_text(seed, seed % 13) for seed in range(60)] + [
    None,
    " two  spaces\n",
]


def encode_full_texts(layout: TokenLayout, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(layout.vocabulary)))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, layout.end_id] for encoding in encodings]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_token_files(
            documents(spark, make_document_rows(TEXTS)), str(output_dir), SMALL_LAYOUT
        )
    return output_dir, manifest_df.orderBy("file").collect()


def test_stored_token_ids_match_full_text_encoding(spark, folder):
    rows = read_rows(folder)
    encoded = encode_full_texts(queries.TOKEN_LAYOUT, [text for _, text, *_ in rows])
    result = sorted(
        queries.stored_token_ids(spark, folder).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in result
    ) == Counter(
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(rows, encoded)
    )
    doc_ids = [row.doc_id for row in result]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result),
    ][:-1]


def test_documents_round_trip_across_sequences_batches_and_files(spark, stored):
    output_dir, manifest = stored
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert len(manifest) > 2 and sum(entry.n_documents for entry in manifest) == len(
        TEXTS
    )
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == encode_full_texts(SMALL_LAYOUT, TEXTS)


def test_sequences_support_zero_copy_random_access(stored):
    output_dir, manifest = stored
    expected = [
        token for ids in encode_full_texts(SMALL_LAYOUT, TEXTS) for token in ids
    ]
    for entry in manifest:
        file_tokens = expected[entry.first_token :][: entry.n_tokens]
        allocated_before = pa.total_allocated_bytes()
        sequences = MappedSequences(str(output_dir / entry.file))
        assert len(sequences) == entry.n_sequences
        for index in reversed(range(len(sequences))):
            ids, mask = sequences[index]
            assert len(ids) == len(mask) == 4 and not ids.flags.owndata
            assert ids[mask.to_pylist()].tolist() == file_tokens[4 * index :][:4]
        assert pa.total_allocated_bytes() <= allocated_before


def test_write_fails_if_completed_output_exists(spark, stored):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, make_document_rows(["other"])),
            str(stored[0]),
            SMALL_LAYOUT,
        )


def test_read_detects_truncated_file(spark, tmp_path):
    (entry,) = write_token_files(
        documents(spark, make_document_rows(TEXTS)), str(tmp_path), SMALL_LAYOUT
    ).collect()
    path = tmp_path / entry.file
    # Simulate truncation by rewriting the file with only its first batch.
    first_batch = pa.ipc.open_stream(path.read_bytes()).read_next_batch()
    with pa.ipc.new_stream(str(path), first_batch.schema) as writer:
        writer.write_batch(first_batch)
    with pytest.raises(PythonException, match="manifest"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.fixture(scope="module")
def encoder():
    return HuggingFaceEncoder(
        resolve_vocabulary_path(queries.TOKEN_LAYOUT.vocabulary).read_bytes()
    )


# Characters that normalization merges, splits, reorders or drops.
edge_case_fragments = st.sampled_from(
    [*" \n\x0b\x1c\x85\xa0　aJİΣÉß×'s.,!#7̧̌̈́각", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(edge_case_fragments | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    words = split_words(pa.array(texts), WHITESPACE_TRANSLATION)
    per_word_ids = encoder.encode_words(
        words.strings().dictionary_encode(), words.per_text
    )
    assert list(map(list, per_word_ids)) == list(map(list, encoder.encode_texts(texts)))


def test_per_word_encoding_requires_compatible_tokenizer_config(encoder):
    byte_level_encoder = HuggingFaceEncoder(
        resolve_vocabulary_path("byte_bpe_50k.json").read_bytes()
    )
    assert encoder.drops_white_space and not byte_level_encoder.drops_white_space

    tokenizer_config = json.loads(
        resolve_vocabulary_path("word_bpe_49k.json").read_bytes()
    )
    cross_word_normalizer = {
        "type": "Replace",
        "pattern": {"String": "new york"},
        "content": "nyc",
    }
    tokenizer_config["normalizer"]["normalizers"].append(cross_word_normalizer)
    cross_word_encoder = HuggingFaceEncoder(json.dumps(tokenizer_config).encode())
    assert (
        not cross_word_encoder.drops_white_space
        and not cross_word_encoder._has_shortcut
    )
