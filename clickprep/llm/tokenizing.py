"""Encode texts with the vocabulary of a public tokenizer."""

import base64
import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from clickprep.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    pack,
    splitmix64,
    unpack_binary,
)
from clickprep.llm.words import hash_words

# Per-worker cache limits. The byte limit applies separately to the words and to their token ids.
_CACHE_MAX_WORDS = 1 << 21
_CACHE_MAX_BYTES = 32 << 20
_WORDS_PER_CALL = 100

# A plain word consists of Latin-1 letters, optionally followed by these punctuation characters.
_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = '.,;:!?")*#$%&'

# Standard pre-tokenization pattern for byte-level vocabularies. A space attaches to the next word.
_SPACE_PRESERVING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Steps for vocabularies that instead lowercase and keep only words, digits and punctuation runs.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPACE_DROPPING_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Other normalizers that never cross word boundaries, and pre-tokenizers that split on whitespace.
_WORD_LOCAL_NORMALIZERS = [
    {"type": step_type} for step_type in ("NFD", "NFKC", "NFKD", "StripAccents")
]
_WHITESPACE_PRETOKENIZERS = [
    {"type": step_type}
    for step_type in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
]


def resolve_vocabulary_path(name: str) -> Path:
    """Return the vocabulary path, resolving a relative one against ``TOKENIZER_DIR`` if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


class Vocabulary:
    """A SentencePiece ``.model``, a ``.tiktoken`` file, or a Hugging Face tokenizers ``.json``.

    The file's content is broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, name: str):
        path = resolve_vocabulary_path(name)
        encoder_classes = {
            ".model": SentencePieceEncoder,
            ".tiktoken": TiktokenEncoder,
            ".json": HuggingFaceEncoder,
        }
        if path.suffix not in encoder_classes:
            raise ValueError(
                f"{path.name} is neither a .model, .tiktoken nor .json vocabulary"
            )
        self.name = path.name
        self._kind = encoder_classes[path.suffix]
        self._shared = spark.sparkContext.broadcast({"content": path.read_bytes()})

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, creating it on first use.

        It is stored on the broadcast value, so the encoder and its word cache persist across tasks.
        """
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._kind(worker_state["content"])
        return worker_state["encoder"]


class _BinaryStore:
    """Fixed-capacity, append-only store of binary values. Index 0 holds the empty value."""

    def __init__(self) -> None:
        self.count = 1
        self._bounds = np.zeros(_CACHE_MAX_WORDS + 1, np.int32)
        self._data = np.empty(_CACHE_MAX_BYTES, np.uint8)

    def has_room(self, values: pa.Array) -> bool:
        bytes_fit = self._bounds[self.count] + values.nbytes <= len(self._data)
        return bytes_fit and self.count + len(values) <= _CACHE_MAX_WORDS

    def extend(self, values: pa.Array) -> None:
        data, lengths = unpack_binary(values, np.uint8)
        bounds = self._bounds[self.count] + lengths_to_offsets(lengths)
        self._data[bounds[0] : bounds[-1]] = data
        self._bounds[self.count : self.count + len(bounds)] = bounds
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


class Encoder(ABC):
    """Encodes texts as flat token ids and a token count per text. No special tokens are added."""

    # Whether encoding a text is equivalent to concatenating the token ids of its words.
    drops_white_space = False
    # Prefix needed for a standalone word to be encoded as it would be in running text.
    word_prefix = ""

    def __init__(self, size: int):
        self.size = size
        # Hash table: each slot holds the cache index of the first word that hashed to it.
        self._slots = np.zeros(2 * _CACHE_MAX_WORDS, np.int32)
        self._words = _BinaryStore()
        self._ids = _BinaryStore()

    @abstractmethod
    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""

    @abstractmethod
    def _decode(self, ids: list[list[int]]) -> list[str]:
        """Decode each list of token ids, using replacement characters for invalid UTF-8 bytes."""

    @cached_property
    def byte_tokens(self) -> np.ndarray:
        """Boolean mask of the token ids that represent raw bytes rather than whole characters."""
        texts = self._decode([[token_id] for token_id in range(self.size)])
        return np.array(["\ufffd" in text for text in texts])

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encode(texts) if texts else []
        counts = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), counts

    def encode_words(
        self, words: pa.DictionaryArray, words_per_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word separately. Most words recur, so caching makes this several times faster."""
        ids, tokens_per_word = unpack_binary(
            self._packed_ids(words.dictionary).take(words.indices), np.uint32
        )
        return ids, list_sums(tokens_per_word, words_per_text)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        slots = splitmix64(hash_words(words)).view(np.int64) & len(self._slots) - 1
        cache_indices = self._slots[slots]
        is_cache_miss = pc.not_equal(self._words.take(cache_indices), words)
        new_words = words.filter(is_cache_miss)
        new_ids = self._encode_new_words(new_words)
        if self._words.has_room(new_words) and self._ids.has_room(new_ids):
            target_slots = slots[np.flatnonzero(is_cache_miss)]
            free_indices = np.flatnonzero(self._slots[target_slots] == 0)
            self._slots[target_slots[free_indices]] = self._words.count + free_indices
            self._words.extend(new_words)
            self._ids.extend(new_ids)
        return pc.replace_with_mask(
            self._ids.take(cache_indices), is_cache_miss, new_ids
        )

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        ids, counts = self.encode_texts(words.to_pylist())
        return pack(ids, lengths_to_offsets(counts))


class SentencePieceEncoder(Encoder):
    """Encodes with a SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        super().__init__(self._model.vocab_size())

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return self._model.decode(ids, num_threads=1)


class TiktokenEncoder(Encoder):
    """Encodes with the BPE merge ranks of a tiktoken file."""

    word_prefix = " "

    def __init__(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._model = tiktoken.Encoding(
            "ranks",
            pat_str=_SPACE_PRESERVING_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        super().__init__(len(ranks))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._model.encode_ordinary, texts))

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return list(map(self._model.decode, ids))


class HuggingFaceEncoder(Encoder):
    """Encodes with the Hugging Face tokenizers library.

    Normalization and pre-tokenization dominate the library's runtime. If the tokenizer config shows
    that they only lowercase a plain word and split off its trailing punctuation, plain words take a
    fast path directly to the underlying model.
    """

    def __init__(self, content: bytes):
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_buffer(content)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._whole.decoder = self._whole.decoder or decoders.ByteLevel()
        super().__init__(self._whole.get_vocab_size())

        self._bare = Tokenizer(self._whole.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        suffix = getattr(self._whole.model, "end_of_word_suffix", None) or ()
        tokens = map(self._whole.id_to_token, range(self.size))
        self._ends_word = np.array([(token or "").endswith(suffix) for token in tokens])

        config = json.loads(content)
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.drops_white_space = (
            all(
                step in _LOWERCASE_NORMALIZERS + _WORD_LOCAL_NORMALIZERS
                for step in normalizers
            )
            and pre_tokenizers
            in [
                _SPACE_DROPPING_PRETOKENIZERS,
                *([step] for step in _WHITESPACE_PRETOKENIZERS),
            ]
            and all(token.split() == [token] for token in added_tokens)
        )
        self.word_prefix = "" if self.drops_white_space else " "
        self._has_shortcut = (
            bool(suffix)
            and (normalizers, pre_tokenizers)
            == (_LOWERCASE_NORMALIZERS, _SPACE_DROPPING_PRETOKENIZERS)
            and all(token.startswith(("<", "[")) for token in added_tokens)
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return _ids(self._whole, texts)

    def _decode(self, ids: list[list[int]]) -> list[str]:
        return self._whole.decode_batch(ids)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if not self._has_shortcut:
            return super()._packed_ids(words)
        is_plain = pc.match_substring_regex(
            words, f"^{_LETTERS_PATTERN}[{_PUNCTUATION}]*$"
        )
        data, lengths = unpack_binary(
            pc.if_else(is_plain, pc.utf8_lower(words), words), np.uint8
        )
        trimmed_lengths = pc.binary_length(
            pc.ascii_rtrim(words, _PUNCTUATION)
        ).to_numpy()
        needs_split = np.asarray(is_plain) & (trimmed_lengths < lengths)
        bounds = lengths_to_offsets(lengths)
        bounds = np.insert(
            bounds,
            np.flatnonzero(needs_split) + 1,
            (bounds[:-1] + trimmed_lengths)[needs_split],
        )
        parts = pack(data, bounds).view(pa.string()).dictionary_encode()
        ids, tokens_per_part = unpack_binary(
            super()._packed_ids(parts.dictionary).take(parts.indices), np.uint32
        )
        return pack(
            ids,
            lengths_to_offsets(tokens_per_part)[lengths_to_offsets(1 + needs_split)],
        )

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.match_substring_regex(words, f"^{_LETTERS_PATTERN}$"), self._has_shortcut
        )
        plain_words = words.filter(is_plain).to_pylist()
        starts = range(0, len(plain_words), _WORDS_PER_CALL)
        texts = [
            " ".join(plain_words[start : start + _WORDS_PER_CALL]) for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(_ids(self._bare, texts)), np.uint32)
        encoded_groups = [
            super()._encode_new_words(words.filter(pc.invert(is_plain))),
            pack(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)),
        ]
        return pa.concat_arrays(encoded_groups).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode texts in small batches, because the library's results use about 100 bytes per token."""
    encode = tokenizer.encode_batch_fast
    return [
        encoding.ids
        for start in range(0, len(texts), 16)
        for encoding in encode(texts[start : start + 16], add_special_tokens=False)
    ]
