"""Tokenize a batch of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickprep.llm.arrays import (
    lengths_to_offsets,
    ranges,
    splitmix64,
    to_bytes,
    unpack_binary,
)

_SPACE = ord(" ")

# Byte translation tables that map every word delimiter to a space.
# Split on ASCII whitespace only.
WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
# Words are runs of ASCII alphanumerics and non-ASCII characters; A-Z are lowercased.
LOWER_ALNUM_TRANSLATION = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in a single buffer."""

    data: bytes
    lengths: np.ndarray
    per_text: np.ndarray

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.lengths), buffers)


def split_words(texts: pa.Array, translation: bytes) -> Words:
    """Tokenize ``texts`` using :data:`WHITESPACE_TRANSLATION` or :data:`LOWER_ALNUM_TRANSLATION`."""
    encoded = to_bytes(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(translation)
    is_word_byte = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word_idx = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(joined.translate(None, b" "), ends - starts, np.diff(first_word_idx))


def word_end_offsets(text: bytes, translation: bytes) -> np.ndarray:
    """Return the exclusive end offset of each word in ``text``."""
    is_word_byte = np.frombuffer(text.translate(translation) + b" ", np.uint8) != _SPACE
    return np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each non-empty word to 64 bits: the dot product of its bytes and fixed random factors."""
    data, lengths = unpack_binary(words, np.uint8)
    factors = splitmix64(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64))
    return np.add.reduceat(
        factors[ranges(0, lengths)] * data, lengths_to_offsets(lengths)[:-1]
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
