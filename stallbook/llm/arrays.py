"""Vectorized helpers for text batches stored as flat arrays. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, along with their offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the bytes between consecutive offsets in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch. `codes` index `vocabulary`, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
        )[self.codes]


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. The caller must ignore n-grams that cross a text boundary."""
    combined = hashes
    for shift in range(1, ngram_size):
        combined = splitmix64(combined) + np.roll(hashes, -shift)
    return splitmix64(combined)
