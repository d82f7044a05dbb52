"""Content-defined text chunking with a Gear rolling hash.

Texts are split at the word start with the minimum hash in each sliding window of words (the local
algorithm of Schleimer et al., "Winnowing", 2003). Boundaries depend only on nearby bytes, so an insertion
affects only nearby chunks. Unlike testing the hash against a mask, this also bounds the distance between
boundaries, so a long enough passage is guaranteed to be split the same way wherever it appears.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from stallbook.llm.arrays import (
    is_whitespace,
    offsets_to_row_indices,
    splitmix64,
    utf8_bytes,
)

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
CONTEXT_BYTES = 16
GEAR = splitmix64(np.arange(256)).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR[byte]` at each byte position, in four vectorized doubling steps."""
    hashes = GEAR[data]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes


@dataclass(frozen=True)
class Chunks:
    """Chunks covering a batch of texts. `starts` and `lengths` are in bytes, and each digest is two 64-bit integers."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    digests: np.ndarray


def chunk_texts(texts: pa.Array, window_words: int) -> Chunks:
    """Split non-null texts into chunks of about `window_words / 2` words.

    Each digest includes the preceding context bytes that determined the chunk's boundary. Otherwise
    a chunk consisting of one common word would match many unrelated chunks.
    """
    data, offsets = utf8_bytes(texts)
    is_space = np.append(is_whitespace(data), True)
    can_start_word = np.append(True, is_space[:-1])
    can_start_word[offsets] = True
    word_starts = np.flatnonzero(can_start_word & ~is_space)

    row_indices = offsets_to_row_indices(np.searchsorted(word_starts, offsets))
    has_context = word_starts - offsets[row_indices] >= CONTEXT_BYTES
    candidates = word_starts[has_context]
    row_indices = row_indices[has_context]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[
            _window_minima(gear_hashes(data)[candidates - 1], row_indices, window_words)
        ]
    ] = True
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    row_indices = offsets_to_row_indices(np.searchsorted(boundaries, offsets))
    context_starts = np.maximum(starts - CONTEXT_BYTES, offsets[row_indices])
    content = data.tobytes()
    digests = b"".join(
        [
            xxh3_128_digest(content[a:b])
            for a, b in zip(context_starts.tolist(), boundaries[1:].tolist())
        ]
    )
    word_counts = np.diff(np.searchsorted(word_starts, boundaries))
    return Chunks(
        row_indices,
        starts - offsets[row_indices],
        np.diff(boundaries),
        word_counts,
        np.frombuffer(digests, "<i8").reshape(-1, 2),
    )


def _window_minima(
    hashes: np.ndarray, row_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window within a single text. Ties go to the leftmost."""
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    minima = (hashes.astype(np.int64) << 32) | np.arange(len(hashes))
    span = 1
    while step := min(span, window_size - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (
        minima[row_indices[: len(minima)] == row_indices[window_size - 1 :]]
        & 0xFFFFFFFF
    )
