"""b-bit MinHash signatures of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stallbook.llm.arrays import (
    EncodedWords,
    counts_to_offsets,
    distinct,
    ngram_hashes,
    splitmix64,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, buckets array<long>, signature array<long>"

# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
SAFETY_MARGIN = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    A document is represented as its set of `shingle_words`-word shingles, with A-Z lowercased.
    A shorter document has a single shingle containing all its words. Two sets are similar if
    their Jaccard similarity is at least `percent` / 100.

    The `bands * band_rows` MinHash values produce one LSH bucket per band. With the defaults, the
    false negative rate is one in two million at exactly 80% similarity and one in seven billion
    at 85%. Only the lowest `bits` bits of each MinHash value are stored.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles, bands and rows must be positive, and the percentage in 1..100."
            )
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("Keep 1, 2, 4 or 8 bits of each minimum.")

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    @property
    def signature_longs(self) -> int:
        return math.ceil(self.permutations * self.bits / 64)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def are_similar(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, batch: pa.RecordBatch) -> list:
        """Compute the `SKETCH_SCHEMA` columns for a batch. An empty shingle set has a null digest."""
        shingle_sets = self.hashed_sets(batch["text"])
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        digests = [
            xxh3_128_digest(hashes) if len(hashes) else None for hashes in shingle_sets
        ]
        min_hashes = np.zeros((len(shingle_sets), self.permutations), np.uint64)
        min_hashes[sizes > 0] = self._minima(
            np.concatenate(shingle_sets), counts_to_offsets(sizes[sizes > 0])[:-1]
        )
        return [
            batch["doc_id"],
            sizes,
            digests,
            _to_list_array(self._buckets(min_hashes)),
            _to_list_array(self._packed(min_hashes)),
        ]

    def estimate(self, left_col: str, right_col: str) -> Column:
        """Estimate Jaccard similarity from two signature columns, correcting for random b-bit collisions."""
        low_bit_mask = np.uint64(
            sum(1 << shift for shift in range(0, 64, self.bits))
        ).astype(np.int64)

        def mismatch_count_sql(index: int) -> str:
            bit_diffs = (
                f"shiftrightunsigned({left_col}[{index}] ^ {right_col}[{index}], {bit})"
                for bit in range(self.bits)
            )
            return f"bit_count(({' | '.join(bit_diffs)}) & {low_bit_mask}L)"

        match_rate = (
            1
            - F.expr(" + ".join(map(mismatch_count_sql, range(self.signature_longs))))
            / self.permutations
        )
        return (match_rate - self._chance) / (1 - self._chance)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that is similar to one of `size`, given `overlap` shared shingles."""
        return F.floor(overlap * (100 + self.percent) / self.percent) - size

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to be verified exactly."""
        match_rate = self._chance + (1 - self._chance) * self.percent / 100
        stddev = math.sqrt(match_rate * (1 - match_rate) / self.permutations) / (
            1 - self._chance
        )
        return self.percent / 100 - SAFETY_MARGIN * stddev

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        shingle_size = self.shingle_words
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, shingle_size)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start >= shingle_size:
                return distinct(shingle_hashes[start : end - shingle_size + 1])
            return np.array(
                [xxh3_64_intdigest(word_hashes[start:end])] if end > start else [],
                np.uint64,
            )

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(words.bounds.tolist())
        ]

    def _minima(self, shingle_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the minimum 64-bit hash of each set under each permutation.

        The upper 32 bits are a multiplicative hash and determine the ordering. The lower 32 bits
        are derived from them, so they are computed only for the minima.
        """
        multipliers = splitmix64(
            splitmix64(np.array([self.seed]))
            + np.arange(self.permutations, dtype=np.uint64)
        )
        shingle_hashes = shingle_hashes.astype(np.uint32) | 1
        permuted = np.empty_like(shingle_hashes)
        upper_bits = np.empty((self.permutations, len(offsets)), np.uint32)
        for multiplier, minima in zip(multipliers.astype(np.uint32) | 1, upper_bits):
            np.minimum.reduceat(
                np.multiply(shingle_hashes, multiplier, out=permuted),
                offsets,
                out=minima,
            )
        return (upper_bits.T.astype(np.uint64) << 32) | (
            splitmix64(upper_bits.T + multipliers) >> 32
        )

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        rows = min_hashes.reshape(
            len(min_hashes), self.bands, self.band_rows
        ).transpose(2, 0, 1)
        return reduce(
            lambda acc, row: splitmix64(acc ^ row),
            rows,
            splitmix64(np.arange(self.bands)),
        )

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        bit_fields = np.zeros(
            (len(min_hashes), self.signature_longs * len(shifts)), np.uint64
        )
        bit_fields[:, : self.permutations] = min_hashes & ((1 << self.bits) - 1)
        return np.bitwise_or.reduce(
            bit_fields.reshape(len(min_hashes), -1, len(shifts)) << shifts, axis=2
        )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
