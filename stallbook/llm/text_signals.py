"""Text quality signals and the heuristic labelling functions that use them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.arrays import (
    EncodedWords,
    distinct,
    offsets_to_row_indices,
    ngram_hashes,
)

GOOD, BAD, ABSTAIN = 1, -1, 0

# Arrow regex patterns for classifying words. A plain word contains only letters and ordinary punctuation.
WORD_PATTERNS = {
    "plain": r"""^[\p{Ps}\p{Pi}"'¿¡]*[\pL\pM]+(['’\-，、。][\pL\pM]+)*[\p{Pe}\p{Pf}"']*[.,;:!?。।]?[\p{Pe}\p{Pf}"']*$""",
    "capitals": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "letterless": r"^[^\pL\pN]+$",
    "marked_up": r"[#$%&*<=>\\^_{|}~\x{FFFD}]|!!|\?\?",
    "sentence_end": r"""[.!?。।][\p{Pe}\p{Pf}"']*$""",
}

_ROW_INDEX_BITS = 24


@dataclass(frozen=True)
class TextSignals:
    """Per-text quality signals. `words` is the word count; every other field is a fraction of that count."""

    words: np.ndarray
    plain: np.ndarray
    capitals: np.ndarray
    letterless: np.ndarray
    marked_up: np.ndarray
    sentence_end: np.ndarray
    stutter: np.ndarray
    distinct_words: np.ndarray
    distinct_phrases: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords, hashes: np.ndarray) -> TextSignals:
        word_counts = np.diff(words.bounds)
        row_indices = offsets_to_row_indices(words.bounds)

        def word_fraction(matched_rows: np.ndarray) -> np.ndarray:
            return np.bincount(matched_rows, minlength=len(word_counts)) / np.maximum(
                word_counts, 1
            )

        def distinct_fraction(values: np.ndarray) -> np.ndarray:
            packed_keys = distinct(
                (row_indices.astype(np.uint64) << (64 - _ROW_INDEX_BITS))
                | (values >> _ROW_INDEX_BITS)
            )
            return word_fraction(
                (packed_keys >> (64 - _ROW_INDEX_BITS)).astype(np.int64)
            )

        def pattern_fraction(pattern: str) -> np.ndarray:
            is_match = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )
            return word_fraction(row_indices[is_match[words.codes]])

        return cls(
            words=word_counts,
            **{
                name: pattern_fraction(pattern)
                for name, pattern in WORD_PATTERNS.items()
            },
            stutter=word_fraction(
                row_indices[1:][
                    (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
                ]
            ),
            distinct_words=distinct_fraction(hashes),
            distinct_phrases=distinct_fraction(ngram_hashes(hashes, 3)),
        )


# A labelling function returns GOOD, BAD or ABSTAIN for each text.
Labeller = Callable[[TextSignals], np.ndarray]

# These heuristics overlap intentionally: their accuracies are estimated from their agreement.
LABELLERS: Mapping[str, Labeller] = {
    "prose": lambda s: GOOD
    * ((s.plain >= 0.8) & (s.capitals < 0.3) & (s.stutter < 0.15)),
    "sentences": lambda s: GOOD
    * (
        (s.sentence_end >= 0.015) & (s.sentence_end <= 0.5) & (s.distinct_phrases > 0.9)
    ),
    "varied": lambda s: GOOD * ((s.distinct_words >= 0.5) & (s.marked_up < 0.1)),
    "few_plain_words": lambda s: BAD
    * ((s.plain < 0.7) & (s.words * (1 - s.plain) >= 10)),
    "markup": lambda s: BAD * ((s.marked_up > 0.25) & (s.words * s.marked_up >= 4)),
    "separators": lambda s: BAD * (s.letterless > 0.25),
    "shouting": lambda s: BAD * ((s.capitals > 0.5) & (s.words >= 5)),
    "noise": lambda s: BAD
    * ((s.marked_up + s.capitals + s.stutter > 0.3) & (s.words >= 20)),
    "no_sentences": lambda s: BAD
    * (((s.sentence_end < 0.005) | (s.sentence_end > 0.6)) & (s.words >= 50)),
    "stutter": lambda s: BAD * ((s.stutter > 0.3) & (s.words >= 8)),
    "few_distinct_words": lambda s: BAD
    * ((s.distinct_words < 2 / np.sqrt(s.words + 50)) & (s.words >= 8)),
    "repeated_phrases": lambda s: BAD * ((s.distinct_phrases < 0.45) & (s.words >= 8)),
}


def compute_signals(texts: pa.Array) -> tuple[TextSignals, np.ndarray]:
    """Return the quality signals and a flat array of word hashes for non-null texts."""
    words = EncodedWords.of(texts)
    hashes = words.hashes()
    return TextSignals.of(words, hashes), hashes


def apply_labellers(
    signals: TextSignals, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labeller."""
    return np.stack(
        [labeller(signals) for labeller in labellers.values()], axis=1
    ).astype(np.int8)
