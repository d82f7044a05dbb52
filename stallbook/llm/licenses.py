"""License notice detection by template alignment. Runs in a single pass with no shuffle."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallbook.llm.alignment import patience_alignment
from stallbook.llm.arrays import EncodedWords, counts_to_offsets, offsets_to_row_indices
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.license_templates import LicenseTemplate, standard_templates
from stallbook.llm.tasks import map_slices

# A word is a run of letters and digits. Python matches the words; Arrow splits on the separators.
_WORD_PATTERN = re.compile(r"[^\W_]+")
_SEPARATOR_PATTERN = r"[^\pL\pN]+"

_SCHEMA = "doc_id long, matches array<struct<license string, coverage double, start int, end int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
    max_gap: int = 8,
) -> DataFrame:
    """Return each input row's `doc_id`, its best `license` and `coverage`, and all `matches`, best first.

    Coverage is the fraction of a template's words that patience alignment finds in the text, in
    order, ignoring case and punctuation. A match must reach `min_coverage`, have no gap longer
    than `max_gap` words, and have more aligned words than missing and inserted words combined.
    Matches are ranked by that difference, and only the best of overlapping matches is kept. Ties are
    broken by start position, then by license name. `start` and `end` are zero-based code point offsets.

    Texts are scanned without truncation. A text with no match, such as a null or empty one, gets a
    null license and a coverage of 0. Rows are processed independently, so duplicates get the same
    result and null ids are passed through. Empty input returns no rows.
    """
    scanner = _LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage, max_gap
    )
    return map_slices(select_id_and_text(docs), scanner.scan, _SCHEMA).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "coalesce(get(matches, 0).coverage, 0) AS coverage",
        "matches",
    )


class _Match(NamedTuple):
    """A template match. Fields are ordered so that better matches sort first."""

    penalty: int
    start: int
    license: str
    end: int
    coverage: float


def _words(text: str) -> list[str]:
    return pc.utf8_lower(pa.array(_WORD_PATTERN.findall(text), pa.string())).to_pylist()


class _TokenizedTemplate:
    """A license template tokenized into lowercase words."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.words = _words(template.text)
        self.required = _words(template.required)
        self.counts = Counter(self.words)
        self.needed = max(1, math.ceil(round(min_coverage * len(self.words), 9)))
        if not self.words or not self.counts.keys() >= set(self.required):
            raise ValueError(
                f"A template of {self.license} has no words, or lacks some that it requires."
            )

    def matches(
        self, words: list[str], spans: list[tuple[int, int]], max_gap: int
    ) -> Iterator[_Match]:
        """Align each candidate window of the text with the template and yield the qualifying matches."""
        for window in self._windows(words, max_gap):
            aligned = [
                window[i]
                for i, _ in patience_alignment([words[i] for i in window], self.words)
            ]
            run = max(_split_on_gaps(aligned, max_gap), key=len)
            missing = len(self.words) - len(run)
            inserted = run[-1] - run[0] + 1 - len(run)
            if self._is_enough(words, run) and missing + inserted < len(run):
                start, end = spans[run[0]][0], spans[run[-1]][1]
                yield _Match(
                    missing + inserted - len(run),
                    start,
                    self.license,
                    end,
                    len(run) / len(self.words),
                )

    def _windows(self, words: list[str], max_gap: int) -> Iterator[list[int]]:
        """Yield candidate windows: positions of template words in the text, split into runs at large gaps.

        Each alignment finds only one notice. A run longer than the template may contain several,
        so it is also scanned with a sliding window of roughly the template's length.
        """
        length = len(self.words)
        for run in _split_on_gaps(
            [i for i, word in enumerate(words) if word in self.counts], max_gap
        ):
            starts = (
                range(0, len(run) - self.needed + 1, 1 + length // 16)
                if len(run) > length
                else ()
            )
            for window in (
                run,
                *(run[start : start + length + length // 16] for start in starts),
            ):
                if self._is_enough(words, window):
                    yield window

    def _is_enough(self, words: list[str], positions: list[int]) -> bool:
        return len(positions) >= self.needed and {
            words[i] for i in positions
        }.issuperset(self.required)


def _split_on_gaps(positions: list[int], max_gap: int) -> list[list[int]]:
    runs: list[list[int]] = []
    for position in positions:
        if not runs or position - runs[-1][-1] > max_gap + 1:
            runs.append([])
        runs[-1].append(position)
    return runs


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, max_gap: int
    ):
        self._wordings = [
            _TokenizedTemplate(template, min_coverage) for template in templates
        ]
        self._max_gap = max_gap
        self._vocabulary = sorted(
            {word for template in self._wordings for word in template.words}
        )

    def scan(self, batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        candidate_mask = self._possible(batch["text"])
        matches_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            matches_by_row[row] = self._best_matches(
                texts[row].as_py(), np.flatnonzero(candidate_mask[row])
            )
        return [batch["doc_id"], matches_by_row]

    def _possible(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of (text, template) pairs that share enough words. This prefilter has no false negatives."""
        tokens = EncodedWords.of(texts)
        token_parts = pc.split_pattern_regex(
            pc.utf8_lower(tokens.vocabulary), _SEPARATOR_PATTERN
        )
        word_ids = pc.index_in(
            token_parts.flatten(), pa.array(self._vocabulary, texts.type)
        )
        in_vocabulary = word_ids.is_valid().to_numpy(zero_copy_only=False)
        word_ids_by_token = pa.LargeListArray.from_arrays(
            counts_to_offsets(in_vocabulary)[token_parts.offsets.to_numpy()],
            word_ids.drop_null(),
        )

        hit_positions = np.flatnonzero(
            np.diff(word_ids_by_token.offsets.to_numpy())[tokens.codes]
        )
        hit_word_ids = word_ids_by_token.take(tokens.codes[hit_positions])
        has_word = np.zeros((len(self._vocabulary), len(texts)), bool)
        row_indices = offsets_to_row_indices(tokens.bounds)[hit_positions][
            offsets_to_row_indices(hit_word_ids.offsets.to_numpy())
        ]
        has_word[hit_word_ids.flatten().to_numpy(), row_indices] = True

        word_masks = dict(zip(self._vocabulary, has_word))
        candidate_mask = np.zeros((len(self._wordings), len(texts)), bool)
        for template_mask, template in zip(candidate_mask, self._wordings):
            template_mask[:] = (
                sum(count * word_masks[word] for word, count in template.counts.items())
                >= template.needed
            )
            for word in template.required:
                template_mask &= word_masks[word]
        return candidate_mask.T

    def _best_matches(self, text: str, candidates: np.ndarray) -> list[dict]:
        words = _words(text)
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        templates = (self._wordings[index] for index in candidates)
        matches = (
            match
            for template in templates
            for match in template.matches(words, spans, self._max_gap)
        )
        best_matches = []
        is_covered = np.zeros(len(text), bool)
        for match in sorted(matches):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                best_matches.append(match._asdict())
        return best_matches
