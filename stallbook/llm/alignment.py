"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def patience_alignment(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order on both sides.

    Words that occur exactly once on each side are anchors. Keep the longest subsequence of anchors
    that is ordered on both sides, then align the gaps between them in the same way, since a word
    that repeats in the full sequence may be unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        before, after = gaps.pop()
        candidates = _find_anchors(
            left[before[0] + 1 : after[0]], right[before[1] + 1 : after[1]]
        )
        if anchors := [
            (before[0] + 1 + i, before[1] + 1 + j)
            for i, j in longest_increasing_subsequence(candidates)
        ]:
            pairs += anchors
            gaps += [
                (a, b)
                for a, b in pairwise([before, *anchors, after])
                if b[0] > a[0] + 1 and b[1] > a[1] + 1
            ]
    return sorted(pairs)


def _find_anchors(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Match words unique on each side. Fall back to the common prefix, then the rarest shared word's first occurrence."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    unique_positions = {
        word: j
        for j, word in enumerate(right)
        if left_counts[word] == right_counts[word] == 1
    }
    if unique_positions:
        return [
            (i, unique_positions[word])
            for i, word in enumerate(left)
            if word in unique_positions
        ]
    if prefix_indices := list(
        takewhile(lambda i: left[i] == right[i], range(min(len(left), len(right))))
    ):
        return [(i, i) for i in prefix_indices]
    rarest = min(
        (word for word in right_counts if word in left_counts),
        key=lambda w: left_counts[w] * right_counts[w],
        default=None,
    )
    return [] if rarest is None else [(left.index(rarest), right.index(rarest))]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    tails: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, position) in enumerate(pairs):
        pile = bisect_left(tails, position, key=lambda tail: pairs[tail][1])
        predecessors.append(tails[pile - 1] if pile else None)
        tails[pile : pile + 1] = [index]
    subsequence = []
    index = tails[-1] if tails else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
