"""Tests for patience alignment and license scanning, using notices embedded in synthetic prose."""

from __future__ import annotations

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.alignment import longest_increasing_subsequence, patience_alignment
from stallbook.llm.license_templates import (
    MIT_GRANT,
    LicenseTemplate,
    standard_templates,
)
from stallbook.llm.licenses import scan_licenses
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    edge_case_documents,
    generate_prose,
)
from tests.support import explain_plan, collect_sorted


def longest_common_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        previous_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                previous_row[j] + 1
                if left_word == right_word
                else max(previous_row[j + 1], row[j])
            )
    return row[-1]


def embed_in_prose(notice: str) -> str:
    return f"{generate_prose('before')}\n{notice}\n{generate_prose('after')}"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from("abcdef")), st.lists(st.sampled_from("abcdef")))
def test_alignment_pairs_equal_words_in_order_and_is_maximal(left, right):
    pairs = patience_alignment(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    for (i, j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(left), len(right))]
    ):
        assert i < next_i and j < next_j
        assert not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])
    assert len(patience_alignment(left, left)) == len(left)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_is_optimal_for_unique_words(left, right):
    assert len(patience_alignment(left, right)) == longest_common_length(left, right)
    assert len(
        longest_increasing_subsequence(list(enumerate(left)))
    ) == longest_common_length(left, sorted(left))


def test_alignment_anchors_on_unique_words_and_matches_repeats_in_gaps():
    pairs = patience_alignment("the cat x the dog".split(), "the cat the dog".split())
    assert pairs == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert patience_alignment("a a a once".split(), "once a a a".split()) == [(3, 0)]


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    docs = make_documents(
        spark,
        {
            doc_id: embed_in_prose(template.text.upper())
            for doc_id, template in enumerate(templates)
        },
    )
    scanned_df = scan_licenses(docs)
    expected = [
        (doc_id, template.license, 1.0, 1) for doc_id, template in enumerate(templates)
    ]
    assert (
        collect_sorted(scanned_df, "doc_id", "license", "coverage", "size(matches)")
        == expected
    )
    assert "Exchange" not in explain_plan(scanned_df)


def test_matches_edited_notices_but_not_scattered_words(spark):
    texts = {
        1: embed_in_prose(
            replace_words(MIT_GRANT, range(3, 80, 10)).replace(" to ", "\n * to ")
        ),
        2: embed_in_prose(" ".join(MIT_GRANT.split()[30:])),
        3: " ".join(reversed(MIT_GRANT.split())),
        4: f"All {generate_prose(1, 30)} rights {generate_prose(2, 30)} reserved",
        5: "All of these rights may one day be reserved",
        6: "Released under the XYZ License. Er kommt mit.",
    }
    actual = collect_sorted(
        scan_licenses(make_documents(spark, texts)), "doc_id", "license", "coverage"
    )
    assert actual[0][:2] == (1, "MIT") and 0.85 < actual[0][2] < 0.95
    assert actual[1:] == [(doc_id, None, 0) for doc_id in range(2, 7)]


def test_locates_all_notices_and_breaks_ties_by_position(spark):
    text = f"😀 Released under the MIT License. {LONG_TEXT} Released under the ISC License. All rights reserved."
    (row,) = scan_licenses(make_documents(spark, {1: text})).collect()
    assert [
        (match.license, text[match.start : match.end]) for match in row.matches
    ] == [
        ("MIT", "Released under the MIT License"),
        ("ISC", "Released under the ISC License"),
        ("all-rights-reserved", "All rights reserved"),
    ]


def test_detects_adjacent_notices(spark):
    texts = {
        1: "All rights reserved. " * 3,
        2: "Released under the ISC License. Released under the MIT License.",
        3: "Licensed under the GNU General Public License, version 2. Licensed under the Apache License, Version 2.0.",
    }
    actual = collect_sorted(
        scan_licenses(make_documents(spark, texts)),
        "doc_id",
        "sort_array(matches.license)",
    )
    assert actual == [
        (1, ["all-rights-reserved"] * 3),
        (2, ["ISC", "MIT"]),
        (3, ["Apache-2.0", "GPL-2.0"]),
    ]


def test_custom_templates(spark):
    custom_templates = [LicenseTemplate("house", "Nur für den Hausgebrauch bestimmt")]
    docs = make_documents(
        spark, {1: "NUR FÜR DEN HAUSGEBRAUCH!", 2: "All rights reserved."}
    )
    assert collect_sorted(
        scan_licenses(docs, custom_templates), "doc_id", "license", "coverage"
    ) == [(1, "house", 0.8), (2, None, 0)]
    with pytest.raises(ValueError, match="requires"):
        scan_licenses(docs, [LicenseTemplate("house", "some words", "other")])


def test_edge_case_rows_and_empty_input(spark):
    actual = collect_sorted(
        scan_licenses(edge_case_documents(spark)), "license", "coverage", "matches"
    )
    assert actual == [(None, 0, [])] * len(EDGE_CASE_ROWS)
    assert scan_licenses(make_documents(spark, [])).count() == 0
