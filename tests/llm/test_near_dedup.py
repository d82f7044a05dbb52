"""Tests for b-bit MinHash and near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stallbook.llm import components, near_dedup
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from stallbook.llm.signatures import SKETCH_SCHEMA, MinHash
from stallbook.llm.tasks import map_slices
from stallbook.sources.frames import create_small_dataframe
from tests.llm.texts import (
    LONG_TEXT,
    make_documents,
    replace_words,
    edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted


def shingle_set(text: str | None, width: int) -> set[str]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {""}


def brute_force_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    )


def numbered_words(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last + 1))


def test_groups_match_brute_force_near_similarity_threshold(spark, large, monkeypatch):
    monkeypatch.setattr(near_dedup, "CROWD", 3)
    monkeypatch.setattr(near_dedup, "PIVOT_GROWTH", 12)
    rng, texts = random.Random(0), []
    for seed in range(3):
        # The original text is omitted, so its variants are only sparsely connected.
        texts += [
            replace_words(
                generate_prose(seed, 70), rng.sample(range(70), rng.randint(2, 4))
            )
            for _ in range(70)
        ]
    texts += [numbered_words(5 * step, 5 * step + 60) for step in range(30)]
    texts += [generate_prose("copied")] * 40 + [
        generate_prose(f"single {i}", 30) for i in range(40)
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))

    expected = brute_force_groups(texts, 2)
    assert 60 < sum(kept for *_, kept in expected) < 250
    assert (
        collect_sorted(
            near_duplicate_groups(
                make_documents(spark, texts), MinHash(shingle_words=2)
            )
        )
        == expected
    )


def test_similarity_threshold_and_tokenization_are_exact(spark):
    texts = {
        1: numbered_words(0, 100),
        2: numbered_words(0, 80),
        3: numbered_words(200, 300),
        4: numbered_words(200, 279),
        5: "Lone",
        6: " lONE\x0b",
        7: "É b",
        8: "é b",
        9: "é\u00a0b",
        10: "x y x y x",
        11: "y x y",
    }
    actual = collect_sorted(
        near_duplicate_groups(make_documents(spark, texts), MinHash(shingle_words=2))
    )
    assert actual == brute_force_groups(texts, 2)
    assert [component for _, _, component, _ in actual] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
    ]


def test_large_group_requires_few_comparisons(spark, large, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    texts = {
        doc_id: f"{replace_words(generate_prose('original', 200), [doc_id % 200])} n{doc_id}"
        for doc_id in range(600)
    }
    assert set(
        collect_sorted(
            near_duplicate_groups(make_documents(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 6 * len(texts)


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of member-pivot pairs within buckets for each pass, before filtering."""
    pair_counts = []
    original_candidate_pairs = near_dedup._candidate_pairs

    def spy_candidate_pairs(members_df, minhash):
        bucket_counts_df = members_df.groupBy("bucket").agg(
            (F.count("*") * F.count_if("is_pivot")).alias("meetings")
        )
        pair_counts.append(bucket_counts_df.agg(F.sum("meetings")).first()[0] or 0)
        return original_candidate_pairs(members_df, minhash)

    monkeypatch.setattr(near_dedup, "_candidate_pairs", spy_candidate_pairs)
    monkeypatch.setattr(near_dedup, "CROWD", 1)
    return pair_counts


def test_pages_sharing_only_a_template_are_not_compared_pairwise(
    spark, large, meetings
):
    # All pages are 75% similar to each other, except the last, which is a near duplicate of page 7.
    texts = {
        page: f"{numbered_words(0, 120)} {numbered_words(1000 + 20 * page, 1019 + 20 * page)}"
        for page in range(300)
    }
    texts[300] = f"{texts[7]} more"
    actual = collect_sorted(
        near_duplicate_groups(make_documents(spark, texts), MinHash(shingle_words=2))
    )
    assert actual == brute_force_groups(texts, 2)
    assert [
        (doc_id, component) for doc_id, _, component, kept in actual if not kept
    ] == [(300, 7)]
    assert sum(meetings[1:]) < len(texts)


def test_shortest_templated_page_links_similar_pages_in_one_pass(
    spark, meetings, monkeypatch
):
    monkeypatch.setattr(near_dedup, "PIVOT_GROWTH", 2)
    # Only page 0 has few enough unique words to match other pages, and even it does not match the longest ones.
    unique_word_counts = {page: 20 + page % 3 for page in range(1, 300)} | {0: 9}
    template = numbered_words(0, 120)
    texts = {
        page: f"{template} {numbered_words(200 + 30 * page, 199 + 30 * page + n)}"
        for page, n in unique_word_counts.items()
    }
    actual = collect_sorted(
        near_duplicate_groups(make_documents(spark, texts), MinHash(shingle_words=2))
    )
    assert (
        actual == brute_force_groups(texts, 2)
        and sum(kept for *_, kept in actual) == 101
    )
    assert len(meetings) == 2


def test_large_groups_just_below_threshold_are_not_compared_pairwise(spark, meetings):
    originals = [
        f"{numbered_words(0, 140)} {numbered_words(start, start + 19)}"
        for start in (1000, 2000)
    ]
    texts = {doc_id: f"{originals[doc_id % 2]} n{doc_id}" for doc_id in range(300)}
    actual = collect_sorted(
        near_duplicate_groups(make_documents(spark, texts), MinHash(shingle_words=2))
    )
    assert [component for _, _, component, _ in actual] == [0, 1] * 150
    assert sum(meetings[1:]) < len(texts)


def test_size_filter_preserves_all_size_compatible_pairs(spark):
    rng = random.Random(0)
    entries = [
        (node % 60, node, rng.randint(80, 100), rng.randint(65, 95))
        for node in range(300)
    ]
    columns = ("bucket", "node", "n_shingles", "largest_partner")
    entries_df = create_small_dataframe(
        spark,
        [dict(zip(columns, entry)) for entry in entries],
        ", ".join(f"{c} long" for c in columns),
    )
    pairs = [
        (a, b)
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]
    ]
    retained = set(collect_sorted(near_dedup._apply_size_filter(entries_df)))
    assert pairs and {entry for pair in pairs for entry in pair} <= retained < set(
        entries
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_random_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bands=250 // bits, band_rows=7, bits=bits)
    shifts = (0, 50, 150, 450)
    docs = make_documents(
        spark, {shift: numbered_words(shift, shift + 449) for shift in shifts}
    )
    sketches_df = map_slices(select_id_and_text(docs), minhash.sketch, SKETCH_SCHEMA)
    reference_df = F.broadcast(
        sketches_df.where("doc_id = 0").select(F.col("signature").alias("first"))
    )
    estimates_df = sketches_df.join(reference_df).select(
        "doc_id", minhash.estimate("signature", "first").alias("j")
    )
    assert dict(collect_sorted(estimates_df)) == pytest.approx(
        {s: (450 - s) / (450 + s) for s in shifts}, abs=0.07
    )


def test_connected_components_span_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 25)
    path = random.Random(0).sample(range(60), 60)
    edges = [
        {"node": max(pair), "parent": min(pair)}
        for pair in [*zip(path, path[1:]), (100, 101)]
    ]
    components_df = components.find_connected_components(
        create_small_dataframe(spark, edges, "node long, parent long")
    )
    assert collect_sorted(components_df) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
    ]


def test_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    docs = docs.union(
        docs.where("doc_id = 4").withColumns(
            {"doc_id": F.lit(9), "text": F.expr("'x ' || text")}
        )
    )
    actual = collect_sorted(near_duplicate_groups(docs))
    groups = [(doc_id, component) for doc_id, _, component, _ in actual]
    assert groups == [
        (None, None),
        (-8, -8),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
        (7, 7),
        (9, 4),
    ]
    assert [size for _, size, _, _ in actual[1:6]] == [
        1,
        0,
        0,
        0,
        len(shingle_set(LONG_TEXT, 5)),
    ]
    assert [doc_id for doc_id, _, _, kept in actual if not kept] == [6, 9]


def test_rows_sharing_an_id_are_treated_as_one_document(spark):
    rows = [
        (1, generate_prose("a")),
        (2, generate_prose("a") + " more"),
        (2, generate_prose("b")),
        (3, generate_prose("b") + " more"),
    ]
    assert collect_sorted(
        drop_near_duplicates(make_documents(spark, rows)), "doc_id"
    ) == [(1,)]


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
