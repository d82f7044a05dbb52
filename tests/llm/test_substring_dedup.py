"""Tests for content-defined chunking and the removal of duplicate passages from synthetic text."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.chunking import GEAR, chunk_texts, gear_hashes
from stallbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted


def chunks_of(text: str) -> list[tuple]:
    chunks = chunk_texts(pa.array([text]), 12)
    return list(
        zip(
            map(tuple, chunks.digests.tolist()),
            chunks.starts,
            chunks.lengths,
            chunks.words,
        )
    )


def reference_substring_dedup(texts: dict[int, str]) -> list[tuple[int, str]]:
    seen_digests, deduplicated = set(), []
    for doc_id, text in sorted(texts.items()):
        chunks, retained_bytes = chunks_of(text), b""
        for is_duplicate, run in groupby(
            chunks, lambda chunk: chunk[0] in seen_digests
        ):
            run = list(run)
            if not is_duplicate or sum(count for *_, count in run) < 20:
                retained_bytes += b"".join(
                    text.encode()[start : start + length] for _, start, length, _ in run
                )
        seen_digests.update(digest for digest, *_ in chunks)
        deduplicated.append((doc_id, retained_bytes.decode()))
    return deduplicated


@settings(deadline=None, database=None)
@given(st.binary())
def test_gear_hashes_match_sequential_rolling_hash(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_cover_each_text_regardless_of_batching():
    texts = [
        "",
        generate_prose(1),
        " ",
        "short",
        generate_prose(2, 13),
        "",
        "a " * 50,
        generate_prose(3) + "\n",
    ]
    batch_chunks = chunk_texts(pa.array(texts), 12)
    for i, text in enumerate(texts):
        mask = batch_chunks.owners == i
        assert [tuple(digest) for digest in batch_chunks.digests[mask].tolist()] == [
            chunk[0] for chunk in chunks_of(text)
        ]
        assert (batch_chunks.lengths[mask].sum(), batch_chunks.words[mask].sum()) == (
            len(text.encode()),
            len(text.split()),
        )


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(0, 3000)
    before, after = (
        {chunk[0] for chunk in chunks_of(v)}
        for v in (text, f"{text[:999]} put in here {text[999:]}")
    )
    assert len(before) > 300 and len(before - after) <= 6


def test_removes_at_least_20_words_of_any_51_word_duplicate():
    rng = random.Random(0)
    for seed in range(300):
        passage = (
            " ".join(rng.choices("abcdefgh", k=51))
            if seed % 2
            else generate_prose(seed, 51)
        )
        first, second = (
            f"{generate_prose((seed, n), n * 7)} {passage} {generate_prose((n, seed), 30)}"
            for n in (0, 3)
        )
        assert (
            len(second.split())
            - len(reference_substring_dedup({1: first, 2: second})[1][1].split())
            >= 20
        )


def test_keeps_passages_in_first_document_and_leaves_clean_documents_unchanged(
    spark, large
):
    passages = [generate_prose(f"passage {i}", 51 + 20 * i) for i in range(3)]
    texts = {
        n: f"{generate_prose(n, n)} {passages[n % 3]} {generate_prose(-n, 40)}\n{passages[0]}"
        for n in range(1, 60)
    }
    texts |= {
        n: f"{generate_prose(n)}\n{generate_prose('footer', 14)}"
        for n in range(100, 130)
    }
    texts[200] = " ".join([generate_prose("said twice", 80)] * 2)
    result_df = remove_repeated_passages(make_documents(spark, texts).repartition(5))
    assert collect_sorted(result_df, "doc_id", "text") == reference_substring_dedup(
        texts
    )

    for row in result_df.collect():
        assert (
            (row.removed_words > 0)
            == (row.text != texts[row.doc_id])
            == (1 < row.doc_id < 60)
        )
        span_bytes = sum(span.end - span.start for span in row.spans)
        assert (
            span_bytes
            == row.removed_bytes
            == len(texts[row.doc_id].encode()) - len(row.text.encode())
        )


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    docs = make_documents(spark, {1: LONG_TEXT[-700:], 2: LONG_TEXT})
    (_, first), (_, second) = collect_sorted(
        remove_repeated_passages(docs), "doc_id", "text"
    )
    assert (
        first == LONG_TEXT[-700:]
        and LONG_TEXT.startswith(second)
        and 500 < len(LONG_TEXT) - len(second) < 700
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = collect_sorted(
        remove_repeated_passages(edge_case_documents(spark)), "doc_id", "text"
    )
    expected = [
        (doc_id, "" if doc_id == 6 else text or "")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0


def test_spans_are_removed_per_text_when_doc_ids_are_duplicated(spark):
    docs = make_documents(
        spark,
        [
            (1, generate_prose("a")),
            (2, generate_prose("a")),
            (2, generate_prose("a")),
            (2, generate_prose("b")),
        ],
    )
    assert collect_sorted(
        remove_repeated_passages(docs).where("doc_id = 2"), "text"
    ) == [("",), ("",), (generate_prose("b"),)]
