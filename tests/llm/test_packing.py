"""Tests for tokenization, splitting and sequence packing, checked against the tokenizer and a naive best fit."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stallbook.llm import tokens
from stallbook.llm.packing import (
    best_fit_decreasing,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from stallbook.sources.frames import create_small_dataframe
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents,
    edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted

EOS_TOKEN_ID = 2
EDGE_CASE_FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "1",
    "!",
    "é",
    "я",
    "中",
    "😀",
    "<|endoftext|>",
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_and_encoder(request) -> tuple[Tokenizer, tokens.Encoder]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, tokens.Encoder(tokenizer)


def assert_encodings_match(
    tokenizer: Tokenizer, encoder: tokens.Encoder, texts: list[str]
) -> None:
    token_ids, offsets = encoder.encode(pa.array(["not part of the slice", *texts])[1:])
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def sequence_sizes(packed_df) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=5,
    )
)
def test_cached_encoding_matches_tokenizer(tokenizer_and_encoder, texts):
    assert_encodings_match(*tokenizer_and_encoder, texts)


def test_encoder_matches_tokenizer_after_cache_eviction(
    tokenizer_and_encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 150)
    for seed in (1, 2, 1, 3, 3):
        assert_encodings_match(*tokenizer_and_encoder, [generate_prose(seed)])


@settings(deadline=None, database=None)
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(sequence_ids, lengths)) == sorted(loads)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit_decreasing(np.array([9]), 8)


def test_splits_only_long_documents_with_remainder_in_first_piece(
    spark, tokenizer_file
):
    docs = make_documents(spark, {1: " a" * 3, 2: " a" * 4, 3: " a" * 7, 4: " a" * 9})
    pieces = collect_sorted(
        tokenize_and_split(docs, tokenizer_file, 4, EOS_TOKEN_ID),
        "doc_id",
        "piece",
        "start",
        "length",
    )
    assert pieces[:5] == [
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]
    assert pieces[5:] == [(4, 0, 0, 2), (4, 1, 2, 4), (4, 2, 6, 4)]


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected += [
            (doc_id, token_ids[max(0, end - 256) : end])
            for end in range(len(token_ids), 0, -256)
        ]

    packed_df = pack_pieces(
        tokenize_and_split(
            edge_case_documents(spark), tokenizer_file, 256, EOS_TOKEN_ID
        ),
        256,
    )
    assert max(sequence_sizes(packed_df)) == 256
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, piece.tolist()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packing_overhead_is_at_most_two_sequences_per_partition(spark):
    rng = random.Random(0)
    lengths = [min(128, 1 + int(rng.expovariate(1 / 30))) for _ in range(6000)]
    packed_df = pack_pieces(
        create_small_dataframe(spark, [{"length": n} for n in lengths], "length long"),
        128,
        lane_pieces=1500,
    )
    sizes = sequence_sizes(packed_df)
    assert sum(sizes) == sum(lengths) and max(sizes) == 128
    assert len(sizes) <= math.ceil(sum(lengths) / 128) + 2 * 4


def test_empty_input_produces_no_sequences(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_and_split(
                    make_documents(spark, []), tokenizer_file, 8, EOS_TOKEN_ID
                ),
                8,
            )
        ).count()
        == 0
    )
