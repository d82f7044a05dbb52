"""Tests for the corpus queries on the sample tables, checked against SQL or plain Python references."""

from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from stallbook.crosscheck import get_sql
from stallbook.llm import queries
from tests.support import assert_matches_sql

# License notices in the sample documents, mapped to their license IDs.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "all-rights-reserved",
}


@pytest.fixture(scope="module")
def location(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="module")
def texts(location) -> dict[int, str]:
    return (
        pd.read_parquet(f"{location}/documents.parquet")
        .set_index("doc_id")["text"]
        .to_dict()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.archived_pages,
        queries.exact_duplicates,
        queries.nearest_vectors,
    ],
)
def test_query_matches_reference_sql(spark, location, query):
    result_df = query(spark, location)
    assert (
        assert_matches_sql(result_df, location, get_sql(query)).column_names
        == result_df.columns
    )


def test_packed_sequences(spark, location, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = {
        i: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for i, text in texts.items()
    }
    pieces = queries.packed_sequences(spark, location).toPandas()
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        i: len(ids) for i, ids in token_ids.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces.itertuples()
    )
    sequence_lengths = pieces.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 1024 and len(
        sequence_lengths
    ) <= 1.015 * math.ceil(sequence_lengths.sum() / 1024)


def test_source_mixture(spark, location, texts):
    plan = queries.source_mixture(spark, location).toPandas()
    assert plan.set_index("doc_id")["size"].to_dict() == {
        i: len(text.encode().split()) for i, text in texts.items()
    }
    assert plan.groupby("source")["target"].first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert plan["taken"].sum() == pytest.approx(plan["size"].sum(), rel=0.1)
    assert (plan["taken"] <= 3 * plan["size"]).all()


def test_license_notices(spark, location, texts):
    rows = queries.license_notices(spark, location).collect()
    detected = {row.doc_id: {match.license for match in row.matches} for row in rows}
    expected = {
        i: {license_id for notice, license_id in NOTICES.items() if notice in text}
        for i, text in texts.items()
    }
    assert all(expected[doc_id] <= detected[doc_id] for doc_id in texts)
    assert (
        0 < sum(map(len, detected.values())) <= 1.1 * sum(map(len, expected.values()))
    )


def test_balanced_shards(spark, location, texts):
    rows = queries.balanced_shards(spark, location).toPandas()
    expected = {
        i: [len(text.encode()) + 8, zlib.crc32(text.encode())]
        for i, text in texts.items()
    }
    assert (
        dict(zip(rows["doc_id"], rows[["size", "text_crc32"]].values.tolist()))
        == expected
    )
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(24))
        and shard_sizes.min() > 0.99 * shard_sizes.max()
    )
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.deduplicated_passages]
)
def test_query_returns_one_row_per_document(spark, location, texts, query):
    assert sorted(query(spark, location).toArrow()["doc_id"].to_pylist()) == sorted(
        texts
    )
