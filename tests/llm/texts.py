"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.frames import create_small_dataframe

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "ä", "ou")
]
_STOPWORDS = "the of and to in is it for".split()

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size length digest key kept score rate copies document node parent bucket count shard slot offset "
    "sequence_id version spans row weight target _salt _key"
).split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))

    def generate_rare_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [
        rng.choice(_STOPWORDS) if rng.random() < 0.25 else generate_rare_word()
        for _ in range(count)
    ]


def generate_prose(seed: object, count: int = 120) -> str:
    """Generate sentences with `count` words in total. Texts with different seeds share no phrases."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def replace_words(text: str, positions: Iterable[int]) -> str:
    """Replace the words at the given positions with words that occur nowhere else."""
    tokens = text.split()
    for position in positions:
        tokens[position] = "".join(words((text, position, *tokens), 4)) + "q"
    return " ".join(tokens)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple] | dict[int, str | None]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows = rows.items() if isinstance(rows, dict) else rows
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return create_small_dataframe(
        spark, records, "doc_id long, text string, source string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMNS, f"odd.name {uuid4().hex[:4]}"]
        }
    )


LONG_TEXT = generate_prose("long", 300_000)

# Covers nulls in every column, empty and whitespace-only texts, a text over 2 MB, a tie and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (4, LONG_TEXT, "b"),
    (5, generate_prose("tie"), "b"),
    (6, generate_prose("tie"), None),
    (7, generate_prose("repeated"), "c"),
    (7, generate_prose("repeated"), "c"),
    (None, generate_prose("tie"), "c"),
    (-8, "één 😀 \x00 слово\u00a0中文", "é"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
