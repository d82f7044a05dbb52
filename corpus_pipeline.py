"""Convert raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the table directory. All stages except
the last preserve the input schema. Edge cases are handled as follows.

* The first stage drops null texts and texts with no words. Run on their own, the other stages treat
  them as equal, as having no near duplicates, as zero words, and as one end-of-document token,
  respectively.
* Very long texts are scored and compared in full, and split only during packing.
* Exact deduplication keeps the longest text, breaking ties by smallest id; near deduplication keeps
  the smallest id. Both emit a repeated row once. Rows with a null id are never treated as duplicates.
* Null counts as a separate source. Mixing repeats rows with the same id, and each repeat is packed.
* Empty input produces empty output, and extra columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm.exact_dedup import drop_exact_duplicates
from stallbook.llm.mixing import mix_sources
from stallbook.llm.near_dedup import drop_near_duplicates
from stallbook.llm.quality import drop_low_quality
from stallbook.llm.queries import MIXTURE_CONFIG, packing_plan, read_table
from stallbook.llm.signatures import MinHash
from stallbook.sources.scratch import stash


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on weak labels from the same documents."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to their source weights."""
    return mix_sources(docs, MIXTURE_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1024-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
