"""Queries that run each operator with its production parameters on a full table under `location`."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import doc_id, sanitized_text
from stallbook.llm.exact_dedup import exact_duplicate_groups
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.mixing import MixtureConfig, plan_mixture, round_robin_weights
from stallbook.llm.near_dedup import near_duplicate_groups
from stallbook.llm.packing import tokenize_and_split, pack_pieces
from stallbook.llm.quality import score_quality
from stallbook.llm.sharding import shard_evenly, stored_size
from stallbook.llm.signatures import MinHash
from stallbook.llm.substring_dedup import remove_repeated_passages
from stallbook.llm.top_k import quantize, top_k_inner_products
from stallbook.llm.warc import capture_index, read_archives, write_archives
from stallbook.operators.sizing import ensure_min_parallelism
from stallbook.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
MIXTURE_CONFIG = MixtureConfig(
    round_robin_weights([5, 2, 1]), budget=1.0, max_repeats=3
)
NUM_SHARDS = 24
QUANTIZATION_SCALE = 256
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(
    spark: SparkSession, location: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full table. If it is only a few small files, repartition it across all cores, as per-row work is heavy."""
    df = spark.read.parquet(f"{location}/{table_name}.parquet")
    return (
        ensure_min_parallelism(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence assignment of each document piece, with its token ids replaced by their CRC-32.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Return the `packing_plan` of all documents for 1024-token sequences."""
    return packing_plan(read_table(spark, location))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity over word bigrams."""
    return near_duplicate_groups(read_table(spark, location), MinHash(shingle_words=2))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage, read them back and return the capture index."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, location, "pages"), archive_dir, datetime.now(UTC))
    return capture_index(read_archives(spark, archive_dir)).drop("target_uri")


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Add all documents to a new digest index and map each to the copy that is kept."""
    return exact_duplicate_groups(read_table(spark, location))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Plan the words sampled from each document, with round-robin source weights 5, 2 and 1 and at most 3 repeats."""
    return plan_mixture(read_table(spark, location), MIXTURE_CONFIG)


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """Scan every document for standard license notices."""
    return scan_licenses(read_table(spark, location))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a classifier trained on the unlabelled corpus, and flag whether it is kept."""
    return score_quality(read_table(spark, location))


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts.

    `law` names the balancing metric. Changing the shard count repacks from scratch, so `grown_shard`
    is always null.
    """
    text = sanitized_text().cast("binary")
    doc_metadata = read_table(spark, location).select(
        doc_id(),
        stored_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"),
    )
    return shard_evenly(
        doc_metadata, NUM_SHARDS, group=F.col("digest"), size=F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """For every 50th embedding by id, return the top 5 other embeddings by quantized inner product."""
    vectors = quantize(read_table(spark, location, "embeddings"), QUANTIZATION_SCALE)
    return top_k_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def deduplicated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove from each document the passages that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, location))
