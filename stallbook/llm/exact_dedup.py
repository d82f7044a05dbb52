"""Exact deduplication against a persistent digest index. Runs entirely in the JVM."""

from __future__ import annotations

import json
from contextlib import closing
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    WHITESPACE,
    select_id_and_text,
    filter_kept_docs,
    adaptive_lookup,
)
from stallbook.operators.sizing import num_shuffle_partitions
from stallbook.operators.skew import SkewProfile, row_position
from stallbook.sources.files import FileSystemClient
from stallbook.sources.scratch import new_scratch_path, stash

_LAYOUT_FILE = "_layout.json"


class DigestIndex:
    """Persistent mapping from the `digest` of every text seen so far to its canonical document's id, `keep_id`.

    The index is a Parquet table, bucketed and sorted by digest, so joining a batch to it never shuffles
    the index. Layout metadata is stored with the data, so any later session can open it. `buckets` applies
    only to a new index and defaults to the session's shuffle partition count. Allow one bucket per
    few million texts, and switch to a `compacted` copy when the index outgrows that. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        fs = FileSystemClient(spark, location)
        layout_path = f"{fs.location}/{_LAYOUT_FILE}"
        if not fs.exists(layout_path):
            fs.create_text(
                layout_path,
                json.dumps(
                    {"buckets": buckets or num_shuffle_partitions(spark.range(0))}
                ),
            )
        self.spark = spark
        self.buckets: int = json.loads(fs.read_text(layout_path))["buckets"]
        self.table = f"digest_index_{sha256(fs.location.encode()).hexdigest()[:16]}"
        escaped_location = fs.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> DigestIndex:
        """Open an existing index. Raises FileNotFoundError rather than creating an empty one."""
        if not FileSystemClient(spark, location).exists(f"{location}/{_LAYOUT_FILE}"):
            raise FileNotFoundError(f"There is no digest index at {location}.")
        return cls(spark, location)

    def entries(self) -> DataFrame:
        """Return the current index entries with a sort-merge join hint."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose digest is not in the index, using one task per bucket."""
        return entries.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "left_anti"
        )

    def add(self, entries: DataFrame) -> None:
        """Append unseen entries as one sorted file per bucket. Digests in `entries` must be distinct."""
        self.unseen(entries.select("digest", "keep_id")).write.insertInto(self.table)

    def compacted(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new location with one sorted file per bucket. `buckets` defaults to the current count.

        Use this to merge the files that each batch appends, or to rebucket an index that has grown too large.
        The source index is unchanged, and an interrupted compaction can be retried.
        """
        compacted_index = DigestIndex(self.spark, location, buckets or self.buckets)
        compacted_index.add(self.entries())
        return compacted_index

    def close(self) -> None:
        """Drop the table from the catalog. Its files are preserved, so the index can be reopened."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def exact_duplicate_groups(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Add a batch to `index` (a temporary one by default) and map each row to its canonical document.

    Texts are duplicates if they match after removing ASCII whitespace. An already indexed document remains
    canonical. Among new documents, the longest in code points is chosen, with ties broken by smallest id.

    Returns `doc_id`, `keep_id`, `group_size` (the number of batch rows with that text), `kept` and
    `text_sha256` (of the text without whitespace). The operation is idempotent: replaying a batch,
    such as after a crash, adds no duplicate entries and returns the same result.

    Null, empty and blank texts are treated as equal, and texts are hashed without truncation. Duplicate
    rows are each counted and get the same result. A row with a null id cannot be referenced, so it is
    kept as a singleton group and is not indexed. Empty input returns no rows.
    """
    if index is None:
        with closing(
            DigestIndex(
                docs.sparkSession, new_scratch_path(docs.sparkSession, "digests")
            )
        ) as temp_index:
            return exact_duplicate_groups(docs, temp_index)

    digest = F.unhex(F.sha2(F.regexp_replace("text", f"[{WHITESPACE}]+", ""), 256))
    digests = stash(
        select_id_and_text(docs).select(
            "doc_id", F.length("text").alias("length"), digest.alias("digest")
        )
    )

    best_id = F.min(F.struct(-F.col("length"), "doc_id"))["doc_id"]
    by_digest = digests.where("doc_id IS NOT NULL").groupBy("digest")
    groups = stash(
        by_digest.agg(best_id.alias("keep_id"), F.count("*").alias("group_size"))
    )
    index.add(groups)

    # Most texts are new and unique. Only duplicate groups need to be joined back to their rows.
    indexed_groups = groups.withColumnRenamed("keep_id", "best_id").join(
        index.entries(), "digest"
    )
    duplicate_groups = stash(
        indexed_groups.where("group_size > 1 OR keep_id != best_id").drop("best_id")
    )
    return adaptive_lookup(
        digests,
        duplicate_groups,
        "digest",
        SkewProfile(digests),
        row_position(),
        "left",
    ).selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, coalesce(keep_id, doc_id)) AS keep_id",
        "if(doc_id IS NULL, 1L, coalesce(group_size, 1L)) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the documents that `exact_duplicate_groups` keeps, collapsing duplicate rows to one."""
    return filter_kept_docs(docs, exact_duplicate_groups(docs, index))
