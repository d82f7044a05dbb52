"""Cross-document substring deduplication using content-defined chunking.

Each chunk is owned by the smallest document id that contains it. A long enough run of chunks owned
by other documents is a duplicate passage. Only digests and offsets are shuffled to find duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.chunking import chunk_texts
from stallbook.llm.corpus import broadcast_if_small, select_id_and_text
from stallbook.llm.tasks import arrow_schema, iter_slices, ship_package_to_workers
from stallbook.operators.joins import lookup_join
from stallbook.sources.scratch import stash

# Number of chunks a task buffers for the map-side combine, at about 100 bytes each.
MAX_COMBINED_CHUNKS = 1_000_000

# Only 96 bits of the digest are shuffled. The collision probability for a trillion chunks is one in 100,000.
_CHUNK_SCHEMA = "high long, low int, doc_id long, version int, start int, length int, words int, is_known boolean"
_DOCUMENT_KEY = ["doc_id", "version"]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, window_words: int = 12
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in documents with smaller ids.

    For each row, returns `doc_id`, the remaining `text`, `removed_words`, `removed_bytes` and the removed
    `spans` (`start` and `end` as zero-based UTF-8 byte offsets). Passages must match byte for byte. About
    `window_words` words in total remain at a passage's edges, since boundary chunks include surrounding text.
    A passage of `min_words + 2 * window_words + 7` words (over 50 by default) is always detected.

    Texts are never truncated, and repetition within a single document is kept. Null texts become empty
    strings. Among identical texts, the one with the smallest id is kept intact. Duplicate rows count as
    one document and get identical results. Rows with a null id pass through without deduplication.
    Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("A window must hold at least one word.")
    # The version distinguishes different texts that share an id.
    texts = select_id_and_text(docs).withColumn("version", F.hash("text"))
    spans = stash(
        _find_repeated_spans(texts.where("doc_id IS NOT NULL"), min_words, window_words)
    )
    texts_with_spans = lookup_join(
        texts, broadcast_if_small(spans), _DOCUMENT_KEY, "left"
    )
    return texts_with_spans.withColumn("bytes", F.col("text").cast("binary")).select(
        "doc_id",
        F.when(F.isnull("spans"), F.col("text"))
        .otherwise(_remove_spans(F.col("bytes"), F.col("spans")))
        .alias("text"),
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("removed_bytes", F.lit(0)).alias("removed_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, window_words: int
) -> DataFrame:
    """Find duplicate spans, returning one row per affected document."""
    ship_package_to_workers(texts.sparkSession)
    chunks = texts.mapInArrow(
        partial(_chunk_batches, arrow_schema(_CHUNK_SCHEMA), window_words),
        _CHUNK_SCHEMA,
    )
    owner_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    duplicates = chunks.withColumn("owner", owner_id).where(
        "is_known OR doc_id > owner"
    )
    duplicates = (
        duplicates.select(*_DOCUMENT_KEY, "start", "length", "words")
        .repartition(*_DOCUMENT_KEY)
        .distinct()
    )

    # Gaps and islands: adjacent duplicate chunks are preceded by the same number of non-duplicate bytes.
    running_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col("start") + F.col("length")
    runs = duplicates.withColumn(
        "run", end - F.sum("length").over(running_window)
    ).groupBy(*_DOCUMENT_KEY, "run")
    passages = runs.agg(
        F.min("start").alias("start"),
        F.max(end).alias("end"),
        F.sum("words").alias("words"),
    )
    return (
        passages.where(F.col("words") >= min_words)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("words").alias("removed_words"),
            F.sum(F.col("end") - F.col("start")).alias("removed_bytes"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _chunk_batches(
    schema: pa.Schema, window_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[dict[str, np.ndarray]] = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = batch[row_slice]
            chunks = chunk_texts(rows["text"], window_words)
            buffer.append(
                {
                    "high": chunks.digests[:, 0],
                    "low": chunks.digests[:, 1].astype(np.int32),
                }
                | {name: rows[name].to_numpy()[chunks.owners] for name in _DOCUMENT_KEY}
                | {
                    "start": chunks.starts,
                    "length": chunks.lengths,
                    "words": chunks.words,
                }
            )
            if sum(len(columns["high"]) for columns in buffer) >= MAX_COMBINED_CHUNKS:
                yield _combine_chunks(buffer, schema)
                buffer = []
    if buffer:
        yield _combine_chunks(buffer, schema)


def _combine_chunks(
    parts: list[dict[str, np.ndarray]], schema: pa.Schema
) -> pa.RecordBatch:
    """Combine buffered chunks, setting `is_known` on those that also occur under a smaller document id.

    Known duplicates need no further comparison, so they are re-keyed to avoid shuffle skew. However
    frequent a chunk is, only one document's rows in this batch keep its digest as their key.
    """
    chunks = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    order = np.lexsort((chunks["low"], chunks["high"]))
    high, low, doc_ids = (chunks[name][order] for name in ("high", "low", "doc_id"))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])

    chunks["is_known"] = is_known = np.empty(len(order), bool)
    is_known[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    chunks["high"][is_known], chunks["low"][is_known] = (
        chunks["doc_id"][is_known],
        chunks["start"][is_known],
    )
    return pa.record_batch(chunks, schema=schema)


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Remove the spans from UTF-8 bytes and return the remaining text."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text_bytes))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")
