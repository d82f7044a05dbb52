"""Read and write web pages as Zstandard WARC archives. Each archive is written or read by a single task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import broadcast_if_small, adaptive_lookup
from stallbook.llm.tasks import (
    SLICE_BYTES,
    arrow_schema,
    iter_slices,
    ship_package_to_workers,
)
from stallbook.llm.warc_records import (
    DICTIONARY_MAGIC,
    CorruptArchiveError,
    WarcRecord,
    base32,
    format_record,
    read_records,
    skippable_frame,
)
from stallbook.operators.joins import lookup_join, auto_salted_lookup_join
from stallbook.operators.skew import SkewProfile, row_position
from stallbook.sources.files import FileSystemClient
from stallbook.sources.scratch import stash

SUFFIX = ".warc.zst"

# An archive rolls over after the record that reaches this size. A read task loads one archive at a time.
ARCHIVE_BYTES = 64 << 20

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Page count and size limits for training the compression dictionary, which affects only archive size.
TRAINING_PAGES = 1000
TRAINING_PAGE_BYTES = 64 << 10
DICTIONARY_BYTES = 64 << 10

RECORD_SCHEMA = (
    "archive string, offset long, error string, record_id string, record_type string, target_uri string, "
    "refers_to_record string, page_id long, fields map<string,string>, payload binary, payload_digest string"
)

# Spark's text writer commits files safely on any file system, but appends a newline to each row.
# Each row therefore ends with a skippable frame header, making that newline the frame's one-byte content.
_ROW_DELIMITER = skippable_frame(b"\n")[:-1]

# The writer starts a new file after a fixed row count, so each archive is emitted as exactly this many rows.
_ROWS_PER_ARCHIVE = 64

_RENAMING_THREADS = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    revisit_bytes: int = 0,
    compression_level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to archives in a new directory.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id becomes
    a response record and the others become revisits. Partitions of any size are split into archives of
    about `archive_bytes`. Each starts with the compression dictionary, so it can be read independently.

    A null `html` becomes an empty payload, and payloads are never truncated. A null or empty `url`
    is written as `about:blank`, and control characters in URLs are percent-encoded. Duplicate rows
    each get a record of the same type, and rows with a null id are always responses. Empty input
    produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    ship_package_to_workers(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("id"),
            F.col("url").cast("string").alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("key"),
    )
    dictionary = _train_dictionary(pages, warc_date)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            compression_level, dict_data=compression_dict, write_checksum=True
        )
        header = (
            skippable_frame(zstandard.compress(dictionary), DICTIONARY_MAGIC)
            if dictionary
            else b""
        )
        rows = (
            row
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for content in _archive_rows(
            (compressor.compress(_to_warc_record(row, warc_date)) for row in rows),
            header,
            archive_bytes,
        ):
            yield pa.record_batch({"frames": [content]})

    frames = _with_revisit_targets(pages, revisit_bytes).mapInArrow(
        encode_batches, "frames binary"
    )
    writer = frames.select(F.col("frames").cast("string")).write.option(
        "maxRecordsPerFile", _ROWS_PER_ARCHIVE
    )
    writer.text(output_dir, compression="none", lineSep="\n")
    _rename_archives(FileSystemClient(spark, output_dir), output_dir)


def _archive_rows(
    frames: Iterator[bytes], header: bytes, archive_bytes: int
) -> Iterator[bytes]:
    """Pack frames into archives starting with `header`, each split at frame boundaries into `_ROWS_PER_ARCHIVE` rows."""
    for first_frame in frames:
        buffer = [header, first_frame]
        size = len(header) + len(first_frame)
        for row_number in range(1, _ROWS_PER_ARCHIVE + 1):
            while size * _ROWS_PER_ARCHIVE < row_number * archive_bytes and (
                frame := next(frames, None)
            ):
                buffer.append(frame)
                size += len(frame)
            yield b"".join([*buffer, _ROW_DELIMITER])
            buffer = []


def _rename_archives(fs: FileSystemClient, output_dir: str) -> None:
    """Rename non-empty part files to the WARC suffix concurrently, since each costs a file system round trip."""

    def rename(name: str) -> None:
        if fs.size(f"{output_dir}/{name}"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
            )

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename, fs.names(output_dir, "part-*.txt")))


def _with_revisit_targets(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add a `response` column identifying the canonical page for each duplicated payload.

    Payloads are keyed by SHA-256 because SHA-1 collisions do occur in web content.
    """
    keys = stash(
        pages.where(F.length("payload") >= revisit_bytes).select("key", "page")
    )
    by_payload = keys.groupBy("key").agg(
        F.max("page").alias("response"), F.count("*").alias("pages")
    )
    duplicates = stash(by_payload.where("pages > 1").drop("pages"))
    return adaptive_lookup(
        pages, duplicates, "key", SkewProfile(keys), row_position(), "left"
    )


def _train_dictionary(pages: DataFrame, warc_date: str) -> bytes:
    """Train a Zstandard dictionary on a sample of pages, returning empty bytes if there are too few."""
    sample = pages.where(F.length("payload") <= TRAINING_PAGE_BYTES).limit(
        TRAINING_PAGES
    )
    records = [
        _to_warc_record(row.asDict(recursive=True), warc_date)
        for row in sample.collect()
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _to_warc_record(row: dict, warc_date: str) -> bytes:
    page = row["page"]
    response = row.get("response")
    payload = row["payload"]
    is_revisit = (
        response is not None and page["id"] is not None and page["id"] != response["id"]
    )

    def make_record_id(page_ref: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((page_ref['id'], page_ref['url'], warc_date, row['key'].hex()))).urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _to_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base32(hashlib.sha1(payload).digest())}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = page["id"]
    if is_revisit:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = make_record_id(response)
        fields["WARC-Refers-To-Target-URI"] = _to_uri(response["url"])
        fields["WARC-Refers-To-Date"] = warc_date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        fields, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _to_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def read_archives(
    spark: SparkSession,
    path: str,
    report_faults: bool = False,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the `*.warc.zst` files at `path` into a DataFrame with `RECORD_SCHEMA`, one row per record.

    `payload` is the record's own content after any HTTP headers, and `payload_digest` is computed
    from it. The job fails if a record has an invalid version, length or digest, is missing a field or
    exceeds `max_record_bytes`. With `report_faults`, such a record becomes a row with an `error` instead.

    Each task keeps one compressed archive (at most 2 GB) and one batch of its records in memory.
    Returns no rows if there are no archives.
    """
    ship_package_to_workers(spark)
    schema = arrow_schema(RECORD_SCHEMA)

    def decode_archive(
        archive_path: str, archive: memoryview
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for offset, result in read_records(archive, max_record_bytes):
            if isinstance(result, CorruptArchiveError) and not report_faults:
                raise CorruptArchiveError(f"{archive_path}, byte {offset}: {result}")
            columns = (
                _record_to_row(result)
                if isinstance(result, WarcRecord)
                else {"error": str(result)}
            )
            rows.append({"archive": archive_path, "offset": offset, **columns})
            buffered_bytes += len(columns.get("payload", b"")) + 1024
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(batch["path"], batch["content"]):
                yield from decode_archive(
                    archive_path.as_py(), memoryview(content.as_buffer()).cast("B")
                )

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return archives.select("path", "content").mapInArrow(decode_batches, RECORD_SCHEMA)


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": (
            int(fields["page-id"])
            if fields.get("page-id", "").removeprefix("-").isdecimal()
            else None
        ),
        "fields": fields,
        "payload": record.payload,
        "payload_digest": base32(hashlib.sha1(record.payload).digest()),
    }


def capture_index(records: DataFrame) -> DataFrame:
    """Index the response and revisit records from `read_archives`, resolving each revisit to its response.

    Returns `page_id`, `payload_bytes` and `payload_digest` of the full payload, `record_type`,
    `refers_to` (the response's page id) and `target_uri`. If a revisit's response is missing from
    `records`, the columns derived from that response are null.
    """
    capture_metadata = F.struct(
        F.length("payload").cast("long").alias("bytes"), "payload_digest", "page_id"
    )
    revisited_id = F.when(F.col("record_type") == "revisit", F.col("refers_to_record"))
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = stash(
        captures.select(
            "record_id",
            "record_type",
            "target_uri",
            capture_metadata.alias("own"),
            revisited_id.alias("revisited"),
        )
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")

    referenced_ids = broadcast_if_small(stash(revisits.select("revisited").distinct()))
    referenced_responses = lookup_join(
        responses.selectExpr("record_id AS revisited", "own"),
        referenced_ids,
        "revisited",
        "left_semi",
    )
    originals = stash(
        referenced_responses.groupBy("revisited").agg(F.max("own").alias("full"))
    )
    resolved = auto_salted_lookup_join(revisits, originals, "revisited", "left")
    return resolved.unionByName(responses.withColumn("full", F.col("own"))).selectExpr(
        "own.page_id",
        "full.bytes AS payload_bytes",
        "full.payload_digest",
        "record_type",
        "if(record_type = 'revisit', full.page_id, NULL) AS refers_to",
        "target_uri",
    )
