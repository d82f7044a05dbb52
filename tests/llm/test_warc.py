"""Tests for WARC round trips, third-party archives and deliberately corrupted files. All pages are synthetic."""

from __future__ import annotations

import hashlib
import io
import struct
from base64 import b32encode
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from stallbook.llm.warc import capture_index, read_archives, write_archives
from stallbook.llm.warc_records import CorruptArchiveError, parse_record, read_records
from stallbook.sources.frames import create_small_dataframe
from tests.llm.texts import LONG_TEXT, generate_prose, with_conflicting_columns
from tests.support import collect_sorted, settings

CAPTURE_TIME = datetime(2025, 1, 2, tzinfo=UTC)
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n"
    b"X-Folded: one\r\n two\r\nwarc-block-digest: sha256:"
    + hashlib.sha256(b"hello").hexdigest().encode()
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_pages(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return create_small_dataframe(
        spark, records, "page_id long, url string, html string"
    )


def sha1(text: str) -> str:
    return b32encode(hashlib.sha1(text.encode()).digest()).decode()


def read_payloads_or_errors(archive: bytes, limit: int = 1 << 20) -> list[bytes | str]:
    records = (record for _, record in read_records(memoryview(archive), limit))
    return [
        str(record) if isinstance(record, CorruptArchiveError) else record.payload
        for record in records
    ]


def test_pages_round_trip_and_archives_start_with_dictionary(spark, tmp_path):
    rows = [
        (i, f"https://example.org/{i}", f"<p>{generate_prose(i)}</p>")
        for i in range(300)
    ]
    write_archives(make_pages(spark, rows).coalesce(3), f"{tmp_path}/out", CAPTURE_TIME)
    actual = collect_sorted(
        read_archives(spark, f"{tmp_path}/out"),
        "page_id",
        "target_uri",
        "string(payload)",
    )
    assert actual == rows

    record_count = 0
    for file in (tmp_path / "out").glob("*.warc.zst"):
        content = file.read_bytes()
        magic, length = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            io.BytesIO(content), read_across_frames=True
        )
        record_count += reader.read().count(b"WARC/1.1\r\n")
        assert "unreadable" in read_payloads_or_errors(content[8 + length :])[0]
    assert record_count == len(rows)


def test_large_partition_is_split_into_bounded_self_contained_archives(spark, tmp_path):
    rows = [
        (i, f"https://example.org/{i}", f"<p>{generate_prose(i)}</p>")
        for i in range(600)
    ]
    # The session's maxRecordsPerFile must not separate records from their compression dictionary.
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        write_archives(
            make_pages(spark, rows).coalesce(1),
            f"{tmp_path}/out",
            CAPTURE_TIME,
            archive_bytes=80_000,
        )
    archives = [
        file.read_bytes() for file in sorted((tmp_path / "out").glob("*.warc.zst"))
    ]
    assert len(archives) > 3 and all(
        80_000 <= len(archive) < 82_000 for archive in archives[:-1]
    )
    assert [
        payload for archive in archives for payload in read_payloads_or_errors(archive)
    ] == [html.encode() for *_, html in rows]


def test_record_exceeding_archive_size_is_not_split(spark, tmp_path):
    rows = [(1, None, LONG_TEXT), (2, None, "short")]
    write_archives(
        make_pages(spark, rows).coalesce(1),
        f"{tmp_path}/out",
        CAPTURE_TIME,
        archive_bytes=1000,
    )
    archives = [
        read_payloads_or_errors(file.read_bytes(), 1 << 30)
        for file in sorted((tmp_path / "out").glob("*.warc.zst"))
    ]
    assert archives == [[LONG_TEXT.encode()], [b"short"]]


def test_handles_edge_case_pages_and_revisit_records(spark, large, tmp_path):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "https://example.org/\r\nWARC-Type: forged", warc_like_payload),
        (-4, "https://example.org/ü", warc_like_payload),
        (None, "https://example.org/", warc_like_payload),
        (5, "https://example.org/long", LONG_TEXT),
        (5, "https://example.org/long", LONG_TEXT),
    ]
    write_archives(
        with_conflicting_columns(make_pages(spark, rows)),
        f"{tmp_path}/out",
        CAPTURE_TIME,
    )
    long_page_entry = (
        5,
        len(LONG_TEXT.encode()),
        sha1(LONG_TEXT),
        "response",
        None,
        "https://example.org/long",
    )
    assert collect_sorted(capture_index(read_archives(spark, f"{tmp_path}/out"))) == [
        (None, 18, sha1(warc_like_payload), "response", None, "https://example.org/"),
        (-4, 18, sha1(warc_like_payload), "revisit", 3, "https://example.org/%C3%BC"),
        (1, 0, sha1(""), "revisit", 2, "about:blank"),
        (2, 0, sha1(""), "response", None, "about:blank"),
        (
            3,
            18,
            sha1(warc_like_payload),
            "response",
            None,
            "https://example.org/%0D%0AWARC-Type:%20forged",
        ),
        long_page_entry,
        long_page_entry,
    ]


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [(1, None, "abc"), (2, None, "abc"), (3, None, "abcd"), (4, None, "abcd")]
    write_archives(
        make_pages(spark, rows), f"{tmp_path}/out", CAPTURE_TIME, revisit_bytes=4
    )
    actual = collect_sorted(
        read_archives(spark, f"{tmp_path}/out"),
        "page_id",
        "record_type",
        "string(payload)",
    )
    assert actual == [
        (1, "response", "abc"),
        (2, "response", "abc"),
        (3, "revisit", ""),
        (4, "response", "abcd"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages(spark, []), f"{tmp_path}/out", CAPTURE_TIME)
    assert capture_index(read_archives(spark, f"{tmp_path}/out")).count() == 0


def test_reads_third_party_archives_with_uncompressed_or_no_dictionary():
    assert parse_record(RECORD).fields["x-folded"] == "one two"
    assert (
        read_payloads_or_errors(
            zstandard.ZstdCompressor(write_content_size=False).compress(RECORD) * 2
        )
        == [b"hello"] * 2
    )
    frame = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    ).compress(RECORD)
    assert read_payloads_or_errors(
        struct.pack("<II", 0x184D2A5D, len(RECORD)) + RECORD + frame
    ) == [b"hello"]


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "missing warc-date"),
        (RECORD.replace(b"X-Folded:", b"X-Folded"), "colon"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "content-length"),
        (RECORD.replace(b"Length: 5", b"Length: five"), "content-length"),
        (RECORD[:-2], "content-length"),
        (RECORD * 2, "content-length"),
        (RECORD.replace(b"hello", b"jello"), "wrong warc-block-digest"),
        (
            RECORD.replace(b"X-Folded", b"WARC-Payload-Digest: sha1"),
            "wrong warc-payload-digest",
        ),
    ],
)
def test_reports_invalid_record_and_continues_reading(damaged, complaint):
    error, next_payload = read_payloads_or_errors(
        zstandard.compress(damaged) + zstandard.compress(RECORD)
    )
    assert complaint in error and next_payload == b"hello"


def test_stops_reading_at_corrupt_or_oversized_frame():
    frame = zstandard.compress(RECORD)
    assert "cut off" in read_payloads_or_errors(frame + frame[:-3])[1]
    assert (
        "cut off"
        in read_payloads_or_errors(struct.pack("<II", 0x184D2A5D, 999) + frame)[0]
    )
    assert "unreadable" in read_payloads_or_errors(b"no archive at all")[0]
    assert "more than 50 bytes" in read_payloads_or_errors(frame, limit=50)[0]


def test_corrupt_archive_fails_job_unless_report_faults_is_set(spark, tmp_path):
    frame = zstandard.compress(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:20])
    actual = collect_sorted(
        read_archives(spark, str(tmp_path), report_faults=True),
        "offset",
        "error IS NULL",
    )
    assert actual == [(0, True), (len(frame), False)]
    with pytest.raises(PythonException, match=f"cut.warc.zst, byte {len(frame)}"):
        read_archives(spark, str(tmp_path)).collect()
