"""Read and write Zstandard WARC archives (ISO 28500, and the IIPC's "Zstandard Compression for WARC Files").

An archive may begin with a skippable frame that holds its dictionary. Each record is one frame.
Other skippable frames may appear between records and are ignored.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import zstandard

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "warc-date", "warc-type", "content-length")

# Zstandard magic numbers for data frames, skippable frames and the dictionary frame.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"

# Input chunk size for decompression. When a frame ends mid-chunk, the rest of that chunk is copied.
_STEP_BYTES = 4096


class CorruptArchiveError(ValueError):
    """Raised when a frame cannot be decoded or a record is malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A validated WARC record with lowercase field names."""

    fields: Mapping[str, str]
    payload: bytes


def base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given fields, adding the block's length and digest."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **computed_fields}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> WarcRecord:
    """Parse one record and validate its version, mandatory fields, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = (
        header.replace(b"\r\n\t", b" ")
        .replace(b"\r\n ", b" ")
        .decode(errors="replace")
        .split("\r\n")
    )
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version line {version[:40]!r}")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"missing {', '.join(missing)}")

    block = body[: -len(_BLANK_LINE)]
    terminator = body[-len(_BLANK_LINE) :]
    if terminator != _BLANK_LINE or (
        fields["content-length"].lstrip("0") or "0"
    ) != str(len(block)):
        raise CorruptArchiveError(
            f"the record does not end where its content-length of {fields['content-length']} says"
        )
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block

    _check_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so its digest cannot be verified.
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload)


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base32(digest).rstrip("=").lower(),
            digest.hex(),
        ):
            raise CorruptArchiveError(f"wrong {name}")


def read_records(
    archive: memoryview, max_record_bytes: int
) -> Iterator[tuple[int, WarcRecord | CorruptArchiveError]]:
    """Yield each record's frame offset with the parsed record or its error.

    Reading stops at the first undecodable frame, because the next frame's offset is then unknown.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < len(archive):
            magic = int.from_bytes(archive[offset : offset + 4], "little")
            if magic in SKIPPABLE_MAGICS:
                content, end = _read_skippable_frame(archive, offset)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content, max_record_bytes)
            else:
                data, end = _decode_frame(
                    decompressor, archive, offset, max_record_bytes
                )
                yield offset, _parse_record_or_error(data)
            offset = end
    except (zstandard.ZstdError, CorruptArchiveError) as error:
        yield offset, CorruptArchiveError(f"unreadable from here on: {error}")


def _parse_record_or_error(data: bytes) -> WarcRecord | CorruptArchiveError:
    try:
        return parse_record(data)
    except CorruptArchiveError as error:
        return error


def _read_skippable_frame(archive: memoryview, offset: int) -> tuple[memoryview, int]:
    start = offset + _SKIPPABLE_HEADER.size
    end = start + int.from_bytes(archive[offset + 4 : start], "little")
    if end > len(archive):
        raise CorruptArchiveError("a skippable frame is cut off")
    return archive[start:end], end


def _create_decompressor(
    dictionary: memoryview, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may itself be compressed."""
    if int.from_bytes(dictionary[:4], "little") == DATA_MAGIC:
        dictionary, _ = _decode_frame(
            zstandard.ZstdDecompressor(), dictionary, 0, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(bytes(dictionary))
    )


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    data: memoryview,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    frame = decompressor.decompressobj()
    decoded = bytearray()
    while not frame.eof:
        chunk = data[offset : offset + _STEP_BYTES]
        if not chunk:
            raise CorruptArchiveError("a frame is cut off")
        decoded += frame.decompress(chunk)
        offset += len(chunk)
        if len(decoded) > max_bytes:
            raise CorruptArchiveError(f"a frame holds more than {max_bytes} bytes")
    return bytes(decoded), offset - len(frame.unused_data)
