"""Serialize and parse WARC 1.1 (Web ARChive, ISO 28500) records, one gzip member per record."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"

READ_CHUNK_BYTES = 16 << 10
MAX_RECORD_BYTES = 1 << 30


def digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def _build_header(first_line: bytes, fields: dict[str, object]) -> bytes:
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return LINE_END.join([first_line, *lines]) + BLANK_LINE


def build_http_header(payload_bytes: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _build_header(b"HTTP/1.1 200 OK", fields)


def _record_too_large_error(description: str, max_bytes: int) -> ValueError:
    return ValueError(
        f"{description} has over {max_bytes} bytes; raise most_record_bytes to allow it"
    )


def build_gzip_member(
    fields: dict[str, object], block: bytes, max_bytes: int = MAX_RECORD_BYTES
) -> bytes:
    """Serialize and gzip a record, adding the block's digest and length and omitting null fields."""
    framing = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    record = _build_header(VERSION, fields | framing) + block + BLANK_LINE
    if len(record) > max_bytes:
        raise _record_too_large_error(
            f"the record of {fields.get('WARC-Target-URI')}", max_bytes
        )
    return zlib.compress(record, wbits=GZIP_WINDOW)


def _split_header(data: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Return the first line, the header fields keyed by lowercase name, and the body."""
    header, _, body = data.partition(BLANK_LINE)
    first_line, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(LINE_END)
    )
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return (
        first_line,
        {name.strip().lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None for invalid or out-of-range input."""
    digits = (text or "").removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) <= 19
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def _matches(declared_digest: str | None, data: bytes) -> bool:
    """Check `data` against a hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        b32encode(actual).decode().lower().rstrip("="),
    )


@dataclass
class WarcRecord:
    """A record read at byte `offset` of a file. Its contents are unreliable if `problem` is set."""

    offset: int
    problem: str | None = None
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def _parse_record(offset: int, member: bytes) -> WarcRecord:
    version, fields, body = _split_header(member)
    length = parse_int64(fields.get("content-length"))
    if not version.startswith(b"WARC/"):
        return WarcRecord(offset, "not a record")
    if length is None or length < 0 or body[length:] != BLANK_LINE:
        return WarcRecord(offset, "wrong content length", fields)
    record = WarcRecord(offset, None, fields, payload=body[:length])
    if not _matches(fields.get("warc-block-digest"), record.payload):
        record.problem = "wrong block digest"
    if fields.get("content-type", "").startswith("application/http"):
        _, record.http_fields, record.payload = _split_header(record.payload)
    if fields.get("warc-type") == "revisit":
        record.payload = None
    elif not _matches(fields.get("warc-payload-digest"), record.payload):
        record.problem = record.problem or "wrong payload digest"
    return record


def _find_next_member(stream: BinaryIO, start: int) -> int | None:
    """Return the offset of the first candidate gzip member at or after `start`, or None."""
    while True:
        stream.seek(start)
        chunk = stream.read(READ_CHUNK_BYTES)
        if GZIP_MAGIC in chunk:
            return start + chunk.index(GZIP_MAGIC)
        if len(chunk) < len(GZIP_MAGIC):
            return None
        start += len(chunk) - len(GZIP_MAGIC) + 1


def _decompress_member(
    stream: BinaryIO, pending: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Incrementally decompress one gzip member, and return it with any bytes read past its end."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    member = bytearray()
    while True:
        member += decompressor.decompress(pending)
        if len(member) > max_bytes:
            raise _record_too_large_error(
                f"the record that reaches offset {stream.tell()}", max_bytes
            )
        if decompressor.eof:
            return bytes(member), decompressor.unused_data
        if not (pending := stream.read(READ_CHUNK_BYTES)):
            raise zlib.error("file ends within a record")


def read_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Yield the records of a seekable stream in order, holding one in memory at a time.

    A corrupt region that fails to decompress is reported once, and reading resumes at the next member.
    A record larger than `max_bytes` is not treated as corruption, and raises a ValueError.
    """
    pending, in_corrupt_region = b"", False
    while pending := pending or stream.read(READ_CHUNK_BYTES):
        offset = stream.tell() - len(pending)
        try:
            member, pending = _decompress_member(stream, pending, max_bytes)
        except zlib.error as error:
            if not in_corrupt_region:
                yield WarcRecord(offset, f"damaged gzip member: {error}")
            if (resume_offset := _find_next_member(stream, offset + 1)) is None:
                return
            stream.seek(resume_offset)
            pending, in_corrupt_region = b"", True
        else:
            in_corrupt_region = False
            yield _parse_record(offset, member)
