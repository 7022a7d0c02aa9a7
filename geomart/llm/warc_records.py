"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**24
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest commonly used in web archives, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    ).encode()


def parse_fields(data: bytes) -> dict[str, str]:
    """Parse ``name: value`` lines into a dict keyed by lowercase name. Repeated fields are joined with commas."""
    fields = {}
    for line in _FOLDED_LINE.sub(" ", data.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip(" \t").lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member, so that other tools can seek to it."""
    header = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n" % (
        format_fields(fields),
        len(block),
    )
    return zlib.compress(header + block + b"\r\n\r\n", compression_level, wbits=31)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw body."""
    head, *body = _HEADER_TERMINATOR.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(body)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("a record is cut off")
    return b"".join(chunks)


def _read_record(stream: BinaryIO, version_line: bytes) -> tuple[dict[str, str], bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record starts where one should")
    lines = []
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    fields = parse_fields(b"".join(lines))
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("a record does not state its length")
    return fields, _read_block(stream, int(length))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block from a plain or gzipped archive. Raise ``ValueError`` if corrupt."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(stream, line)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"the compressed data is damaged: {error}") from error
