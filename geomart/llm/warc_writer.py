"""Write web pages to WARC files, deduplicating identical payloads."""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.filesystem import HadoopFileSystem
from geomart.llm.arrays import batch_texts
from geomart.llm.columns import or_empty
from geomart.llm.exact_dedup import mark_exact_duplicates
from geomart.llm.warc_records import format_fields, format_record, sha1_base32

UNKNOWN_URI = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUNDLE_BYTES = 2**20
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_capture_records(
    page: dict, date: str, least_revisit_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and block of a page's request, response (or revisit) and metadata records."""
    payload = page["payload"]
    uri = quote(page["url"] or UNKNOWN_URI, _URI_PUNCTUATION)
    original_key = f"{date} {page['keep_id']} {page['text_sha256']}"
    capture_key = original_key if page["kept"] else f"{original_key} {page['serial']}"
    capture_id = _record_id(capture_key)

    def build_header(record_type: str, content_type: str, record_id: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": None if record_id == capture_id else capture_id,
            "Content-Type": content_type,
        }

    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_header(
        "request",
        "application/http; msgtype=request",
        _record_id(f"{capture_key} request"),
    ), request

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    response_header = build_header(
        "response", "application/http; msgtype=response", capture_id
    )
    response_header["WARC-Payload-Digest"] = f"sha1:{sha1_base32(payload)}"
    if page["kept"] or len(payload) < least_revisit_bytes:
        yield response_header, http_head + payload
    else:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_key),
        }
        yield response_header | revisit_fields, http_head

    metadata = format_fields({"page-id": page["page_id"]})
    yield build_header(
        "metadata", "application/warc-fields", _record_id(f"{capture_key} metadata")
    ), metadata


def _strip_trailing_zero_byte(gzip_members: bytes) -> bytes:
    """Strip the final zero byte from gzip members. Spark's text writer restores it as the line separator.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If the last
    byte is nonzero, an empty member is appended first.
    """
    return (
        gzip_members
        if gzip_members.endswith(b"\0")
        else gzip_members + zlib.compress(b"", wbits=31)
    )[:-1]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    least_revisit_bytes: int = 0,
    megabytes_per_file: int = 32,
    compression_level: int = 3,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files to ``output_dir``, which must not exist.

    Each page produces a request, a response and a metadata record containing its ``page-id``. Identical payloads of at
    least ``least_revisit_bytes`` are deduplicated: the page with the smallest id gets the response, and the others get
    revisit records. Each file holds up to roughly ``megabytes_per_file`` of payload. Spark writes and commits the
    files, so any file system it supports will work and task retries leave no duplicates.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. A null id is omitted from the
    metadata and sorts last. Duplicate rows are written as separate captures. Payloads are never truncated, other
    columns are ignored, and empty input produces archives with no records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_slice in batch_texts(batch["payload"], _BUNDLE_BYTES):
                captures = (
                    _build_capture_records(page, date, least_revisit_bytes)
                    for page in batch[page_slice].to_pylist()
                )
                gzip_members = b"".join(
                    format_record(*record, compression_level)
                    for capture in captures
                    for record in capture
                )
                yield pa.record_batch(
                    {
                        "members": pa.array(
                            [_strip_trailing_zero_byte(gzip_members)], pa.binary()
                        )
                    }
                )

    marked_df = mark_exact_duplicates(
        pages.select("page_id", "url", "html"), "page_id", "html", normalize=or_empty
    )
    marked_df = marked_df.withColumns(
        {
            "payload": or_empty("html").cast("binary"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    serialized_df = (
        marked_df.drop("html")
        .mapInArrow(serialize_pages, "members binary")
        .select(F.col("members").cast("string"))
    )
    serialized_df.write.option("maxRecordsPerFile", megabytes_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )

    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    for path in fs.matches(f"{output_dir}/part-*.txt"):
        fs.move(path, f"{path.removesuffix('.txt')}.warc.gz")
