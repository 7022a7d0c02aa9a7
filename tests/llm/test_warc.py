import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from geomart.llm.warc_reader import assemble_captures, read_records, resolve_revisits
from geomart.llm.warc_records import parse_records
from geomart.llm.warc_writer import write_archives
from geomart.session import create_small_df
from tests.llm.support import with_colliding_columns
from tests.support import collect_row_counts

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)

# Synthetic payload that mimics a WARC record boundary.
EDGE_CASE_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def write_archive(spark, base_dir, rows, **options) -> str:
    pages_df = with_colliding_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    ).repartition(3)
    write_archives(pages_df, str(base_dir / "warc"), NOON, **options)
    return str(base_dir / "warc")


def read_back(spark, archive_dir: str) -> Counter:
    page_id = F.get("metadata", 0)["fields"]["page-id"].cast("long")
    captures_df = assemble_captures(
        with_colliding_columns(read_records(spark, archive_dir))
    )
    html = F.col("response.payload").cast("string")
    resolved_df = resolve_revisits(
        captures_df, page_id=page_id, url=F.col("target_uri"), html=html
    )
    return collect_row_counts(
        resolved_df,
        "own.page_id",
        "own.url",
        "record_type",
        "original.page_id",
        "original.html",
    )


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: str = ""
) -> bytes:
    links = "".join(
        f"WARC-Concurrent-To: <urn:{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n{links}Content-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    long_page = "<p>long</p>" * 100_000
    rows = [
        (5, "http://a/", EDGE_CASE_PAYLOAD),
        (2, "http://b/é\r\n x", EDGE_CASE_PAYLOAD),
        (None, None, EDGE_CASE_PAYLOAD),
    ]
    rows += [
        (7, "", None),
        (8, "u", ""),
        (9, "u", long_page),
        (9, "u", long_page),
        (9, "v", "other"),
    ]
    assert read_back(spark, write_archive(spark, tmp_path, rows)) == Counter(
        [
            (2, "http://b/%C3%A9%0D%0A%20x", "response", 2, EDGE_CASE_PAYLOAD),
            (5, "http://a/", "revisit", 2, EDGE_CASE_PAYLOAD),
            (None, "about:blank", "revisit", 2, EDGE_CASE_PAYLOAD),
            (7, "about:blank", "response", 7, ""),
            (8, "u", "revisit", 7, ""),
            (9, "u", "response", 9, long_page),
            (9, "u", "revisit", 9, long_page),
            (9, "v", "response", 9, "other"),
        ]
    )


def test_payloads_below_min_size_are_not_written_as_revisits(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_dir = write_archive(spark, tmp_path, rows, least_revisit_bytes=3)
    record_types = {
        page_id: record_type
        for page_id, _, record_type, _, _ in read_back(spark, archive_dir)
    }
    assert record_types == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    write_archive(spark, tmp_path, [(1, "https://user@example.org/a?b#c", "<p>é</p>")])
    data = b"".join(path.read_bytes() for path in tmp_path.glob("warc/*.warc.gz"))
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    request, response, metadata = members
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest())
    assert all(member.startswith(b"WARC/1.1\r\n") for member in members)
    assert all(b"WARC-Date: 2024-05-06T12:00:00Z" in member for member in members)
    assert request.endswith(
        b"Content-Length: 40\r\n\r\nGET /a?b HTTP/1.1\r\nHost: example.org\r\n\r\n\r\n\r\n"
    )
    assert b"WARC-Payload-Digest: sha1:" + digest in response and response.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )
    assert metadata.endswith(b"page-id: 1\r\n\r\n\r\n")


def test_resolves_bidirectional_and_indirect_concurrent_links_across_files(
    spark, tmp_path
):
    records_a = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("metadata", "m2", "q1"),
        make_warc_record("response", "r2", "q2"),
    ]
    records_a += [
        make_warc_record("request", "lost"),
        make_warc_record("resource", "r3"),
    ]
    records_b = [
        make_warc_record("response", "r1", block="one"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("request", "q2"),
    ]
    records_b += [make_warc_record("metadata", "m1", "nowhere", "r1")] * 2 + [
        make_warc_record("metadata", "m3", "q2")
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    actual_df = captures_df.select(
        "capture_id", "response.payload", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("urn:r1", b"one", ["urn:q1"], ["urn:m1", "urn:m2"]),
        ("urn:r2", b"", ["urn:q2"], ["urn:m3"]),
        ("urn:r3", b"", [], []),
    ]


def test_corrupt_file_yields_valid_records_and_one_error_row(spark, tmp_path):
    # These files are corrupted on purpose.
    valid_record = make_warc_record("response", "r1", block="whole")
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record("response", "r2", block="not whole")[:-8]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive at all")
    actual = collect_row_counts(
        read_records(spark, str(tmp_path)).select("record_id", F.isnotnull("damage"))
    )
    assert actual == {("urn:r1", False): 2, (None, True): 3}


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("length", [10**15, 10**30])
def test_oversized_content_length_raises_without_allocating_memory(pack, length):
    # The second record's length is corrupted on purpose.
    corrupt_record = make_warc_record("response", "r2").replace(
        b"Length: 0", b"Length: %d" % length
    )
    records = parse_records(
        pack(make_warc_record("response", "r1", block="whole") + corrupt_record)
    )
    assert next(records)[1] == b"whole"
    with pytest.raises(ValueError, match="cut off"):
        next(records)


def test_empty_input_yields_no_captures(spark, tmp_path):
    assert read_back(spark, write_archive(spark, tmp_path, [])) == Counter()
