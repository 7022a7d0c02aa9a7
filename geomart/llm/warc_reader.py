"""Read WARC files and assemble their records into one nested row per capture."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geomart.functions.columns import named_struct
from geomart.llm.groups import salted_lookup
from geomart.llm.warc_records import (
    parse_fields,
    parse_records,
    sha1_base32,
    split_http,
)
from geomart.scratch import staged

RECORD_SCHEMA = """
    archive string, record_no long, record_type string, record_id string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, stated_digest string, http_head string,
    fields map<string, string>, payload binary, payload_bytes long, payload_digest string, damage string
"""

_BATCH_BYTES = 4 * 2**20
_RECORD_OVERHEAD_BYTES = 1024
_RECORD_ID = re.compile(r"[^<>,\s]+")


def _parse_record_metadata(header: dict[str, str], block: bytes) -> dict:
    content_type = header.get("content-type", "").lower()
    http_head, payload = (
        split_http(block)
        if content_type.startswith("application/http")
        else (None, block)
    )
    return {
        "record_type": header.get("warc-type"),
        "record_id": header.get("warc-record-id", "").strip("<>") or None,
        "concurrent_to": _RECORD_ID.findall(header.get("warc-concurrent-to", "")),
        "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "stated_digest": header.get("warc-payload-digest"),
        "http_head": http_head,
        "fields": (
            parse_fields(block)
            if content_type.startswith("application/warc-fields")
            else None
        ),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": (
            sha1_base32(payload)
            if header.get("warc-type") in ("response", "resource")
            else None
        ),
    }


def _iter_record_batches(path: str, archive: bytes) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    try:
        for record_no, (header, block) in enumerate(parse_records(archive)):
            rows.append(
                _parse_record_metadata(header, block)
                | {"archive": path, "record_no": record_no}
            )
            batch_bytes += len(block) + _RECORD_OVERHEAD_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield rows
                rows, batch_bytes = [], 0
    except ValueError as error:
        rows.append({"archive": path, "damage": str(error)})
    yield rows


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per record, following ``RECORD_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload; ``stated_digest`` comes from the header.
    A corrupt file yields the records before the corruption, then one row with only ``archive`` and ``damage`` set.
    Each task holds one compressed file in memory at a time and decompresses it in batches of a few megabytes.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for rows in _iter_record_batches(file_path.as_py(), content.as_py()):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, schema)
    )


def _linked_record_ids() -> Column:
    """Return the record's id and its ``concurrent_to`` ids. Records that share any of these ids are linked."""
    return F.array_union(F.array("record_id"), "concurrent_to")


def _match_companions_to_captures(
    companions_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Assign each companion the smallest ``capture_id`` among members sharing an identifier, or null if none does."""
    lookup_df = members_df.select(
        F.explode("identifiers").alias("identifier"), "capture_id"
    )
    lookup_df = lookup_df.groupBy("identifier").agg(
        F.min("capture_id").alias("capture_id")
    )
    exploded_df = companions_df.select(
        "companion", "identifiers", F.explode("identifiers").alias("identifier")
    )
    by_companion = exploded_df.join(lookup_df, "identifier", "left").groupBy(
        "companion.record_id"
    )
    return by_companion.agg(
        F.first("companion").alias("companion"),
        F.first("identifiers").alias("identifiers"),
        F.min("capture_id").alias("capture_id"),
    ).drop("record_id")


def _companions_by_capture(records: DataFrame, primary_records: DataFrame) -> DataFrame:
    """Collect the companion records of each ``capture_id`` into ``requests`` and ``metadata`` arrays.

    Links can point in either direction and can be transitive, such as a metadata record that references the request.
    Each iteration follows one more hop for the companions that are still unmatched.
    """
    companion = F.struct(
        "record_type", "record_id", "date", "http_head", "fields", "payload"
    ).alias("companion")
    unmatched_df = records.where(F.col("record_type").isin("request", "metadata"))
    unmatched_df = unmatched_df.select(
        companion, _linked_record_ids().alias("identifiers")
    )
    frontier_df = primary_records.select(
        _linked_record_ids().alias("identifiers"),
        F.col("record_id").alias("capture_id"),
    )
    matched_df = None
    while True:
        joined_df = staged(_match_companions_to_captures(unmatched_df, frontier_df))
        frontier_df = joined_df.where(F.isnotnull("capture_id"))
        unmatched_df = joined_df.where(F.isnull("capture_id"))
        matched_df = (
            frontier_df if matched_df is None else matched_df.unionByName(frontier_df)
        )
        if unmatched_df.isEmpty() or frontier_df.isEmpty():
            break

    def collect_sorted(record_type: str) -> Column:
        collected = F.collect_list(
            F.when(F.col("companion.record_type") == record_type, F.col("companion"))
        )
        return F.array_sort(
            collected, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    return matched_df.groupBy("capture_id").agg(
        collect_sorted("request").alias("requests"),
        collect_sorted("metadata").alias("metadata"),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, joined to its companions via ``WARC-Concurrent-To``.

    Companions are request and metadata records. The output columns are ``capture_id``, ``target_uri``, ``date``, the
    ``response`` struct, and the possibly empty ``requests`` and ``metadata`` arrays. A capture's records can be spread
    across files in any order. They are parsed once and staged, so queries that do not select the payloads do not
    shuffle them. The only group collected is a single capture's companions, which must fit in its row.

    A record without an id gets one from its archive path and position. Duplicate responses each produce a row, while
    duplicate companions are deduplicated. A companion linked to several captures is assigned to the smallest id.
    Unmatched companions and other record types are dropped. Other columns are ignored, and empty input returns no rows.
    """
    fallback_id = F.concat_ws("#", "archive", "record_no")
    records = records.select(*StructType.fromDDL(RECORD_SCHEMA).names).withColumns(
        {
            "record_id": F.coalesce("record_id", fallback_id),
            "concurrent_to": F.coalesce("concurrent_to", F.array()),
        }
    )
    records = staged(records, compression="zstd")
    primary_records = records.where(
        F.col("record_type").isin("response", "revisit", "resource")
    )
    response = F.struct(
        "record_type",
        "refers_to",
        "http_head",
        "payload",
        "payload_bytes",
        "payload_digest",
        "stated_digest",
    )
    companions_df = _companions_by_capture(records, primary_records)
    captures = primary_records.withColumnRenamed("record_id", "capture_id").join(
        companions_df, "capture_id", "left"
    )
    companion_columns = (
        F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")
    )
    return captures.select(
        "capture_id",
        "target_uri",
        "date",
        response.alias("response"),
        *companion_columns
    )


def resolve_revisits(captures: DataFrame, **columns: Column) -> DataFrame:
    """Return each capture's ``record_type``, with ``columns`` in two structs: ``own`` and ``original``.

    For a revisit, ``original`` comes from the capture it refers to, and is null if that is not in ``captures``. Any
    other capture is its own original. The join is salted to avoid skew when one payload has many revisits.
    """
    projected_df = captures.select(
        "capture_id",
        "response.record_type",
        "response.refers_to",
        named_struct(**columns).alias("own"),
    )
    projected_df = staged(projected_df)
    is_revisit = F.col("record_type") == "revisit"
    non_revisits_df = projected_df.where(~is_revisit).withColumn(
        "original", F.col("own")
    )
    originals_df = non_revisits_df.select(
        F.col("capture_id").alias("refers_to"), "original"
    ).dropDuplicates(["refers_to"])
    revisits_df = salted_lookup(
        projected_df.where(is_revisit), originals_df, "refers_to", salt_by="capture_id"
    )
    return non_revisits_df.unionByName(revisits_df).select(
        "capture_id", "record_type", "own", "original"
    )
