"""Exact deduplication with skew-resistant aggregation, using only built-in DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import named_struct
from geomart.llm.columns import or_empty, pack_row, row_hash, unpack_row
from geomart.llm.groups import (
    aggregate_salted_groups,
    explode_salts,
    salt_count,
    with_salt,
)
from geomart.operators.bloom import KeyFilter
from geomart.scratch import staged

# Caps the broadcast Bloom filter at about 40 MB, which stays selective for up to six million duplicate digests.
MAX_BLOOM_FILTER_WORDS = 2**20

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]++|(?<!\x20))"


def collapse_blanks(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space; null becomes an empty string."""
    return F.regexp_replace(or_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _split_duplicate_candidates(
    hashed: DataFrame, most_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split salted rows into those with a unique ``digest`` and duplicate candidates, staged with a unique ``serial``.

    A Bloom filter of duplicate digests identifies most unique rows without a shuffle; one salted join resolves the
    rest. The plan is the same at any scale: a more saturated filter only sends more rows through that shuffle.
    """
    duplicate_digests = aggregate_salted_groups(
        hashed, ["digest"], repeats=F.count("*") > 1
    )
    duplicate_digests = staged(duplicate_digests.filter("repeats"))
    bloom_filter = KeyFilter.of(duplicate_digests, ["digest"], most_filter_words)
    candidates = bloom_filter.likely(hashed).join(
        explode_salts(duplicate_digests).hint("merge"), ["digest", "salt"], "left"
    )
    candidates = staged(
        candidates.withColumn("serial", F.monotonically_increasing_id())
    )
    false_positives = candidates.filter(F.isnull("repeats")).select(*hashed.columns)
    return bloom_filter.ruled_out(hashed).unionByName(
        false_positives
    ), candidates.filter("repeats")


def _select_canonical_rows(candidates: DataFrame) -> DataFrame:
    """Return the minimum ``rank`` and row count of each ``content`` group, replicated for each of the group's salts.

    All rows in a staged partition share a salt, so the map side of the first aggregation deduplicates each
    partition locally. Its reduce side merges the salted digest groups, and the second aggregation combines the
    per-salt results. Content is always part of the grouping key, so hash collisions cannot cause false duplicates.
    """
    partial_aggregates = candidates.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("winner"), F.count("*").alias("members")
    )
    canonical_rows = aggregate_salted_groups(
        partial_aggregates,
        ["digest", "content"],
        winner=F.min("winner"),
        members=F.sum("members"),
    )
    return explode_salts(canonical_rows)


def _resolve_duplicates(
    df: DataFrame,
    key: str,
    column: str,
    normalize: Callable[[Column], Column],
    most_filter_words: int,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``digest``, ``keep_id``, ``group_size`` and ``kept`` flag."""
    content = normalize(F.col("row")[column])
    row_id = F.col("id")
    packed = df.select(pack_row(), F.col(key).alias("id"), row_hash(df).alias("tie"))
    hashed = with_salt(packed.withColumn("digest", F.sha2(content, 256)), "tie")
    unique_rows, candidates = _split_duplicate_candidates(hashed, most_filter_words)
    unique_rows = unique_rows.select(
        "row",
        "digest",
        row_id.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    candidates = candidates.select(
        "row",
        "digest",
        content.alias("content"),
        (F.shiftright("serial", _ROW_BITS) % salt_count(df)).alias("salt"),
        named_struct(
            nameless=row_id.isNull(), id=row_id, tie="tie", serial="serial"
        ).alias("rank"),
    )
    resolved = candidates.join(
        _select_canonical_rows(candidates), ["digest", "salt", "content"]
    ).select(
        "row",
        "digest",
        F.col("winner.id").alias("keep_id"),
        F.col("members").alias("group_size"),
        (F.col("winner.serial") == F.col("rank.serial")).alias("kept"),
    )
    return unique_rows.unionByName(resolved)


def mark_exact_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    column: str = "text",
    normalize: Callable[[Column], Column] = collapse_blanks,
    most_filter_words: int = MAX_BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, replacing any columns of the same name.

    Rows are duplicates if their ``column`` is identical after ``normalize``, which must not return null. Content is
    compared only for rows whose digest occurs more than once. ``most_filter_words`` caps the size of the Bloom
    filter that lets unique rows skip the shuffle; it never affects the result.

    Exactly one row per group is marked ``kept``: the one with the smallest ``key``, nulls last. Ties are broken by a
    hash of the whole row, and only one of several identical rows is kept. Null text is treated as empty, texts are
    compared in full regardless of length, and empty input returns no rows.
    """
    resolved = _resolve_duplicates(df, key, column, normalize, most_filter_words)
    dedup_columns = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    return unpack_row(resolved, **dedup_columns, text_sha256=F.col("digest"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``mark_exact_duplicates`` marks as ``kept``, with their columns unchanged."""
    return unpack_row(
        _resolve_duplicates(
            docs, "doc_id", "text", collapse_blanks, MAX_BLOOM_FILTER_WORDS
        ).filter("kept")
    )
