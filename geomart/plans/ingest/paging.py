"""Paginate feeds and audit the pages pulled from the API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import Feed, get_feed
from geomart.operators.align import union_all
from geomart.operators.costly import with_costly_columns
from geomart.operators.dedupe import drop_redeliveries
from geomart.operators.joins import with_group_aggregates
from geomart.operators.numbering import with_row_number
from geomart.scratch import checkpointed
from geomart.session import run_in_parallel
from geomart.sources.pages import (
    PULL_KEY,
    pull_outcomes,
    parse_response_records,
    resolve_pagination,
)
from geomart.sources.tables import read_feeds, read_table

PAGE_SIZE = 1000


def _paging_order(feed: Feed) -> list[Column]:
    """Order by time with ``record_id`` as a tiebreaker; paginating by time alone could duplicate or skip records."""
    return [F.asc_nulls_last(feed.time_column), F.asc("record_id")]


def get_feed_page(
    df: DataFrame, feed_name: str, offset: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of a feed's deduplicated records. For many pages or a large offset, use ``assign_pages``."""
    return (
        drop_redeliveries(df)
        .orderBy(*_paging_order(get_feed(feed_name)))
        .offset(offset)
        .limit(size)
    )


def assign_pages(df: DataFrame, feed_name: str, size: int = PAGE_SIZE) -> DataFrame:
    """Assign a page offset and a position within the page to each distinct record of a feed."""
    feed = get_feed(feed_name)
    records_df = df.select(feed.time_column, "record_id").distinct()
    row_number = F.col("number")
    return with_row_number(records_df, _paging_order(feed), "number").select(
        F.lit(feed.name).alias("feed"),
        "record_id",
        (row_number - row_number % size).alias("page_offset"),
        (row_number % size).cast("int").alias("page_position"),
    )


def _page_layouts(pages_df: DataFrame) -> DataFrame:
    """Return each non-empty page's ``fields`` in order of first appearance and their non-null counts (``filled``)."""

    def count_non_null(field: Column) -> Column:
        return F.size(F.filter("objects", lambda record: record[field].isNotNull()))

    return (
        with_costly_columns(
            pages_df, objects=parse_response_records("map<string,string>")
        )
        .withColumn("records", F.size("objects").cast("long"))
        .filter(F.col("records") > 0)
        .withColumn(
            "fields", F.array_distinct(F.flatten(F.transform("objects", F.map_keys)))
        )
        .select(
            *PULL_KEY,
            "page_no",
            "page_id",
            "records",
            "fields",
            F.transform("fields", count_non_null).alias("filled")
        )
    )


def detect_column_drift(pages_df: DataFrame) -> DataFrame:
    """Compare each non-empty page's field order with its pull's first header, counting values that would misalign."""
    header = F.max_by("fields", F.struct(-F.col("page_no").cast("long"), "page_id"))
    misplaced_counts = F.filter(
        "filled",
        lambda _, position: ~F.get("fields", position).eqNullSafe(
            F.get("header", position)
        ),
    )
    field_order = F.array_join("fields", ",")
    return with_group_aggregates(
        checkpointed(_page_layouts(pages_df)), PULL_KEY, header=header
    ).select(
        "page_id",
        "feed",
        field_order.alias("field_order"),
        (field_order != F.array_join("header", ",")).alias("drifted"),
        "records",
        F.aggregate(
            misplaced_counts, F.lit(0).cast("long"), lambda total, count: total + count
        ).alias("misplaced_values"),
    )


def ordered_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both feeds into time-ordered pages of 1,000 records, with each record appearing exactly once."""
    feeds = read_feeds(spark, data_dir)
    return union_all(
        run_in_parallel(spark, lambda feed: assign_pages(feeds[feed], feed.name), feeds)
    )


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each API pull completed, and at which page and why it stopped."""
    return pull_outcomes(resolve_pagination(read_table(spark, data_dir, "feed_pages")))


def page_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages whose field order differs from their pull's first page, which causes column-shifted rows."""
    return detect_column_drift(read_table(spark, data_dir, "feed_pages"))
