"""Parse the response log of the feeds' paginated API.

A pull paginates through one slice of a feed. It requests pages sequentially from 0 and is complete at the
first empty page. If a page was fetched more than once, the latest response is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.feeds import FEEDS, Feed
from geomart.functions.columns import first_matching_label, let, quoted, stack, sum_if
from geomart.functions.parsing import from_strict_json
from geomart.operators.joins import with_group_aggregates
from geomart.schemas import to_string_schema
from geomart.scratch import checkpointed

PULL_KEY = ["run_date", "feed", "slice_id"]
COMPLETE = "complete"

_HTTP_OK = 200


def parse_response_records(record_type: str) -> Column:
    """Parse the records of an HTTP 200 response. The result is null unless the body is a JSON array of objects."""
    parsed = from_strict_json(
        F.when(F.col("http_status") == _HTTP_OK, F.col("reply_body")),
        f"array<{record_type}>",
    )
    return let(parsed, lambda records: F.when(~F.exists(records, F.isnull), records))


def _is_before_stop() -> Column:
    return (F.col("page_no") >= 0) & (F.col("page_no") < F.col("stop_page"))


def _classify_pages(pages: DataFrame) -> DataFrame:
    """Return the latest response per pull and page number, with a ``verdict`` if pagination would stop there.

    The first missing page is either page 0 or follows a logged page, so a row is added for each such candidate.
    """
    page_no = F.col("page_no").cast("long")
    response = F.struct(
        "page_id",
        "http_status",
        F.array_size(parse_response_records("struct<any_key:string>")).alias("records"),
    )
    stop_conditions = {
        "missing_page": F.isnull("reply"),
        "bad_status": ~F.col("reply.http_status").eqNullSafe(_HTTP_OK),
        "bad_body": F.isnull("reply.records"),
        COMPLETE: F.col("reply.records") == 0,
    }
    logged_and_expected = [
        (page_no, F.col("logged")),
        (page_no + 1, None),
        (F.lit(0).cast("long"), None),
    ]
    return (
        pages.withColumn("logged", response)
        .select(*PULL_KEY, stack(["page_no", "reply"], *logged_and_expected))
        .groupBy(*PULL_KEY, "page_no")
        .agg(F.max("reply").alias("reply"), F.count("reply").alias("fetches"))
        .withColumn("verdict", first_matching_label(stop_conditions))
        .select(
            *PULL_KEY, "page_no", "fetches", "reply.page_id", "reply.records", "verdict"
        )
    )


def resolve_pagination(pages: DataFrame) -> DataFrame:
    """Return one row per pull and page number with the pull's ``outcome`` and ``stop_page``, without response bodies.

    The stop page is a ``min`` aggregate per pull, so even very long pulls are never sorted or collected.
    """
    is_stop_page = (F.col("page_no") >= 0) & F.isnotnull("verdict")
    first_stop = F.min(F.when(is_stop_page, F.struct("page_no", "verdict")))
    is_known_feed = F.col("feed").isin([feed.name for feed in FEEDS])
    return (
        with_group_aggregates(
            checkpointed(_classify_pages(pages)), PULL_KEY, stop=first_stop
        )
        .withColumn(
            "outcome",
            F.when(is_known_feed, F.col("stop.verdict")).otherwise("unknown_feed"),
        )
        .withColumn(
            "stop_page", F.when(is_known_feed, F.col("stop.page_no").cast("int"))
        )
        .drop("verdict", "stop")
    )


def pull_outcomes(resolved_pages: DataFrame) -> DataFrame:
    """Summarize each pull: its outcome, stop page, record count before that page, and refetch count."""
    return resolved_pages.groupBy(*PULL_KEY, "outcome", "stop_page").agg(
        sum_if(_is_before_stop(), "records").alias("records"),
        sum_if(F.col("fetches") > 1, F.col("fetches") - 1).alias("refetches"),
    )


def extract_complete_records(
    pages: DataFrame, resolved_pages: DataFrame, feed: Feed
) -> DataFrame:
    """Return the records of complete pulls as strings. Fields resolve by name, so pages may omit or reorder keys."""
    valid_page_ids = resolved_pages.filter(
        (F.col("outcome") == COMPLETE) & _is_before_stop()
    ).select("page_id")
    return (
        pages.join(valid_page_ids, "page_id", "left_semi")
        .select(
            "run_date",
            "slice_id",
            F.inline(
                parse_response_records(to_string_schema(feed.schema).simpleString())
            ),
        )
        .withColumns(
            {name: F.nullif(quoted(name), F.lit("")) for name in feed.schema.names}
        )
    )
