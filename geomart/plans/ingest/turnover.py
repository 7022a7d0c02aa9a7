"""Measure key churn in a feed's full extract between runs.

Every run overwrites the mart, so incidents deleted at the source are dropped silently. This report surfaces those
deletions, including cases where the source suddenly loses or rekeys its history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.feeds import FEEDS, Feed
from geomart.functions.columns import collection_literal, stack
from geomart.operators.align import union_all
from geomart.scratch import staged
from geomart.session import run_in_parallel, create_small_df
from geomart.sources.pages import COMPLETE, extract_complete_records, resolve_pagination
from geomart.sources.tables import read_table


def _complete_run_dates(pagination_df: DataFrame) -> list[date]:
    run_status_df = pagination_df.groupBy("run_date").agg(
        F.every(F.col("outcome") == COMPLETE)
    )
    return sorted(
        run_date for run_date, is_complete in run_status_df.collect() if is_complete
    )


def _counts_per_run(
    records_df: DataFrame, key_col: str, run_dates: Sequence[date]
) -> DataFrame:
    """Count present, added and withdrawn keys per run ``number``.

    Each key's window partition holds one row per run, regardless of how many records the key has.
    """
    run_number = F.col("number")
    key_window = Window.partitionBy(key_col).orderBy("number")
    run_dates_array = collection_literal(
        [str(run_date) for run_date in run_dates], "array<date>"
    )
    presence_flags = stack(
        ["number", "is_present", "is_change"],
        (run_number, True, ~F.col("before").eqNullSafe(run_number - 1)),
        (run_number + 1, False, ~F.col("after").eqNullSafe(run_number + 1)),
    )
    is_present = F.col("is_present")
    is_change = F.col("is_change")
    return (
        records_df.select(
            key_col,
            F.array_position(run_dates_array, F.col("run_date")).alias("number"),
        )
        .filter(run_number > 0)
        .distinct()
        .withColumns(
            {
                "before": F.lag(run_number).over(key_window),
                "after": F.lead(run_number).over(key_window),
            }
        )
        .select(presence_flags)
        .groupBy("number")
        .agg(
            F.count_if(is_present).alias("incidents"),
            F.count_if(is_present & is_change).alias("added"),
            F.count_if(~is_present & is_change).alias("withdrawn"),
        )
    )


def compute_key_churn(pages_df: DataFrame, feed: Feed) -> DataFrame:
    """Count each complete run's distinct keys and the keys added or withdrawn since the previous complete run.

    A run is complete when all of its pulls are.
    """
    pages_df = pages_df.filter(F.col("feed") == feed.name)
    pagination_df = staged(resolve_pagination(pages_df))
    run_dates = _complete_run_dates(pagination_df)
    run_rows = [
        (run_number, feed.name, run_date, previous_run)
        for run_number, (run_date, previous_run) in enumerate(
            zip(run_dates, [None, *run_dates]), 1
        )
    ]
    return (
        create_small_df(
            pages_df.sparkSession,
            run_rows,
            "number long, feed string, run_date date, previous_run date",
        )
        .join(
            _counts_per_run(
                extract_complete_records(pages_df, pagination_df, feed),
                feed.key,
                run_dates,
            ),
            "number",
            "left",
        )
        .fillna(0)
        .drop("number")
    )


def extract_run_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total, added and withdrawn incident counts for each complete monthly extract."""
    pages_df = read_table(spark, data_dir, "feed_pages")
    return union_all(
        run_in_parallel(spark, lambda feed: compute_key_churn(pages_df, feed), FEEDS)
    )
