"""Replay archived rows through a streaming job to rebuild its tables or to test it.

The rows land in incremental loads. The job starts after each load and stops once it has caught up, so every run
after the first resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import Feed
from geomart.scratch import FAST_PARQUET_OPTIONS, create_scratch_dir
from geomart.session import run_in_parallel
from geomart.sinks.releases import Release
from geomart.sources.archive import restore_csv_files
from geomart.sources.tables import LOAD_CUTOFFS, FeedRows, split_into_loads
from geomart.streaming.runner import Queries, await_queries

Job = Callable[[SparkSession, str, str], Queries]

# Each load covers at least a month, so finer partitioning would only create more files.
REPLAY_PERIOD = "month"


def replay_feeds(
    feed_dfs: FeedRows, job: Job, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> Release:
    """Replay the feeds through ``job`` in loads split by ``landed_at`` at each cutoff; return the latest release."""
    spark = next(iter(feed_dfs.values())).sparkSession
    replay_dir = create_scratch_dir(spark, "replay")

    def write_to_landing(feed_and_df: tuple[Feed, DataFrame]) -> None:
        feed, df = feed_and_df
        df.write.options(**FAST_PARQUET_OPTIONS).parquet(
            f"{replay_dir}/landing/{feed.table}", "append"
        )

    for load in split_into_loads(feed_dfs, cutoffs):
        run_in_parallel(spark, write_to_landing, load.items())
        await_queries(job(spark, f"{replay_dir}/landing", f"{replay_dir}/tables"))
    return Release.latest(spark, f"{replay_dir}/tables")


def replay_files(lines: DataFrame, job: Job, num_loads: int = 3) -> str:
    """Replay archived CSV files through ``job`` in arbitrary order; return the root directory of its tables."""
    replay_dir = create_scratch_dir(lines.sparkSession, "replay")
    for load_index in range(num_loads):
        restore_csv_files(
            lines.filter(F.pmod(F.xxhash64("file_name"), num_loads) == load_index),
            f"{replay_dir}/landing/{load_index}",
        )
        await_queries(
            job(lines.sparkSession, f"{replay_dir}/landing/*/*", f"{replay_dir}/tables")
        )
    return f"{replay_dir}/tables"
