"""The effect of each save mode on existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS
from geomart.operators.align import union_all
from geomart.plans.mart.cleaning import clean_feed
from geomart.scratch import checkpointed, create_scratch_dir
from geomart.session import run_in_parallel
from geomart.sinks.tables import TableExistsError, Target, write_tables
from geomart.sources.tables import LOAD_CUTOFFS, FeedRows, read_feeds, split_into_loads

TableSet = dict[str, DataFrame]


def evaluate_save_mode(
    initial_tables: TableSet, new_tables: TableSet, target: Target, mode: str
) -> DataFrame:
    """Write ``initial_tables`` to an empty target, then ``new_tables`` in ``mode``, and return per-table statistics."""
    write_tables(initial_tables, target, "error")
    try:
        write_tables(new_tables, target, mode)
        refused = False
    except TableExistsError:
        refused = True
    return union_all(
        target.read(
            initial_tables[feed.name].sparkSession,
            feed.name,
            initial_tables[feed.name].schema,
        ).agg(
            F.lit(mode).alias("save_mode"),
            F.lit(feed.name).alias("table_name"),
            F.lit(refused).alias("refused"),
            F.count("*").alias("row_count"),
            F.count_distinct(feed.key).alias("key_count"),
            F.max("datetime").alias("last_datetime"),
        )
        for feed in FEEDS
    )


def table_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table statistics after writing the cleaned first load and then the later rows in each save mode."""

    def clean_feeds(feeds: FeedRows) -> TableSet:
        return dict(
            run_in_parallel(
                spark,
                lambda feed: (feed.name, checkpointed(clean_feed(feed, feeds[feed]))),
                feeds,
            )
        )

    def evaluate_on_new_target(mode: str) -> DataFrame:
        return evaluate_save_mode(
            initial_tables, new_tables, Target(create_scratch_dir(spark, mode)), mode
        )

    initial_tables, new_tables = run_in_parallel(
        spark,
        clean_feeds,
        split_into_loads(read_feeds(spark, data_dir), LOAD_CUTOFFS[:1]),
    )
    return union_all(
        run_in_parallel(
            spark, evaluate_on_new_target, ["overwrite", "append", "ignore", "error"]
        )
    )
