"""Incrementally maintain monthly fire call counts, handling late-arriving rows and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.functions.clock import month_start, period_label
from geomart.operators.bloom import KeyFilter
from geomart.operators.dedupe import keep_latest
from geomart.scratch import checkpointed, create_scratch_dir
from geomart.sinks.counts import apply_count_deltas, compute_count_deltas
from geomart.sinks.releases import Release, labels_of
from geomart.sources.tables import read_feeds, split_into_loads

CALLS_TABLE = "current_calls"
COUNTS_TABLE = "monthly_counts"


def backfill_counts(df: DataFrame, root: str, load_no: int) -> set[str]:
    """Apply one load of fire rows to the counts under ``root``; return the months whose counts changed.

    A state table stores the month and type of each call's current record, which identifies the count that a
    correction must decrement. It is filtered to the load's keys before any shuffle. In both tables, only the
    affected month partitions are overwritten.
    """
    draft = Release.latest(df.sparkSession, root).draft()
    month = period_label("month_start", "month")
    group_cols = [
        month_start("datetime").alias("month_start"),
        F.col("type").alias("fire_type"),
    ]
    incoming_df = checkpointed(
        keep_latest(df.select(FIRE.key, "record_id", *group_cols), [FIRE.key])
    )
    existing_df = checkpointed(
        KeyFilter.of(incoming_df, [FIRE.key]).matching(
            draft.read(CALLS_TABLE, like=incoming_df)
        )
    )
    upserts_df = keep_latest(incoming_df.unionByName(existing_df), [FIRE.key]).join(
        existing_df, "record_id", "left_anti"
    )
    upserts_df = checkpointed(upserts_df.select(*incoming_df.columns))
    upsert_keys = KeyFilter.of(upserts_df, [FIRE.key])

    deltas_df = checkpointed(
        compute_count_deltas(
            upsert_keys.matching(existing_df), upserts_df, "calls"
        ).drop(FIRE.key, "record_id")
    )
    affected_months = labels_of(deltas_df, month)
    draft.replace_parts(
        CALLS_TABLE,
        affected_months,
        upserts_df,
        month,
        kept=upsert_keys.others(
            draft.read(CALLS_TABLE, affected_months, like=incoming_df)
        ),
    )
    changed_months = apply_count_deltas(
        draft, COUNTS_TABLE, deltas_df, "calls", month, last_load=F.lit(load_no)
    )
    draft.publish()
    return changed_months


def late_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts per month and type after all loads, with the load that last changed each month."""
    root = create_scratch_dir(spark, "backfill")
    for load_no, feeds in enumerate(
        split_into_loads(read_feeds(spark, data_dir, [FIRE])), 1
    ):
        backfill_counts(feeds[FIRE], root, load_no)
    return Release.latest(spark, root).read(COUNTS_TABLE)
