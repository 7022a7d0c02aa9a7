"""Incrementally merge loads into a star schema with one fact row per incident.

The fact and detail tables are partitioned by the month in which each incident first landed, and a load overwrites
only the affected partitions. Existing rows are filtered to the load's keys before any shuffle.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomart.feeds import CRIME, FEEDS, FIRE, Feed
from geomart.functions import keys
from geomart.functions.clock import period_label
from geomart.operators.align import union_to_schema
from geomart.operators.bloom import MAX_FILTER_WORDS, KeyFilter
from geomart.operators.dedupe import latest_first_order
from geomart.operators.joins import join_null_safe
from geomart.operators.polygon_index import PolygonIndex
from geomart.operators.surrogate_ids import reserve_ids, deduplicate_into_buckets
from geomart.plans.mart import star
from geomart.plans.mart.cleaning import standardize
from geomart.plans.mart.flat import INCIDENT_KEY, is_from_feed
from geomart.plans.mart.neighborhoods import (
    build_map_index,
    read_map,
    with_neighborhood,
)
from geomart.plans.mart.publishing import read_published_star
from geomart.plans.mart.reading import denormalize_star, verify_star
from geomart.schemas import (
    DELIVERY_METADATA,
    DIMENSION_IDS,
    FACT_TABLE,
    INCIDENT,
    INT,
    LONG,
    STAR_SCHEMA,
    TEXT,
    table,
)
from geomart.scratch import checkpointed, create_scratch_dir, staged
from geomart.session import run_in_parallel, create_small_df
from geomart.sinks.releases import Draft, Release, labels_of
from geomart.sources.tables import FeedRows, read_feeds, split_into_loads

# Fact columns added to those of the full rebuild, so that later loads can match and supersede existing rows.
_LINEAGE_COLUMNS = {
    "incident_key": TEXT,
    "record_id": LONG,
    "first_load": INT,
    "last_load": INT,
    "first_month": TEXT,
}
_NATURAL_KEY = ["incident_type_id", "incident_key"]

# Broadcasting this many IDs takes no more space than the largest Bloom filter.
_MOST_BROADCAST_IDS = MAX_FILTER_WORDS


def _detect_changes(
    feeds: FeedRows, draft: Draft, load_no: int, series: int
) -> DataFrame:
    """Return the load's incidents that are new or supersede an existing record, with their stable surrogate IDs."""
    records_df = union_to_schema(
        (standardize(feed, feed_df) for feed, feed_df in feeds.items()),
        StructType([*INCIDENT, *DELIVERY_METADATA]),
    )
    records_df = records_df.withColumn("incident_key", F.coalesce(FIRE.key, CRIME.key))
    type_id_column = {"incident_type_id": keys.incident_type_id("incident_type")}
    if draft.has(FACT_TABLE):
        # Materialize the load: it may be a small subset of the scanned source, and its keys are read several times.
        records_df = staged(records_df)
        existing_df = KeyFilter.of(
            records_df.withColumns(type_id_column), _NATURAL_KEY
        ).likely(draft.read(FACT_TABLE))
    else:
        existing_df = create_small_df(
            draft.spark,
            [],
            table(incident_id=LONG, incident_type_id=LONG, **_LINEAGE_COLUMNS),
        )
    incoming_df = (
        deduplicate_into_buckets(records_df, INCIDENT_KEY, latest_first_order())
        .transform(reserve_ids, INCIDENT_KEY, "new_id", series=series)
        .withColumns(type_id_column)
    )
    lineage = F.struct("incident_id", "record_id", "first_load", "first_month").alias(
        "stored"
    )
    return (
        join_null_safe(
            incoming_df,
            existing_df.select(*_NATURAL_KEY, lineage),
            _NATURAL_KEY,
            "left",
        )
        .filter(F.isnull("stored") | (F.col("record_id") > F.col("stored.record_id")))
        .select(
            *INCIDENT.names,
            F.coalesce("stored.incident_id", "new_id").alias("incident_id"),
            "incident_key",
            "record_id",
            F.coalesce("stored.first_load", F.lit(load_no)).alias("first_load"),
            F.lit(load_no).alias("last_load"),
            F.coalesce("stored.first_month", period_label("landed_at", "month")).alias(
                "first_month"
            ),
        )
    )


def _is_correction() -> Column:
    return F.col("first_load") != F.col("last_load")


def _stage_and_count(changes_df: DataFrame) -> tuple[DataFrame, dict[Feed, int]]:
    """Stage the changes and, in the same pass, count the corrections for each feed present in them."""
    observation = Observation()
    count_exprs = (
        F.sum(F.when(is_from_feed(feed), _is_correction().cast("int"))).alias(feed.name)
        for feed in FEEDS
    )
    changes_df = staged(changes_df.observe(observation, *count_exprs))
    corrections = observation.get
    return changes_df, {
        feed: corrections[feed.name]
        for feed in FEEDS
        if corrections[feed.name] is not None
    }


def _append_new_members(
    draft: Draft,
    name: str,
    members: DataFrame,
    identity: list[str],
    is_large: bool = False,
) -> DataFrame:
    """Append missing members to a dimension and return the stored ``identity`` columns of new and existing members.

    Set ``is_large`` when the dimension is large relative to the load, to prefilter it to ``members`` in a single scan.
    """
    if not draft.has(name):
        return draft.append(name, members).select(*identity)
    existing_df = draft.read(name).select(*identity)
    if is_large:
        members = checkpointed(members)
        existing_df = checkpointed(KeyFilter.of(members, identity).likely(existing_df))
    inserted_df = draft.append(
        name, join_null_safe(members, existing_df, identity, "left_anti")
    )
    return inserted_df.select(*identity).unionByName(existing_df)


def _exclude_ids(
    existing_df: DataFrame, ids: DataFrame, count: int | None = None
) -> DataFrame:
    """Anti-join the existing rows against ``ids``, in a single scan if their ``count`` is small enough to broadcast."""
    if (ids.count() if count is None else count) <= _MOST_BROADCAST_IDS:
        return existing_df.join(F.broadcast(ids), ids.columns, "left_anti")
    return KeyFilter.of(ids, ids.columns).others(existing_df)


def _upsert(
    draft: Draft, name: str, rows: DataFrame, extra: list[str], corrections: int
) -> DataFrame:
    """Upsert the rows by ID and return the affected month partitions, read back from storage."""
    month = F.col("first_month")
    id_cols = STAR_SCHEMA[name].names[:1]
    corrected_ids_df = rows.filter(_is_correction()).select(*id_cols)
    rows = rows.select(*STAR_SCHEMA[name].names, *extra)
    if not draft.has(name):
        draft.replace_parts(name, (), rows, month)
        return draft.read(name)
    affected_months = labels_of(rows, month)
    draft.replace_parts(
        name,
        affected_months,
        rows,
        month,
        kept=_exclude_ids(
            draft.read(name, affected_months), corrected_ids_df, corrections
        ),
    )
    return draft.read(name, affected_months)


def _apply_changes(
    draft: Draft,
    changes_df: DataFrame,
    corrections: dict[Feed, int],
    features: DataFrame,
) -> star.Star:
    """Write the changes to all six tables and return the subset of each table that contains them."""
    incidents_df = star.with_dimension_ids(
        changes_df, F.col("incident_id"), F.isnotnull("feature_id")
    )
    types_df = create_small_df(
        draft.spark, [[feed.name] for feed in corrections], table(incident_type=TEXT)
    )
    neighborhoods_df = star.build_neighborhood_dimension(features)
    steps = [
        partial(
            _append_new_members,
            draft,
            "dim_incident_type",
            star.build_type_dimension(types_df),
            ["incident_type_id"],
        ),
        partial(
            _append_new_members,
            draft,
            "dim_neighborhood",
            neighborhoods_df,
            ["neighborhood_id", "geometry"],
        ),
        partial(
            _append_new_members,
            draft,
            "dim_date",
            star.build_date_dimension(changes_df),
            ["date_id"],
            is_large=True,
        ),
        partial(
            _upsert,
            draft,
            CRIME.details,
            incidents_df.filter(is_from_feed(CRIME)),
            ["first_month"],
            corrections.get(CRIME, 0),
        ),
        partial(
            _upsert,
            draft,
            FIRE.details,
            incidents_df.filter(is_from_feed(FIRE)),
            ["first_month"],
            corrections.get(FIRE, 0),
        ),
        partial(
            _upsert,
            draft,
            FACT_TABLE,
            incidents_df,
            list(_LINEAGE_COLUMNS),
            sum(corrections.values()),
        ),
    ]
    return dict(
        zip(STAR_SCHEMA, run_in_parallel(draft.spark, lambda step: step(), steps))
    )


def _filter_to_changed_rows(
    written_tables: star.Star, changes_df: DataFrame, load_no: int
) -> star.Star:
    """Filter the rewritten partitions to the rows of one load, the only rows that need verification.

    Unchanged fact rows are copied to separate files, which the scan skips. Detail tables are filtered by ID so
    that duplicate IDs are still detected.
    """
    changed_ids = KeyFilter.of(changes_df, ["incident_id"])
    changed_tables = {
        FACT_TABLE: written_tables[FACT_TABLE].filter(F.col("last_load") == load_no)
    }
    for name in (feed.details for feed in FEEDS):
        changed_tables[name] = changed_ids.matching(
            written_tables[name].withColumn("incident_id", F.col(DIMENSION_IDS[name]))
        )
    return written_tables | changed_tables


def merge_load(
    feeds: FeedRows,
    features: DataFrame,
    root: str,
    load_no: int,
    initial: bool = False,
    index: PolygonIndex | None = None,
) -> Release:
    """Merge one load's feed rows into the star schema under ``root``, tagging neighborhoods from the parsed map.

    ``initial`` must be set for the first load and no other. All six tables are verified and then published
    atomically, so an interrupted load can safely be rerun. Loads already recorded as completed are skipped.
    ``load_no`` may be any number, such as 202411: new IDs depend only on the number of previous loads.
    Loads that use the same map can share its ``index``.
    """
    current_release = Release.latest(features.sparkSession, root)
    completed_loads = current_release.notes.get("loads", [])
    if load_no in completed_loads:
        return current_release
    if initial == bool(completed_loads):
        raise ValueError(
            f"{root} already holds a star"
            if initial
            else f"{root} needs an initial load first"
        )

    draft = current_release.draft()
    tagged_df = with_neighborhood(
        _detect_changes(feeds, draft, load_no, series=len(completed_loads)),
        index or build_map_index(features),
    )
    changes_df, corrections = _stage_and_count(tagged_df)
    written_tables = _apply_changes(draft, changes_df, corrections, features)
    verify_star(
        written_tables
        if initial
        else _filter_to_changed_rows(written_tables, changes_df, load_no)
    )
    return draft.publish(loads=[*completed_loads, load_no])


def read_merged_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Read the merged fact table, denormalized with its dimension attributes."""
    return denormalize_star(read_published_star(spark, root)).select(
        "incident_id",
        *INCIDENT_KEY,
        "record_id",
        F.coalesce(FIRE.category, CRIME.category).alias("category"),
        "datetime",
        "address",
        "longitude",
        "latitude",
        "district",
        "neighborhood",
        "first_load",
        "last_load",
    )


def mart_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all loads in order and return one row per incident, with the ID assigned when it was first loaded."""
    root = create_scratch_dir(spark, "merged")
    features = read_map(spark, data_dir)
    index = build_map_index(features).checkpointed()
    for load_no, feeds in enumerate(split_into_loads(read_feeds(spark, data_dir)), 1):
        merge_load(feeds, features, root, load_no, initial=load_no == 1, index=index)
    return read_merged_incidents(spark, root)
