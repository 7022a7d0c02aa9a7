"""Detect changes between record versions, mart builds and map revisions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.functions.columns import stack
from geomart.operators.polygon_index import PolygonIndex
from geomart.operators.versions import with_version
from geomart.plans.mart.flat import INCIDENT_KEY, union_incident_records, read_incidents
from geomart.plans.mart.neighborhoods import FEATURE_COLUMNS, read_map, read_map_index
from geomart.sources.archive import REVISED_MAP_FILE
from geomart.sources.geojson import parse_features
from geomart.sources.tables import (
    LOAD_CUTOFFS,
    FeedRows,
    landed_before,
    read_feeds,
    read_table,
)

_CALL_VALUE_COLUMNS = [
    "address",
    "fire_type",
    "datetime",
    "latitude",
    "longitude",
    "report_location",
]
_COMPARED_COLUMNS = [
    "address",
    "category",
    "datetime",
    "feature_id",
    "latitude",
    "longitude",
]


def build_call_versions(df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of calls with a non-null key. Consecutive unchanged records share a version."""
    keyed_df = df.filter(F.isnotnull(FIRE.key)).withColumnsRenamed(FIRE.renames)
    is_current = F.bool_or(F.isnull("next_record"))
    version_aggs = {
        "from_record_id": F.min("record_id"),
        "to_record_id": F.when(~is_current, F.max("next_record")),
        "is_current": is_current,
        "records": F.count("*"),
        "first_landed_at": F.min("landed_at"),
    }
    return (
        with_version(keyed_df, FIRE.key, "record_id", _CALL_VALUE_COLUMNS)
        .groupBy(FIRE.key, "version_no", *_CALL_VALUE_COLUMNS)
        .agg(*(agg_expr.alias(name) for name, agg_expr in version_aggs.items()))
        .select(FIRE.key, "version_no", *version_aggs, *_CALL_VALUE_COLUMNS)
    )


def _name_if_changed(name: str) -> Column:
    old, new = (
        F.col(f"{state}_feature" if name in FEATURE_COLUMNS else state)[name]
        for state in ("old", "new")
    )
    return F.when(~old.eqNullSafe(new), name)


def get_changes_since(feeds: FeedRows, index: PolygonIndex, cutoff: date) -> DataFrame:
    """Return the incidents added or changed by rows that landed on or after ``cutoff``.

    The old and new states are computed in one aggregation, and only incidents with a newer record are
    tagged with a neighborhood.
    """
    record_id = F.col("record_id")
    is_added = F.isnull("old")
    record = F.struct(
        record_id, "address", "category", "datetime", "latitude", "longitude"
    )
    states_df = (
        union_incident_records(feeds)
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.max_by(record, F.when(landed_before(cutoff), record_id)).alias("old"),
            F.max_by(record, record_id).alias("new"),
        )
        .filter(~F.col("old.record_id").eqNullSafe(F.col("new.record_id")))
    )
    for state in ("old", "new"):
        tagged_df = index.tag(
            states_df, "features", f"{state}.longitude", f"{state}.latitude"
        )
        states_df = tagged_df.withColumn(f"{state}_feature", F.get("features", 0)).drop(
            "features"
        )
    return states_df.select(
        *INCIDENT_KEY,
        F.when(is_added, "added").otherwise("changed").alias("change_kind"),
        F.when(
            ~is_added, F.concat_ws(",", *map(_name_if_changed, _COMPARED_COLUMNS))
        ).alias("changed_columns"),
        F.col("old_feature.neighborhood").alias("old_neighborhood"),
        F.col("new_feature.neighborhood").alias("new_neighborhood"),
    ).filter(~F.col("changed_columns").eqNullSafe(""))


def diff_neighborhood_tags(
    incidents_df: DataFrame, old_map_df: DataFrame, new_map_df: DataFrame
) -> DataFrame:
    """Return the neighborhood names each incident loses or gains between two parsed maps, using one spatial join."""

    def label_map_version(features_df: DataFrame, is_new: bool) -> DataFrame:
        names = F.struct("district", "neighborhood").alias("names")
        return features_df.select(
            F.lit(is_new).alias("is_new"), "feature_id", names, "polygons"
        )

    combined_maps_df = label_map_version(old_map_df, is_new=False).union(
        label_map_version(new_map_df, is_new=True)
    )
    old_names = F.filter("found", lambda feature: ~feature["is_new"])["names"]
    new_names = F.filter("found", lambda feature: feature["is_new"])["names"]
    changes = stack(
        ["change_kind", "names"],
        ("lost", F.array_except(old_names, new_names)),
        ("gained", F.array_except(new_names, old_names)),
    )
    return (
        PolygonIndex.build(combined_maps_df, ["is_new", "feature_id", "names"])
        .tag(incidents_df.select(*INCIDENT_KEY, "longitude", "latitude"), "found")
        .select(*INCIDENT_KEY, changes)
        .select(*INCIDENT_KEY, F.inline("names"), "change_kind")
    )


def fire_call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full version history of every fire call; the mart keeps only the latest version."""
    return build_call_versions(read_table(spark, data_dir, FIRE.table))


def monthly_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incidents that a full rebuild adds or changes, compared with a build from the first load."""
    return get_changes_since(
        read_feeds(spark, data_dir), read_map_index(spark, data_dir), LOAD_CUTOFFS[0]
    )


def map_revision_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the incidents whose neighborhood changes when the revised map replaces the current one."""
    revised_features_df = parse_features(
        read_table(spark, data_dir, "map_files").filter(
            F.col("file_name") == REVISED_MAP_FILE
        )
    )
    new_map_df = revised_features_df.withColumnRenamed("feature_no", "feature_id")
    return diff_neighborhood_tags(
        read_incidents(spark, data_dir), read_map(spark, data_dir), new_map_df
    )
