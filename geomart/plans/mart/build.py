"""Build the mart from the raw tables or from landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME, FIRE, Feed
from geomart.plans.mart.cleaning import to_raw_schema
from geomart.plans.mart.neighborhoods import parse_map
from geomart.plans.mart.reading import denormalize_star, verify_star
from geomart.plans.mart.star import Star, derive_star
from geomart.schemas import FACT_TABLE, STAR_SCHEMA
from geomart.scratch import create_scratch_dir, staged
from geomart.session import run_in_parallel
from geomart.sinks.tables import TableExistsError, Target, check_save_mode, write_tables
from geomart.sources.archive import (
    REVISED_MAP_FILE,
    restore_csv_files,
    restore_map_files,
)
from geomart.sources.landing import extract_glob, landing_glob
from geomart.sources.readers import FilePolicy, read_files, get_reader
from geomart.sources.tables import read_validated_table, read_table, table_path

_FACT_VIEW_COLUMNS = [
    "incident_id",
    "incident_type",
    "datetime",
    "district",
    "neighborhood",
    "report_number",
    "offense",
    "incident_number",
    "fire_type",
    "address",
    "longitude",
    "latitude",
]


def read_star(spark: SparkSession, target: Target) -> Star:
    """Read the six star schema tables from ``target``."""
    return {
        name: target.read(spark, name, schema) for name, schema in STAR_SCHEMA.items()
    }


def write_star(star: Star, target: Target, mode: str = "overwrite") -> Star:
    """Write the six tables, fact table last, then read them back, verify them and return them.

    Ids are unique only within one build, so ``append`` is rejected unless the target is known to contain none of
    the tables.
    """
    spark = star[FACT_TABLE].sparkSession
    if mode == "append" and any(
        target.holds(spark, name) is not False for name in star
    ):
        raise TableExistsError(
            f"appending could repeat the ids of a star at {target.location}; merge the load instead"
        )
    write_tables(star, target, mode, last=FACT_TABLE)
    written_star = read_star(spark, target)
    verify_star(written_star)
    return written_star


def build_mart(
    spark: SparkSession,
    fire: str,
    crime: str,
    neighborhoods: str,
    target: Target,
    mode: str = "overwrite",
    members_only: bool = False,
) -> Star:
    """Build the mart from the three raw Parquet tables at the given locations.

    Ids depend only on the input data, so an interrupted build can simply be rerun. The write is not atomic: readers
    can see a mix of old and new tables until it completes. Use ``publish_star`` to avoid that.
    """
    check_save_mode(mode)
    inputs = [
        (fire, FIRE.table),
        (crime, CRIME.table),
        (neighborhoods, "neighborhoods"),
    ]
    fire_df, crime_df, map_df = run_in_parallel(
        spark, lambda source: read_validated_table(spark, *source), inputs
    )
    feeds = {FIRE: fire_df, CRIME: crime_df}
    return write_star(derive_star(feeds, parse_map(map_df), members_only), target, mode)


def build_mart_from_files(
    spark: SparkSession,
    fire: str,
    crime: str,
    neighborhoods: str,
    target: Target,
    mode: str = "overwrite",
    members_only: bool = False,
    policy: FilePolicy = FilePolicy(),
) -> Star:
    """Build the mart from CSV extracts and a GeoJSON map, each given as a file or a glob pattern.

    Other file types are rejected before anything is read. Extracts whose header does not match the feed schema
    and unreadable maps are reported according to ``policy``. The extracts are parsed only once.
    """
    check_save_mode(mode)
    inputs = [(fire, FIRE), (crime, CRIME), (neighborhoods, None)]
    for location, feed in inputs:
        get_reader(location, feed)

    def read_input(location: str, feed: Feed | None) -> DataFrame:
        df = read_files(spark, location, feed, policy)
        return staged(to_raw_schema(feed, df)) if feed else df

    fire_df, crime_df, features = run_in_parallel(
        spark, lambda source: read_input(*source), inputs
    )
    feeds = {FIRE: fire_df, CRIME: crime_df}
    features = features.withColumn("feature_id", F.struct("file_path", "feature_no"))
    return write_star(derive_star(feeds, features, members_only), target, mode)


def build_scratch_mart(spark: SparkSession, data_dir: str) -> Star:
    """Build the mart in a scratch directory from the raw tables in ``data_dir``."""
    inputs = [
        table_path(data_dir, name)
        for name in (FIRE.table, CRIME.table, "neighborhoods")
    ]
    return build_mart(spark, *inputs, Target(create_scratch_dir(spark, "mart")))


def incident_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the raw tables and return the fact rows joined to their dimensions."""
    return denormalize_star(build_scratch_mart(spark, data_dir)).select(
        *_FACT_VIEW_COLUMNS
    )


def incident_mart_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the archived CSV extracts and the revised map, and return the denormalized fact rows."""
    restore_funcs = {"csv_lines": restore_csv_files, "map_files": restore_map_files}
    extracts_dir, maps_dir = run_in_parallel(
        spark,
        lambda name: restore_funcs[name](read_table(spark, data_dir, name)),
        restore_funcs,
    )
    star = build_mart_from_files(
        spark,
        extract_glob(FIRE, extracts_dir),
        extract_glob(CRIME, extracts_dir),
        landing_glob(maps_dir, REVISED_MAP_FILE),
        Target(create_scratch_dir(spark, "mart")),
        policy=FilePolicy(missing_ok=True),
    )
    return denormalize_star(star).select(*_FACT_VIEW_COLUMNS)
