"""Validate and repair crime records that standard cleaning would corrupt, and recover the offenses it drops."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import CRIME
from geomart.functions.columns import any_of, is_true, stack, named_struct
from geomart.operators.align import parse_columns
from geomart.operators.dedupe import drop_redeliveries, keep_latest
from geomart.operators.joins import with_group_aggregates
from geomart.operators.repair import rotate_columns_left
from geomart.plans.mart.cleaning import SHIFTED_COLUMNS, is_shifted, repair_crime_rows
from geomart.schemas import CRIME_FEED, DELIVERY_METADATA
from geomart.scratch import checkpointed, create_scratch_dir
from geomart.session import run_in_parallel
from geomart.sinks.tables import Target, write_tables
from geomart.sources.tables import read_table

ACCEPTED = "crime_accepted"
QUARANTINE = "crime_quarantine"

_VALID_OFFENSE_GROUPS = ["A", "B"]

# The two hierarchies of a report, each from coarse to fine.
_OFFENSE_HIERARCHY = [
    "crime_against_category",
    "offense_parent_group",
    "offense",
    "offense_code",
]
_POLICE_AREA_HIERARCHY = ["precinct", "sector", "beat"]


def _has_parse_failure(*names: str) -> Column:
    return any_of(F.isnotnull(f"text.{name}") & F.isnull(name) for name in names)


def _failed_rules() -> Column:
    """Return the names of the rules a record fails. Expects typed columns, with their unparsed values in ``text``."""
    failure_conditions = {
        "no_key": F.isnull("report_number") | (F.trim("report_number") == ""),
        "bad_start": F.isnull("offense_start_datetime"),
        "bad_time": _has_parse_failure("report_datetime", "offense_end_datetime"),
        "bad_coordinate": _has_parse_failure("longitude", "latitude"),
        "time_order": F.least("offense_end_datetime", "report_datetime")
        < F.col("offense_start_datetime"),
        "bad_group": ~F.col("group_a_b").isin(_VALID_OFFENSE_GROUPS),
    }
    return F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in failure_conditions.items()
            )
        ),
        "",
    )


def validate_crime_records(raw_df: DataFrame, target: Target) -> dict[str, DataFrame]:
    """Write each distinct record to the accepted table (typed) or the quarantine table (raw, with failure reasons).

    Returns both tables as written, after reconciling row counts to check that no record was lost or duplicated.
    """
    spark = raw_df.sparkSession
    record_struct = F.struct(*CRIME_FEED.names)
    is_invalid = F.size("reasons") > 0
    validated_df = checkpointed(
        drop_redeliveries(raw_df)
        .withColumn("raw", record_struct)
        .transform(repair_crime_rows)
        .withColumn("text", record_struct)
        .transform(parse_columns, CRIME_FEED)
        .withColumn("reasons", _failed_rules())
        .withColumn("raw", F.when(is_invalid, F.col("raw")))
        .drop("text")
    )
    tables = {
        ACCEPTED: validated_df.filter(~is_invalid).select(
            *DELIVERY_METADATA.names, *CRIME_FEED.names
        ),
        QUARANTINE: validated_df.filter(is_invalid).select(
            *DELIVERY_METADATA.names, "raw.*", "reasons"
        ),
    }
    write_tables(tables, target, "overwrite")
    written_tables = {
        name: target.read(spark, name, table.schema) for name, table in tables.items()
    }
    dfs_to_count = [raw_df.select("record_id").distinct(), *written_tables.values()]
    source_count, accepted_count, quarantined_count = run_in_parallel(
        spark, lambda df: df.count(), dfs_to_count
    )
    if accepted_count + quarantined_count != source_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {quarantined_count} quarantined records do not add up to {source_count}"
        )
    return written_tables


def _is_residual_shift() -> Column:
    """Detect column-shifted records without a numeric latitude, by the offense group appearing one column to the right."""
    return (
        is_true(F.col("crime_against_category").isin(_VALID_OFFENSE_GROUPS))
        & ~is_shifted()
    )


def repair_residual_shifts(raw_df: DataFrame) -> DataFrame:
    """Repair and return only the column-shifted records without a numeric latitude."""
    shifted_df = raw_df.filter(_is_residual_shift())
    return rotate_columns_left(
        drop_redeliveries(shifted_df), SHIFTED_COLUMNS, F.lit(True)
    ).drop("landed_at")


def current_offenses(
    raw_df: DataFrame, columns: Sequence[str] = tuple(_OFFENSE_HIERARCHY)
) -> DataFrame:
    """Return the keys and ``columns`` of the latest record per report and offense, skipping null report numbers."""
    offense_keys = ["report_number", "offense_id"]
    repaired_df = repair_crime_rows(raw_df.filter(F.isnotnull("report_number")))
    return keep_latest(repaired_df, offense_keys).select(
        *offense_keys, "record_id", *columns
    )


def offense_bridge(raw_df: DataFrame) -> DataFrame:
    """Build a bridge table of current offenses, with weights summing to 1 per report and an ``in_mart`` flag."""
    offenses = checkpointed(current_offenses(raw_df))
    return (
        with_group_aggregates(
            offenses,
            ["report_number"],
            report_offenses=F.count("*"),
            newest=F.max("record_id"),
        )
        .withColumns(
            {
                "weight": 1 / F.col("report_offenses"),
                "in_mart": F.col("record_id") == F.col("newest"),
            }
        )
        .drop("newest")
    )


def hierarchy_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find offense classes and police areas under a parent other than their most frequent one, with both counts.

    All current offenses are counted, after both column-shift repairs. Ties for the most frequent parent are broken by
    the lowest value. Null values and parents are excluded.
    """
    level_pairs = [*pairwise(_OFFENSE_HIERARCHY), *pairwise(_POLICE_AREA_HIERARCHY)]
    edge_columns = ["column_name", "value", "parent"]
    offenses = current_offenses(
        rotate_columns_left(raw_df, SHIFTED_COLUMNS, _is_residual_shift()),
        [*_OFFENSE_HIERARCHY, *_POLICE_AREA_HIERARCHY],
    )
    edges = offenses.select(
        stack(
            edge_columns,
            *((child, F.col(child), F.col(parent)) for parent, child in level_pairs),
        )
    ).dropna()
    edge_counts = checkpointed(
        edges.groupBy(*edge_columns).agg(F.count("*").alias("offenses"))
    )
    most_frequent_parent = F.min(
        named_struct(
            rank=-F.col("offenses"), usual_parent="parent", usual_offenses="offenses"
        )
    )
    return (
        with_group_aggregates(
            edge_counts, ["column_name", "value"], usual=most_frequent_parent
        )
        .select(*edge_columns, "offenses", "usual.usual_parent", "usual.usual_offenses")
        .filter(F.col("parent") != F.col("usual_parent"))
    )


def crime_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crime record and failed validation rule, read back from the quarantine table."""
    written_tables = validate_crime_records(
        read_table(spark, data_dir, CRIME.table),
        Target(create_scratch_dir(spark, "screened")),
    )
    return written_tables[QUARANTINE].select(
        "record_id", F.explode("reasons").alias("reason"), "report_number"
    )


def leftover_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-shifted crime records that the standard repair misses, with their columns realigned."""
    return repair_residual_shifts(read_table(spark, data_dir, CRIME.table))


def crime_offense_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offenses of each report, of which the mart keeps only one."""
    return offense_bridge(read_table(spark, data_dir, CRIME.table))


def crime_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offense classes and police areas with multiple parents, which would split their totals in a drill-down."""
    return hierarchy_conflicts(read_table(spark, data_dir, CRIME.table))
