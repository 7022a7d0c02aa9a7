"""Denormalize a written star schema and check its referential integrity."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.feeds import FEEDS
from geomart.functions.clock import SECOND, duration_to_micros
from geomart.functions.columns import collection_literal, zero_if_null, stack, sum_if
from geomart.functions.keys import UNKNOWN_DATE_ID
from geomart.operators.align import union_all
from geomart.operators.joins import lookup_join
from geomart.operators.surrogate_ids import BUCKET_STEP
from geomart.plans.mart.star import Star
from geomart.schemas import DIMENSION_IDS, FACT_TABLE, STAR_SCHEMA

# Typical spacing between ids in the large dimensions. This only affects how densely the check packs them into bitmaps.
_ID_STEPS = {"dim_date": duration_to_micros(SECOND)} | {
    feed.details: BUCKET_STEP for feed in FEEDS
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key of the fact table is missing from its dimension, or a dimension has duplicate ids."""


class TableHealth(NamedTuple):
    """Row count and integrity metrics for one table.

    ``orphan_rows`` counts the fact rows whose foreign key is missing from this dimension (for the fact table: from
    any dimension). ``repeated_ids`` counts the ids that appear on more than one row of a dimension.
    """

    row_count: int
    orphan_rows: int
    repeated_ids: int = 0


def denormalize_star(star: Star) -> DataFrame:
    """Left join the fact table to all five dimensions, one row per fact row. Null foreign keys give null attributes.

    Each detail id is null for an entire feed, which would skew all those rows into one task. Both detail joins use
    the same non-null join key instead, which also lets them share one shuffle of the fact table. Likewise, undated
    rows are distributed by ``incident_id`` and never match. Detail rows with only null attributes are dropped before
    the join, as they do not affect the result.
    """
    neighborhoods = (
        star["dim_neighborhood"]
        .select("neighborhood_id", "district", "neighborhood")
        .distinct()
    )
    has_date = F.col("date_id") != UNKNOWN_DATE_ID
    date_join_key = F.when(has_date, F.col("date_id")).otherwise(F.col("incident_id"))
    dates = star["dim_date"].withColumnRenamed("date_id", "_id")
    df = (
        star[FACT_TABLE]
        .join(dates, (date_join_key == F.col("_id")) & has_date, "left")
        .drop("_id")
    )
    df = df.withColumn(
        "_detail_key", F.coalesce("crime_detail_id", "fire_detail_id", "incident_id")
    )
    for name in (feed.details for feed in FEEDS):
        id_column, *attributes = STAR_SCHEMA[name].names
        details = (
            star[name]
            .select(F.col(id_column).alias("_id"), *attributes)
            .dropna("all", subset=attributes)
        )
        df = df.join(
            details,
            (F.col("_detail_key") == F.col("_id")) & F.isnotnull(id_column),
            "left",
        ).drop("_id")
    incident_types = F.broadcast(star["dim_incident_type"])
    df = df.drop("_detail_key").join(incident_types, "incident_type_id", "left")
    return lookup_join(df, neighborhoods, ["neighborhood_id"])


def _explode_foreign_keys() -> Column:
    """Return a generator expression that unpivots a fact row's five foreign keys into (dimension index, id) rows."""
    return stack(["dimension", "id"], *enumerate(map(F.col, DIMENSION_IDS.values())))


def _id_usage(star: Star, id_steps: Mapping[str, int]) -> DataFrame:
    """Count the fact rows (``use``) and dimension rows (``hold``) per id, and flag ``is_missing`` and ``is_repeated``.

    For a dimension in ``id_steps``, up to 64 ids spaced one step apart are packed into one row as a bitmap. Their
    counts are summed, and each flag is true if and only if it applies to at least one of them.
    """
    foreign_keys = star[FACT_TABLE].select(_explode_foreign_keys(), F.lit(False))
    dimension_keys = (
        star[name].select(F.lit(i), column, F.lit(True))
        for i, (name, column) in enumerate(DIMENSION_IDS.items())
    )
    id_column = F.col("id")
    is_dimension_row = F.col("holds")
    step = collection_literal(
        [id_steps.get(name) for name in DIMENSION_IDS], "array<bigint>"
    )[F.col("dimension")]
    bit_position = F.greatest(F.call_function("div", id_column, step) % 64, F.lit(0))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_position.cast("int")
    )
    fact_bitmap, dimension_bitmap = (
        F.bit_or(F.when(condition, bit_mask).otherwise(0))
        for condition in (~is_dimension_row, is_dimension_row)
    )
    return (
        union_all(
            df.toDF("dimension", "id", "holds")
            for df in [foreign_keys, *dimension_keys]
        )
        .groupBy(
            "dimension", (id_column - zero_if_null(bit_position * step)).alias("id")
        )
        .agg(
            F.count_if(~is_dimension_row).alias("use"),
            F.count_if(is_dimension_row).alias("hold"),
            (fact_bitmap.bitwiseAND(dimension_bitmap) != fact_bitmap).alias(
                "is_missing"
            ),
            F.bit_count(dimension_bitmap).alias("held_ids"),
        )
        .withColumn("is_repeated", F.col("hold") > F.col("held_ids"))
        .withColumn("is_missing", F.isnotnull("id") & F.col("is_missing"))
    )


def _count_referencing_rows(fact_df: DataFrame, ids_df: DataFrame) -> int:
    key_counts = fact_df.groupBy(*DIMENSION_IDS.values()).count()
    matched_df = key_counts.select("*", _explode_foreign_keys()).join(
        ids_df, ["dimension", "id"], "left_semi"
    )
    return matched_df.drop("dimension", "id").distinct().agg(F.sum("count")).first()[0]


def check_star(star: Star) -> dict[str, TableHealth]:
    """Count the rows and orphans of all six tables in a single aggregation over id bitmaps.

    Bitmaps detect missing or duplicate ids but cannot count them, so if any are found the check is rerun per id.
    """
    health = _compute_table_health(star, _ID_STEPS)
    return _compute_table_health(star, {}) if health is None else health


def _compute_table_health(
    star: Star, id_steps: Mapping[str, int]
) -> dict[str, TableHealth] | None:
    """Return the health of every table, or None if a dimension in ``id_steps`` has missing or duplicate ids."""
    usage_df = _id_usage(star, id_steps)
    is_missing = F.col("is_missing")
    aggregates = [F.sum("hold"), sum_if(is_missing, "use"), F.count_if("is_repeated")]
    dimension_stats = (
        usage_df.groupBy("dimension")
        .agg(F.sum("use").alias("fact_rows"), *aggregates)
        .collect()
    )
    health = dict.fromkeys(STAR_SCHEMA, TableHealth(0, 0))
    for dimension_index, _, *counts in dimension_stats:
        health[list(DIMENSION_IDS)[dimension_index]] = TableHealth(*counts)
    if any(health[name].orphan_rows or health[name].repeated_ids for name in id_steps):
        return None
    has_orphans = any(stats.orphan_rows for stats in health.values())
    health[FACT_TABLE] = TableHealth(
        row_count=max((row.fact_rows for row in dimension_stats), default=0),
        orphan_rows=(
            _count_referencing_rows(star[FACT_TABLE], usage_df.filter(is_missing))
            if has_orphans
            else 0
        ),
    )
    return health


def verify_star(star: Star) -> dict[str, TableHealth]:
    """Run ``check_star`` and raise if a non-null foreign key is missing from its dimension or an id is duplicated.

    Only ``dim_neighborhood`` may have duplicate ids: it has one row for each geometry with the same names.
    """
    health = check_star(star)
    orphan_counts = {
        name: health[name].orphan_rows
        for name in DIMENSION_IDS
        if health[name].orphan_rows
    }
    if orphan_counts:
        raise ReferentialIntegrityError(
            f"fact rows whose id is missing from a dimension: {orphan_counts}"
        )
    duplicate_counts = {
        name: stats.repeated_ids for name, stats in health.items() if stats.repeated_ids
    }
    if duplicate_counts.keys() - {"dim_neighborhood"}:
        raise ReferentialIntegrityError(
            f"ids that are on several rows of a dimension: {duplicate_counts}"
        )
    return health
