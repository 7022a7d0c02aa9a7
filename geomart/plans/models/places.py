"""Resolve address spelling variants from both feeds into a single registry of canonical places."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.addresses import (
    plain_address,
    standard_street,
    typo_tolerant_hashes,
)
from geomart.functions.columns import all_of, first_matching_label, floor_div
from geomart.functions.parsing import regexp_extract_or_null
from geomart.operators.costly import where_present
from geomart.operators.joins import skew_join
from geomart.plans.mart.flat import read_incidents
from geomart.plans.reports.addresses import HOUSES_PER_BLOCK
from geomart.scratch import checkpointed

_NUMBER_AND_STREET = r"^(\d{1,9})(XX BLOCK OF)? (.+)\z"

# A spelling is treated as a typo if a similar one has at least this many times as many addresses and its median
# location is within that street's extent plus the margin. The second ratio applies regardless of location.
_MIN_RATIO_SAME_EXTENT = 3
_MIN_RATIO_ANY_LOCATION = 20
_MARGIN_DEGREES = 0.01


def _parsed_addresses(incidents: DataFrame) -> DataFrame:
    """Return each feed's distinct address keys with incident count, most frequent point, house number and street."""
    house_number, block_marker, street = (
        regexp_extract_or_null("plain", _NUMBER_AND_STREET, group)
        for group in (1, 2, 3)
    )
    most_frequent_point = F.max(
        F.when(F.col("located"), F.struct("count", "longitude", "latitude"))
    )
    return (
        where_present(incidents, "address_key")
        .groupBy("address_key", "incident_type", "located", "longitude", "latitude")
        .count()
        .groupBy("address_key", "incident_type")
        .agg(F.sum("count").alias("incidents"), most_frequent_point.alias("point"))
        .withColumn("plain", plain_address("address_key"))
        .withColumns(
            {
                "number": house_number.cast("long"),
                "is_block": block_marker.isNotNull(),
                "rest": street,
            }
        )
        .withColumn("spelling", standard_street("rest"))
        .drop("plain", "rest")
    )


def _street_spelling_stats(addresses: DataFrame) -> DataFrame:
    """Return each street spelling with its address count and the 2nd, 50th and 98th percentiles of its coordinates."""

    def percentiles(coordinate: str) -> Column:
        return F.percentile_approx(
            F.col("point")[coordinate].cast("double"), [0.02, 0.5, 0.98], 1000
        )

    by_spelling = addresses.filter(F.isnotnull("spelling")).groupBy("spelling")
    return by_spelling.agg(
        F.count("*").alias("addresses"),
        percentiles("longitude").alias("xs"),
        percentiles("latitude").alias("ys"),
    )


def _find_typo_corrections(spellings: DataFrame) -> DataFrame:
    """Return the misspelled street names, each with its correction in ``meant``.

    All spellings that share a hash pattern are one typo apart, so only the most frequent spelling per pattern is a
    candidate and no pairwise comparison is needed. A pattern is shared by at most one spelling
    per letter of the alphabet, so window partitions stay small.
    """
    original, candidate = F.col("own"), F.col("best")
    is_within_extent = all_of(
        original[axis][1].between(
            candidate[axis][0] - _MARGIN_DEGREES, candidate[axis][2] + _MARGIN_DEGREES
        )
        for axis in ("xs", "ys")
    )
    min_ratio = F.when(is_within_extent, _MIN_RATIO_SAME_EXTENT).otherwise(
        _MIN_RATIO_ANY_LOCATION
    )
    corrections = checkpointed(
        spellings.select(F.struct("addresses", "spelling", "xs", "ys").alias("own"))
        .withColumn("pattern", F.explode(typo_tolerant_hashes("own.spelling")))
        .select(
            original, F.max(original).over(Window.partitionBy("pattern")).alias("best")
        )
        .filter(candidate["addresses"] > original["addresses"])
        .groupBy(original)
        .agg(F.max(candidate).alias("best"))
        .filter(candidate["addresses"] >= original["addresses"] * min_ratio)
        .select("own.spelling", candidate["spelling"].alias("meant"))
    )
    return corrections.join(
        corrections.select(F.col("spelling").alias("meant")), "meant", "left_anti"
    )


def _with_place(addresses: DataFrame) -> DataFrame:
    is_block = F.col("is_block")
    number = F.col("number")
    block_number = F.when(is_block, number).otherwise(
        floor_div(number, HOUSES_PER_BLOCK)
    )
    return (
        skew_join(
            addresses,
            _find_typo_corrections(_street_spelling_stats(addresses)),
            ["spelling"],
        )
        .withColumn("street", F.coalesce("meant", "spelling"))
        .withColumn("block", F.concat(block_number, F.lit("XX BLOCK OF "), "street"))
        .withColumn(
            "place",
            F.when(is_block, F.col("block")).otherwise(
                F.concat(number, F.lit(" "), "street")
            ),
        )
    )


def build_place_registry(incidents: DataFrame) -> DataFrame:
    """Return one row per feed and address key, with its canonical ``place`` and that place's ``block``.

    ``match`` is the match type: ``exact``, ``standardized`` (an annotation, accent or unabbreviated word was normalized),
    ``respelled`` (the street is a typo for a much more common one), or ``unparsed`` (no house number and
    street, so ``place`` is null). House numbers are never corrected, since a similar number is a different address.
    """
    addresses = checkpointed(_with_place(checkpointed(_parsed_addresses(incidents))))
    place_stats = (
        addresses.filter(F.isnotnull("place"))
        .groupBy("place")
        .agg(
            F.count("*").alias("place_spellings"),
            F.sum("incidents").alias("place_incidents"),
            F.max("point").alias("usual"),
        )
    )
    match_conditions = {
        "unparsed": F.isnull("place"),
        "respelled": F.isnotnull("meant"),
        "exact": F.col("place") == F.col("address_key"),
    }
    return skew_join(addresses, place_stats, ["place"]).select(
        "incident_type",
        "address_key",
        "incidents",
        first_matching_label(match_conditions, otherwise="standardized").alias("match"),
        "place",
        "block",
        "street",
        "place_spellings",
        "place_incidents",
        "usual.longitude",
        "usual.latitude",
    )


def address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every address in both feeds to a canonical place, merging misspelled and annotated variants."""
    return build_place_registry(read_incidents(spark, data_dir))
