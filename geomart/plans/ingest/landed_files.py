"""Read and validate landed files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.feeds import CRIME, FEEDS, FIRE, Feed
from geomart.functions.columns import collection_literal, first_matching_label, sum_if
from geomart.functions.geometry import to_wkt
from geomart.sources import csv_files, geojson
from geomart.sources.archive import restore_csv_files, restore_map_files
from geomart.sources.csv_files import count_fields, header_differences, split_fields
from geomart.sources.landing import extract_glob
from geomart.sources.readers import FilePolicy, read_files
from geomart.sources.tables import read_table


def _is_feed_file(feed: Feed) -> Column:
    return F.col("file_name").startswith(f"{feed.name}_")


def _with_feed(files_df: DataFrame) -> DataFrame:
    """Add the ``feed`` inferred from the file name and that feed's ``expected`` header."""
    expected_headers = collection_literal(
        {feed.name: feed.schema.names for feed in FEEDS}, "map<string,array<string>>"
    )
    with_feed_df = files_df.withColumn(
        "feed", first_matching_label({feed.name: _is_feed_file(feed) for feed in FEEDS})
    )
    return with_feed_df.withColumn("expected", expected_headers[F.col("feed")])


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Validate each file's extension, feed and header, and count lines whose field count differs from the header's.

    Lines are pre-aggregated by field count before the shuffle, so shuffle volume does not depend on file size.
    """
    line = F.nullif("line_text", F.lit(""))
    is_header = F.col("line_no") == 0
    failure_conditions = {
        "unsupported_type": ~F.col("file_name").endswith(csv_files.SUFFIX),
        "unknown_feed": F.isnull("feed"),
        "bad_header": ~split_fields("header").eqNullSafe(F.col("expected")),
        "empty": F.col("data_lines") == 0,
    }
    file_stats_df = (
        lines_df.groupBy(
            "file_name",
            count_fields(line).alias("width"),
            F.when(is_header, line).alias("header"),
        )
        .agg(F.count_if(~is_header & line.isNotNull()).alias("lines"))
        .withColumn("header", F.max("header").over(Window.partitionBy("file_name")))
        .groupBy("file_name", "header")
        .agg(
            F.sum("lines").alias("data_lines"),
            sum_if(F.col("width") < count_fields("header"), "lines").alias(
                "short_lines"
            ),
            sum_if(F.col("width") > count_fields("header"), "lines").alias(
                "long_lines"
            ),
        )
    )
    validated_df = _with_feed(file_stats_df).withColumn(
        "verdict", first_matching_label(failure_conditions, otherwise="ok")
    )
    return validated_df.select(
        "file_name", "feed", "verdict", "data_lines", "short_lines", "long_lines"
    )


def diff_headers(lines_df: DataFrame) -> DataFrame:
    """Return the mismatched columns of each feed file whose header differs from the feed's schema.

    If a file's first line is absent or empty, all columns are reported as missing.
    """
    first_line = F.max(F.when(F.col("line_no") == 0, F.nullif("line_text", F.lit(""))))
    files_df = lines_df.groupBy("file_name").agg(first_line.alias("line"))
    headers_df = _with_feed(files_df).withColumn(
        "header", F.coalesce(split_fields("line"), F.array())
    )
    differences = header_differences("header", F.col("expected"))
    return headers_df.filter(F.col("header") != F.col("expected")).select(
        "file_name",
        "feed",
        *(
            F.array_join(names, ",").alias(f"{kind}_columns")
            for kind, names in differences.items()
        ),
    )


def _scan_archived_extracts(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    landing_dir = restore_csv_files(
        read_table(spark, data_dir, "csv_lines").filter(_is_feed_file(feed))
    )
    return read_files(
        spark, extract_glob(feed, landing_dir), feed, FilePolicy(missing_ok=True)
    )


def fire_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed fire extracts, mapping columns by position and casting them; malformed fields become null."""
    return _scan_archived_extracts(spark, data_dir, FIRE)


def crime_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed crime extracts as strings, mapping columns by each file's own header."""
    return _scan_archived_extracts(spark, data_dir, CRIME)


def geojson_feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the landed maps with their names, polygon, ring and position counts, and WKT geometry."""
    landing_dir = restore_map_files(read_table(spark, data_dir, "map_files"))
    features_df = FilePolicy().accept(geojson.scan_features(spark, landing_dir), "map")
    return features_df.select(
        "file_name",
        "feature_no",
        "district",
        "neighborhood",
        "geometry_type",
        F.array_size("polygons").alias("polygons"),
        F.array_size(F.flatten("polygons")).alias("rings"),
        F.when(F.isnull("defect"), F.col("positions")).alias("positions"),
        to_wkt("geometry_type", "polygons").alias("geometry"),
    )


def landed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of each landed extract, for review before loading."""
    return validate_files(read_table(spark, data_dir, "csv_lines"))


def landed_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in the headers of the landed extracts."""
    return diff_headers(read_table(spark, data_dir, "csv_lines"))
