"""Read GeoJSON feature collections, one document per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.columns import first_matching_label
from geomart.functions.parsing import from_strict_json, get_json_field
from geomart.operators.costly import where_present
from geomart.operators.shapes import parse_geometry
from geomart.sources.landing import FILE_PATH, ScanResult, landed_file_name

SUFFIX = ".geojson"

# Maps the mart's name columns to the corresponding GeoJSON properties in map exports.
NAME_PROPERTIES = {"district": "L_HOOD", "neighborhood": "S_HOOD"}


def _is_geojson() -> Column:
    return F.col("file_name").endswith(SUFFIX)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read each file as one row with its ``file_path``, ``file_name`` and full ``file_text``."""
    raw_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    return raw_df.select(FILE_PATH, landed_file_name(), "value").toDF(
        "file_path", "file_name", "file_text"
    )


def rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the files that cannot be read as maps, with the reason in ``problem``."""
    problems = {
        f"its name does not end in {SUFFIX}": ~_is_geojson(),
        "it is no JSON object": F.isnull(
            from_strict_json("file_text", "struct<type:string>")
        ),
    }
    return where_present(
        documents.select("file_name", first_matching_label(problems).alias("problem")),
        "problem",
    )


def parse_features(documents: DataFrame) -> DataFrame:
    """Explode readable documents into one row per feature, with its ``feature_no``, names and parsed geometry.

    Features are extracted as strings first, so that one malformed feature does not affect the others.
    """
    features = from_strict_json("file_text", "struct<features:array<string>>")[
        "features"
    ]
    name_cols = {
        name: get_json_field("properties", key, "string")
        for name, key in NAME_PROPERTIES.items()
    }
    return parse_geometry(
        documents.filter(_is_geojson())
        .select("*", F.posexplode(features).alias("feature_no", "feature"))
        .withColumns(
            {
                member: get_json_field("feature", member, "string")
                for member in ("properties", "geometry")
            }
        )
        .withColumns(name_cols)
        .drop("file_text", "feature", "properties")
    )


def scan_features(spark: SparkSession, location: str) -> ScanResult:
    """Read map features from a file, directory or glob pattern, returning rejected files as findings."""
    documents = read_documents(spark, location)
    return ScanResult(parse_features(documents), rejected_documents(documents))
