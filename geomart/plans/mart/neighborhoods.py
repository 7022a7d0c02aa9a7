"""Read and index the neighborhood map, and tag rows with their neighborhood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FIRE
from geomart.operators.costly import with_costly_columns
from geomart.operators.polygon_index import PolygonIndex
from geomart.operators.shapes import parse_geometry
from geomart.sources.tables import read_table

FEATURE_COLUMNS = ["feature_id", "district", "neighborhood"]


def parse_map(neighborhoods: DataFrame) -> DataFrame:
    """Parse the geometries of the raw neighborhoods table and apply the mart's column names."""
    return parse_geometry(
        neighborhoods.select("feature_id", "l_hood", "s_hood", "geometry").toDF(
            *FEATURE_COLUMNS, "geometry"
        )
    )


def read_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the current neighborhood map."""
    return parse_map(read_table(spark, data_dir, "neighborhoods"))


def build_map_index(features: DataFrame) -> PolygonIndex:
    """Build a spatial index over a parsed map for point-in-polygon lookups."""
    return PolygonIndex.build(features, FEATURE_COLUMNS)


def read_map_index(spark: SparkSession, data_dir: str) -> PolygonIndex:
    """Read the current neighborhood map and build its spatial index."""
    return build_map_index(read_map(spark, data_dir))


def with_neighborhood(df: DataFrame, index: PolygonIndex) -> DataFrame:
    """Add ``feature_count`` and the columns of the containing feature with the lowest id. Preserves the row count."""
    first_feature = F.get("_features", 0)
    columns = {"feature_count": F.size("_features")} | {
        name: first_feature[name] for name in FEATURE_COLUMNS
    }
    return with_costly_columns(index.tag(df, "_features"), **columns).drop("_features")


def point_in_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every raw fire row to each feature that strictly contains it, keeping unmatched rows."""
    points = read_table(spark, data_dir, FIRE.table).select(
        "record_id", "longitude", "latitude"
    )
    return read_map_index(spark, data_dir).left_join(points)
