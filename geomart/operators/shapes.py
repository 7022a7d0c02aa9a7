"""Parse GeoJSON geometry strings into the nested arrays used by ``functions.geometry``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.functions.columns import first_matching_label, named_struct
from geomart.functions.geometry import crosses_itself
from geomart.functions.parsing import from_strict_json, get_json_field
from geomart.operators.costly import with_costly_columns

_POLYGON_TYPE = "array<array<array<double>>>"


def _parse_coordinates(json_column: str, geometry_type: Column) -> Column:
    """Parse Polygon or MultiPolygon coordinates, normalized to MultiPolygon nesting."""
    polygon, multipolygon = (
        get_json_field(json_column, "coordinates", schema)
        for schema in (_POLYGON_TYPE, f"array<{_POLYGON_TYPE}>")
    )
    return F.when(geometry_type == "Polygon", F.array(polygon)).when(
        geometry_type == "MultiPolygon", multipolygon
    )


def _is_invalid_position(numbers: Column) -> Column:
    has_null_or_infinite = F.exists(
        numbers, lambda number: F.isnull(number) | (F.abs(number) == float("inf"))
    )
    return F.isnull(numbers) | (F.size(numbers) == 1) | has_null_or_infinite


def _has_array_shorter_than(arrays: Column, length: int) -> Column:
    return F.exists(arrays, lambda array: F.size(array) < length)


def _is_unclosed_ring(ring: Column) -> Column:
    return F.slice(F.element_at(ring, 1), 1, 2) != F.slice(F.element_at(ring, -1), 1, 2)


def _as_positions(ring: Column) -> Column:
    return F.transform(ring, lambda numbers: named_struct(x=numbers[0], y=numbers[1]))


def parse_geometry(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Replace a GeoJSON string column with ``geometry_type``, ``defect``, ``positions`` and ``polygons``.

    A geometry is well-formed if it is a Polygon or MultiPolygon whose rings are all closed and have at least four
    positions, in which case ``defect`` is null. Otherwise ``polygons`` is null, and ``defect`` is the first of
    ``missing``, ``unreadable``, ``wrong_type``, ``short_ring`` and ``open_ring`` that applies.
    """
    geometry_type = F.col("_object.type")
    coordinates = F.col("_nested")
    defect = F.col("_defect")
    rings = F.flatten(coordinates)
    positions = F.flatten(rings)
    is_empty = (
        (F.size(coordinates) == 0)
        | _has_array_shorter_than(coordinates, 1)
        | _has_array_shorter_than(positions, 1)
    )
    defect_conditions = {
        "missing": F.isnull(column),
        "unreadable": F.isnull("_object"),
        "wrong_type": F.coalesce(
            F.exists(positions, _is_invalid_position), F.lit(True)
        ),
        "short_ring": is_empty | _has_array_shorter_than(rings, 4),
        "open_ring": F.exists(rings, _is_unclosed_ring),
    }
    parsed = (
        df.withColumn("_object", from_strict_json(column, "struct<type:string>"))
        .withColumn("_nested", _parse_coordinates(column, geometry_type))
        .withColumn("_defect", first_matching_label(defect_conditions))
    )
    return with_costly_columns(
        parsed,
        geometry_type=geometry_type,
        defect=defect,
        positions=F.when(
            F.isnull(defect) | defect.isin("short_ring", "open_ring"), F.size(positions)
        ),
        polygons=F.when(
            F.isnull(defect),
            F.transform(
                coordinates, lambda polygon: F.transform(polygon, _as_positions)
            ),
        ),
    ).drop(column, "_object", "_nested", "_defect")


def with_geometry_validity(shapes: DataFrame) -> DataFrame:
    """Add ``verdict`` to parsed shapes: the defect if any, ``self_crossing`` if a ring self-intersects, else ``ok``."""
    intersection_status = F.when(
        F.exists(F.flatten("polygons"), crosses_itself), "self_crossing"
    ).otherwise("ok")
    return with_costly_columns(
        shapes, verdict=F.coalesce("defect", intersection_status)
    )
