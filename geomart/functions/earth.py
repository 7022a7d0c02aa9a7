"""Coordinate, distance and area functions on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.columns import (
    ColumnOrName,
    as_column,
    is_true,
    named_struct,
    sum_columns,
)
from geomart.functions.geometry import area, bounding_box

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def has_valid_coordinates(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> Column:
    """Return whether the coordinates are in range and not (0, 0), the feeds' sentinel for an unknown location."""
    x, y = as_column(longitude), as_column(latitude)
    return is_true((F.abs(x) <= 180) & (F.abs(y) <= 90) & ((x != 0) | (y != 0)))


def coordinate_to_double(coordinate: ColumnOrName) -> Column:
    """Cast a coordinate to the nearest double.

    Java converts high-precision decimals via strings, so values are first cast to a narrower decimal if that is lossless.
    """
    coordinate = as_column(coordinate)
    narrowed = coordinate.try_cast("decimal(19,13)")
    return F.when(narrowed == coordinate, narrowed.cast("double")).otherwise(
        coordinate.cast("double")
    )


def to_cartesian(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Convert to Earth-centred ``struct<x, y, z>`` in metres, avoiding special cases at the poles and antimeridian."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    axis_distance = F.cos(lat) * EARTH_RADIUS_M
    return named_struct(
        x=axis_distance * F.cos(lon),
        y=axis_distance * F.sin(lon),
        z=F.sin(lat) * EARTH_RADIUS_M,
    )


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def within_metres(a: ColumnOrName, b: ColumnOrName, max_distance_m: float) -> Column:
    """Return whether two ``to_cartesian`` points are within the given great-circle distance of each other."""
    a, b = as_column(a), as_column(b)
    deltas = [a[axis] - b[axis] for axis in "xyz"]
    return (
        sum_columns(delta * delta for delta in deltas)
        <= chord_length(max_distance_m) ** 2
    )


def area_square_kilometres(polygons: ColumnOrName) -> Column:
    """Return the area of a geometry in square kilometres, using an equirectangular projection at its mid-latitude."""
    bbox = bounding_box(F.flatten(polygons))
    return (
        area(polygons)
        * (METRES_PER_DEGREE / 1000) ** 2
        * F.cos(F.radians((bbox.south + bbox.north) / 2))
    )


def grid_cell(coordinate: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid cell index of a decimal coordinate, computed without casting to double."""
    return F.floor(as_column(coordinate) * cells_per_degree).cast("long")
