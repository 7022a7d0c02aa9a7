"""Planar geometry on nested arrays, with x as longitude and y as latitude.

A position is ``struct<x, y>``, a ring an array of positions, a polygon an array of rings (the first is the
exterior ring, the others are holes) and a geometry an array of polygons. Edges and bounding boxes are stored as
structs with the fields of ``Edge`` and ``Box``.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.columns import (
    ColumnOrName,
    array_sum,
    as_column,
    is_true,
    let,
    named_struct,
)

# Decimal coordinates are rarely exactly representable as doubles. This is twice the relative rounding error.
_CONVERSION_ERROR = 2.0**-52

# A number format with enough optional decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


class Box(NamedTuple):
    """An axis-aligned bounding box."""

    west: Column
    south: Column
    east: Column
    north: Column

    @classmethod
    def of(cls, box: ColumnOrName) -> "Box":
        """Create a ``Box`` from a struct column."""
        box = as_column(box)
        return cls(*(box[side] for side in cls._fields))

    @classmethod
    def around(cls, xs: Column, ys: Column) -> "Box":
        """Return the bounding box of the given arrays of x and y coordinates."""
        return cls(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))

    def as_struct(self) -> Column:
        return named_struct(**self._asdict())

    @property
    def width(self) -> Column:
        return self.east - self.west

    @property
    def height(self) -> Column:
        return self.north - self.south

    def meets(self, other: "Box") -> Column:
        """Return whether two boxes intersect or touch."""
        overlaps_y = (self.south <= other.north) & (other.south <= self.north)
        return overlaps_y & (self.west <= other.east) & (other.west <= self.east)


class Edge(NamedTuple):
    """A line segment of a ring, oriented from its lower endpoint to its upper endpoint."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, edge: ColumnOrName) -> "Edge":
        """Create an ``Edge`` from a struct column."""
        edge = as_column(edge)
        return cls(*(edge[name] for name in cls._fields))

    @property
    def box(self) -> Box:
        return Box(
            F.least(self.x1, self.x2), self.y1, F.greatest(self.x1, self.x2), self.y2
        )

    def side_of(self, x: Column, y: Column) -> Column:
        """Return the cross product: positive if the point is left of the edge's line, negative if it is right."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def is_in_line_with(self, x: Column, y: Column) -> Column:
        """Return whether the point is collinear with the edge, within floating-point error (nanometres on the ground).

        An exact comparison with zero would miss most points whose decimal coordinates lie on a diagonal boundary.
        """
        x_span = F.abs(self.x2 - self.x1) + F.abs(x - self.x1)
        y_span = self.y2 - self.y1 + F.abs(y - self.y1)
        tolerance = (
            x_span * (F.abs(y) + y_span) + y_span * (F.abs(x) + x_span)
        ) * _CONVERSION_ERROR
        return F.abs(self.side_of(x, y)) <= tolerance

    def meets(self, other: "Edge") -> Column:
        """Return whether two edges intersect or touch."""
        return (
            self.box.meets(other.box)
            & self._reaches_line_of(other)
            & other._reaches_line_of(self)
        )

    def distance_to(self, x: Column, y: Column, x_scale: Column) -> Column:
        """Return the shortest distance from a point to the edge, with x distances multiplied by ``x_scale``."""
        edge_dx = (self.x2 - self.x1) * x_scale
        edge_dy = self.y2 - self.y1
        dx, dy = (x - self.x1) * x_scale, y - self.y1
        projection = F.try_divide(
            dx * edge_dx + dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy
        )
        clamped = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
        return F.hypot(dx - clamped * edge_dx, dy - clamped * edge_dy)

    def _reaches_line_of(self, other: "Edge") -> Column:
        start = (self.x1, self.y1)
        end = (self.x2, self.y2)
        straddles = (other.side_of(*start) > 0) != (other.side_of(*end) > 0)
        return straddles | other.is_in_line_with(*start) | other.is_in_line_with(*end)


def _edge_endpoints(ring: Column) -> tuple[Column, Column]:
    """Return parallel arrays of the start and end positions of a ring's edges."""
    num_edges = F.size(ring) - 1
    return F.slice(ring, 1, num_edges), F.slice(ring, 2, num_edges)


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring, in order."""

    def make_upward_edge(a: Column, b: Column) -> Column:
        ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
        return F.when(ay <= by, named_struct(x1=ax, y1=ay, x2=bx, y2=by)).otherwise(
            named_struct(x1=bx, y1=by, x2=ax, y2=ay)
        )

    return F.zip_with(*_edge_endpoints(ring), make_upward_edge)


def polygon_edges(rings: ColumnOrName) -> Column:
    """Return all edges of an array of rings."""
    return F.flatten(F.transform(rings, ring_edges))


def bounding_box(rings: ColumnOrName) -> Box:
    """Return the bounding box of an array of rings."""
    positions = F.flatten(rings)
    return Box.around(positions["x"], positions["y"])


def ray_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Count the edges crossed by a ray cast east from the point. Returns null if the point lies on an edge."""

    def count_crossings(edge: Edge) -> Column:
        box, is_below_top = edge.box, y < edge.y2
        return (
            F.when((y < box.south) | (y > box.north) | (x > box.east), 0)
            .when(x < box.west, is_below_top.cast("int"))
            .when(
                ~edge.is_in_line_with(x, y),
                (is_below_top & (edge.side_of(x, y) > 0)).cast("int"),
            )
        )

    return F.aggregate(
        edges, F.lit(0), lambda acc, edge: acc + count_crossings(Edge.of(edge))
    )


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Return whether the point is strictly inside the polygon given by ``edges``, excluding boundaries and holes."""
    return is_true(ray_crossings(edges, x, y) % 2 == 1)


def contains(polygons: ColumnOrName, x: Column, y: Column) -> Column:
    """Return whether the point is strictly inside a geometry. Scans every edge; use ``PolygonIndex`` for joins."""
    return F.exists(polygons, lambda rings: contains_point(polygon_edges(rings), x, y))


def _chunk_edges(edges: Column) -> Column:
    """Split n edges into chunks of about sqrt(n), each a ``struct<first, edges, box>``."""
    chunk_size = F.greatest(F.sqrt(F.size(edges)).cast("int"), F.lit(8))

    def make_chunk(start: Column, edge_slice: Column) -> Column:
        box = Box.around(
            F.concat(edge_slice["x1"], edge_slice["x2"]),
            F.concat(edge_slice["y1"], edge_slice["y2"]),
        )
        return named_struct(first=start, edges=edge_slice, box=box.as_struct())

    chunk_starts = F.sequence(F.lit(1), F.size(edges), chunk_size)
    return F.transform(
        chunk_starts,
        lambda start: let(
            F.slice(edges, start, chunk_size),
            lambda edge_slice: make_chunk(start, edge_slice),
        ),
    )


def _edge_chunks_intersect(a: Column, b: Column, num_edges: Column) -> Column:
    """Return whether an edge in chunk ``a`` intersects a later, non-adjacent edge in chunk ``b``."""

    def intersects_later_edge(edge: Column, i: Column) -> Column:
        def intersects(other: Column, j: Column) -> Column:
            index_gap = b["first"] + j - a["first"] - i
            return (
                (index_gap > 1)
                & (index_gap < num_edges - 1)
                & Edge.of(edge).meets(Edge.of(other))
            )

        return F.size(F.filter(b["edges"], intersects)) > 0

    is_candidate_pair = (a["first"] <= b["first"]) & Box.of(a["box"]).meets(
        Box.of(b["box"])
    )
    return is_candidate_pair & (F.size(F.filter(a["edges"], intersects_later_edge)) > 0)


def crosses_itself(ring: Column) -> Column:
    """Return whether any two non-adjacent edges of a ring intersect or touch, ignoring zero-length edges.

    The ring is split into chunks, and edges are compared only between chunks whose bounding boxes intersect.
    """

    def has_self_intersection(edges: Column) -> Column:
        def any_chunks_intersect(chunks: Column) -> Column:
            return F.exists(
                chunks,
                lambda a: F.exists(
                    chunks, lambda b: _edge_chunks_intersect(a, b, F.size(edges))
                ),
            )

        return F.when(
            F.size(edges) > 3, let(_chunk_edges(edges), any_chunks_intersect)
        ).otherwise(False)

    return let(
        F.filter(
            ring_edges(ring), lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"])
        ),
        has_self_intersection,
    )


def ring_area(ring: Column) -> Column:
    """Return the unsigned area of a closed ring, offset by its first position to preserve precision for small rings."""
    base_y = ring[0]["y"]
    trapezoids = F.zip_with(
        *_edge_endpoints(ring),
        lambda a, b: (b["x"] - a["x"]) * ((a["y"] - base_y) + (b["y"] - base_y))
    )
    return F.abs(array_sum(trapezoids)) / 2


def area(polygons: ColumnOrName) -> Column:
    """Return the area of the exterior rings minus the area of the holes."""

    def signed_areas(rings: Column) -> Column:
        return F.transform(
            rings,
            lambda ring, index: F.when(index == 0, 1).otherwise(-1) * ring_area(ring),
        )

    return array_sum(F.flatten(F.transform(polygons, signed_areas)))


def to_wkt(geometry_type: ColumnOrName, polygons: ColumnOrName) -> Column:
    """Serialize a Polygon or MultiPolygon as well-known text (WKT), using the shortest plain decimal notation."""

    def format_coordinate(value: Column) -> Column:
        return F.when(value == 0, "0").otherwise(
            F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT))
        )

    def format_list(items: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(items, ", "), F.lit(")"))

    def format_ring(ring: Column) -> Column:
        return format_list(
            F.transform(
                ring,
                lambda p: F.concat(
                    format_coordinate(p["x"]), F.lit(" "), format_coordinate(p["y"])
                ),
            )
        )

    parts = F.transform(
        polygons, lambda rings: format_list(F.transform(rings, format_ring))
    )
    polygon_wkt = F.concat(F.lit("POLYGON "), parts[0])
    multipolygon_wkt = F.concat(F.lit("MULTIPOLYGON "), format_list(parts))
    return F.when(as_column(geometry_type) == "Polygon", polygon_wkt).otherwise(
        multipolygon_wkt
    )
