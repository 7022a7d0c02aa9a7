"""Unoptimized DuckDB SQL helpers for parsing and geometry, shared by the jobs' ``sql`` modules."""

_WHITESPACE_PATTERN = r"[\s\v]*"
_TIMESTAMP_PATTERN = r"\d{4}(-\d\d(-\d\d([T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?)?)?"
_TIMESTAMP_MICROS_PATTERN = r"\d{4}(-\d\d(-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?)?)?"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_FLOAT_PATTERN = r"[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?|(?i:nan|inf|infinity))"

HAS_VALID_COORDINATES = """coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    AND NOT (longitude = 0 AND latitude = 0), false)"""


def parse_timestamp(text: str) -> str:
    prefix = f"regexp_extract({text}, '{_TIMESTAMP_MICROS_PATTERN}')"
    return f"""CASE WHEN regexp_full_match({text}, '{_WHITESPACE_PATTERN}{_TIMESTAMP_PATTERN}{_WHITESPACE_PATTERN}')
        THEN try_cast({prefix} || substr('0000-01-01 00:00:00', length({prefix}) + 1) AS TIMESTAMP) END"""


def parse_coordinate(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_WHITESPACE_PATTERN}{_DECIMAL_PATTERN}{_WHITESPACE_PATTERN}')
        THEN try_cast(regexp_extract({text}, '{_DECIMAL_PATTERN}') AS DECIMAL(25, 20)) END"""


def is_number(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{_WHITESPACE_PATTERN}{_FLOAT_PATTERN}{_WHITESPACE_PATTERN}'), false)"


def address_key(address: str) -> str:
    return (
        rf"nullif(trim(regexp_replace(upper({address}), '[\s\v]+', ' ', 'g'), ' '), '')"
    )


def haversine_metres(a: str, b: str) -> str:
    """Build the SQL expression for the haversine distance between the rows aliased ``a`` and ``b``."""
    return f"""2 * 6371000 * asin(sqrt(least(1, sin(radians(({a}.latitude - {b}.latitude)::DOUBLE) / 2) ** 2
        + cos(radians({a}.latitude::DOUBLE)) * cos(radians({b}.latitude::DOUBLE))
        * sin(radians(({a}.longitude - {b}.longitude)::DOUBLE) / 2) ** 2)))"""


def parse_geometries(source: str) -> str:
    """Build a query that adds ``geometry_type``, ``nested`` coordinates and, if valid, ``polygons`` to ``source``."""
    return f"""
    SELECT *, CASE WHEN list_min([len(polygon) FOR polygon IN nested]) > 0
                    AND list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(nested)])
              THEN nested END AS polygons
    FROM (
        SELECT *, CASE WHEN NOT list_contains(
            [p IS NULL OR p[1] IS NULL OR p[2] IS NULL FOR p IN flatten(flatten(numbers))], true)
            AND list_count(numbers) = len(numbers) AND list_count(flatten(numbers)) = len(flatten(numbers))
            THEN numbers END AS nested
        FROM (
            SELECT *, document->>'type' AS geometry_type, CASE document->>'type'
                WHEN 'Polygon' THEN [try_cast(document->'coordinates' AS DOUBLE[][][])]
                WHEN 'MultiPolygon' THEN try_cast(document->'coordinates' AS DOUBLE[][][][]) END AS numbers
            FROM (SELECT *, try_cast(geometry AS JSON) AS document FROM {source})))"""


def edges(source: str, key: str) -> str:
    """Build a query for every edge of the valid geometries in ``source``, with its polygon, ring and edge index."""
    return f"""
    SELECT {key}, part, ring_no, n, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT {key}, part, ring_no, unnest(range(len(ring) - 1)) AS n, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (
            SELECT {key}, part, unnest(range(len(polygon))) AS ring_no, unnest(polygon) AS ring
            FROM (SELECT {key}, unnest(range(len(polygons))) AS part, unnest(polygons) AS polygon
                  FROM ({parse_geometries(source)}))))"""


def classify_point_locations(points: str, source: str, key: str) -> str:
    """Build a query flagging distinct ``points`` as ``inside`` or ``on_border`` per geometry at their latitude."""
    return f"""
    SELECT longitude, latitude, {key}, bool_or(is_odd AND NOT is_on) AS inside, bool_or(is_on) AS on_border
    FROM (
        SELECT longitude, latitude, {key},
            bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)) AS is_on,
            count_if((y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS is_odd
        FROM (SELECT DISTINCT longitude, latitude, longitude::TEXT::DOUBLE AS x, latitude::TEXT::DOUBLE AS y
              FROM {points})
        JOIN ({edges(source, key)}) ON y >= least(y1, y2) AND y <= greatest(y1, y2)
        GROUP BY longitude, latitude, {key}, part)
    GROUP BY ALL"""


def point_in_polygon_join(points: str, source: str, key: str) -> str:
    """Build a query that joins distinct ``points`` to each ``source`` row whose geometry contains them."""
    return f"""
    SELECT longitude, latitude, s.* EXCLUDE (geometry)
    FROM ({classify_point_locations(points, source, key)}) JOIN {source} s USING ({key}) WHERE inside"""


_POSITION_WKT = (
    r"array_to_string([regexp_replace(v::TEXT, '\.0$', '') FOR v IN p[:2]], ' ')"
)
_RING_WKT = f"'(' || array_to_string([{_POSITION_WKT} FOR p IN ring], ', ') || ')'"
_POLYGON_WKT = f"'(' || array_to_string([{_RING_WKT} FOR ring IN polygon], ', ') || ')'"
_BODY_WKT = f"array_to_string([{_POLYGON_WKT} FOR polygon IN polygons], ', ')"

GEOMETRY_WKT = f"""CASE WHEN polygons IS NULL THEN NULL
    WHEN geometry_type = 'Polygon' THEN 'POLYGON ' || {_BODY_WKT} ELSE 'MULTIPOLYGON (' || {_BODY_WKT} || ')' END"""
