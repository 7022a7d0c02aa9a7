"""DuckDB SQL reference queries for the spatial jobs."""

from geomart.functions.sql import (
    point_in_polygon_join,
    edges,
    haversine_metres,
    parse_geometries,
)
from geomart.plans.mart.sql import (
    CLEAN_CRIME,
    FLAT_INCIDENTS,
    INCIDENTS,
    join_neighborhood,
)

_INCIDENTS_IN_FEATURES = f"""
WITH incidents AS ({INCIDENTS})
SELECT * FROM incidents JOIN ({point_in_polygon_join("incidents", "neighborhoods", "feature_id")}) USING (longitude, latitude)"""

_LOCATED_DATED_INCIDENTS = (
    f"SELECT * FROM ({INCIDENTS}) WHERE located AND datetime IS NOT NULL"
)


def _orientation_sql(edge: str, x: str, y: str) -> str:
    return f"sign(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def _area_sql(source: str, key: str) -> str:
    return f"""
    SELECT {key}, sum(IF(ring_no = 0, area, -area)) * 111.195::DOUBLE ** 2
        * cos(radians((min(south) + max(north)) / 2)) AS area_km2
    FROM (SELECT {key}, ring_no, abs(sum((x2 - x1) * (y1 + y2 - 2 * base))) / 2 AS area,
              min(y1) AS south, max(y1) AS north
          FROM (SELECT *, min(y1) OVER (PARTITION BY {key}) AS base FROM ({edges(source, key)}))
          GROUP BY {key}, part, ring_no)
    GROUP BY ALL"""


SHAPE_VALIDITY = f"""
WITH layers AS (
    SELECT 'neighborhoods' AS layer, feature_id AS shape_id, geometry FROM neighborhoods
    UNION ALL SELECT 'parcels', parcel_id, geometry FROM parcels),
sides AS (
    SELECT layer, shape_id, part, ring_no, (COLUMNS('^[xy][12]$')::TEXT::DECIMAL(18, 12) * 1000000000000)::HUGEINT,
        row_number() OVER (PARTITION BY layer, shape_id, part, ring_no ORDER BY n) AS i,
        count(*) OVER (PARTITION BY layer, shape_id, part, ring_no) AS size
    FROM ({edges("layers", "layer, shape_id")}) WHERE x1 != x2 OR y1 != y2),
crossed AS (
    SELECT DISTINCT layer, shape_id, true AS is_crossed
    FROM sides a JOIN sides b USING (layer, shape_id, part, ring_no)
    WHERE b.i > a.i + 1 AND NOT (a.i = 1 AND b.i = b.size)
        AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
        AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
        AND {_orientation_sql("a", "b.x1", "b.y1")} * {_orientation_sql("a", "b.x2", "b.y2")} <= 0
        AND {_orientation_sql("b", "a.x1", "a.y1")} * {_orientation_sql("b", "a.x2", "a.y2")} <= 0)
SELECT layer, shape_id,
    CASE WHEN geometry IS NULL THEN 'missing' WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
         WHEN nested IS NULL THEN 'wrong_type'
         WHEN len(nested) = 0 OR list_min([len(polygon) FOR polygon IN nested]) = 0
             OR list_min([len(ring) FOR ring IN flatten(nested)]) < 4 THEN 'short_ring'
         WHEN polygons IS NULL THEN 'open_ring' WHEN is_crossed THEN 'self_crossing' ELSE 'ok' END AS verdict,
    len(flatten(flatten(nested)))::INT AS positions
FROM ({parse_geometries("layers")}) LEFT JOIN crossed USING (layer, shape_id)"""

INCIDENTS_WITH_PARCELS = f"""
WITH incidents AS ({INCIDENTS})
SELECT incident_type, incident_key, parcel_id, land_use
FROM incidents LEFT JOIN ({point_in_polygon_join("incidents", "parcels", "parcel_id")}) USING (longitude, latitude)"""

LAND_USE_RATES = f"""
WITH plots AS (
    SELECT land_use, min(parcel_id) AS parcel_id, count(*) AS parcels FROM ({parse_geometries("parcels")})
    WHERE parcel_id IN (SELECT shape_id FROM ({SHAPE_VALIDITY}) WHERE layer = 'parcels' AND verdict = 'ok')
    GROUP BY land_use, polygons)
SELECT land.*, count(*) FILTER (incident_type = 'fire') AS fire_incidents,
    count(*) FILTER (incident_type = 'crime') AS crime_incidents,
    IF(area_km2 > 0, count(incident_type) / area_km2, NULL) AS incidents_per_km2
FROM (SELECT land_use, sum(parcels)::BIGINT AS parcels, sum(area_km2) AS area_km2
      FROM plots JOIN ({_area_sql("parcels", "parcel_id")}) USING (parcel_id) GROUP BY ALL) land
LEFT JOIN (FROM ({INCIDENTS_WITH_PARCELS}) SEMI JOIN plots USING (parcel_id)) hits
    ON land.land_use IS NOT DISTINCT FROM hits.land_use
GROUP BY 1, 2, 3"""

OVERLAPPING_FEATURES = f"""
WITH hits AS (SELECT *, count(*) OVER (PARTITION BY feature_id) AS total FROM ({_INCIDENTS_IN_FEATURES}))
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, count(*) AS shared_incidents, a.total AS incidents_a,
    b.total AS incidents_b,
    (a.l_hood IS NOT DISTINCT FROM b.l_hood) AND (a.s_hood IS NOT DISTINCT FROM b.s_hood) AS same_names
FROM hits a JOIN hits b ON a.incident_type = b.incident_type AND a.incident_key IS NOT DISTINCT FROM b.incident_key
WHERE a.feature_id < b.feature_id GROUP BY ALL"""

INCIDENT_DENSITIES = f"""
WITH areas AS ({_area_sql("neighborhoods", "feature_id")})
SELECT feature_id, n.l_hood AS district, n.s_hood AS neighborhood, area_km2,
    count(*) FILTER (incident_type = 'fire') AS fire_incidents,
    count(*) FILTER (incident_type = 'crime') AS crime_incidents,
    IF(area_km2 > 0, count(incident_type) / area_km2, NULL) AS incidents_per_km2
FROM areas JOIN neighborhoods n USING (feature_id) LEFT JOIN ({_INCIDENTS_IN_FEATURES}) USING (feature_id)
GROUP BY 1, 2, 3, 4"""

# The hash is not computed here: name pairs are assumed to share an id if and only if their concatenations are equal.
JOINED_NAME_COLLISIONS = f"""
SELECT *, count(*) OVER (PARTITION BY joined_name) AS sharing_pairs,
    sum(incidents) OVER (PARTITION BY joined_name)::BIGINT AS merged_incidents
FROM (
    SELECT l_hood AS district, s_hood AS neighborhood, l_hood || s_hood AS joined_name,
        count(DISTINCT feature_id) AS features, count(incident_type) AS incidents
    FROM neighborhoods LEFT JOIN ({FLAT_INCIDENTS}) USING (feature_id) GROUP BY l_hood, s_hood)"""

BEAT_CROSSWALK = f"""
SELECT *, reports / sum(reports) OVER (PARTITION BY beat) AS share_of_beat,
    reports / sum(reports) OVER (PARTITION BY district, neighborhood) AS share_of_neighborhood,
    row_number() OVER (
        PARTITION BY beat ORDER BY reports DESC, district NULLS FIRST, neighborhood NULLS FIRST) = 1 AS is_main
FROM (SELECT beat, district, neighborhood, count(*) AS reports FROM ({join_neighborhood(CLEAN_CRIME)})
      WHERE beat IS NOT NULL AND feature_id IS NOT NULL GROUP BY ALL)"""

HEAT_MAP = f"""
WITH cells AS (
    SELECT incident_type, cells_per_degree, floor(longitude * cells_per_degree)::BIGINT AS x,
        floor(latitude * cells_per_degree)::BIGINT AS y, unnest(range(9)) AS step
    FROM (SELECT *, unnest([50, 200, 800]) AS cells_per_degree FROM ({INCIDENTS}) WHERE located))
SELECT incident_type, cells_per_degree, x + step // 3 - 1 AS cell_x, y + step % 3 - 1 AS cell_y,
    count(*) FILTER (step = 4) AS incidents, sum([1, 2, 1, 2, 4, 2, 1, 2, 1][step + 1]) / 16 AS heat
FROM cells GROUP BY ALL"""

HOT_SPOT_CELLS = f"""
WITH RECURSIVE counts AS (
    SELECT floor(longitude * 200)::BIGINT AS x, floor(latitude * 200)::BIGINT AS y, count(*) AS n
    FROM ({INCIDENTS}) WHERE located GROUP BY ALL),
dense AS MATERIALIZED (SELECT * FROM counts WHERE n >= 2 * (SELECT avg(n) FROM counts)),
reach AS (
    SELECT x AS cell_x, y AS cell_y, n AS incidents, x, y, n FROM dense
    UNION
    SELECT cell_x, cell_y, incidents, d.x, d.y, d.n
    FROM reach r JOIN dense d ON d.x BETWEEN r.x - 1 AND r.x + 1 AND d.y BETWEEN r.y - 1 AND r.y + 1)
SELECT cell_x, cell_y, incidents, min([x, y])[1] AS region_x, min([x, y])[2] AS region_y,
    count(*) AS region_cells, sum(n)::BIGINT AS region_incidents
FROM reach GROUP BY cell_x, cell_y, incidents"""

CRIMES_NEAR_CALLS = f"""
WITH dated AS ({_LOCATED_DATED_INCIDENTS}),
matches AS (
    SELECT f.incident_key, count(*) OVER (PARTITION BY f.incident_key) AS crimes, c.incident_key AS closest_report,
        (epoch_us(c.datetime) - epoch_us(f.datetime)) / 1e6 AS gap_seconds
    FROM dated f JOIN dated c ON c.datetime BETWEEN f.datetime - INTERVAL 30 MINUTE AND f.datetime + INTERVAL 30 MINUTE
    WHERE f.incident_type = 'fire' AND c.incident_type = 'crime' AND {haversine_metres("f", "c")} <= 200
    QUALIFY row_number() OVER (
        PARTITION BY f.incident_key ORDER BY abs(gap_seconds), gap_seconds, c.incident_key NULLS FIRST) = 1)
SELECT f.incident_key AS incident_number, coalesce(crimes, 0) AS crimes, closest_report, gap_seconds
FROM dated f LEFT JOIN matches m ON f.incident_key IS NOT DISTINCT FROM m.incident_key WHERE incident_type = 'fire'"""

NEAR_REPEATS = f"""
WITH crimes AS ({_LOCATED_DATED_INCIDENTS} AND incident_type = 'crime' AND category IS NOT NULL),
priors AS (
    SELECT c.incident_key, p.incident_key AS prior_report, p.datetime AS prior_datetime,
        p.longitude = c.longitude AND p.latitude = c.latitude AS same_point
    FROM crimes c JOIN crimes p USING (category)
    WHERE p.datetime < c.datetime AND p.datetime >= c.datetime - INTERVAL 14 DAY AND {haversine_metres("c", "p")} <= 200
    QUALIFY row_number() OVER (PARTITION BY c.incident_key ORDER BY p.datetime DESC, p.incident_key NULLS FIRST) = 1)
SELECT c.incident_key AS report_number, category, prior_datetime IS NOT NULL AS is_repeat, prior_report,
    prior_datetime, same_point
FROM crimes c LEFT JOIN priors p ON c.incident_key IS NOT DISTINCT FROM p.incident_key"""

CALL_CLUSTERS = f"""
WITH RECURSIVE calls AS MATERIALIZED ({_LOCATED_DATED_INCIDENTS} AND incident_type = 'fire' AND incident_key IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.incident_key AS source, b.incident_key AS target, b.datetime
    FROM calls a JOIN calls b ON b.datetime BETWEEN a.datetime - INTERVAL 10 MINUTE AND a.datetime + INTERVAL 10 MINUTE
    WHERE {haversine_metres("a", "b")} <= 100),
reach AS (
    SELECT * FROM links
    UNION SELECT reach.source, links.target, links.datetime FROM reach JOIN links ON reach.target = links.source)
SELECT source AS incident_number, min(target) AS group_key, count(*) AS group_size, min(datetime) AS group_start,
    max(datetime) AS group_end
FROM reach GROUP BY ALL"""
