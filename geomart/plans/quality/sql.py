"""DuckDB SQL reference queries for the data quality jobs."""

from geomart.feeds import CRIME, FEEDS
from geomart.functions.sql import (
    parse_coordinate,
    edges,
    is_number,
    classify_point_locations,
    parse_timestamp,
)
from geomart.plans.mart.sql import (
    CLEAN_FIRE,
    FACTS,
    FLAT_INCIDENTS,
    INCIDENTS,
    RECORDS,
    join_neighborhood,
    repair_shifted_rows,
)
from geomart.schemas import RAW_TABLES, TEXT

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        count(*) FILTER (regexp_full_match({name}::TEXT, ' *')) AS blank_count,
        {f"max(length({name}))" if RAW_TABLES[feed.table][name].dataType == TEXT else "NULL"}::INT AS max_length,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {feed.table} GROUP BY {name})) AS top_count
    FROM {feed.table}""" for feed in FEEDS for name in feed.schema.names)

DUPLICATE_KEYS = f"""
SELECT incident_type, incident_key, count(*) AS feed_rows, count(DISTINCT record_id) AS records,
    max(record_id) AS kept_record_id, count(DISTINCT category) AS categories, count(DISTINCT datetime) AS times,
    count(DISTINCT longitude || ' ' || latitude) AS points, categories > 1 OR times > 1 OR points > 1 AS conflicting
FROM ({RECORDS}) GROUP BY incident_type, incident_key HAVING count(*) > 1"""

ROW_COUNT_RECONCILIATION = f"""
SELECT * FROM (
    SELECT incident_type, count(*) AS feed_rows, count(DISTINCT record_id) AS records,
        count(DISTINCT record_id) FILTER (incident_key IS NULL) AS null_key_records
    FROM ({RECORDS}) GROUP BY ALL)
JOIN (
    SELECT incident_type, count(*) AS incidents, count(*) - count(datetime) AS undated,
        count(*) FILTER (feature_count = 0) AS untagged, count(*) FILTER (feature_count > 1) AS multi_tagged,
        sum(greatest(feature_count, 1))::BIGINT AS incident_rows
    FROM ({FLAT_INCIDENTS}) GROUP BY ALL) USING (incident_type)
JOIN (
    SELECT incident_type, count(*) AS fact_rows, count(*) - count(district) AS fact_rows_without_neighborhood
    FROM ({FACTS}) GROUP BY ALL) USING (incident_type)"""

RULE_VIOLATIONS = f"""
WITH typed AS (
    SELECT *, {parse_timestamp("offense_start_datetime")} AS began, {parse_timestamp("offense_end_datetime")} AS ended,
        {parse_timestamp("report_datetime")} AS reported, {parse_coordinate("longitude")} AS x, {parse_coordinate("latitude")} AS y
    FROM ({repair_shifted_rows("(SELECT DISTINCT * FROM crime_reports)")}))
SELECT * FROM (
    SELECT record_id, unnest([
        IF(report_number IS NULL OR regexp_full_match(report_number, ' *'), 'no_key', NULL),
        IF(began IS NULL, 'bad_start', NULL),
        IF((report_datetime IS NOT NULL AND reported IS NULL) OR (offense_end_datetime IS NOT NULL AND ended IS NULL),
           'bad_time', NULL),
        IF((longitude IS NOT NULL AND x IS NULL) OR (latitude IS NOT NULL AND y IS NULL), 'bad_coordinate', NULL),
        IF(ended < began OR reported < began, 'time_order', NULL),
        IF(group_a_b != 'A' AND group_a_b != 'B', 'bad_group', NULL)]) AS reason, report_number
    FROM typed)
WHERE reason IS NOT NULL"""

_SHIFTED_COLUMNS = CRIME.schema.names[3:]

RESIDUAL_SHIFTS = f"""
SELECT DISTINCT record_id, {", ".join(CRIME.schema.names[:3])},
    {", ".join(f"c.{source} AS {name}" for name, source in zip(_SHIFTED_COLUMNS, _SHIFTED_COLUMNS[1:] + _SHIFTED_COLUMNS[:1]))}
FROM crime_reports c WHERE c.crime_against_category IN ('A', 'B') AND NOT {is_number("c.offense_end_datetime")}"""

OFFENSE_BRIDGE = f"""
SELECT *, count(*) OVER report AS report_offenses, 1 / count(*) OVER report AS weight,
    record_id = max(record_id) OVER report AS in_mart
FROM (
    SELECT report_number, offense_id, record_id, crime_against_category, offense_parent_group, offense, offense_code
    FROM ({repair_shifted_rows("crime_reports")}) WHERE report_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_number, offense_id ORDER BY record_id DESC) = 1)
WINDOW report AS (PARTITION BY report_number)"""

HIERARCHY_CONFLICTS = f"""
WITH leftovers AS ({RESIDUAL_SHIFTS}),
newest AS (
    FROM (FROM ({repair_shifted_rows("crime_reports")}) ANTI JOIN leftovers USING (record_id) UNION ALL BY NAME FROM leftovers)
    WHERE report_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_number, offense_id ORDER BY record_id DESC) = 1)
SELECT *, first(parent) OVER by_count AS usual_parent, first(offenses) OVER by_count AS usual_offenses
FROM (
    SELECT *, count(*) AS offenses
    FROM (SELECT unnest(['offense_parent_group', 'offense', 'offense_code', 'sector', 'beat']) AS column_name,
              unnest([offense_parent_group, offense, offense_code, sector, beat]) AS value,
              unnest([crime_against_category, offense_parent_group, offense, precinct, sector]) AS parent
          FROM newest)
    WHERE value IS NOT NULL AND parent IS NOT NULL GROUP BY ALL)
WINDOW by_count AS (PARTITION BY column_name, value ORDER BY offenses DESC, parent) QUALIFY parent != usual_parent"""

_WKT_POINT_PATTERN = (
    r"^POINT \((-?\d{1,3}(?:\.\d{1,20})?) (-?\d{1,3}(?:\.\d{1,20})?)\)$"
)

LOCATION_CHECKS = f"""
SELECT incident_number,
    CASE WHEN x IS NULL THEN 'no_text' WHEN x = longitude AND y = latitude THEN 'agrees'
         WHEN longitude IS NULL OR latitude IS NULL OR (longitude = 0 AND latitude = 0) THEN 'recovered'
         WHEN x = latitude AND y = longitude THEN 'swapped' ELSE 'differs' END AS verdict,
    IF(verdict IN ('recovered', 'swapped'), x, longitude) AS best_longitude,
    IF(verdict IN ('recovered', 'swapped'), y, latitude) AS best_latitude
FROM (SELECT *, try_cast(regexp_extract(report_location, '{_WKT_POINT_PATTERN}', 1) AS DECIMAL(25, 20)) AS x,
          try_cast(regexp_extract(report_location, '{_WKT_POINT_PATTERN}', 2) AS DECIMAL(25, 20)) AS y
      FROM ({CLEAN_FIRE}))"""

UNTAGGED_REASONS = f"""
WITH untagged AS (SELECT * FROM ({FLAT_INCIDENTS}) WHERE feature_count = 0),
mirrored AS (SELECT latitude AS longitude, longitude AS latitude FROM untagged),
borders AS (FROM ({classify_point_locations("untagged", "neighborhoods", "feature_id")}) WHERE on_border),
swaps AS (FROM ({classify_point_locations("mirrored", "neighborhoods", "feature_id")}) WHERE inside)
SELECT incident_type, incident_key, longitude, latitude,
    CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'no_coordinates'
         WHEN longitude = 0 AND latitude = 0 THEN 'zero_point'
         WHEN EXISTS (FROM borders b WHERE b.longitude = u.longitude AND b.latitude = u.latitude) THEN 'on_border'
         WHEN EXISTS (FROM swaps s WHERE s.longitude = u.latitude AND s.latitude = u.longitude) THEN 'swapped'
         ELSE 'outside' END AS reason
FROM untagged u"""

NEAREST_FEATURES = f"""
WITH strays AS (SELECT * FROM ({FLAT_INCIDENTS}) WHERE located AND feature_count = 0),
offsets AS (
    SELECT longitude, latitude, feature_id, (x1 - x) * 111195 * cos(radians(y)) AS ax, (y1 - y) * 111195 AS ay,
        (x2 - x1) * 111195 * cos(radians(y)) AS dx, (y2 - y1) * 111195 AS dy,
        IF(dx = 0 AND dy = 0, 0, greatest(0, least(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))) AS t
    FROM (SELECT DISTINCT longitude, latitude, longitude::TEXT::DOUBLE AS x, latitude::TEXT::DOUBLE AS y FROM strays)
    JOIN ({edges("neighborhoods", "feature_id")}) ON y >= least(y1, y2) - 0.01 AND y <= greatest(y1, y2) + 0.01),
nearest AS (
    SELECT longitude, latitude, min(feature_id) AS feature_id, IF(shortest < 0.001, 0, shortest) AS distance_m
    FROM (SELECT *, sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2) AS distance,
              min(distance) OVER (PARTITION BY longitude, latitude) AS shortest FROM offsets)
    WHERE shortest <= 500 AND distance <= shortest + 0.001 GROUP BY ALL)
SELECT incident_type, incident_key, n.feature_id, l_hood AS district, s_hood AS neighborhood, distance_m
FROM strays LEFT JOIN nearest USING (longitude, latitude)
LEFT JOIN neighborhoods n ON n.feature_id = nearest.feature_id"""

_IMPUTED_INCIDENTS = f"""
WITH incidents AS ({INCIDENTS}),
usual AS (
    SELECT *, sum(agreeing) OVER (PARTITION BY incident_type, address_key) AS everyone
    FROM (SELECT incident_type, address_key, longitude, latitude, count(*) AS agreeing
          FROM incidents WHERE located GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY incident_type, address_key ORDER BY agreeing DESC, longitude, latitude) = 1)
SELECT incident_type, incident_key, usual.longitude, usual.latitude, coalesce(everyone, 0)::BIGINT AS donors,
    coalesce(agreeing, 0) AS agreeing_donors
FROM incidents LEFT JOIN usual USING (incident_type, address_key) WHERE NOT located"""

IMPUTED_COORDINATES = f"SELECT * EXCLUDE (feature_count, feature_id) FROM ({join_neighborhood(_IMPUTED_INCIDENTS)})"
