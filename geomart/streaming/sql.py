"""DuckDB SQL for the expected contents of the streaming tables after all input has been processed."""

from geomart.functions.sql import haversine_metres
from geomart.plans.ingest.sql import FIRE_CSV_ROWS
from geomart.plans.mart.sql import (
    FLAT_INCIDENTS,
    RECORDS,
    join_neighborhood,
    standardize_crime,
)

_NUMBERED_CALLS = f"""
SELECT * FROM ({RECORDS}) WHERE incident_type = 'fire' AND incident_key IS NOT NULL AND datetime IS NOT NULL"""

LOADED_FILES = f"""
SELECT file_name, count(*) AS row_count, count(DISTINCT incident_number) AS calls,
    count(*) - count(datetime) AS undated, count(*) - count(longitude + latitude) AS unplaced,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM ({FIRE_CSV_ROWS}) GROUP BY ALL"""

TAGGED_RECORDS = f"""
SELECT DISTINCT incident_type, record_id, incident_key, category, datetime, longitude, latitude, feature_id,
    district, neighborhood
FROM ({join_neighborhood(RECORDS)})"""

CURRENT_REPORTS = f"""
SELECT report_number, record_id, offense_id, offense, datetime, report_datetime, beat, address, longitude, latitude,
    min(landed_at) OVER report AS first_landed_at, max(landed_at) OVER report AS last_landed_at
FROM ({standardize_crime("crime_reports")}) WINDOW report AS (PARTITION BY report_number)
QUALIFY row_number() OVER (report ORDER BY record_id DESC) = 1"""

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', datetime) AS hour_start, district, count(DISTINCT incident_key) AS calls
FROM ({join_neighborhood(_NUMBERED_CALLS)}) WHERE landed_at <= datetime + INTERVAL 24 HOUR GROUP BY ALL"""

DAILY_TOTALS = f"""
SELECT incident_type, datetime::DATE AS incident_date, district, count(*) AS incidents
FROM ({FLAT_INCIDENTS}) GROUP BY ALL"""

ADDRESS_EPISODES = f"""
SELECT address_key, min(datetime) AS episode_start, max(datetime) AS episode_end, count(DISTINCT incident_key) AS calls
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY address_key ORDER BY datetime) AS episode
    FROM (
        SELECT *, datetime > lag(datetime) OVER (PARTITION BY address_key ORDER BY datetime) + INTERVAL 1 HOUR AS opens
        FROM ({_NUMBERED_CALLS}) WHERE address_key IS NOT NULL))
GROUP BY address_key, episode HAVING calls >= 2"""

SCENE_MATCHES = f"""
WITH fresh AS (
    SELECT * FROM ({RECORDS}) WHERE incident_key IS NOT NULL AND located AND landed_at <= datetime + INTERVAL 7 DAY)
SELECT f.record_id, f.incident_key AS incident_number, count(DISTINCT c.incident_key) AS reports,
    min(c.incident_key) AS first_report
FROM fresh f JOIN fresh c ON c.datetime BETWEEN f.datetime - INTERVAL 30 MINUTE AND f.datetime + INTERVAL 30 MINUTE
WHERE f.incident_type = 'fire' AND c.incident_type = 'crime' AND {haversine_metres("f", "c")} <= 200 GROUP BY ALL"""
