"""DuckDB SQL reference queries for the load jobs."""

from geomart.functions.sql import point_in_polygon_join
from geomart.plans.ingest.sql import REVISED_MAP
from geomart.plans.mart.sql import INCIDENTS, RECORDS, join_neighborhood, latest_records

_LOAD_NUMBER = "CASE WHEN landed_at < '2024-11-01' THEN 1 WHEN landed_at < '2024-12-01' THEN 2 ELSE 3 END"

_FIRST_LOADS = f"SELECT incident_type, incident_key, min({_LOAD_NUMBER}) AS first_load FROM ({RECORDS}) GROUP BY ALL"

SAVE_MODE_OUTCOMES = f"""
WITH saved AS (
    SELECT *, ['append', 'ignore', 'error'] AS modes FROM ({latest_records(f"{_LOAD_NUMBER} = 1")})
    UNION ALL SELECT *, ['append', 'overwrite'] FROM ({latest_records(f"{_LOAD_NUMBER} > 1")})),
trials AS (
    SELECT save_mode, unnest(['fire', 'crime']) AS table_name
    FROM (SELECT unnest(['overwrite', 'append', 'ignore', 'error']) AS save_mode))
SELECT save_mode, table_name, save_mode = 'error' AS refused, count(record_id) AS row_count,
    count(DISTINCT incident_key) AS key_count, max(datetime) AS last_datetime
FROM trials LEFT JOIN saved ON incident_type = table_name AND list_contains(modes, save_mode) GROUP BY ALL"""

CALLS_AS_FIRST_LOADED = f"""
SELECT incident_number, record_id, {_LOAD_NUMBER} AS load_no, type AS fire_type, datetime, address, longitude, latitude
FROM fire_calls QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY load_no, record_id DESC) = 1"""

MERGED_INCIDENTS = f"""
SELECT s.incident_type, s.incident_key, record_id, category, datetime, address, longitude, latitude, district,
    neighborhood, first_load, {_LOAD_NUMBER} AS last_load
FROM ({join_neighborhood(latest_records())}) s
JOIN ({_FIRST_LOADS}) f ON s.incident_type = f.incident_type AND s.incident_key IS NOT DISTINCT FROM f.incident_key"""

BACKFILLED_COUNTS = f"""
WITH counts AS (
    SELECT load_no, date_trunc('month', datetime)::DATE AS month_start, type AS fire_type, count(*) AS calls
    FROM (SELECT * FROM (SELECT *, unnest(range({_LOAD_NUMBER}, 4)) AS load_no FROM fire_calls)
          QUALIFY row_number() OVER (PARTITION BY load_no, incident_number ORDER BY record_id DESC) = 1)
    GROUP BY ALL),
earlier AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM counts WHERE load_no < 3),
changes AS (
    SELECT month_start, max(load_no)::INT AS last_load
    FROM ((FROM counts EXCEPT FROM earlier) UNION ALL (FROM earlier EXCEPT FROM counts)) GROUP BY ALL)
SELECT c.month_start, fire_type, calls, last_load
FROM counts c JOIN changes ON c.month_start IS NOT DISTINCT FROM changes.month_start WHERE load_no = 3"""

INCIDENT_REGISTRY = f"""
SELECT incident_type, incident_key,
    row_number() OVER (ORDER BY first_load, incident_type, incident_key NULLS FIRST) AS incident_id, first_load
FROM ({_FIRST_LOADS})"""

_DIFFERENCES = ", ".join(
    f"IF(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in (
        "address",
        "category",
        "datetime",
        "feature_id",
        "latitude",
        "longitude",
    )
)

CHANGED_INCIDENTS = f"""
SELECT b.incident_type, b.incident_key, IF(a.record_id IS NULL, 'added', 'changed') AS change_kind,
    IF(a.record_id IS NULL, NULL, concat_ws(',', {_DIFFERENCES})) AS changed_columns,
    a.neighborhood AS old_neighborhood, b.neighborhood AS new_neighborhood
FROM ({join_neighborhood(latest_records())}) b
LEFT JOIN ({join_neighborhood(latest_records(f"{_LOAD_NUMBER} = 1"))}) a
    ON a.incident_type = b.incident_type AND a.incident_key IS NOT DISTINCT FROM b.incident_key
WHERE changed_columns IS DISTINCT FROM ''"""

CALL_VERSIONS = """
WITH records AS (
    SELECT DISTINCT *, to_json(row(address, type, datetime, latitude::TEXT, longitude::TEXT, report_location)) AS state
    FROM fire_calls WHERE incident_number IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY incident_number ORDER BY record_id)::INT AS version_no
    FROM (SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY incident_number ORDER BY record_id) AS opens
          FROM records))
SELECT incident_number, version_no, min(record_id) AS from_record_id,
    lead(min(record_id)) OVER (PARTITION BY incident_number ORDER BY version_no) AS to_record_id,
    to_record_id IS NULL AS is_current, count(*) AS records, min(landed_at) AS first_landed_at,
    address, type AS fire_type, datetime, latitude, longitude, report_location
FROM numbered GROUP BY incident_number, version_no, address, type, datetime, latitude, longitude, report_location"""


def _neighborhood_tags_sql(features: str) -> str:
    return f"""
    SELECT incident_type, incident_key, l_hood AS district, s_hood AS neighborhood
    FROM incidents JOIN ({point_in_polygon_join("incidents", features, "feature_id")}) USING (longitude, latitude)"""


RETAGGED_INCIDENTS = f"""
WITH incidents AS ({INCIDENTS}), before AS ({_neighborhood_tags_sql("neighborhoods")}), after AS ({_neighborhood_tags_sql(f"({REVISED_MAP})")})
SELECT *, 'lost' AS change_kind FROM (FROM before EXCEPT FROM after)
UNION ALL SELECT *, 'gained' FROM (FROM after EXCEPT FROM before)"""
