"""DuckDB SQL reference queries for the mart jobs. Opaque surrogate keys are omitted."""

from geomart.feeds import CRIME, FIRE, Feed
from geomart.functions import sql
from geomart.plans.ingest import sql as ingest
from geomart.schemas import CRIME_DETAILS, FIRE_DETAILS, INCIDENT, STAR_SCHEMA

_SHIFTED_COLUMNS = CRIME.schema.names[3:]


def repair_shifted_rows(relation: str) -> str:
    replacements = (
        f"IF(repaired, {source}, {name}) AS {name}"
        for name, source in zip(
            _SHIFTED_COLUMNS, _SHIFTED_COLUMNS[1:] + _SHIFTED_COLUMNS[:1]
        )
    )
    return f"""
    SELECT * REPLACE ({", ".join(replacements)})
    FROM (SELECT *, {sql.is_number("offense_end_datetime")} AS repaired FROM {relation})"""


def standardize_fire(relation: str) -> str:
    return (
        f"SELECT * RENAME (type AS fire_type), 'fire' AS incident_type FROM {relation}"
    )


def standardize_crime(relation: str) -> str:
    timestamp_exprs = (
        f"{sql.parse_timestamp(name)} AS {name}"
        for name in ("datetime", "report_datetime", "offense_end_datetime")
    )
    coordinate_exprs = (
        f"{sql.parse_coordinate(name)} AS {name}" for name in ("longitude", "latitude")
    )
    return f"""
    SELECT * EXCLUDE (repaired) REPLACE ({", ".join([*timestamp_exprs, *coordinate_exprs])}), 'crime' AS incident_type
    FROM (SELECT * RENAME (offense_start_datetime AS datetime, _100_block_address AS address)
          FROM ({repair_shifted_rows(relation)}))"""


def _deduplicate_by_record_id(feed: Feed) -> str:
    return f"""(SELECT * EXCLUDE (record_id, landed_at) FROM {feed.table}
        QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY record_id DESC) = 1)"""


def _deduplicate_by_values(feed: Feed, query: str) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in feed.schema.names)
    return f"""(SELECT {", ".join(feed.schema.names)} FROM ({query})
        QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY {order_by}) = 1)"""


REPAIRED_CRIME_ROWS = (
    f"SELECT * EXCLUDE (landed_at) FROM ({repair_shifted_rows('crime_reports')})"
)
CLEAN_FIRE = standardize_fire(_deduplicate_by_record_id(FIRE))
CLEAN_CRIME = standardize_crime(_deduplicate_by_record_id(CRIME))

RECORDS = f"""
SELECT incident_type, coalesce(incident_number, report_number) AS incident_key, record_id, landed_at,
    coalesce(fire_type, offense_parent_group) AS category, datetime, address,
    {sql.address_key("address")} AS address_key, longitude, latitude, {sql.HAS_VALID_COORDINATES} AS located
FROM (({standardize_fire("fire_calls")}) UNION ALL BY NAME ({standardize_crime("crime_reports")}))"""


def latest_records(condition: str = "true") -> str:
    return f"""
    SELECT * FROM ({RECORDS}) WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY incident_type, incident_key ORDER BY record_id DESC) = 1"""


def join_neighborhood(query: str) -> str:
    return f"""
    WITH points AS ({query})
    SELECT points.*, coalesce(hits, 0)::INT AS feature_count, feature_id, l_hood AS district, s_hood AS neighborhood
    FROM points
    LEFT JOIN (SELECT longitude, latitude, count(*) AS hits, min(feature_id) AS feature_id
               FROM ({sql.point_in_polygon_join("points", "neighborhoods", "feature_id")}) GROUP BY ALL)
        USING (longitude, latitude)
    LEFT JOIN neighborhoods USING (feature_id)"""


INCIDENTS = f"SELECT * EXCLUDE (record_id, landed_at) FROM ({latest_records()})"
FLAT_INCIDENTS = join_neighborhood(INCIDENTS)

CALLS_WITH_FEATURES = f"""
SELECT record_id, longitude, latitude, feature_id, l_hood AS district, s_hood AS neighborhood
FROM fire_calls LEFT JOIN ({sql.point_in_polygon_join("fire_calls", "neighborhoods", "feature_id")}) USING (longitude, latitude)"""


def _tagged_incidents_sql(fire_query: str, crime_query: str, features: str) -> str:
    return f"""
    WITH united AS (({fire_query}) UNION ALL BY NAME ({crime_query}))
    SELECT {", ".join(INCIDENT.names)}, feature_id, l_hood AS district, s_hood AS neighborhood
    FROM united LEFT JOIN ({sql.point_in_polygon_join("united", features, "feature_id")}) USING (longitude, latitude)"""


def _facts_sql(tagged_query: str) -> str:
    return f"""
    WITH tagged AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({tagged_query}))
    SELECT t.row_id, t.incident_type, t.datetime, IF(t.neighborhood IS NULL, NULL, t.district) AS district,
        IF(t.district IS NULL, NULL, t.neighborhood) AS neighborhood, c.report_number, c.offense,
        c.offense_parent_group, f.incident_number, f.fire_type, t.address, t.longitude, t.latitude
    FROM tagged t
    LEFT JOIN tagged c ON t.report_number = c.report_number
    LEFT JOIN tagged f ON t.incident_number = f.incident_number"""


def _facts_from_files_sql(fire_query: str, crime_query: str, features: str) -> str:
    return _facts_sql(
        _tagged_incidents_sql(
            standardize_fire(_deduplicate_by_values(FIRE, fire_query)),
            standardize_crime(_deduplicate_by_values(CRIME, crime_query)),
            features,
        )
    )


TAGGED_INCIDENTS = _tagged_incidents_sql(CLEAN_FIRE, CLEAN_CRIME, "neighborhoods")
FACTS = _facts_sql(TAGGED_INCIDENTS)
FACT_ROWS = f"SELECT * EXCLUDE (row_id, offense_parent_group) FROM ({FACTS})"
FACT_ROWS_FROM_FILES = f"""
SELECT * EXCLUDE (row_id, offense_parent_group)
FROM ({_facts_from_files_sql(ingest.FIRE_CSV_ROWS, ingest.CRIME_CSV_ROWS, f"({ingest.REVISED_MAP})")})"""

_DATE_ID = "coalesce(epoch_us(datetime), 9223372036854775807) AS date_id"

FACT_DATES_AND_PLACES = f"""
SELECT {_DATE_ID}, IF(incident_type = 'fire', 1, 2)::BIGINT AS incident_type_id, address, longitude, latitude
FROM ({FACTS})"""

CRIME_DETAIL_ROWS = f"SELECT {', '.join(CRIME_DETAILS.names)} FROM ({TAGGED_INCIDENTS})"
FIRE_DETAIL_ROWS = f"SELECT {', '.join(FIRE_DETAILS.names)} FROM ({TAGGED_INCIDENTS})"

INCIDENT_TYPES = """
SELECT 1::BIGINT AS incident_type_id, 'fire' AS incident_type FROM fire_calls
UNION SELECT 2, 'crime' FROM crime_reports"""

NEIGHBORHOOD_OUTLINES = f"""
SELECT DISTINCT l_hood AS district, s_hood AS neighborhood, {sql.GEOMETRY_WKT} AS geometry
FROM ({sql.parse_geometries("neighborhoods")})"""

CALENDAR = f"""
SELECT {_DATE_ID}, datetime, year(datetime)::INT AS year,
    month(datetime)::INT AS month, day(datetime)::INT AS day, hour(datetime)::INT AS hour,
    minute(datetime)::INT AS minute, second(datetime)::INT AS second, dayofweek(datetime)::INT + 1 AS day_of_week,
    weekofyear(datetime)::INT AS week_of_year, dayname(datetime) AS weekday_name, monthname(datetime) AS month_name,
    quarter(datetime)::INT AS quarter
FROM (SELECT DISTINCT datetime FROM ({INCIDENTS}))"""


# The six star schema tables, with placeholder keys that have the same null and equality behavior as the real ids.
_STAR_ROWS = {
    "dim_incident_type": INCIDENT_TYPES,
    "dim_neighborhood": f"SELECT [district, neighborhood] AS neighborhood_id, * FROM ({NEIGHBORHOOD_OUTLINES})",
    "dim_date": CALENDAR,
    "dim_crime_details": "SELECT row_id AS crime_detail_id, * FROM numbered",
    "dim_fire_details": "SELECT row_id AS fire_detail_id, * FROM numbered",
    "fact_incident": """
        SELECT t.row_id AS incident_id, [t.datetime] AS date_id, t.incident_type AS incident_type_id,
            IF(t.district || t.neighborhood IS NULL, NULL, [t.district, t.neighborhood]) AS neighborhood_id,
            c.row_id AS crime_detail_id, f.row_id AS fire_detail_id, t.address, t.longitude, t.latitude
        FROM numbered t
        LEFT JOIN numbered c ON t.report_number = c.report_number
        LEFT JOIN numbered f ON t.incident_number = f.incident_number""",
}


def _column_profiles_sql(name: str) -> str:
    columns = STAR_SCHEMA[name].names
    types = [field.dataType.simpleString() for field in STAR_SCHEMA[name]]
    return f"""
    SELECT 'incident_mart.{name}' AS table_name, unnest({columns}) AS column_name,
        unnest(range({len(columns)}))::INT AS column_no, unnest({types}) AS column_type, count(*) AS row_count,
        unnest([{", ".join(f"count(*) - count({column})" for column in columns)}]) AS null_count,
        unnest([{", ".join(f"count(DISTINCT {column})" for column in columns)}]) AS distinct_count
    FROM ({_STAR_ROWS[name]})"""


WAREHOUSE_COLUMN_PROFILES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({TAGGED_INCIDENTS}))
{" UNION ALL ".join(map(_column_profiles_sql, STAR_SCHEMA))}"""


def _table_sizes_sql(stages: list[str], condition: str) -> str:
    return f"""
    SELECT unnest({stages}) AS stage, table_name, row_count::BIGINT AS row_count, 0::BIGINT AS orphan_rows
    FROM (
        SELECT unnest({list(STAR_SCHEMA)}) AS table_name, unnest([
            count(DISTINCT incident_type), (SELECT count(*) FROM ({NEIGHBORHOOD_OUTLINES})), count(DISTINCT [datetime]),
            coalesce(sum(k), 0), coalesce(sum(k), 0), coalesce(sum(k * IF(incident_key IS NULL, 1, k)), 0)
        ]) AS row_count
        FROM (SELECT *, greatest(feature_count, 1) AS k FROM ({join_neighborhood(latest_records(condition))})))"""


PUBLISHED_TABLE_SIZES = f"""
({_table_sizes_sql(["first", "stopped"], "landed_at < '2024-11-01'")}) UNION ALL ({_table_sizes_sql(["restarted"], "true")})"""


def _deduplicate_per_run(feed: Feed, query: str) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in feed.schema.names)
    return f"(FROM ({query}) QUALIFY row_number() OVER (PARTITION BY run_date, {feed.key} ORDER BY {order_by}) = 1)"


REFRESH_RUNS = f"""
WITH runs AS (
    SELECT *, max(IF(fire_ok AND crime_ok, run_date, NULL)) OVER (ORDER BY run_date) AS published_run
    FROM (SELECT run_date, coalesce(bool_and(outcome = 'complete') FILTER (feed = 'fire'), false) AS fire_ok,
              coalesce(bool_and(outcome = 'complete') FILTER (feed = 'crime'), false) AS crime_ok
          FROM ({ingest.PULL_OUTCOMES}) GROUP BY ALL)),
united AS (
    ({standardize_fire(_deduplicate_per_run(FIRE, ingest.typed_fire(f"({ingest.EXTRACTED_FIRE_RECORDS})")))})
    UNION ALL BY NAME ({standardize_crime(_deduplicate_per_run(CRIME, ingest.EXTRACTED_CRIME_RECORDS))})),
incidents AS (
    SELECT run_date, incident_type, coalesce(incident_number, report_number) AS number, datetime, count(*) AS k,
        count(l_hood || s_hood) AS named
    FROM united LEFT JOIN ({sql.point_in_polygon_join("united", "neighborhoods", "feature_id")}) USING (longitude, latitude)
    GROUP BY ALL),
marts AS (
    SELECT run_date AS published_run, sum(k * IF(number IS NULL, 1, k))::BIGINT AS fact_rows,
        sum(named * IF(number IS NULL, 1, k))::BIGINT AS tagged_rows, count(DISTINCT [datetime]) AS date_rows,
        sum(k)::BIGINT AS detail_rows
    FROM incidents GROUP BY ALL)
SELECT * FROM runs LEFT JOIN marts USING (published_run)"""
