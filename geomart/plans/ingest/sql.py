"""DuckDB reference queries for the ingest jobs."""

from geomart.feeds import CRIME, FIRE, Feed
from geomart.functions.sql import (
    GEOMETRY_WKT,
    parse_coordinate,
    parse_geometries,
    parse_timestamp,
)

_SPLIT_LINES = """
SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
           FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM csv_lines WHERE line_text != ''"""

_LINES_WITH_HEADER = f"""
SELECT * FROM ({_SPLIT_LINES})
LEFT JOIN (SELECT file_name, fields AS header FROM ({_SPLIT_LINES}) WHERE line_no = 0) USING (file_name)
WHERE line_no != 0"""


def typed_fire(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE ({parse_timestamp("datetime")} AS datetime, {parse_coordinate("latitude")} AS latitude,
                      {parse_coordinate("longitude")} AS longitude)
    FROM {source_sql}"""


FIRE_CSV_ROWS = typed_fire(
    f"""(
SELECT file_name, {", ".join(f"nullif(fields[{n}], '') AS {name}" for n, name in enumerate(FIRE.schema.names, 1))}
FROM ({_LINES_WITH_HEADER}) WHERE starts_with(file_name, 'fire_') AND ends_with(file_name, '.csv'))"""
)

CRIME_CSV_ROWS = f"""
SELECT file_name,
    {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in CRIME.schema.names)}
FROM ({_LINES_WITH_HEADER}) WHERE starts_with(file_name, 'crime_') AND ends_with(file_name, '.csv')"""

MAP_FEATURES = """
SELECT file_name, feature_no::INT AS feature_no, feature->>'$.properties.L_HOOD' AS l_hood,
    feature->>'$.properties.S_HOOD' AS s_hood, feature->>'geometry' AS geometry
FROM (
    SELECT file_name, unnest(range(len(features))) AS feature_no, unnest(features) AS feature
    FROM (SELECT file_name, json_extract(try_cast(file_text AS JSON), '$.features[*]') AS features
          FROM map_files WHERE ends_with(file_name, '.geojson')))"""

REVISED_MAP = f"""
SELECT feature_no AS feature_id, l_hood, s_hood, geometry
FROM ({MAP_FEATURES}) WHERE file_name = 'neighborhoods_revised.geojson'"""

MAP_FEATURE_OUTLINES = f"""
SELECT file_name, feature_no, l_hood AS district, s_hood AS neighborhood, geometry_type,
    len(s.polygons)::INT AS polygons, len(flatten(s.polygons))::INT AS rings,
    len(flatten(flatten(s.polygons)))::INT AS positions, {GEOMETRY_WKT} AS geometry
FROM ({parse_geometries(f"({MAP_FEATURES})")}) s"""

FILE_VERDICTS = f"""
WITH files AS (
    SELECT DISTINCT file_name, nullif(regexp_extract(file_name, '^(fire|crime)_', 1), '') AS feed FROM csv_lines),
widths AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (len(fields) < len(header)) AS short,
        count(*) FILTER (len(fields) > len(header)) AS long
    FROM ({_LINES_WITH_HEADER}) GROUP BY ALL)
SELECT file_name, feed,
    CASE WHEN NOT ends_with(file_name, '.csv') THEN 'unsupported_type'
         WHEN feed IS NULL THEN 'unknown_feed'
         WHEN fields IS DISTINCT FROM IF(feed = 'fire', {FIRE.schema.names}, {CRIME.schema.names}) THEN 'bad_header'
         WHEN lines IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
    coalesce(lines, 0) AS data_lines, coalesce(short, 0) AS short_lines, coalesce(long, 0) AS long_lines
FROM files LEFT JOIN widths USING (file_name)
LEFT JOIN (SELECT * FROM ({_SPLIT_LINES}) WHERE line_no = 0) USING (file_name)"""

HEADER_DIFFERENCES = f"""
SELECT file_name, feed, coalesce(array_to_string(COLUMNS('_columns$'), ','), '')
FROM (
    SELECT file_name, feed, [c FOR c IN expected IF c NOT IN fields] AS missing_columns,
        list_filter(fields, lambda c, i: c NOT IN expected OR list_position(fields, c) < i) AS extra_columns,
        list_filter(expected, lambda c, i: c IN fields AND fields[i] IS DISTINCT FROM c) AS moved_columns
    FROM (SELECT file_name, coalesce(fields, []) AS fields, regexp_extract(file_name, '^(fire|crime)_', 1) AS feed,
              IF(feed = 'fire', {FIRE.schema.names}, {CRIME.schema.names}) AS expected
          FROM (SELECT DISTINCT file_name FROM csv_lines)
          LEFT JOIN (SELECT * FROM ({_SPLIT_LINES}) WHERE line_no = 0) USING (file_name))
    WHERE feed != '' AND fields != expected)"""

PAGE_OF_EACH_RECORD = """
SELECT feed, record_id, number // 1000 * 1000 AS page_offset, (number % 1000)::INT AS page_position
FROM (
    SELECT 'fire' AS feed, record_id, row_number() OVER (ORDER BY datetime NULLS LAST, record_id) - 1 AS number
    FROM (SELECT DISTINCT * FROM fire_calls)
    UNION ALL
    SELECT 'crime', record_id, row_number() OVER (ORDER BY offense_start_datetime NULLS LAST, record_id) - 1
    FROM (SELECT DISTINCT * FROM crime_reports))"""

_PARSED_PAGES = """
SELECT *, CASE WHEN http_status = 200 AND json_type(body) = 'ARRAY'
                AND len([1 FOR o IN json_extract(body, '$[*]') IF json_type(o) IS DISTINCT FROM 'OBJECT']) = 0
          THEN json_extract(body, '$[*]') END AS objects
FROM (SELECT *, try_cast(reply_body AS JSON) AS body FROM feed_pages)"""

_PAGINATION_CTES = f"""
latest AS (
    SELECT * FROM ({_PARSED_PAGES})
    QUALIFY row_number() OVER (PARTITION BY run_date, feed, slice_id, page_no ORDER BY page_id DESC) = 1),
followed AS (
    SELECT * FROM latest WHERE len(objects) > 0 AND page_no >= 0 AND feed IN ('fire', 'crime')
    QUALIFY row_number() OVER (PARTITION BY run_date, feed, slice_id ORDER BY page_no) = page_no + 1),
stops AS (
    SELECT run_date, feed, slice_id, refetches, count(page_id)::INT AS page_no,
        coalesce(sum(len(objects)), 0)::BIGINT AS records
    FROM (SELECT run_date, feed, slice_id, count(*) - count(DISTINCT page_no) AS refetches
          FROM feed_pages GROUP BY ALL)
    LEFT JOIN followed USING (run_date, feed, slice_id) GROUP BY ALL),
pulls AS (
    SELECT run_date, feed, slice_id,
        CASE WHEN feed NOT IN ('fire', 'crime') THEN 'unknown_feed' WHEN page_id IS NULL THEN 'missing_page'
             WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status' WHEN objects IS NULL THEN 'bad_body'
             ELSE 'complete' END AS outcome,
        IF(feed IN ('fire', 'crime'), page_no, NULL) AS stop_page, records, refetches
    FROM stops LEFT JOIN latest USING (run_date, feed, slice_id, page_no))"""

PULL_OUTCOMES = f"WITH {_PAGINATION_CTES} SELECT * FROM pulls"


def _extracted_records_sql(feed: Feed) -> str:
    return f"""
    WITH {_PAGINATION_CTES}
    SELECT run_date, slice_id, {", ".join(f"nullif(o->>'{name}', '') AS {name}" for name in feed.schema.names)}
    FROM (SELECT run_date, slice_id, unnest(objects) AS o FROM followed JOIN pulls USING (run_date, feed, slice_id)
          WHERE feed = '{feed.name}' AND outcome = 'complete')"""


EXTRACTED_FIRE_RECORDS = _extracted_records_sql(FIRE)
EXTRACTED_CRIME_RECORDS = _extracted_records_sql(CRIME)

RUN_KEY_CHURN = f"""
WITH keys AS (
    SELECT 'fire' AS feed, run_date, [incident_number] AS key FROM ({EXTRACTED_FIRE_RECORDS})
    UNION SELECT 'crime', run_date, [report_number] FROM ({EXTRACTED_CRIME_RECORDS})),
runs AS (
    SELECT feed, run_date, lag(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS previous_run
    FROM ({PULL_OUTCOMES}) GROUP BY feed, run_date HAVING bool_and(outcome = 'complete'))
SELECT feed, run_date, previous_run, count(*) FILTER (is_in) AS incidents,
    count(*) FILTER (is_in AND times = 1) AS added, count(*) FILTER (NOT is_in) AS withdrawn
FROM (
    SELECT runs.*, key, bool_or(keys.run_date = runs.run_date) AS is_in, count(*) AS times
    FROM runs LEFT JOIN keys ON keys.feed = runs.feed AND keys.run_date IN (runs.run_date, previous_run) GROUP BY ALL)
GROUP BY ALL"""

PAGE_DRIFT = f"""
WITH pages AS (
    SELECT *, list_filter(keys, lambda k, i: list_position(keys, k) = i) AS fields
    FROM (SELECT *, flatten([json_keys(o) FOR o IN objects]) AS keys FROM ({_PARSED_PAGES}) WHERE len(objects) > 0))
SELECT page_id, feed, coalesce(array_to_string(fields, ','), '') AS field_order, fields != header AS drifted,
    len(objects) AS records,
    len(flatten([[k FOR k IN json_keys(o)
                  IF (o->>k) IS NOT NULL AND list_position(fields, k) IS DISTINCT FROM list_position(header, k)]
                 FOR o IN objects])) AS misplaced_values
FROM (SELECT *, first(fields) OVER (PARTITION BY run_date, feed, slice_id ORDER BY page_no, page_id DESC) AS header
      FROM pages)"""
