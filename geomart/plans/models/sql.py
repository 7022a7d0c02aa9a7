"""DuckDB reference SQL for post placement, plus ground truth and baselines for evaluating the other models."""

from geomart.functions.sql import HAS_VALID_COORDINATES
from geomart.plans.mart.sql import CLEAN_CRIME, FLAT_INCIDENTS

_KMEANS_ITERATIONS = 10


def _kmeans_step_sql(iteration: int) -> str:
    """Return the CTE for one k-means iteration. Each call is assigned to the nearest post in a list of all posts."""
    return f"""
    posts_{iteration} AS MATERIALIZED (
        SELECT start_district, coalesce(avg(x), longitude) AS longitude, coalesce(avg(y), latitude) AS latitude,
            count(x) AS calls
        FROM posts_{iteration - 1} LEFT JOIN (
            SELECT x, y, list_min([
                {{'distance': (0.7 * x - 0.7 * p.longitude) ** 2 + (y - p.latitude) ** 2, 'name': p.start_district}}
                FOR p IN posts]).name AS start_district
            FROM (SELECT *, (SELECT list(post) FROM posts_{iteration - 1} post) AS posts FROM calls)
        ) USING (start_district)
        GROUP BY start_district, longitude, latitude)"""


POST_LOCATIONS = f"""
WITH calls AS MATERIALIZED (
    SELECT district, longitude::DOUBLE AS x, latitude::DOUBLE AS y FROM ({FLAT_INCIDENTS})
    WHERE incident_type = 'fire' AND feature_id IS NOT NULL),
posts_0 AS MATERIALIZED (
    SELECT district AS start_district, avg(x) AS longitude, avg(y) AS latitude
    FROM calls WHERE district IS NOT NULL GROUP BY ALL),
{",".join(_kmeans_step_sql(iteration) for iteration in range(1, _KMEANS_ITERATIONS + 1))}
SELECT * FROM posts_{_KMEANS_ITERATIONS}"""

WEEKS_WITH_MEAN_BASELINE = f"""
WITH counted AS (
    SELECT *, unnest(range(12)) AS week FROM ({FLAT_INCIDENTS}) WHERE district IS NOT NULL AND datetime >= '2022-01-03')
SELECT incident_type, district, DATE '2024-10-07' + 7 * week::INT AS week_start,
    count(*) FILTER (date_trunc('week', datetime) = DATE '2024-10-07' + 7 * week::INT) AS actual,
    count(*) FILTER (datetime >= DATE '2024-10-07' - 364 AND datetime < '2024-10-07') / 52 AS plain_mean
FROM counted GROUP BY ALL HAVING min(datetime) < '2024-10-07'"""

HELD_OUT_BEATS = f"""
SELECT report_number, beat FROM ({CLEAN_CRIME})
WHERE {HAS_VALID_COORDINATES} AND (beat IS NULL OR datetime IS NULL OR datetime >= '2024-07-01')"""

HELD_OUT_CALLS_WITH_TYPE_SHARE = f"""
SELECT incident_key AS incident_number, category AS fire_type,
    count(*) FILTER (datetime < '2024-07-01') OVER (PARTITION BY category)
        / count(*) FILTER (datetime < '2024-07-01') OVER () AS type_share
FROM ({FLAT_INCIDENTS}) WHERE incident_type = 'fire' AND located AND datetime IS NOT NULL AND category IS NOT NULL
QUALIFY datetime >= '2024-07-01'"""

NEIGHBORHOOD_CATEGORY_COUNTS = f"""
SELECT district, neighborhood, incident_type, category, count(*) AS incidents
FROM ({FLAT_INCIDENTS}) WHERE feature_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
