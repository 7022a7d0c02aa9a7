"""DuckDB SQL reference queries for the reports, including exact baselines for the approximate reports."""

from geomart.plans.mart.sql import (
    CLEAN_CRIME,
    FACTS,
    FLAT_INCIDENTS,
    INCIDENTS,
    RECORDS,
)
from geomart.plans.quality.sql import OFFENSE_BRIDGE

_DATED_INCIDENTS = f"SELECT * FROM ({FLAT_INCIDENTS}) WHERE datetime IS NOT NULL"

QUARTERLY_TOTALS = f"""
SELECT year(datetime)::INT AS year, quarter(datetime)::INT AS quarter, district, incident_type,
    IF(incident_type = 'fire', fire_type, offense_parent_group) AS category, count(*) AS fact_rows,
    count(DISTINCT row_id) AS incident_rows
FROM ({FACTS}) GROUP BY ALL"""

DRILL_DOWN_TOTALS = f"""
SELECT area_level, time_level, IF(area_level = 'city', NULL, district) AS district,
    IF(area_level = 'neighborhood', neighborhood, NULL) AS neighborhood,
    IF(time_level = 'all', NULL, year(datetime))::INT AS year,
    IF(time_level = 'quarter', quarter(datetime), NULL)::INT AS quarter,
    count(*) FILTER (incident_type = 'fire') AS fire_incidents,
    count(*) FILTER (incident_type = 'crime') AS crime_incidents, count(DISTINCT datetime::DATE) AS active_days
FROM (SELECT *, unnest(['all', 'year', 'quarter']) AS time_level
      FROM (SELECT *, unnest(['city', 'district', 'neighborhood']) AS area_level FROM ({FLAT_INCIDENTS})))
GROUP BY 1, 2, 3, 4, 5, 6"""

TOP_CATEGORIES = f"""
SELECT incident_type, district, neighborhood, row_number() OVER (area ORDER BY incidents DESC, category)::INT AS place,
    category, incidents, incidents / sum(incidents) OVER area AS share,
    share / (sum(incidents) OVER (PARTITION BY incident_type, category)
        / sum(incidents) OVER (PARTITION BY incident_type)) AS city_ratio
FROM (SELECT incident_type, district, neighborhood, category, count(*) AS incidents FROM ({FLAT_INCIDENTS})
      WHERE feature_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
WINDOW area AS (PARTITION BY incident_type, district, neighborhood) QUALIFY place <= 5"""

MONTHLY_TREND = f"""
WITH counts AS (
    SELECT incident_type, district, neighborhood, date_trunc('month', datetime)::DATE AS month_start,
        count(*) AS incidents
    FROM ({_DATED_INCIDENTS}) GROUP BY ALL)
SELECT *, (incidents - year_before) / nullif(year_before, 0) AS yearly_change
FROM (
    SELECT a.*, sum(IF(b.month_start + INTERVAL 1 MONTH = a.month_start, b.incidents, 0))::BIGINT AS month_before,
        sum(IF(b.month_start + INTERVAL 1 YEAR = a.month_start, b.incidents, 0))::BIGINT AS year_before,
        sum(IF(b.month_start + INTERVAL 1 YEAR > a.month_start, b.incidents, 0))::BIGINT AS last_12_months
    FROM counts a JOIN counts b ON a.incident_type = b.incident_type AND b.month_start <= a.month_start
        AND a.district IS NOT DISTINCT FROM b.district AND a.neighborhood IS NOT DISTINCT FROM b.neighborhood
    GROUP BY ALL)"""

HOUR_OF_WEEK_PROFILE = f"""
WITH dated AS ({_DATED_INCIDENTS}),
counts AS (
    SELECT incident_type, district, (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour,
        sum(n)::BIGINT AS incidents
    FROM (SELECT incident_type, district, 24 * dayofweek(datetime) + hour(datetime) AS slot, 1 AS n FROM dated
          UNION ALL SELECT *, unnest(range(168)), 0 FROM (SELECT DISTINCT incident_type, district FROM dated))
    GROUP BY ALL)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY incident_type, district) AS share,
    share / nullif(sum(incidents) OVER (PARTITION BY incident_type, day_of_week, hour)
        / sum(incidents) OVER (PARTITION BY incident_type), 0) AS city_ratio
FROM counts"""

DAILY_SPIKES = f"""
WITH counts AS (
    SELECT incident_type, district, datetime::DATE AS spike_date, count(*) AS incidents FROM ({_DATED_INCIDENTS}) GROUP BY ALL),
baselines AS (
    SELECT a.*, sum(IF(a.spike_date - b.spike_date <= 28, b.incidents, 0)) AS total,
        sum(IF(a.spike_date - b.spike_date <= 28, b.incidents * b.incidents, 0)) AS squares
    FROM counts a JOIN counts b ON a.incident_type = b.incident_type AND a.district IS NOT DISTINCT FROM b.district
    WHERE b.spike_date < a.spike_date AND a.incidents >= 3
    GROUP BY ALL HAVING max(a.spike_date - b.spike_date) >= 28)
SELECT incident_type, district, spike_date, incidents, total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE 28 * incidents > total
    AND (28 * incidents - total) * (28 * incidents - total) > 9 * (28 * squares - total * total)"""

_ADDRESS_PATTERN = (
    r"IF(incident_type = 'fire', '^(\d{1,9}) (.+)$', '^(\d{1,9})XX BLOCK OF (.+)$')"
)

BLOCK_TOTALS = f"""
SELECT street, block_no, count(*) FILTER (incident_type = 'fire') AS fire_incidents,
    count(*) FILTER (incident_type = 'crime') AS crime_incidents,
    count(DISTINCT datetime::DATE || incident_type) - count(DISTINCT datetime::DATE) AS shared_days
FROM (
    SELECT *, rtrim(split_part(address_key, ',', 1), ' ') AS place, regexp_extract(place, {_ADDRESS_PATTERN}, 2) AS street,
        try_cast(regexp_extract(place, {_ADDRESS_PATTERN}, 1) AS BIGINT) // IF(incident_type = 'fire', 100, 1) AS block_no
    FROM ({INCIDENTS}))
WHERE block_no IS NOT NULL GROUP BY ALL"""

FREQUENT_CALLERS = f"""
SELECT incident_type, address_key, count(*) AS incidents, min(datetime) AS first_datetime,
    max(datetime) AS last_datetime, max(recent) AS peak_30_days,
    first(datetime ORDER BY recent DESC, datetime) AS peak_end
FROM (
    SELECT *, count(*) OVER (PARTITION BY incident_type, address_key ORDER BY epoch_us(datetime)
        RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND CURRENT ROW) AS recent
    FROM ({INCIDENTS}) WHERE address_key IS NOT NULL AND datetime IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 3"""

REPORT_DELAYS = f"""
SELECT precinct, offense_parent_group, count(hours) AS reports, count(*) - count(hours) AS negative_delays,
    avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
    avg((hours <= 24)::INT) AS within_day_share
FROM (SELECT *, IF(report_datetime < datetime, NULL, (epoch_us(report_datetime) - epoch_us(datetime)) / 36e8) AS hours
      FROM ({CLEAN_CRIME}) WHERE datetime IS NOT NULL AND report_datetime IS NOT NULL)
GROUP BY ALL"""

OFFENSE_PAIRS = f"""
WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY offense_code) AS total, count(DISTINCT report_number) OVER () AS everything
    FROM (SELECT DISTINCT report_number, offense_code FROM ({OFFENSE_BRIDGE}) WHERE offense_code IS NOT NULL))
SELECT a.offense_code AS code_a, b.offense_code AS code_b, count(*) AS reports, a.total AS reports_a,
    b.total AS reports_b, count(*) * max(a.everything) / (a.total * b.total) AS lift
FROM codes a JOIN codes b USING (report_number) WHERE a.offense_code < b.offense_code GROUP BY 1, 2, 4, 5"""

# Explodes each offense interval into one row per clock hour it overlaps.
OFFENSE_HOURS = f"""
WITH spans AS (
    SELECT offense_parent_group, epoch_us(datetime) AS began,
        IF(offense_end_datetime > datetime, epoch_us(offense_end_datetime), began + 1) AS ended,
        epoch_us(date_trunc('hour', datetime)) AS first_hour
    FROM ({CLEAN_CRIME}) WHERE datetime IS NOT NULL),
pieces AS (
    SELECT offense_parent_group, hour(make_timestamp(tick)) AS hour,
        (least(ended, tick + 3600000000) - greatest(began, tick)) / (ended - began) AS part, tick = first_hour AS opens
    FROM (SELECT *, unnest(range(first_hour, ended, 3600000000)) AS tick FROM spans)
    UNION ALL SELECT *, unnest(range(24)), 0, false FROM (SELECT DISTINCT offense_parent_group FROM spans))
SELECT offense_parent_group, hour::INT AS hour, sum(part) AS weight, count(*) FILTER (opens) AS starts
FROM pieces GROUP BY ALL"""

EXACT_DISTINCT_ADDRESSES = f"""
SELECT incident_type, district, year(datetime) AS year, count(*) AS incidents, count(DISTINCT address_key) AS addresses
FROM ({_DATED_INCIDENTS}) WHERE address_key IS NOT NULL AND district IS NOT NULL GROUP BY incident_type, CUBE (district, year)"""

SORTED_LANDING_LAGS = f"""
SELECT incident_type AS feed, date_trunc('month', landed_at)::DATE AS landed_month,
    list_sort(list((epoch_us(landed_at) - epoch_us(datetime)) / 36e8)) AS lags
FROM ({RECORDS}) WHERE datetime IS NOT NULL GROUP BY ALL"""

EXACT_ADDRESS_COUNTS = f"""
SELECT incident_type AS feed, address_key, count(*) AS address_rows,
    sum(count(*)) OVER (PARTITION BY incident_type)::BIGINT AS feed_rows
FROM ({RECORDS}) WHERE address_key IS NOT NULL GROUP BY incident_type, address_key"""
