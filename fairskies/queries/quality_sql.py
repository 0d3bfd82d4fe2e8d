"""DuckDB SQL for the data quality queries."""

from fairskies.queries.common_sql import ARCHIVE_COLUMNS, DISTANCE_KM, READINGS

_ALL_ROWS = f"""
{READINGS},
all_rows AS (
    SELECT 'archive' AS dataset, * FROM archive_rows
    UNION ALL BY NAME SELECT 'forecast' AS dataset, * FROM forecast_rows
    UNION ALL BY NAME SELECT 'current' AS dataset, * FROM current_rows)
"""

VALIDATE_READINGS = f"""
WITH {_ALL_ROWS},
checked AS (
    SELECT dataset, batch_seq, city, coalesce(time, date, run_date)::TIMESTAMP AS observed, unnest([
        CASE WHEN least(rain, rain_sum, snowfall, snowfall_sum) < 0 THEN 'negative_precipitation' END,
        CASE WHEN least(temperature_2m, temperature_2m_min, temperature_2m_max) < -90
            OR greatest(temperature_2m, temperature_2m_min, temperature_2m_max) > 60 THEN 'temperature_range' END,
        CASE WHEN cloud_cover < 0 OR cloud_cover > 100 THEN 'cloud_range' END,
        CASE WHEN temperature_2m_min > temperature_2m_max THEN 'min_above_max' END]) AS rule
    FROM all_rows)
SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL
"""

RECONCILE_CITIES = f"""
WITH {_ALL_ROWS},
all_names AS (SELECT city FROM all_rows UNION SELECT city FROM city_dim UNION SELECT city FROM city_list)
SELECT city, city IN (SELECT city FROM city_list WHERE city IS NOT NULL) AS listed, city_id,
    count(*) FILTER (dataset = 'archive') AS n_archive,
    count(*) FILTER (dataset = 'forecast') AS n_forecast,
    count(*) FILTER (dataset = 'current') AS n_current,
    CASE WHEN count(dataset) = 0 THEN 'no_data' WHEN city_id IS NOT NULL THEN 'known'
         WHEN n_archive > 0 THEN 'new' ELSE 'orphan' END AS status
FROM all_names LEFT JOIN city_dim USING (city) LEFT JOIN all_rows USING (city)
WHERE city IS NOT NULL GROUP BY city, city_id
"""

CITY_ALIAS_GROUPS = """
WITH RECURSIVE spelled AS (
    SELECT city, replace(trim(lower(nfc_normalize(city)), ' '), ' ', '_') AS spelling
    FROM (SELECT city FROM raw_current UNION SELECT city FROM city_dim UNION SELECT city FROM city_list)
    WHERE city IS NOT NULL),
placed AS (SELECT DISTINCT city, latitude, longitude FROM raw_current),
links AS (
    SELECT a.city, b.city AS other FROM spelled a JOIN spelled b USING (spelling)
    UNION SELECT a.city, b.city FROM placed a JOIN placed b USING (latitude, longitude)),
reached AS (FROM links UNION SELECT reached.city, links.other FROM reached JOIN links ON links.city = reached.other)
SELECT city, min(other) AS group_city, count(*) AS group_size FROM reached GROUP BY city
"""

MERGE_GROWTH_AUDIT = f"""
WITH {_ALL_ROWS},
numbered AS (
    SELECT *, row_number() OVER (reading ORDER BY batch_seq, time) AS nth, count(*) OVER reading AS copies
    FROM all_rows
    WINDOW reading AS (
        PARTITION BY dataset, {ARCHIVE_COLUMNS}, weather_code, rain, temperature_2m, snowfall, cloud_cover))
SELECT dataset, run_date, count(*) AS n_rows, count(DISTINCT batch_seq) AS n_batches, count(DISTINCT city) AS n_cities,
    count(*) FILTER (nth = 1) AS n_new, count(*) FILTER (nth = copies) AS n_kept
FROM numbered GROUP BY dataset, run_date
"""

FORECAST_DEDUP_IMPACT = f"""
WITH {READINGS},
copies AS (SELECT city, time, count(*) AS n FROM forecast_history GROUP BY ALL),
kept AS (
    SELECT city, count(*) AS n_history, median(temperature_2m) AS median_history FROM forecast_history GROUP BY city)
SELECT city, count(*) AS n_hours, n_history, count(*) - count(n) AS n_hours_lost,
    count(*) FILTER (n > 1) AS n_hours_doubled, median_history, median(temperature_2m) AS median_latest
FROM latest_hours LEFT JOIN copies USING (city, time) JOIN kept USING (city) GROUP BY ALL
"""

ARCHIVE_GAPS = f"""
WITH {READINGS},
due AS (
    SELECT city, unnest(generate_series(DATE '2023-01-01', max(run_date), INTERVAL 1 DAY))::DATE AS date
    FROM archive_rows GROUP BY city),
uncovered AS (
    FROM due EXCEPT SELECT city, date FROM archive_rows
    WHERE coalesce(rain_sum, snowfall_sum, temperature_2m_min, temperature_2m_max) IS NOT NULL)
SELECT city, min(date) AS gap_start, max(date) AS gap_end, count(*)::INTEGER AS n_days
FROM (SELECT *, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS run FROM uncovered)
GROUP BY city, run
"""

ARCHIVE_REVISIONS = f"""
WITH {READINGS},
delivered AS (
    SELECT DISTINCT *, [rain_sum, snowfall_sum, temperature_2m_min, temperature_2m_max] AS reading FROM archive_rows),
changed AS (
    FROM delivered QUALIFY reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY city, date ORDER BY batch_seq))
SELECT city, date, (row_number() OVER versions)::INTEGER AS version,
    rain_sum, snowfall_sum, temperature_2m_min, temperature_2m_max,
    batch_seq AS from_batch_seq, lead(batch_seq) OVER versions AS to_batch_seq
FROM changed WINDOW versions AS (PARTITION BY city, date ORDER BY batch_seq)
"""

COORDINATE_CHANGES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY batch_seq) AS nth
    FROM (SELECT DISTINCT city, batch_seq, run_date, latitude, longitude FROM raw_current))
SELECT b.city, b.batch_seq, b.run_date, a.latitude AS old_latitude, a.longitude AS old_longitude,
    b.latitude, b.longitude, {DISTANCE_KM} AS distance_km
FROM numbered a JOIN numbered b ON a.city = b.city AND a.nth + 1 = b.nth
WHERE a.latitude != b.latitude OR a.longitude != b.longitude
"""

FORECAST_REVISIONS = f"""
WITH {READINGS},
pairs AS (
    SELECT city, run_date, abs(temperature_2m - lag(temperature_2m) OVER same_hour) AS change,
        (rain > 0) != (lag(rain) OVER same_hour > 0) AS flipped
    FROM (SELECT DISTINCT * FROM forecast_rows WHERE temperature_2m IS NOT NULL AND rain IS NOT NULL)
    WINDOW same_hour AS (PARTITION BY city, time ORDER BY batch_seq))
SELECT city, run_date, count(*) AS n_pairs, avg(change) AS mean_temperature_change,
    max(change) AS max_temperature_change, count(*) FILTER (flipped) AS n_rain_flips
FROM pairs WHERE change IS NOT NULL GROUP BY city, run_date
"""

FORECAST_ACCURACY_BY_LEAD = f"""
WITH {READINGS},
foretold AS (
    SELECT city, time::DATE AS date, (time::DATE - run_date)::INTEGER AS lead_days,
        max(temperature_2m) AS high, max(rain) > 0 AS rainy
    FROM (SELECT DISTINCT * FROM forecast_rows)
    GROUP BY batch_seq, run_date, city, time::DATE HAVING count(temperature_2m + rain) = 24)
SELECT city, lead_days, count(*) AS n_days, round(avg(high - temperature_2m_max), 9) AS bias,
    avg(abs(high - temperature_2m_max)) AS mae, avg((rainy = (rain_sum > 0))::DOUBLE) AS rain_agreement
FROM foretold JOIN latest_days USING (city, date)
WHERE lead_days BETWEEN 0 AND 4 AND temperature_2m_max + rain_sum IS NOT NULL GROUP BY city, lead_days
"""
