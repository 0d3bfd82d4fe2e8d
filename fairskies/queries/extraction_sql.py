"""DuckDB SQL for the queries on the provider's API responses."""

from fairskies.queries.common_sql import ATTEMPTS, DISTANCE_KM

PLAN_EXTRACTION_TASKS = """
SELECT city, 'extract_' || replace(lower(city), ' ', '_') AS task_id,
    'raw/archive/2024-10-27/archive_meteo_' || city || '.csv' AS archive_path,
    'raw/forecast/2024-10-27/forecast_meteo_' || city || '.csv' AS forecast_path,
    'raw/forecast/2024-10-27/current_meteo_' || city || '.csv' AS current_path,
    count(*) OVER (PARTITION BY task_id) > 1 AS clash
FROM (SELECT DISTINCT city FROM city_list WHERE city IS NOT NULL)
"""

CLASSIFY_EXTRACT_ERRORS = f"""
WITH {ATTEMPTS} SELECT attempt_id, city, run_date, reason IS NULL AS ok, reason FROM attempts
"""

GEOCODE_CANDIDATES = f"""
WITH {ATTEMPTS},
answers AS (SELECT *, json_extract(document, '$.results[*]') AS places FROM responses WHERE endpoint = 'geocoding')
SELECT attempt_id, city, run_date, (number - 1)::INTEGER AS pos, place ->> 'name' AS name,
    (place ->> 'latitude')::DOUBLE AS latitude, (place ->> 'longitude')::DOUBLE AS longitude
FROM (SELECT *, unnest(places) AS place, generate_subscripts(places, 1) AS number FROM answers)
"""

GEOCODE_FIRST_MATCH = f"""
WITH {ATTEMPTS}
SELECT city, run_date, attempt_id,
    (document ->> '$.results[0].latitude')::DOUBLE AS latitude,
    (document ->> '$.results[0].longitude')::DOUBLE AS longitude,
    json_array_length(document, 'results')::INTEGER AS n_candidates
FROM responses
WHERE endpoint = 'geocoding' AND city IS NOT NULL
    AND list_has_all(json_keys(document, '$.results[0]'), ['name', 'latitude', 'longitude'])
QUALIFY row_number() OVER (PARTITION BY city, run_date ORDER BY attempt_id DESC) = 1
"""

AMBIGUOUS_GEOCODES = f"""
WITH candidates AS ({GEOCODE_CANDIDATES}),
namesakes AS (
    SELECT b.*, {DISTANCE_KM} AS km FROM candidates a JOIN candidates b USING (attempt_id, name)
    WHERE a.pos = 0 AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL)
SELECT city, count(DISTINCT attempt_id) AS n_responses, count(DISTINCT (latitude, longitude)) AS n_namesakes,
    max(km) AS farthest_km
FROM namesakes WHERE km > 50 AND city IS NOT NULL GROUP BY city
"""

FLATTEN_ARCHIVE_DAILY = f"WITH {ATTEMPTS} SELECT * EXCLUDE (is_last, attempt_id) FROM sound_archive WHERE is_last"

FLATTEN_FORECAST_HOURLY = f"WITH {ATTEMPTS} SELECT * EXCLUDE (is_last, attempt_id) FROM sound_forecast WHERE is_last"

PROJECT_CURRENT = f"WITH {ATTEMPTS} SELECT * EXCLUDE (is_last, attempt_id) FROM sound_current WHERE is_last"

# DuckDB resolves an ambiguous local time (DST overlap) to its second occurrence, so try the previous day's
# UTC offset first.
TO_REPORT_TIMEZONE = f"""
WITH {ATTEMPTS},
zoned AS (
    SELECT attempt_id, city, coalesce(document ->> 'timezone', 'Europe/Moscow') AS source_timezone,
        document ->> '$.hourly.time[*]' AS times
    FROM responses WHERE endpoint = 'forecast'),
written AS (
    SELECT attempt_id, city, (generate_subscripts(times, 1) - 1)::INTEGER AS pos, source_timezone, name AS iana_name,
        unnest(times)::TIMESTAMP AS source_time
    FROM zoned LEFT JOIN pg_timezone_names() ON name = source_timezone),
guessed AS (
    SELECT *, to_timestamp(epoch(timezone(iana_name, source_time - INTERVAL 1 DAY)) + 86400) AS early FROM written)
SELECT attempt_id, city, pos, source_timezone, source_time, timezone('Europe/Moscow',
    CASE WHEN timezone(iana_name, early) = source_time THEN early
         ELSE timezone(iana_name, source_time) END) AS report_time
FROM guessed
"""

CITIES_TO_RETRY = f"""
WITH {ATTEMPTS},
due AS (
    SELECT DISTINCT city, unnest((SELECT list(DISTINCT run_date) FROM api_responses)) AS run_date
    FROM city_list WHERE city IS NOT NULL)
SELECT city, run_date,
    (SELECT count(*) FROM attempts WHERE city = due.city AND run_date = due.run_date) AS n_attempts,
    (SELECT max(run_date) FROM sound WHERE city = due.city AND run_date < due.run_date) AS last_sound_run_date
FROM due ANTI JOIN sound USING (city, run_date)
"""

EXTRACT_STAGE = f"""
WITH {ATTEMPTS},
tried AS (
    SELECT city, run_date, count(*) AS n_attempts, count(reason) AS n_failed,
        max(attempt_id) FILTER (reason IS NULL) AS attempt_id
    FROM attempts WHERE city IS NOT NULL GROUP BY city, run_date)
SELECT *,
    (SELECT count(*) FROM sound_archive
     WHERE is_last AND city = tried.city AND run_date = tried.run_date) AS n_archive,
    (SELECT count(*) FROM sound_forecast
     WHERE is_last AND city = tried.city AND run_date = tried.run_date) AS n_forecast,
    (SELECT count(*) FROM sound_current
     WHERE is_last AND city = tried.city AND run_date = tried.run_date) AS n_current
FROM tried
"""
