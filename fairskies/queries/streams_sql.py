"""DuckDB SQL for the final state of each streaming job after all input has been processed."""

from fairskies.queries.common_sql import (
    ARCHIVE_COLUMNS,
    ATTEMPTS,
    CURRENT_COLUMNS,
    FILES,
    FORECAST_KEY,
    MEDIANS,
    READINGS,
)

# Surrogate keys for new cities depend on arrival order, so this query omits city_id.
LIVE_STAR_WITHOUT_IDS = f"""
WITH {ATTEMPTS},
archive_readings AS (SELECT DISTINCT {ARCHIVE_COLUMNS} FROM sound_archive),
current_readings AS (SELECT DISTINCT {CURRENT_COLUMNS} FROM sound_current)
SELECT city, (SELECT count(*) FROM archive_readings WHERE city = f.city) AS n_archive, count(*) AS n_forecast,
    (SELECT count(*) FROM current_readings WHERE city = f.city) AS n_current, {MEDIANS}
FROM (SELECT DISTINCT {FORECAST_KEY} FROM sound_forecast) f
WHERE city IN (SELECT city FROM city_dim UNION SELECT city FROM archive_readings) GROUP BY city
"""

STREAM_ENDPOINT_HEALTH = """
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses,
    count(*) - count(status) AS n_network_failures, count(*) FILTER (status >= 400) AS n_http_errors,
    count(DISTINCT city) FILTER (status IS NULL OR status >= 400) AS n_cities_failed
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
"""

STREAM_RAW_FILE_INGEST = f"""
WITH {FILES}
SELECT f.path, f.dataset, f.run_date, count(r.path) AS n_rows, count(r.path) - count(CASE f.dataset
        WHEN 'archive' THEN rain_sum + snowfall_sum + temperature_2m_min + temperature_2m_max
        WHEN 'forecast' THEN rain + temperature_2m + weather_code + cloud_cover
        ELSE rain + temperature_2m + snowfall + weather_code + cloud_cover END) AS n_incomplete
FROM data_files f LEFT JOIN file_rows r ON f.path = r.path GROUP BY ALL
"""

STREAM_FORECAST_HISTORY = f"WITH {READINGS} FROM forecast_history"

STREAM_CURRENT_BOARD = f"""
WITH {READINGS}
SELECT city, city_id, batch_seq, run_date, weather_code, temperature_2m, rain, snowfall, cloud_cover,
    lead(temperature_2m) OVER newest_first AS previous_temperature
FROM (SELECT DISTINCT * FROM current_rows) LEFT JOIN city_dim USING (city)
WINDOW newest_first AS (PARTITION BY city ORDER BY batch_seq DESC) QUALIFY row_number() OVER newest_first = 1
"""

STREAM_RAIN_ALERTS = f"""
WITH {READINGS},
wet AS (
    SELECT *, time - to_hours(row_number() OVER (PARTITION BY city ORDER BY time)) AS run
    FROM latest_hours WHERE rain > 0)
SELECT city, min(time) AS first_hour, max(time) AS last_hour, count(*)::INTEGER AS n_hours, sum(rain) AS total_rain
FROM wet GROUP BY city, run HAVING count(*) >= 6
"""
