"""DuckDB SQL for the daily job queries."""

from fairskies.queries.common_sql import (
    ARCHIVE_COLUMNS,
    ATTEMPTS,
    CURRENT_COLUMNS,
    FORECAST_KEY,
    MEDIANS,
    READINGS,
)

DAILY_WEATHER_RUN = f"""
WITH {READINGS}, {ATTEMPTS},
arrivals AS (
    SELECT city, (SELECT min(run_date) FROM sound) AS run_date FROM raw_archive
    UNION SELECT city, run_date FROM sound_archive WHERE is_last),
members AS (
    FROM city_dim
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM city_dim) + row_number() OVER (ORDER BY min(run_date), city), city
    FROM arrivals ANTI JOIN city_dim USING (city) GROUP BY city),
readings AS (SELECT {FORECAST_KEY} FROM forecast_rows UNION SELECT {FORECAST_KEY} FROM sound_forecast WHERE is_last)
SELECT city_id, city, {MEDIANS} FROM readings JOIN members USING (city) GROUP BY city_id, city
"""

DAILY_RUN_RESTART = f"""
WITH {ATTEMPTS},
first_seen AS (
    SELECT 'archive' AS dataset, city, min(run_date) AS since
    FROM sound_archive WHERE is_last GROUP BY {ARCHIVE_COLUMNS}
    UNION ALL SELECT 'forecast', city, min(run_date) FROM sound_forecast WHERE is_last GROUP BY {FORECAST_KEY}
    UNION ALL SELECT 'current', city, min(run_date) FROM sound_current WHERE is_last GROUP BY {CURRENT_COLUMNS}),
members AS (
    SELECT city, min(since) AS joined, row_number() OVER (ORDER BY min(since), city) AS id
    FROM first_seen WHERE dataset = 'archive' GROUP BY city)
SELECT run_date, city, CASE WHEN joined <= run_date THEN id END AS city_id,
    count(*) FILTER (dataset = 'archive') AS n_archive,
    count(*) FILTER (dataset = 'forecast') AS n_forecast,
    count(*) FILTER (dataset = 'current') AS n_current
FROM first_seen JOIN (SELECT DISTINCT run_date FROM sound) ON since <= run_date LEFT JOIN members USING (city)
GROUP BY ALL
"""
