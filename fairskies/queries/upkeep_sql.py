"""DuckDB SQL for the maintenance queries: retry, retire and import."""

from fairskies.queries.common_sql import (
    ARCHIVE_COLUMNS,
    CURRENT_COLUMNS,
    FORECAST_KEY,
    MEDIANS,
    READINGS,
    build_attempts_sql,
)

_COUNTS = """
    count(*) FILTER (dataset = 'archive') AS n_archive,
    count(*) FILTER (dataset = 'forecast') AS n_forecast,
    count(*) FILTER (dataset = 'current') AS n_current
"""

RETRY_FAILED_CITIES = f"""
WITH all_responses AS (
    SELECT * REPLACE ([0, attempt_id] AS attempt_id) FROM api_responses
    UNION ALL SELECT * REPLACE ([1, attempt_id] AS attempt_id) FROM retry_responses),
{build_attempts_sql("all_responses")},
loaded AS (SELECT city, run_date, max(attempt_id) AS attempt_id FROM sound WHERE attempt_id[1] = 0 GROUP BY ALL),
due AS (
    SELECT city, run_date FROM city_list, (SELECT DISTINCT run_date FROM api_responses) WHERE city IS NOT NULL
    EXCEPT SELECT city, run_date FROM loaded),
tries AS (
    SELECT city, attempt_id, reason FROM attempts JOIN due USING (city, run_date) WHERE attempt_id[1] = 1
    QUALIFY (attempt_id > min(attempt_id) FILTER (reason IS NULL) OVER (PARTITION BY city, run_date)) IS NOT TRUE),
merged AS (SELECT attempt_id, false AS is_retry FROM loaded UNION ALL SELECT attempt_id, true FROM tries),
readings AS (
    SELECT 'archive' AS dataset, city, bool_and(is_retry) AS is_added
    FROM sound_archive JOIN merged USING (attempt_id) GROUP BY {ARCHIVE_COLUMNS}
    UNION ALL SELECT 'forecast', city, bool_and(is_retry)
    FROM sound_forecast JOIN merged USING (attempt_id) GROUP BY {FORECAST_KEY}
    UNION ALL SELECT 'current', city, bool_and(is_retry)
    FROM sound_current JOIN merged USING (attempt_id) GROUP BY {CURRENT_COLUMNS}
    UNION ALL SELECT NULL, city, false FROM city_list WHERE city IS NOT NULL)
SELECT city,
    (SELECT count(*) FROM due WHERE due.city = readings.city) AS n_due,
    (SELECT count(*) FROM tries WHERE tries.city = readings.city) AS n_tries,
    (SELECT count(*) FROM tries WHERE tries.city = readings.city AND reason IS NULL) AS n_recovered,
    {_COUNTS}, count(*) FILTER (is_added) AS n_added
FROM readings GROUP BY city
"""

RETIRE_UNLISTED_CITIES = f"""
WITH {READINGS},
readings AS (
    SELECT 'archive' AS was_in, city FROM archive_history
    UNION ALL SELECT 'forecast', city FROM forecast_history
    UNION ALL SELECT 'current', city FROM current_history),
judged AS (
    SELECT city, listed IS NULL AS retired, if(listed, was_in, NULL) AS dataset
    FROM readings LEFT JOIN (SELECT DISTINCT city, true AS listed FROM city_list) USING (city))
SELECT city, city_id, retired, count(*) FILTER (retired) AS n_removed, {_COUNTS},
    city_id IS NOT NULL AND n_forecast > 0 AS in_mart
FROM judged LEFT JOIN dimension USING (city) GROUP BY city, city_id, retired
"""

# Parse each line of the dimension and history files into a map keyed by header name. Empty fields become null.
_LAYER_LINES = r"""
table_files AS (
    SELECT path, string_split(content, chr(10)) AS lines, regexp_extract(path, '^processed/([a-z]+)', 1) AS dataset
    FROM layer_files WHERE regexp_full_match(
        path, '(processed/(archive|forecast|current)_meteo_global|star_schema/dim_ville)(/part-[^/]*)?\.csv')),
split_lines AS (
    SELECT path, dataset, number, list_transform(
        regexp_extract_all(',' || rtrim(line, chr(13)), ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')) AS fields
    FROM (SELECT path, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM table_files)),
named_lines AS (
    SELECT data.dataset, map(header.fields, list_resize(data.fields, len(header.fields))) AS field,
        field['city'] AS city
    FROM split_lines data JOIN split_lines header ON data.path = header.path AND header.number = 1
    WHERE data.number > 1 AND city IS NOT NULL)
"""


def _cast_doubles_sql(*column_names: str) -> str:
    return ", ".join(
        f"nullif(try_cast(field['{name}'] AS DOUBLE), 'NaN') AS {name}"
        for name in column_names
    )


IMPORT_CSV_LAYERS = f"""
WITH {_LAYER_LINES},
archive AS (
    SELECT DISTINCT dataset, city, try_strptime(field['date'], '%Y-%m-%d'),
        try_strptime(field['sunrise'], '%Y-%m-%dT%H:%M'), try_strptime(field['sunset'], '%Y-%m-%dT%H:%M'),
        {_cast_doubles_sql("latitude", "longitude", "rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max")}
    FROM named_lines WHERE dataset = 'archive'),
forecast AS (
    SELECT DISTINCT dataset, city,
        {_cast_doubles_sql("latitude", "longitude", "weather_code", "rain", "temperature_2m", "cloud_cover")}
    FROM named_lines WHERE dataset = 'forecast'),
conditions AS (
    SELECT DISTINCT dataset, city,
        {_cast_doubles_sql("latitude", "longitude", "weather_code", "rain", "temperature_2m", "snowfall", "cloud_cover")}
    FROM named_lines WHERE dataset = 'current'),
imported AS (SELECT DISTINCT field['city_id']::DOUBLE::BIGINT AS city_id, city FROM named_lines WHERE dataset = ''),
members AS (
    FROM imported
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM imported) + row_number() OVER (ORDER BY city), city
    FROM (SELECT city FROM archive EXCEPT SELECT city FROM imported)),
counts AS (
    SELECT city, {_COUNTS}
    FROM (SELECT dataset, city FROM archive UNION ALL SELECT dataset, city FROM forecast
        UNION ALL SELECT dataset, city FROM conditions UNION ALL SELECT NULL, city FROM members)
    GROUP BY city),
mart AS (SELECT city, {MEDIANS} FROM forecast SEMI JOIN members USING (city) GROUP BY city)
SELECT city, city_id, counts.* EXCLUDE (city), mart.* EXCLUDE (city)
FROM counts LEFT JOIN members USING (city) LEFT JOIN mart USING (city)
"""
