"""Common table expressions (CTEs) shared by the DuckDB queries. DuckDB skips unreferenced CTEs."""

ARCHIVE_COLUMNS = "city, latitude, longitude, date, sunrise, sunset, rain_sum, snowfall_sum, temperature_2m_min, temperature_2m_max"
FORECAST_KEY = (
    "city, latitude, longitude, weather_code, rain, temperature_2m, cloud_cover"
)
CURRENT_COLUMNS = "city, latitude, longitude, weather_code, temperature_2m, rain, snowfall, cloud_cover"
ALL_COLUMNS = f"{ARCHIVE_COLUMNS}, time, weather_code, rain, temperature_2m, snowfall, cloud_cover"

MEDIANS = """
    median(temperature_2m) AS median_temperature_per_city_id,
    median(rain) AS median_rain_per_city_id,
    median(weather_code::DOUBLE) AS median_weather_code_per_city_id
"""

# Haversine (great-circle) distance in km between the coordinates of two rows aliased as a and b.
DISTANCE_KM = """
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
"""


def _nullify_non_finite_sql(table: str, *columns: str) -> str:
    # DuckDB can optimise isnan() away based on Parquet statistics, which exclude NaN.
    return f"SELECT * REPLACE ({', '.join(f'if(isfinite({c}), {c}, NULL) AS {c}' for c in columns)}) FROM {table}"


# CTEs for the flat tables with non-finite values set to NULL, their deduplicated histories, their latest rows,
# and the city dimension extended with new cities.
READINGS = f"""
archive_rows AS ({_nullify_non_finite_sql("raw_archive", "rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max")}),
forecast_rows AS ({_nullify_non_finite_sql("raw_forecast", "rain", "temperature_2m")}),
current_rows AS ({_nullify_non_finite_sql("raw_current", "rain", "temperature_2m", "snowfall")}),
archive_history AS (
    FROM archive_rows QUALIFY row_number() OVER (PARTITION BY {ARCHIVE_COLUMNS} ORDER BY batch_seq DESC) = 1),
forecast_history AS (
    FROM forecast_rows QUALIFY row_number() OVER (PARTITION BY {FORECAST_KEY} ORDER BY batch_seq DESC, time DESC) = 1),
current_history AS (
    FROM current_rows QUALIFY row_number() OVER (PARTITION BY {CURRENT_COLUMNS} ORDER BY batch_seq DESC) = 1),
latest_days AS (FROM archive_rows QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY batch_seq DESC) = 1),
latest_hours AS (FROM forecast_rows QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY batch_seq DESC) = 1),
dimension AS (
    SELECT city_id, city, false AS is_new FROM city_dim
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM city_dim) + row_number() OVER (ORDER BY city), city, true
    FROM (SELECT city FROM raw_archive EXCEPT SELECT city FROM city_dim))
"""

_DAILY_KEYS = "['time', 'sunrise', 'sunset', 'rain_sum', 'snowfall_sum', 'temperature_2m_min', 'temperature_2m_max']"
_HOURLY_KEYS = "['time', 'weather_code', 'rain', 'temperature_2m', 'cloud_cover']"
_CURRENT_KEYS = "['weather_code', 'temperature_2m', 'rain', 'snowfall', 'cloud_cover']"

_SERIES_CHECKS = """
    WHEN json_type({section}) != 'OBJECT' THEN 'other'
    WHEN NOT list_has_all(json_keys({section}), {keys}) THEN 'missing_field'
    WHEN json_type({section}, 'time') != 'ARRAY' THEN 'other'
    WHEN NOT list_bool_and(list_transform({keys}, lambda key: json_type({section}, key) = 'NULL' OR (
        json_type({section}, key) = 'ARRAY' AND json_array_length({section}, key) = json_array_length({section}, 'time')
    ))) THEN 'other'
"""

_ATTEMPT_STATUSES = f"""
attempt_documents AS (
    SELECT attempt_id, city, run_date,
        max(document) FILTER (endpoint = 'geocoding') AS geocoding,
        max(document) FILTER (endpoint = 'archive') AS archive,
        max(document) FILTER (endpoint = 'forecast') AS forecast
    FROM responses GROUP BY ALL),
attempt_sections AS (
    SELECT *, json_extract(geocoding, '$.results[0]') AS place, json_extract(archive, 'daily') AS daily,
        json_extract(forecast, 'hourly') AS hourly, json_extract(forecast, 'current') AS conditions
    FROM attempt_documents),
attempts AS (
    SELECT *, CASE
        WHEN city IS NULL THEN 'other'
        WHEN geocoding IS NULL THEN 'network'
        WHEN json_type(geocoding) != 'OBJECT' THEN 'other'
        WHEN NOT json_exists(geocoding, 'results') THEN 'missing_field'
        WHEN json_type(place) IS DISTINCT FROM 'OBJECT' THEN 'other'
        WHEN NOT list_has_all(json_keys(place), ['name', 'latitude', 'longitude']) THEN 'missing_field'
        WHEN archive IS NULL THEN 'network'
        WHEN json_type(archive) != 'OBJECT' THEN 'other'
        WHEN NOT json_exists(archive, 'daily') THEN 'missing_field'
        WHEN forecast IS NULL THEN 'network'
        WHEN json_type(forecast) != 'OBJECT' THEN 'other'
        WHEN NOT list_has_all(json_keys(forecast), ['hourly', 'current']) THEN 'missing_field'
        {_SERIES_CHECKS.format(section="daily", keys=_DAILY_KEYS)}
        {_SERIES_CHECKS.format(section="hourly", keys=_HOURLY_KEYS)}
        WHEN json_type(conditions) != 'OBJECT' THEN 'other'
        WHEN NOT list_has_all(json_keys(conditions), {_CURRENT_KEYS}) THEN 'missing_field'
    END AS reason
    FROM attempt_sections),
sound AS (
    SELECT attempt_id, run_date, city, daily, hourly, conditions,
        (place ->> 'latitude')::DOUBLE AS latitude, (place ->> 'longitude')::DOUBLE AS longitude,
        attempt_id = max(attempt_id) OVER (PARTITION BY city, run_date) AS is_last
    FROM attempts WHERE reason IS NULL),
sound_archive AS (
    SELECT is_last, attempt_id, run_date, city, latitude, longitude,
        unnest(daily ->> '$.time[*]')::DATE AS date,
        unnest(daily ->> '$.sunrise[*]')::TIMESTAMP AS sunrise,
        unnest(daily ->> '$.sunset[*]')::TIMESTAMP AS sunset,
        unnest(daily ->> '$.rain_sum[*]')::DOUBLE AS rain_sum,
        unnest(daily ->> '$.snowfall_sum[*]')::DOUBLE AS snowfall_sum,
        unnest(daily ->> '$.temperature_2m_min[*]')::DOUBLE AS temperature_2m_min,
        unnest(daily ->> '$.temperature_2m_max[*]')::DOUBLE AS temperature_2m_max
    FROM sound),
sound_forecast AS (
    SELECT is_last, attempt_id, run_date, city, latitude, longitude,
        unnest(hourly ->> '$.time[*]')::TIMESTAMP AS time,
        unnest(hourly ->> '$.weather_code[*]')::INTEGER AS weather_code,
        unnest(hourly ->> '$.rain[*]')::DOUBLE AS rain,
        unnest(hourly ->> '$.temperature_2m[*]')::DOUBLE AS temperature_2m,
        unnest(hourly ->> '$.cloud_cover[*]')::INTEGER AS cloud_cover
    FROM sound),
sound_current AS (
    SELECT is_last, attempt_id, run_date, city, latitude, longitude,
        (conditions ->> 'weather_code')::INTEGER AS weather_code,
        (conditions ->> 'temperature_2m')::DOUBLE AS temperature_2m,
        (conditions ->> 'rain')::DOUBLE AS rain,
        (conditions ->> 'snowfall')::DOUBLE AS snowfall,
        (conditions ->> 'cloud_cover')::INTEGER AS cloud_cover
    FROM sound)
"""


def build_attempts_sql(table: str) -> str:
    """Build CTEs for deduplicated responses and their JSON, attempt statuses, and rows from all successful attempts."""
    document_expr = "CASE WHEN status < 400 AND json_valid(body) THEN body END"
    return f"responses AS (SELECT DISTINCT *, {document_expr} AS document FROM {table}),{_ATTEMPT_STATUSES}"


ATTEMPTS = build_attempts_sql("api_responses")

# CTEs that route raw CSV files, split them into lines, map fields to header names, and produce typed rows.
FILES = r"""
path_parts AS (
    SELECT path, content, regexp_extract(
        path, '^raw/(archive|forecast)/(\d{4}-\d\d-\d\d)/(archive|forecast|current)_meteo_([^/]*)\.csv$',
        ['folder', 'day', 'dataset', 'city']) AS part
    FROM raw_files),
data_files AS (
    SELECT path, content, part.dataset, try_cast(part.day AS DATE) AS run_date, part.city AS file_city
    FROM path_parts WHERE run_date IS NOT NULL AND (part.folder = 'archive') = (part.dataset = 'archive')),
text_lines AS (
    SELECT path, dataset, run_date, rtrim(unnest(lines), chr(13)) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM data_files)),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                           ELSE field END) AS fields
    FROM text_lines WHERE regexp_matches(line, '\S')),
header_names AS (
    SELECT path, dataset, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
    FROM split_lines WHERE number = 1),
named_fields AS (
    SELECT path, dataset, run_date, number, name, nullif(fields[place], '') AS text,
        nullif(try_cast(text AS DOUBLE), 'NaN') AS amount,
        CASE WHEN amount = floor(amount) THEN try_cast(amount AS INTEGER) END AS whole,
        try_strptime(text, '%Y-%m-%dT%H:%M') AS instant
    FROM split_lines LEFT JOIN header_names USING (path, dataset) WHERE number > 1),
file_rows AS (
    SELECT path, dataset, run_date,
        max(text) FILTER (name = 'city') AS city,
        max(amount) FILTER (name = 'latitude') AS latitude,
        max(amount) FILTER (name = 'longitude') AS longitude,
        max(try_strptime(text, '%Y-%m-%d')::DATE) FILTER (name = 'date' AND dataset = 'archive') AS date,
        max(instant) FILTER (name = 'sunrise' AND dataset = 'archive') AS sunrise,
        max(instant) FILTER (name = 'sunset' AND dataset = 'archive') AS sunset,
        max(amount) FILTER (name = 'rain_sum' AND dataset = 'archive') AS rain_sum,
        max(amount) FILTER (name = 'snowfall_sum' AND dataset = 'archive') AS snowfall_sum,
        max(amount) FILTER (name = 'temperature_2m_min' AND dataset = 'archive') AS temperature_2m_min,
        max(amount) FILTER (name = 'temperature_2m_max' AND dataset = 'archive') AS temperature_2m_max,
        max(instant) FILTER (name = 'time' AND dataset = 'forecast') AS time,
        max(whole) FILTER (name = 'weather_code' AND dataset != 'archive') AS weather_code,
        max(amount) FILTER (name = 'rain' AND dataset != 'archive') AS rain,
        max(amount) FILTER (name = 'temperature_2m' AND dataset != 'archive') AS temperature_2m,
        max(amount) FILTER (name = 'snowfall' AND dataset = 'current') AS snowfall,
        max(whole) FILTER (name = 'cloud_cover' AND dataset != 'archive') AS cloud_cover
    FROM named_fields GROUP BY path, dataset, run_date, number)
"""
