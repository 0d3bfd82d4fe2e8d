"""DuckDB SQL for the queries that build the star schema."""

from fairskies.queries.common_sql import FORECAST_KEY, MEDIANS, READINGS

_STAR = f"""
{READINGS},
archive_facts AS (
    SELECT h.* EXCLUDE (batch_seq, run_date, city), city_id FROM archive_history h LEFT JOIN dimension USING (city)),
forecast_facts AS (
    SELECT h.* EXCLUDE (batch_seq, run_date, city), city_id FROM forecast_history h LEFT JOIN dimension USING (city)),
current_facts AS (
    SELECT h.* EXCLUDE (batch_seq, run_date, city), city_id FROM current_history h LEFT JOIN dimension USING (city)),
mart AS (SELECT city_id, {MEDIANS} FROM forecast_facts WHERE city_id IS NOT NULL GROUP BY city_id)
"""

EXTEND_CITY_DIMENSION = f"WITH {_STAR} FROM dimension"

FACT_ARCHIVE = f"WITH {_STAR} FROM archive_facts"

FACT_FORECAST = f"WITH {_STAR} FROM forecast_facts"

FACT_CURRENT = f"WITH {_STAR} FROM current_facts"

TOURISM_MEDIANS = f"WITH {_STAR} FROM mart"

TOURISM_MART_EXTENDED = f"""
WITH {_STAR},
usual AS (
    SELECT city_id, weather_code AS usual_weather_code FROM forecast_facts WHERE weather_code IS NOT NULL
    GROUP BY city_id, weather_code
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, weather_code) = 1)
SELECT city_id, count(*) AS n_rows, avg(temperature_2m) AS mean_temperature_per_city_id,
    median(cloud_cover::DOUBLE) AS median_cloud_cover_per_city_id, usual_weather_code
FROM forecast_facts LEFT JOIN usual USING (city_id) WHERE city_id IS NOT NULL GROUP BY ALL
"""

MART_INCREMENTAL_REFRESH = f"""
WITH {READINGS},
readings AS (
    SELECT {FORECAST_KEY}, min(run_date) < (SELECT max(run_date) FROM raw_forecast) AS is_old,
        max(run_date) = (SELECT max(run_date) FROM raw_forecast) AS is_touched
    FROM forecast_rows SEMI JOIN dimension USING (city) GROUP BY {FORECAST_KEY})
SELECT city, CASE WHEN bool_or(is_old) THEN 'update' ELSE 'insert' END AS action,
    count(*) FILTER (NOT is_old) AS n_added,
    median(temperature_2m) FILTER (is_old) AS old_median_temperature, {MEDIANS}
FROM readings GROUP BY city HAVING bool_or(is_touched)
"""

STAR_STAGE = f"""
WITH {_STAR}
SELECT d.city_id, city,
    (SELECT count(*) FROM archive_facts WHERE city_id = d.city_id) AS n_archive,
    (SELECT count(*) FROM forecast_facts WHERE city_id = d.city_id) AS n_forecast,
    (SELECT count(*) FROM current_facts WHERE city_id = d.city_id) AS n_current,
    mart.* EXCLUDE (city_id)
FROM dimension d LEFT JOIN mart USING (city_id)
"""

_ARCHIVE_FIELDS = "latitude,longitude,date,sunrise,sunset,rain_sum,snowfall_sum,temperature_2m_min,temperature_2m_max"
_FORECAST_FIELDS = (
    "latitude,longitude,time,weather_code,rain,temperature_2m,cloud_cover"
)
_CURRENT_FIELDS = (
    "latitude,longitude,weather_code,temperature_2m,rain,snowfall,cloud_cover"
)
_MART_FIELDS = "median_temperature_per_city_id,median_rain_per_city_id,median_weather_code_per_city_id"

EXPORT_CSV_LAYERS = f"WITH {_STAR}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{header}' AS header, count(*) AS n_rows,
        {" + ".join(f"count(*) - count({column})" for column in header.split(","))} AS n_empty
    FROM {source}
    """
    for name, source, header in (
        ("archive_meteo_global", "archive_history", f"city,{_ARCHIVE_FIELDS}"),
        ("forecast_meteo_global", "forecast_history", f"city,{_FORECAST_FIELDS}"),
        ("current_meteo_global", "current_history", f"city,{_CURRENT_FIELDS}"),
        ("archive_fact_weather", "archive_facts", f"{_ARCHIVE_FIELDS},city_id"),
        ("forecast_fact_weather", "forecast_facts", f"{_FORECAST_FIELDS},city_id"),
        ("current_fact_weather", "current_facts", f"{_CURRENT_FIELDS},city_id"),
        ("dim_ville", "dimension", "city_id,city"),
        ("tourism_fact", "mart", f"city_id,{_MART_FIELDS}"),
    )
)
