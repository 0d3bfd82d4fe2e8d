"""DuckDB SQL for the destination selection queries. These statements use brute-force search."""

from fairskies.queries.common_sql import DISTANCE_KM, FORECAST_KEY, MEDIANS, READINGS

_MART = f"""
{READINGS},
mart AS (SELECT city_id, city, {MEDIANS} FROM forecast_history JOIN dimension USING (city) GROUP BY city_id, city)
"""

COMPARE_DESTINATIONS = f"""
WITH {_MART},
newest AS (FROM current_rows QUALIFY row_number() OVER (PARTITION BY city ORDER BY batch_seq DESC) = 1)
SELECT mart.*, run_date AS current_run_date, weather_code AS current_weather_code,
    temperature_2m AS current_temperature_2m, rain AS current_rain, snowfall AS current_snowfall,
    cloud_cover AS current_cloud_cover
FROM mart LEFT JOIN newest USING (city)
"""

RECOMMEND_DESTINATIONS = f"""
WITH {_MART},
scored AS (
    SELECT city, round(abs(median_temperature_per_city_id - 24) + 10 * median_rain_per_city_id
        + 0.5 * median_weather_code_per_city_id, 6) AS penalty
    FROM mart)
SELECT row_number() OVER (ORDER BY penalty, city)::INTEGER AS rank, city, penalty
FROM scored WHERE penalty IS NOT NULL QUALIFY rank <= 20
"""

BACKTEST_RECOMMENDATIONS = f"""
WITH {READINGS},
known AS (
    SELECT DISTINCT runs.run_date, {FORECAST_KEY}
    FROM forecast_rows, (SELECT DISTINCT run_date FROM raw_forecast) runs
    WHERE forecast_rows.run_date <= runs.run_date),
scored AS (
    SELECT run_date, city,
        round(abs(median(temperature_2m) - 24) + 10 * median(rain) + 0.5 * median(weather_code::DOUBLE), 6) AS penalty
    FROM known SEMI JOIN dimension USING (city) GROUP BY run_date, city HAVING penalty IS NOT NULL),
judged AS (
    SELECT scored.*, count(date)::INTEGER AS n_days,
        count(*) FILTER (temperature_2m_max BETWEEN 18 AND 28 AND rain_sum < 1)::INTEGER AS n_pleasant
    FROM scored LEFT JOIN latest_days ON scored.city = latest_days.city AND temperature_2m_max + rain_sum IS NOT NULL
        AND date BETWEEN scored.run_date AND scored.run_date + 4
    GROUP BY ALL)
SELECT run_date, row_number() OVER (run ORDER BY penalty, city)::INTEGER AS rank, city, penalty, n_days, n_pleasant,
    sum(n_pleasant) OVER run / nullif(sum(n_days) OVER run, 0) AS baseline_share
FROM judged WINDOW run AS (PARTITION BY run_date) QUALIFY rank <= 20
"""

UNBEATEN_DESTINATIONS = f"""
WITH {READINGS},
competitors AS (
    SELECT time::DATE AS day, city, round(abs(avg(temperature_2m) - 24), 6) AS temperature_gap,
        round(sum(rain), 6) AS rain_sum, round(avg(cloud_cover), 6) AS mean_cloud_cover
    FROM latest_hours WHERE rain >= 0 AND temperature_2m + cloud_cover IS NOT NULL GROUP BY ALL HAVING count(*) = 24)
FROM competitors a WHERE NOT EXISTS (
    FROM competitors b
    WHERE b.day = a.day
        AND b.temperature_gap <= a.temperature_gap AND b.rain_sum <= a.rain_sum
        AND b.mean_cloud_cover <= a.mean_cloud_cover
        AND (b.temperature_gap < a.temperature_gap OR b.rain_sum < a.rain_sum
            OR b.mean_cloud_cover < a.mean_cloud_cover))
"""

DAILY_FORECAST_OUTLOOK = f"""
WITH {READINGS}
SELECT city, time::DATE AS day, count(*)::INTEGER AS n_hours, min(temperature_2m) AS temperature_min,
    max(temperature_2m) AS temperature_max, sum(rain) AS rain_sum, avg(cloud_cover) AS mean_cloud_cover,
    max(weather_code) AS worst_weather_code, (count(*) FILTER (rain > 0))::INTEGER AS n_wet_hours
FROM latest_hours GROUP BY ALL
"""

FORECAST_VS_NORMAL = f"""
WITH {READINGS},
highs AS (
    SELECT city, time::DATE AS day, max(temperature_2m) AS forecast_max
    FROM latest_hours GROUP BY ALL HAVING count(temperature_2m) = 24)
SELECT highs.city, day, forecast_max, count(temperature_2m_max)::INTEGER AS n_baseline,
    round(avg(temperature_2m_max), 9) AS normal_max, round(forecast_max - avg(temperature_2m_max), 9) AS anomaly,
    avg((temperature_2m_max < forecast_max)::DOUBLE) AS share_cooler
FROM highs LEFT JOIN latest_days
    ON latest_days.city = highs.city AND month(date) = month(day) AND year(date) < year(day)
GROUP BY highs.city, day, forecast_max
"""

NEARBY_DRIER_DESTINATION = f"""
WITH {READINGS},
newest AS (SELECT DISTINCT * FROM forecast_rows QUALIFY batch_seq = max(batch_seq) OVER (PARTITION BY city)),
cities AS (
    SELECT city, arg_min(latitude, time) AS latitude, arg_min(longitude, time) AS longitude,
        avg((rain > 0)::DOUBLE) AS wet_share
    FROM newest GROUP BY city HAVING count(rain) > 0),
pairs AS (
    SELECT a.city, b.city AS other, round({DISTANCE_KM}, 6) AS km,
        b.wet_share AS share, b.wet_share < a.wet_share AS drier
    FROM cities a JOIN cities b ON a.city != b.city AND round({DISTANCE_KM}, 6) <= 50),
answers AS (FROM pairs WHERE drier QUALIFY row_number() OVER (PARTITION BY city ORDER BY km, other) = 1)
SELECT city, wet_share, (SELECT count(*) FROM pairs WHERE pairs.city = cities.city) AS n_nearby,
    other AS drier_city, km AS distance_km, share AS drier_wet_share
FROM cities LEFT JOIN answers USING (city)
"""
