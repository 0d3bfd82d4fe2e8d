"""DuckDB SQL equivalents of the historical weather queries."""

from fairskies.queries.common_sql import READINGS

_PLEASANT_MONTHS = f"""
{READINGS},
pleasant_months AS (
    SELECT city, month(date)::INTEGER AS month, count(*)::INTEGER AS n_days,
        avg((temperature_2m_max BETWEEN 18 AND 28 AND rain_sum < 1)::DOUBLE) AS pleasant_share
    FROM latest_days WHERE temperature_2m_max + rain_sum IS NOT NULL GROUP BY ALL HAVING count(*) >= 20)
"""

MONTHLY_CLIMATE_NORMALS = f"""
WITH {READINGS}
SELECT city, month(date)::INTEGER AS month, count(*)::INTEGER AS n_days,
    round(avg(temperature_2m_min), 9) AS mean_temperature_min,
    round(avg(temperature_2m_max), 9) AS mean_temperature_max,
    round(avg(rain_sum), 9) AS mean_rain, round(avg(snowfall_sum), 9) AS mean_snowfall,
    round(avg((rain_sum >= 1)::DOUBLE), 9) AS wet_share,
    round(avg((epoch(sunset) - epoch(sunrise)) / 3600), 9) AS mean_daylight_hours
FROM latest_days GROUP BY ALL
"""

BEST_MONTH_PER_CITY = f"""
WITH {_PLEASANT_MONTHS}
FROM pleasant_months QUALIFY row_number() OVER (PARTITION BY city ORDER BY pleasant_share DESC, month) = 1
"""

TOP_DESTINATIONS_BY_MONTH = f"""
WITH {_PLEASANT_MONTHS}
SELECT month, row_number() OVER (PARTITION BY month ORDER BY pleasant_share DESC, n_days DESC, city)::INTEGER AS rank,
    city, n_days, pleasant_share
FROM pleasant_months QUALIFY rank <= 10
"""

WEATHER_ROLLUP = f"""
WITH {READINGS},
levels AS (
    SELECT CASE grouping(city, year, month) WHEN 0 THEN 'city_month' WHEN 1 THEN 'city_year' WHEN 3 THEN 'city'
                                            WHEN 4 THEN 'month' ELSE 'all' END AS level,
        city, year, month, count(*) AS n_days, min(temperature_2m_min) AS lowest, max(temperature_2m_max) AS highest,
        avg(temperature_2m_max) AS mean_max, sum(rain_sum) AS total_rain
    FROM (SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month FROM latest_days)
    GROUP BY GROUPING SETS ((city, year, month), (city, year), (city), (year, month), ()) HAVING count(*) > 0)
SELECT a.* REPLACE (round(a.mean_max, 9) AS mean_max, round(a.total_rain, 9) AS total_rain),
    round(a.mean_max - b.mean_max, 9) AS mean_max_change
FROM levels a LEFT JOIN levels b
    ON a.level = b.level AND a.city IS NOT DISTINCT FROM b.city AND a.month IS NOT DISTINCT FROM b.month
    AND a.year = b.year + 1
"""

ROLLING_WEATHER_TREND = f"""
WITH {READINGS}
SELECT city, date,
    round(avg(temperature_2m_max) OVER short, 9) AS mean_max_7d,
    round(avg(temperature_2m_max) OVER long, 9) AS mean_max_30d,
    round(sum(rain_sum) OVER short, 9) AS rain_7d, round(sum(rain_sum) OVER long, 9) AS rain_30d,
    (count(*) OVER long)::INTEGER AS n_days_30d
FROM latest_days
WINDOW short AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    long AS (PARTITION BY city ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""

LONGEST_DRY_SPELLS = f"""
WITH {READINGS},
dry AS (
    SELECT city, date, date - row_number() OVER (PARTITION BY city ORDER BY date)::INTEGER AS run
    FROM latest_days WHERE rain_sum = 0 AND snowfall_sum = 0),
spells AS (
    SELECT city, min(date) AS spell_start, max(date) AS spell_end, count(*) AS n_days FROM dry GROUP BY city, run)
SELECT city, spell_start, spell_end, coalesce(n_days, 0)::INTEGER AS n_days,
    (count(*) FILTER (spells.n_days >= 7) OVER (PARTITION BY city))::INTEGER AS n_week_spells
FROM (SELECT DISTINCT city FROM raw_archive) LEFT JOIN spells USING (city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY spells.n_days DESC, spell_start) = 1
"""

CLEAN_DAILY_SERIES = f"""
WITH {READINGS},
calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM latest_days GROUP BY city),
observed AS (
    FROM (SELECT city, date, unnest(['min', 'max']) AS kind, unnest([temperature_2m_min, temperature_2m_max]) AS value
          FROM latest_days WHERE (temperature_2m_min > temperature_2m_max) IS NOT TRUE)
    WHERE value BETWEEN -90 AND 60),
filled AS (
    SELECT day.city, day.date, day.kind,
        if(a.date = b.date, 'observed', if(b.date - a.date <= 8, 'interpolated', 'missing')) AS source,
        CASE source WHEN 'observed' THEN a.value WHEN 'interpolated'
            THEN round(a.value + (b.value - a.value) * (day.date - a.date) / (b.date - a.date), 9) END AS degrees
    FROM (SELECT *, unnest(['min', 'max']) AS kind FROM calendar) AS day
    ASOF LEFT JOIN observed a ON a.city = day.city AND a.kind = day.kind AND day.date >= a.date
    ASOF LEFT JOIN observed b ON b.city = day.city AND b.kind = day.kind AND day.date <= b.date)
SELECT city, date, low.degrees AS temperature_2m_min, high.degrees AS temperature_2m_max,
    if(rain_sum >= 0, rain_sum, NULL) AS rain_sum, if(snowfall_sum >= 0, snowfall_sum, NULL) AS snowfall_sum,
    low.source AS min_source, high.source AS max_source
FROM filled low JOIN filled high USING (city, date) LEFT JOIN latest_days USING (city, date)
WHERE low.kind = 'min' AND high.kind = 'max'
"""
