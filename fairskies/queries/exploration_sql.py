"""DuckDB SQL for the history table profiling queries."""

from fairskies.queries.common_sql import ALL_COLUMNS, READINGS

_STATISTICS = """
    count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max
"""

_VALUES = f"""
{READINGS},
archive_values AS (
    FROM archive_history
    UNPIVOT INCLUDE NULLS (value FOR measure IN (rain_sum, snowfall_sum, temperature_2m_min, temperature_2m_max))),
plotted AS (FROM archive_values WHERE measure != 'snowfall_sum' AND value IS NOT NULL)
"""

HISTORY_SHAPES = f"""
WITH {READINGS}
SELECT 'archive' AS dataset, count(*) AS n_rows, 10 AS n_columns, count(DISTINCT city) AS n_cities FROM archive_history
UNION ALL SELECT 'forecast', count(*), 8, count(DISTINCT city) FROM forecast_history
UNION ALL SELECT 'current', count(*), 8, count(DISTINCT city) FROM current_history
"""

HISTORY_HEAD = f"""
WITH {READINGS},
everything AS (
    SELECT 'archive' AS dataset, * FROM archive_history
    UNION ALL BY NAME SELECT 'forecast' AS dataset, * FROM forecast_history
    UNION ALL BY NAME SELECT 'current' AS dataset, * FROM current_history)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY batch_seq, city, date, time) - 1)::INTEGER AS pos,
    {ALL_COLUMNS}
FROM everything QUALIFY pos < 5
"""

DESCRIBE_HISTORIES = f"WITH {READINGS}" + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name, {_STATISTICS}
    FROM (SELECT {column}::DOUBLE AS value FROM {dataset}_history)
    """
    for dataset, measures in (
        (
            "archive",
            ("rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max"),
        ),
        ("forecast", ("weather_code", "rain", "temperature_2m", "cloud_cover")),
        (
            "current",
            ("weather_code", "temperature_2m", "rain", "snowfall", "cloud_cover"),
        ),
    )
    for column in ("latitude", "longitude", *measures)
)

DESCRIBE_BY_CITY = f"WITH {_VALUES} SELECT city, measure, {_STATISTICS} FROM archive_values GROUP BY city, measure"

HISTOGRAM_BY_CITY = f"""
WITH {_VALUES},
spreads AS (
    SELECT city, measure, count(*) AS total, min(value) AS low, max(value) - min(value) AS span,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM plotted GROUP BY city, measure),
layouts AS (
    SELECT *, CASE WHEN span = 0 THEN 1 ELSE ceil(round(greatest(log2(total) + 1, CASE WHEN iqr = 0 THEN 2 * sqrt(total)
        ELSE least(span * pow(total, 1 / 3) / (2 * iqr), 2 * sqrt(total)) END), 9)) END::INTEGER AS k
    FROM spreads),
counts AS (
    SELECT city, measure, count(*) AS n,
        CASE WHEN span = 0 THEN 0 ELSE least(k - 1, floor(round(k * (value - low) / span, 9))) END AS bin
    FROM plotted JOIN layouts USING (city, measure) GROUP BY ALL),
bins AS (SELECT *, unnest(range(k))::INTEGER AS bin FROM layouts)
SELECT city, measure, bins.bin,
    round(CASE WHEN span = 0 THEN low - 0.5 ELSE low + bins.bin * span / k END, 9) AS lo,
    round(CASE WHEN span = 0 THEN low + 0.5 ELSE low + (bins.bin + 1) * span / k END, 9) AS hi,
    coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (city, measure, bin)
"""

KDE_BY_CITY = f"""
WITH {_VALUES},
curves AS (
    SELECT city, measure, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM plotted GROUP BY city, measure HAVING low < high),
grid AS (SELECT *, low + i * (high - low) / 199 AS x FROM (SELECT *, unnest(range(200))::INTEGER AS i FROM curves)),
densities AS (
    SELECT city, measure, i, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN plotted USING (city, measure) GROUP BY ALL)
SELECT city, measure, i, if(abs(x) < 1e-12, 0, x) AS x, if(density < 1e-12, 0, density) AS density FROM densities
"""

CITY_MEASURE_SERIES = f"""
WITH {_VALUES} SELECT date, latitude, longitude, measure, value FROM plotted WHERE city = 'Port Velmarou'
"""

PROFILE_CITIES = f"""
WITH {_VALUES},
ranked AS (
    SELECT row_number() OVER (ORDER BY min(batch_seq), city)::INTEGER AS city_rank, city
    FROM archive_history GROUP BY city QUALIFY city_rank <= 3),
requested AS (SELECT *, unnest(['temperature_2m_min', 'temperature_2m_max', 'rain', 'rain_sum']) AS measure FROM ranked)
SELECT city_rank, city, measure, count(value) AS n_values,
    CASE WHEN measure = 'rain' THEN 'column_absent' WHEN count(value) = 0 THEN 'no_data' ELSE 'ok' END AS status
FROM requested LEFT JOIN plotted USING (city, measure) GROUP BY city_rank, city, measure
"""
