"""DuckDB SQL for the landing zone queries."""

from fairskies.queries.common_sql import ALL_COLUMNS, ARCHIVE_COLUMNS, FILES, READINGS

ROUTE_RAW_FILES = f"""
WITH {FILES}
SELECT path, coalesce(dataset, 'ignored') AS kind, run_date, file_city FROM raw_files LEFT JOIN data_files USING (path)
"""

CHECK_BATCH_COMPLETE = f"""
WITH {FILES},
located AS (
    SELECT split_part(path, '/', 2) AS folder, try_cast(split_part(path, '/', 3) AS DATE) AS day, dataset
    FROM raw_files LEFT JOIN data_files USING (path)
    WHERE regexp_matches(path, '^raw/(archive|forecast)/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/'))
SELECT day AS run_date,
    count(*) FILTER (dataset = 'archive') AS n_archive_files,
    count(*) FILTER (dataset = 'forecast') AS n_forecast_files,
    count(*) FILTER (dataset = 'current') AS n_current_files,
    CASE WHEN count(DISTINCT folder) < 2 THEN 'missing_folder'
         WHEN count(DISTINCT dataset) < 3 THEN 'missing_dataset' ELSE 'ok' END AS status
FROM located WHERE day IS NOT NULL GROUP BY day
"""

SCAN_RAW_CSV = f"WITH {FILES} FROM file_rows"

INFER_CSV_SCHEMA = f"""
WITH {FILES},
headers AS (SELECT dataset, name, count(*) AS n_files FROM header_names GROUP BY ALL),
totals AS (SELECT dataset, count(*) AS n_all FROM data_files GROUP BY ALL),
contents AS (
    SELECT dataset, name, count(value) AS n_values, count(*) - count(value) AS n_missing,
        CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
             WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
             WHEN count(value) > 0 THEN 'string' END AS inferred_type
    FROM (SELECT dataset, name, nullif(text, 'n/a') AS value FROM named_fields) GROUP BY dataset, name)
SELECT dataset, name AS column_name, inferred_type, n_files, n_all - n_files AS n_files_without,
    coalesce(n_values, 0) AS n_values, coalesce(n_missing, 0) AS n_missing
FROM headers JOIN totals USING (dataset) LEFT JOIN contents USING (dataset, name)
"""

MERGE_STAGE = f"""
WITH {READINGS}, {FILES},
everything AS (
    SELECT 'archive' AS dataset, 0 AS origin, batch_seq AS turn, * FROM archive_rows
    UNION ALL BY NAME SELECT 'forecast' AS dataset, 0 AS origin, batch_seq AS turn, * FROM forecast_rows
    UNION ALL BY NAME SELECT 'current' AS dataset, 0 AS origin, batch_seq AS turn, * FROM current_rows
    UNION ALL BY NAME SELECT 1 AS origin, run_date - DATE '1970-01-01' AS turn, * FROM file_rows
    WHERE run_date IN (SELECT run_date FROM data_files GROUP BY run_date HAVING count(DISTINCT dataset) = 3))
SELECT dataset, run_date, {ALL_COLUMNS} FROM everything
QUALIFY row_number() OVER (
    PARTITION BY dataset, {ARCHIVE_COLUMNS}, weather_code, rain, temperature_2m, snowfall, cloud_cover
    ORDER BY origin DESC, turn DESC, time DESC NULLS LAST) = 1
"""
