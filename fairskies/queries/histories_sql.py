"""DuckDB SQL for the queries that maintain the history tables."""

from fairskies.queries.common_sql import FORECAST_KEY, READINGS

FILTER_ARCHIVE_RANGE = f"WITH {READINGS} FROM archive_rows WHERE date BETWEEN DATE '2023-01-01' AND run_date"

FILTER_FORECAST_HORIZON = (
    f"WITH {READINGS} FROM forecast_rows WHERE time >= run_date AND time < run_date + 5"
)

MERGE_ARCHIVE_HISTORY = f"WITH {READINGS} FROM archive_history"

MERGE_FORECAST_HISTORY = f"WITH {READINGS} FROM forecast_history"

MERGE_CURRENT_HISTORY = f"WITH {READINGS} FROM current_history"

REMERGE_OLD_RUN_DATE = f"""
WITH {READINGS},
marked AS (
    SELECT *,
        run_date = min(run_date) OVER () AND batch_seq = max(batch_seq) OVER (PARTITION BY city, run_date) AS again
    FROM forecast_rows)
SELECT * EXCLUDE (batch_seq, again) FROM marked
QUALIFY row_number() OVER (PARTITION BY {FORECAST_KEY} ORDER BY again DESC, batch_seq DESC, time DESC) = 1
"""

UPSERT_LATEST_FORECAST = f"WITH {READINGS} FROM latest_hours"

UPSERT_LATEST_ARCHIVE = f"""
WITH {READINGS}
SELECT latest_days.*, first_batch_seq
FROM latest_days
JOIN (SELECT city, date, min(batch_seq) AS first_batch_seq FROM raw_archive GROUP BY ALL) USING (city, date)
"""
