"""Weather API client: request builders and the transports that execute them.

A transport maps a DataFrame of requests to a DataFrame of responses, so API calls run on the executors. Request rows
are ``(attempt_id, city, run_date, endpoint, parameters, timeout_seconds, nth_try)``, and response rows follow
``RESPONSE_SCHEMA``.
"""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, row_number

from fairskies.datasets import (
    ARCHIVE,
    ARCHIVE_START,
    CURRENT,
    FORECAST,
    FORECAST_DAYS,
    REPORT_TIMEZONE,
    Dataset,
)
from fairskies.session import materialize
from fairskies.sources.inputs import RESPONSE_SCHEMA
from fairskies.sources.responses import ATTEMPT_KEY, ENDPOINTS, SECTIONS

TIMEOUT_SECONDS = 10.0

Transport = Callable[[DataFrame], DataFrame]

# Takes an endpoint, its query parameters and a timeout in seconds. Returns the HTTP status and body, or raises.
Call = Callable[[str, dict[str, str], float], tuple[int, str]]


def _requested_fields_sql(dataset: Dataset) -> str:
    return (
        "'" + ",".join(key for key in SECTIONS[dataset].fields if key != "time") + "'"
    )


# Query parameters for each endpoint, as SQL expressions over the attempt columns.
_LOCATION_PARAMETERS = {
    "latitude": "latitude",
    "longitude": "longitude",
    "timezone": f"'{REPORT_TIMEZONE}'",
}
_PARAMETERS = {
    "geocoding": {"name": "city", "count": "10", "format": "'json'"},
    "archive": {
        **_LOCATION_PARAMETERS,
        "start_date": f"'{ARCHIVE_START}'",
        "end_date": "run_date",
        "daily": _requested_fields_sql(ARCHIVE),
    },
    "forecast": {
        **_LOCATION_PARAMETERS,
        "forecast_days": FORECAST_DAYS,
        "hourly": _requested_fields_sql(FORECAST),
        "current": _requested_fields_sql(CURRENT),
    },
}


def build_requests(
    attempts: DataFrame, endpoint: str, timeout_seconds: float, attempt_number: int
) -> DataFrame:
    """Build one request per attempt for an endpoint. The two weather endpoints require attempts with coordinates."""
    map_entries_sql = ", ".join(
        f"'{name}', string({value})" for name, value in _PARAMETERS[endpoint].items()
    )
    return attempts.selectExpr(
        *ATTEMPT_KEY,
        f"'{endpoint}' AS endpoint",
        f"map({map_entries_sql}) AS parameters",
        f"double({timeout_seconds}) AS timeout_seconds",
        f"{attempt_number} AS nth_try",
    )


def make_http_call(urls: Mapping[str, str]) -> Call:
    """Create a callable that sends a GET request to the URL configured for an endpoint."""
    urls = dict(urls)

    def http_get(
        endpoint: str, parameters: dict[str, str], timeout_seconds: float
    ) -> tuple[int, str]:
        url = f"{urls[endpoint]}?{urllib.parse.urlencode(parameters)}"
        try:
            response = urllib.request.urlopen(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")

    return http_get


def make_live_transport(
    api_call: Call, tasks: int = 8, threads_per_task: int = 4
) -> Transport:
    """Create a transport that makes one API call per request, at most ``tasks * threads_per_task`` concurrently.

    Any exception raised by a call becomes a response with a null status, so it fails only that city's attempt.
    """

    def fetch_response(request: dict) -> tuple[int | None, str | None, datetime]:
        try:
            status, body = api_call(
                request["endpoint"],
                dict(request["parameters"]),
                request["timeout_seconds"],
            )
        except Exception:
            status, body = None, None
        return (
            status,
            body,
            datetime.now(ZoneInfo(REPORT_TIMEZONE)).replace(tzinfo=None),
        )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Response bodies are large, so keep only a few dozen in memory at a time.
        chunk_size = 16 * threads_per_task
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        with ThreadPoolExecutor(threads_per_task) as pool:
            for requests in chunks:
                statuses, bodies, timestamps = zip(
                    *pool.map(fetch_response, requests.to_pylist())
                )
                yield (
                    requests.select([*ATTEMPT_KEY, "endpoint"])
                    .append_column("status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                    .append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                    )
                )

    return lambda requests: requests.repartition(tasks, "attempt_id").mapInArrow(
        fetch_batches, RESPONSE_SCHEMA
    )


def _lookup_recorded_responses(recorded: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row per attempt and endpoint, with the recorded response if there is one."""
    calls = attempts.withColumn("endpoint", explode(lit(list(ENDPOINTS))))
    join_keys = [*ATTEMPT_KEY, "endpoint"]
    return materialize(
        calls.join(recorded, join_keys, "left")
        .dropDuplicates(join_keys)
        .drop("attempt_id")
    )


def _to_responses(joined_df: DataFrame) -> DataFrame:
    """Select the response columns. An unrecorded call becomes a network failure at the start of its run date."""
    fetched_at = "coalesce(fetched_at, cast(run_date AS timestamp_ntz)) AS fetched_at"
    return joined_df.selectExpr(*ATTEMPT_KEY, "endpoint", "status", "body", fetched_at)


def make_replay_transport(recorded: DataFrame) -> Transport:
    """Create an offline transport that replays the latest recorded attempt for each city and run date."""
    latest_attempts = recorded.groupBy("city", "run_date").agg(
        F.max("attempt_id").alias("attempt_id")
    )
    responses = _lookup_recorded_responses(recorded, latest_attempts)
    return lambda requests: _to_responses(
        requests.join(responses, ["city", "run_date", "endpoint"], "left")
    )


def make_retry_replay_transport(recorded: DataFrame) -> Transport:
    """Create an offline retry transport that replays a city's nth recorded attempt, if any, on its nth try."""
    attempt_number = row_number().over(
        Window.partitionBy("city", "run_date").orderBy("attempt_id")
    )
    responses = _lookup_recorded_responses(
        recorded,
        recorded.select(*ATTEMPT_KEY).distinct().withColumn("nth_try", attempt_number),
    )
    return lambda requests: _to_responses(
        requests.join(responses, ["city", "run_date", "endpoint", "nth_try"])
    )
