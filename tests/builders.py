"""Builders for small test inputs. All cities, readings and responses are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import Dataset, build_ddl_schema
from fairskies.sources.inputs import RESPONSE_SCHEMA

RUN_DATE = date(2024, 10, 9)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def build_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema."""
    fields = (field.split() for field in schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    )


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    columns = [field.split()[0] for field in schema.split(", ")]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(build_arrow_table(records, schema), schema)


def readings(spark: SparkSession, dataset: Dataset, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a dataset's stored schema, including lineage columns."""
    return frame(spark, rows, build_ddl_schema(dataset.stored_columns))


def responses(spark: SparkSession, *attempts: list[dict]) -> DataFrame:
    """Create a DataFrame from the responses of the given attempts."""
    return frame(
        spark,
        [response for attempt in attempts for response in attempt],
        RESPONSE_SCHEMA,
    )


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``RUN_DATE``."""
    return RUN_DATE + timedelta(days=offset)


def timestamp_at_hour(offset: int, base_date: date = RUN_DATE) -> datetime:
    """Return the timestamp ``offset`` hours after midnight on ``base_date``."""
    return datetime(base_date.year, base_date.month, base_date.day) + timedelta(
        hours=offset
    )


def _base_row(batch_seq: int, city: str) -> dict:
    return {
        "batch_seq": batch_seq,
        "run_date": RUN_DATE,
        "city": city,
        "latitude": 10.0,
        "longitude": 20.0,
    }


def archive_row(batch_seq: int, city: str, on: date = RUN_DATE, **changes) -> dict:
    """Build a daily archive row, defaulting to mild, dry weather."""
    times = {
        "date": on,
        "sunrise": timestamp_at_hour(6, on),
        "sunset": timestamp_at_hour(18, on),
    }
    measures = {
        "rain_sum": 0.0,
        "snowfall_sum": 0.0,
        "temperature_2m_min": 10.0,
        "temperature_2m_max": 20.0,
    }
    return _base_row(batch_seq, city) | times | measures | changes


def forecast_row(batch_seq: int, city: str, at: int = 0, **changes) -> dict:
    """Build an hourly forecast row, defaulting to mild, clear weather."""
    measures = {
        "weather_code": 0,
        "rain": 0.0,
        "temperature_2m": 15.0,
        "cloud_cover": 0,
    }
    return (
        _base_row(batch_seq, city)
        | {"time": timestamp_at_hour(at)}
        | measures
        | changes
    )


def current_row(batch_seq: int, city: str, **changes) -> dict:
    """Build a current conditions row, defaulting to mild, clear weather."""
    measures = {
        "weather_code": 0,
        "temperature_2m": 15.0,
        "rain": 0.0,
        "snowfall": 0.0,
        "cloud_cover": 0,
    }
    return _base_row(batch_seq, city) | measures | changes


def build_response_bodies(temperature: float = 15.0) -> dict[str, dict]:
    """Build the three response bodies of a valid attempt, with two archive days and two forecast hours."""
    daily = {
        "time": ["2024-10-07", "2024-10-08"],
        "sunrise": ["2024-10-07T06:00", None],
        "sunset": ["2024-10-07T18:00", None],
        "rain_sum": [0.0, 2.5],
        "snowfall_sum": [0, 0],
        "temperature_2m_min": [5.0, None],
        "temperature_2m_max": [temperature, temperature + 1],
    }
    hourly = {
        "time": ["2024-10-09T00:00", "2024-10-09T01:00"],
        "weather_code": [0, 61],
        "rain": [0.0, 0.4],
        "temperature_2m": [temperature, temperature + 1],
        "cloud_cover": [10, 90],
        "showers": [0.0],
    }
    current = {
        "weather_code": 3,
        "temperature_2m": temperature,
        "rain": 0.0,
        "snowfall": 0.0,
        "cloud_cover": 55,
    }
    places = [
        {"name": "First", "latitude": 1.5, "longitude": 2.5},
        {"name": "Second", "latitude": 8, "longitude": 9},
    ]
    return {
        "geocoding": {"results": places},
        "archive": {"latitude": 1.25, "daily": daily},
        "forecast": {
            "latitude": 1.25,
            "timezone": "Europe/Moscow",
            "current": current,
            "hourly": hourly,
        },
    }


ABSENT = object()


def build_attempt_responses(
    attempt_id: int,
    city: str | None,
    run_date: date = RUN_DATE,
    temperature: float = 15.0,
    changes: dict | None = None,
) -> list[dict]:
    """Build the response rows of one attempt, applying ``changes`` to valid defaults.

    ``changes`` maps a dotted path, such as 'archive.daily.time', to a replacement JSON value, or to ``ABSENT`` to
    remove the field. A bare endpoint name maps to ``ABSENT`` or a (status, body text) tuple.
    """
    bodies = build_response_bodies(temperature)
    for path, value in (changes or {}).items():
        *parent_keys, leaf_key = (
            int(key) if key.isdigit() else key for key in path.split(".")
        )
        node = bodies
        for key in parent_keys:
            node = node[key]
        if value is ABSENT:
            del node[leaf_key]
        else:
            node[leaf_key] = value
    http_responses = {
        name: body if isinstance(body, tuple) else (200, json.dumps(body))
        for name, body in bodies.items()
    }
    metadata = {
        "attempt_id": attempt_id,
        "city": city,
        "run_date": run_date,
        "fetched_at": timestamp_at_hour(attempt_id % 5, run_date),
    }
    return [
        metadata | {"endpoint": name, "status": status, "body": body}
        for name, (status, body) in http_responses.items()
    ]
