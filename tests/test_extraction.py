"""Tests for fetching responses, validating attempts and writing the raw layer."""

import io
import json
import urllib.error
import urllib.request

from fairskies.datasets import ARCHIVE, CURRENT, FORECAST
from fairskies.plans.fetch import fetch
from fairskies.queries.extraction import (
    fetch_weather_responses,
    flatten_archive_daily,
    flatten_forecast_hourly,
    project_current,
    render_raw_csv_files,
)
from fairskies.sources.provider import make_live_transport, make_http_call
from fairskies.sources.raw_files import batch_completeness, read_rows
from fairskies.sources.responses import read_landed_responses
from tests.awkward_tables import write
from tests.builders import (
    RUN_DATE,
    build_attempt_responses,
    build_response_bodies,
    day,
    frame,
    timestamp_at_hour,
    responses,
)
from tests.comparing import assert_tables_equal, values


def test_extracted_rows_round_trip_through_rendered_csv_files(spark, awkward_dir):
    files = render_raw_csv_files(spark, awkward_dir)
    query_by_dataset = {
        ARCHIVE: flatten_archive_daily,
        FORECAST: flatten_forecast_hourly,
        CURRENT: project_current,
    }
    for dataset, query in query_by_dataset.items():
        assert_tables_equal(
            read_rows(files, [dataset]).drop("path", "dataset"),
            query(spark, awkward_dir),
        )
    assert dict(values(files))[f"raw/forecast/{day(2)}/forecast_meteo_Case 1.csv"] == (
        "city,latitude,longitude,time,weather_code,rain,temperature_2m,cloud_cover\n"
        "Case 1,1.5,2.5,2024-10-09T00:00,0,,1.0,10\n"
        "Case 1,1.5,2.5,2024-10-09T01:00,61,,2.0,90\n"
    )


def test_render_writes_header_only_for_empty_arrays_and_escapes_slash_in_filename(
    spark, tmp_path
):
    empty_daily_arrays = {
        f"archive.daily.{key}": []
        for key in build_response_bodies()["archive"]["daily"]
    }
    write(
        tmp_path,
        {
            "api_responses": build_attempt_responses(
                1, "Biel/Bienne", changes=empty_daily_arrays
            )
        },
    )
    files = render_raw_csv_files(spark, str(tmp_path))
    assert values(files)[0] == (
        f"raw/archive/{RUN_DATE}/archive_meteo_Biel%2FBienne.csv",
        ",".join(ARCHIVE.columns) + "\n",
    )
    assert values(batch_completeness(files)) == [(RUN_DATE, 1, 1, 1, "ok")]
    assert values(read_rows(files), "city") == [("Biel/Bienne",)] * 3


def test_fetch_stops_attempt_at_first_failure_and_lands_all_responses(spark, tmp_path):
    response_bodies = build_response_bodies()

    # Fake provider that echoes the request parameters.
    def fake_call(endpoint, parameters, timeout_seconds):
        if parameters.get("name") == "Unreachable":
            raise TimeoutError
        if parameters.get("name") == "Unsupported":
            raise ValueError("a bug in the caller's own code")
        if parameters.get("name") == "Unknown":
            return 200, "{}"
        if parameters.get("name") == "Polar":
            return 200, json.dumps(
                {"results": [{"name": "Polar", "latitude": 89.0, "longitude": 0.0}]}
            )
        if parameters.get("latitude") == "89.0":
            return 429, "slow down"
        return 200, json.dumps(
            {
                **response_bodies[endpoint],
                "asked": parameters,
                "timeout": timeout_seconds,
            }
        )

    names = ["Fine", "Fine", None, "Polar", "Unknown", "Unreachable", "Unsupported"]
    cities = frame(spark, [(name,) for name in names], "city string")
    landing_dir = str(tmp_path / "landing")
    fetch(cities, [RUN_DATE], make_live_transport(fake_call, tasks=2), landing_dir)
    fetch(
        cities.filter("city = 'Unknown'"),
        [day(1)],
        make_live_transport(fake_call, tasks=1),
        landing_dir,
    )

    landed = read_landed_responses(spark, landing_dir)
    assert values(landed, "attempt_id", "city", "endpoint", "status") == [
        (1, "Fine", "archive", 200),
        (1, "Fine", "forecast", 200),
        (1, "Fine", "geocoding", 200),
        (2, "Polar", "archive", 429),
        (2, "Polar", "geocoding", 200),
        (3, "Unknown", "geocoding", 200),
        (4, "Unreachable", "geocoding", None),
        (5, "Unsupported", "geocoding", None),
        (6, "Unknown", "geocoding", 200),
    ]
    body = json.loads(
        landed.filter("attempt_id = 1 AND endpoint = 'archive'").first().body
    )
    assert body["timeout"] == 10
    assert (
        body["asked"].items()
        >= {
            "latitude": "1.5",
            "start_date": "2023-01-01",
            "end_date": str(RUN_DATE),
        }.items()
    )


def test_http_call_encodes_parameters_and_returns_error_statuses(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", {}, io.BytesIO(f"{url} {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    # The URL is a placeholder.
    call = make_http_call({"geocoding": "https://weather.example/search"})
    response = call("geocoding", {"name": "Île & Co"}, 10)
    assert response == (503, "https://weather.example/search?name=%C3%8Ele+%26+Co 10")
