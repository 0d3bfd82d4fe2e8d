"""Small input tables covering many edge cases. All data, including the corrupt text, is synthetic."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fairskies.datasets import DATASETS, build_ddl_schema
from fairskies.sources import inputs
from tests.builders import (
    ABSENT,
    archive_row,
    build_arrow_table,
    build_attempt_responses,
    build_response_bodies,
    current_row,
    day,
    forecast_row,
    timestamp_at_hour,
)

SCHEMAS = {
    "city_list": inputs.CITY_LIST_SCHEMA,
    "city_dim": inputs.CITY_DIMENSION_SCHEMA,
    "api_responses": inputs.RESPONSE_SCHEMA,
    "retry_responses": inputs.RESPONSE_SCHEMA,
    "raw_files": inputs.FILE_SCHEMA,
    "layer_files": inputs.LAYER_FILE_SCHEMA,
    **{
        f"raw_{dataset.name}": build_ddl_schema(dataset.stored_columns)
        for dataset in DATASETS
    },
}

# Near-duplicate names, duplicate coordinates, neighbours across the antimeridian and the pole, and two names that sort
# differently by code point and by UTF-16 code unit.
PLACES = {
    "Port Velmarou": (10.0, 20.0),
    "port_velmarou": (10.0, 20.0),
    ' Quay, "Old" ': (10.2, 20.1),
    "Cafe\N{COMBINING ACUTE ACCENT}": (-16.8, 179.95),
    "Café": (-16.8, -179.95),
    "\uff21 Wide": (89.9, 0.0),
    "\U00010400 Far": (89.9, 180.0),
    "#Back\\slash": (0.0, 0.0),
    "Constant": (45.0, 7.0),
    "Blank": (45.1, 7.0),
}

_GOOD_GEOCODING = json.dumps(build_response_bodies()["geocoding"])

# Overrides applied to a valid attempt, each with the expected failure reason (None if it still succeeds).
MALFORMED_ATTEMPTS = [
    ({}, None),
    ({"forecast.hourly.rain": None}, None),
    ({"archive.daily.sunrise": None, "forecast.current.rain": None}, None),
    ({"geocoding.results.0.name": None}, None),
    ({"geocoding.results.0.latitude": None}, None),
    ({"geocoding.results.1": None}, None),
    (
        {
            "geocoding.results.1.name": 'Tab\t"é"',
            "geocoding.results.1.longitude": ABSENT,
        },
        None,
    ),
    ({"forecast.daily": 7, "archive.hourly": {"time": "never"}}, None),
    (
        {
            f"archive.daily.{key}": []
            for key in build_response_bodies()["archive"]["daily"]
        },
        None,
    ),
    (
        {
            f"forecast.hourly.{key}": []
            for key in build_response_bodies()["forecast"]["hourly"]
        },
        None,
    ),
    ({"archive.daily.time.0": None, "forecast.hourly.time.1": None}, None),
    (
        {
            "forecast.timezone": "Europe/Berlin",
            "forecast.hourly.time": ["2024-10-27T02:30", "2024-03-31T02:30"],
        },
        None,
    ),
    ({"forecast.timezone": "auto"}, None),
    ({"forecast.timezone": "+03:00"}, None),
    ({"forecast.timezone": None, "forecast.hourly.time.0": "2024-03-10T02:00"}, None),
    ({"geocoding": (500, _GOOD_GEOCODING)}, "network"),
    ({"geocoding": (None, None), "archive": ABSENT, "forecast": ABSENT}, "network"),
    ({"geocoding": (200, _GOOD_GEOCODING[:-1])}, "network"),
    ({"geocoding": (200, _GOOD_GEOCODING + "<html>")}, "network"),
    ({"geocoding": (200, _GOOD_GEOCODING + "}")}, "network"),
    ({"geocoding": (200, _GOOD_GEOCODING.replace('"', "'"))}, "network"),
    ({"archive": (200, "404 Not Found")}, "network"),
    ({"archive": (200, "")}, "network"),
    ({"forecast": (200, None)}, "network"),
    ({"forecast": ABSENT, "archive.daily.time": ABSENT}, "network"),
    ({"geocoding.results": ABSENT, "archive": ABSENT}, "missing_field"),
    ({"geocoding.results.0.longitude": ABSENT}, "missing_field"),
    ({"archive.daily": ABSENT}, "missing_field"),
    ({"archive.daily": {}}, "missing_field"),
    ({"forecast.current": ABSENT, "archive.daily": None}, "missing_field"),
    (
        {"forecast.hourly.rain": ABSENT, "forecast.hourly.cloud_cover": [1]},
        "missing_field",
    ),
    ({"forecast.current.snowfall": ABSENT}, "missing_field"),
    ({"geocoding": (200, "null")}, "other"),
    ({"geocoding": (200, f"[{_GOOD_GEOCODING}]")}, "other"),
    ({"archive": (200, '"text"')}, "other"),
    ({"geocoding.results": None}, "other"),
    ({"geocoding.results": []}, "other"),
    (
        {"geocoding.results": {"name": "First", "latitude": 1.5, "longitude": 2.5}},
        "other",
    ),
    ({"geocoding.results.0": None}, "other"),
    ({"archive.daily": None}, "other"),
    ({"archive.daily": []}, "other"),
    ({"archive.daily.time": None}, "other"),
    ({"archive.daily.time": "2024-10-07"}, "other"),
    ({"archive.daily.rain_sum": [1.0], "forecast.hourly.rain": ABSENT}, "other"),
    ({"forecast.hourly.rain": 0.5}, "other"),
    ({"forecast.current": [1]}, "other"),
    ({"geocoding": (200, _GOOD_GEOCODING + ',"x":1')}, "network"),
    ({"geocoding": (200, f"{_GOOD_GEOCODING},{_GOOD_GEOCODING}")}, "network"),
    ({"geocoding": (200, _GOOD_GEOCODING + '],"x":[1')}, "network"),
    ({"geocoding": (200, json.dumps(_GOOD_GEOCODING))}, "other"),
    (
        {
            "geocoding": (
                200,
                '{"x": 1, "x": 2, "results": [{"name": null, "latitude": 1.5, "longitude": 2.5}]}',
            )
        },
        None,
    ),
]


def _build_responses() -> list[dict]:
    rows = build_attempt_responses(1, None) + build_attempt_responses(
        2, "Blank", day(3), changes={"forecast": (503, "busy")}
    )
    for index, (changes, _) in enumerate(MALFORMED_ATTEMPTS):
        rows += build_attempt_responses(
            100 + index, f"Case {index}", day(2), index, changes
        )
    for index, city in enumerate([*PLACES, "Case 8", "Case 9"]):
        rows += build_attempt_responses(200 + index, city, day(4), index) * 2
        rows += build_attempt_responses(
            300 + index,
            "Port Velmarou",
            day(2),
            index,
            {"archive": ABSENT} if index > 7 else None,
        )
    return rows


def _build_retries() -> list[dict]:
    unavailable = {"archive": (503, "busy"), "forecast": ABSENT}
    null_hourly = {"forecast.hourly": None}
    retries_by_city = {
        "Case 20": [unavailable, {"geocoding": ABSENT}, {}, {}],
        "Nowhere": [null_hourly],
        "Port Velmarou": [{}],
        "Blank": [{}],
    }
    rows = build_attempt_responses(900, "Blank", day(3)) + build_attempt_responses(
        901, "Case 21", day(2)
    )
    first_response, *other_responses = build_attempt_responses(902, "Constant", day(3))
    rows += [first_response | {"city": None}, *other_responses]
    for city_index, (city, retries) in enumerate(retries_by_city.items()):
        for retry_index, changes in enumerate(retries):
            rows += (
                build_attempt_responses(
                    1000 + 10 * city_index + retry_index,
                    city,
                    day(2),
                    9.0 + retry_index,
                    changes,
                )
                * 2
            )
    return rows


def _build_layer_files() -> list[dict]:
    contents = {
        "star_schema/dim_ville.csv": 'city_id,city\r\n4.0," Quay, ""Old"" "\r\n\r\n9,Idle\r\n',
        "star_schema/dim_ville/part-0.csv": "city,city_id\nIdle,9\n",
        "star_schema/dim_ville.csv.bak": "city_id,city\n1,Idle\n",
        "processed/archive_meteo_global/part-a.csv": "date,city,rain_sum\n2024-10-01,B,1e-05\n2024-10-01,A,n/a\n2024-",
        "processed/archive_meteo_global/part-b.csv": "city,date,wind\nA,2024-10-01,3\n,2024-10-02,4\n",
        "processed/archive_meteo_global/_temporary/part-c.csv": "city\nUnfinished\n",
        "processed/forecast_meteo_global.csv": (
            "city,time,temperature_2m,weather_code\nA,2024-10-01T05:00,1,3.0\nA,2024-10-01T01:00,1,3\nA,,4,NaN\nC,,2,0"
        ),
        "processed/forecast_meteo_global/part-0.csv": "",
    }
    return [{"path": path, "content": content} for path, content in contents.items()]


def _files() -> list[dict]:
    archive_header = "city,latitude,longitude,date,sunrise,sunset,rain_sum,snowfall_sum,temperature_2m_min,temperature_2m_max"
    forecast_header = (
        "city,latitude,longitude,time,weather_code,rain,temperature_2m,cloud_cover"
    )
    contents = {
        "raw/archive/2024-10-19/archive_meteo_A.csv": (
            f"{archive_header},wind\r\nA,1,2,2024-10-01,2024-10-01T06:00,,0.5,0,1e1,20,7\r\n\r\n"
            "A,1,2,2024-02-30,2024-10-01 06:00,2024-03-10T02:30,n/a,NaN,12f,-3.5,8\r\n,1,2,2024-10\r\n"
        ),
        "raw/archive/2024-10-19/archive_meteo_.csv": archive_header,
        "raw/forecast/2024-10-19/forecast_meteo_St. B.csv": (
            '"rain","city","time","cloud_cover"\n0.5," Quay, ""Old"" ",2024-10-19T01:00,3.0\n  \n'
            '0.5," Quay, ""Old"" ",n/a,3\n"","","2024-10-19T25:00",3.5\n0.1,"Cut, of'
        ),
        "raw/forecast/2024-10-19/current_meteo_A.csv": "",
        "raw/archive/2024-10-20/archive_meteo_A.csv": f"{archive_header}\nA,1,2,2024-10-02,,,1,1,1,1\n",
        "raw/archive/2024-10-21/archive_meteo_A.csv": f"{archive_header}\nA,1,2,2024-10-01,2024-10-01T06:00,,0.5,0,10,20",
        "raw/forecast/2024-10-21/forecast_meteo_A.csv": (
            f"{forecast_header}\n{forecast_header}\n"
            + "Constant,45.0,7.0,2024-10-01T00:00,0,0.0,15.0,0,surplus\n" * 2
        ),
        "raw/forecast/2024-10-21/current_meteo_x_meteo_y.csv": "City,rain\nA,0.2\n",
        "raw/archive/2024-10-22/notes.txt": "nothing today",
        "raw/forecast/2024-10-22/old/forecast_meteo_A.csv": forecast_header,
        "raw/archive/2024-10-19/forecast_meteo_A.csv": forecast_header,
        "raw/archive/2024-02-30/archive_meteo_A.csv": archive_header,
        "raw/archive/2024-10-19_backup/archive_meteo_A.csv": archive_header,
        "raw/archive/2024-10-19/archive_meteo_A.CSV": archive_header,
        "copy/raw/archive/2024-10-23/archive_meteo_A.csv": archive_header,
    }
    return [
        {"path": path, "modified_at": timestamp_at_hour(0), "content": content}
        for path, content in contents.items()
    ]


def _build_readings(rng: random.Random) -> dict[str, list[dict]]:
    def set_measures(row: dict, **measures) -> dict:
        """Set the measures on the row, occasionally injecting missing or out-of-range values."""
        if row["city"] == "Constant":
            return row
        for name, value in measures.items():
            edge_values = (
                [None, 101, -1]
                if isinstance(value, int)
                else [None, math.nan, -0.1, 99.9, -0.0]
            )
            row[name] = (
                None
                if row["city"] == "Blank"
                else rng.choice(edge_values) if rng.random() < 0.01 else value
            )
        return row

    def sample_rain() -> float:
        return rng.choice([0.0, 0.0, 0.0, 0.4, 1.0, 6.5])

    archive, forecast, current = [], [], []
    for city_index, (city, (latitude, longitude)) in enumerate(PLACES.items()):
        for batch_seq in rng.sample(range(1, 60), 12 if city_index == 0 else 3):
            latitude_shift = 0.5 if batch_seq % 4 == 0 and city != "Constant" else 0.0
            overrides = {
                "run_date": day(batch_seq % 2),
                "latitude": latitude - latitude_shift,
                "longitude": longitude,
            }
            has_long_history = city == "Constant" or (
                batch_seq % 3 == 0 and city_index % 2 == 0
            )
            first_day = date(2022, 12, 30) if has_long_history else day(-12)
            for offset in range((day(3) - first_day).days if city_index != 3 else 0):
                if rng.random() > 0.02:
                    row = archive_row(
                        batch_seq, city, first_day + timedelta(offset), **overrides
                    )
                    max_temp = round(
                        22 + 8 * math.sin(offset / 58) + rng.gauss(0, 2), 1
                    )
                    archive.append(
                        set_measures(
                            row,
                            rain_sum=sample_rain(),
                            snowfall_sum=0.0,
                            temperature_2m_max=max_temp,
                        )
                    )
            for offset in range(-2, 24 * 6 + 3):
                row = forecast_row(batch_seq, city, offset, **overrides)
                rain = 0.3 if (offset + batch_seq) % 30 < 9 else 0.0
                conditions = {
                    "weather_code": rng.choice([0, 3]),
                    "cloud_cover": rng.choice([0, 100]),
                }
                forecast.append(
                    set_measures(
                        row,
                        rain=rain,
                        temperature_2m=rng.randrange(36, 52) / 2,
                        **conditions,
                    )
                )
            current.append(
                set_measures(
                    current_row(batch_seq, city, **overrides),
                    temperature_2m=float(batch_seq % 3),
                )
            )
    tables = {"raw_archive": archive, "raw_forecast": forecast, "raw_current": current}
    return {
        name: rows + rng.sample(rows, len(rows) // 5) for name, rows in tables.items()
    }


def build() -> dict[str, list[dict]]:
    """Build the rows of each input table, keyed by table name."""
    return {
        "city_list": [
            {"city": city}
            for city in (
                *PLACES,
                None,
                "Constant",
                "PORT VELMAROU",
                "Case 20",
                "Nowhere",
            )
        ],
        "city_dim": [
            {"city_id": 7, "city": "Constant"},
            {"city_id": 2, "city": "Retired"},
        ],
        "api_responses": _build_responses(),
        "retry_responses": _build_retries(),
        "raw_files": _files(),
        "layer_files": _build_layer_files(),
        **_build_readings(random.Random(1)),
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write all input tables to a folder as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
