"""Tests for streaming jobs with late, duplicate and out-of-order data, restarts and replays."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fairskies.datasets import CURRENT, FORECAST
from fairskies.plans.tables import ATTEMPTS, DIMENSION, HISTORY, MART
from fairskies.queries.streams import incremental_merge_stream
from fairskies.queries.streams_sql import LIVE_STAR_WITHOUT_IDS
from fairskies.sources.inputs import Inputs
from fairskies.sources.warehouse import Table
from fairskies.streaming import runner
from fairskies.streaming.files import FILE_INGEST, INGESTED, LOAD_LOG
from fairskies.streaming.readings import (
    ALERTS,
    BOARD,
    CURRENT_BOARD,
    FORECAST_HISTORY,
    rain_alerts,
)
from fairskies.streaming.responses import (
    ENDPOINT_HEALTH,
    HEALTH,
    STAR_FROM_RESPONSES,
    PENDING_RESPONSES,
)
from tests.builders import (
    RUN_DATE,
    build_attempt_responses,
    current_row,
    forecast_row,
    frame,
    timestamp_at_hour,
)
from tests.comparing import assert_tables_equal, run_sql, values

JOURNAL = Table("test/journal", "n int")
JOURNAL_JOB = runner.StreamJob(
    "journal",
    JOURNAL.schema,
    lambda transaction, batch_df: transaction.append(JOURNAL, batch_df),
)


def apply_micro_batch(job, warehouse, rows):
    """Apply rows as the job's next micro-batch."""
    batch_df = frame(warehouse.spark, rows, job.schema)
    runner.apply_batch(job, warehouse, batch_df, warehouse.snapshot().version, "test")


def land_and_run(job, warehouse, landing_dir: Path, *numbers):
    frame(warehouse.spark, [(n,) for n in numbers], job.schema).write.mode(
        "append"
    ).parquet(str(landing_dir))
    runner.start(
        job, warehouse, job.landed_rows(warehouse.spark, str(landing_dir))
    ).awaitTermination()


def test_batch_failed_before_commit_is_applied_once_on_restart(warehouse, tmp_path):
    def write_then_fail(transaction, batch_df):
        JOURNAL_JOB.fold(transaction, batch_df)
        raise OSError("cluster lost")

    land_and_run(JOURNAL_JOB, warehouse, tmp_path / "landing", 1)
    with pytest.raises(StreamingQueryException):
        land_and_run(
            replace(JOURNAL_JOB, fold=write_then_fail),
            warehouse,
            tmp_path / "landing",
            2,
        )
    assert values(warehouse.read(JOURNAL)) == [(1,)]
    land_and_run(JOURNAL_JOB, warehouse, tmp_path / "landing", 3)
    assert values(warehouse.read(JOURNAL)) == [(1,), (2,), (3,)]


def test_committed_batch_is_skipped_on_replay(warehouse, tmp_path, monkeypatch):
    original_apply_batch = runner.apply_batch

    def commit_then_fail(*args):
        original_apply_batch(*args)
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "apply_batch", commit_then_fail)
        land_and_run(JOURNAL_JOB, warehouse, tmp_path / "landing", 1)
    land_and_run(JOURNAL_JOB, warehouse, tmp_path / "landing", 2)
    assert values(warehouse.read(JOURNAL)) == [(1,), (2,)]
    assert warehouse.snapshot().notes["streams"]["journal"]["query_id"]


def test_new_checkpoint_is_not_treated_as_replay(spark, warehouse):
    runner.apply_batch(
        JOURNAL_JOB, warehouse, frame(spark, [(1,)], "n int"), 5, "old query"
    )
    runner.apply_batch(
        JOURNAL_JOB, warehouse, frame(spark, [(2,)], "n int"), 0, "new query"
    )
    assert values(warehouse.read(JOURNAL)) == [(1,), (2,)]


def test_attempt_is_merged_when_last_response_arrives(warehouse):
    geocoding, archive, forecast = build_attempt_responses(1, "A")
    apply_micro_batch(
        STAR_FROM_RESPONSES,
        warehouse,
        [forecast, *build_attempt_responses(2, "Bad", changes={"archive": (500, "")})],
    )
    assert values(warehouse.read(ATTEMPTS), "city", "reason") == [
        ("A", "network"),
        ("Bad", "network"),
    ]

    apply_micro_batch(
        STAR_FROM_RESPONSES,
        warehouse,
        [geocoding, forecast, *build_attempt_responses(3, "B")],
    )
    apply_micro_batch(STAR_FROM_RESPONSES, warehouse, [archive])
    assert warehouse.read(PENDING_RESPONSES).isEmpty()

    apply_micro_batch(STAR_FROM_RESPONSES, warehouse, [archive])
    assert values(warehouse.read(ATTEMPTS), "city", "ok") == [
        ("A", True),
        ("B", True),
        ("Bad", False),
    ]
    assert values(warehouse.read(DIMENSION)) == [(1, "B"), (2, "A")]
    assert values(warehouse.read(MART)) == [(1, 15.5, 0.2, 30.5), (2, 15.5, 0.2, 30.5)]


def test_failed_attempt_stays_pending_without_weather_data(warehouse):
    geocoding, archive, forecast = build_attempt_responses(
        1, "A", changes={"forecast.current": [1]}
    )
    null_city_responses = build_attempt_responses(2, None)
    incomplete_responses = build_attempt_responses(3, "B")[1:]
    apply_micro_batch(
        STAR_FROM_RESPONSES,
        warehouse,
        [archive, forecast, *null_city_responses, *incomplete_responses],
    )
    pending_df = warehouse.read(PENDING_RESPONSES).selectExpr(
        "attempt_id", "daily IS NOT NULL OR hourly IS NOT NULL"
    )
    assert values(pending_df) == [(1, False), (1, False), (3, True), (3, True)]

    apply_micro_batch(STAR_FROM_RESPONSES, warehouse, [geocoding])
    assert values(warehouse.read(ATTEMPTS), "attempt_id", "reason") == [
        (1, "other"),
        (2, "other"),
        (3, "network"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_streaming_star_schema_contains_all_successful_attempts_with_valid_ids(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    star_df = incremental_merge_stream(spark, data_dir)
    assert_tables_equal(
        star_df.drop("city_id"), run_sql(LIVE_STAR_WITHOUT_IDS, data_dir)
    )

    existing_ids = dict(
        values(Inputs(spark, data_dir).city_dimension(), "city", "city_id")
    )
    ids = dict(values(star_df, "city", "city_id"))
    assert len(set(ids.values())) == len(ids)
    assert all(
        (
            ids[city] == existing_ids[city]
            if city in existing_ids
            else ids[city] > max(existing_ids.values())
        )
        for city in ids
    )


def test_duplicate_responses_are_counted_once(warehouse):
    network_failure = build_attempt_responses(
        5, "A", changes={"geocoding": (None, None)}
    )[:1]
    rate_limited = build_attempt_responses(10, "A", changes={"geocoding": (429, "")})[
        :1
    ]
    apply_micro_batch(ENDPOINT_HEALTH, warehouse, network_failure * 2)
    apply_micro_batch(
        ENDPOINT_HEALTH,
        warehouse,
        network_failure + rate_limited + build_attempt_responses(15, "B")[:1],
    )
    assert values(warehouse.read(HEALTH)) == [
        ("geocoding", timestamp_at_hour(0), 3, 1, 1, 1)
    ]


def test_duplicate_files_are_ingested_once(warehouse):
    file = (
        f"raw/forecast/{RUN_DATE}/current_meteo_A.csv",
        timestamp_at_hour(0),
        "city,rain\nA,1\nA,1\n",
    )
    apply_micro_batch(FILE_INGEST, warehouse, [file, file])
    apply_micro_batch(FILE_INGEST, warehouse, [file])
    assert values(warehouse.read(LOAD_LOG), "n_rows") == [(2,)]
    assert warehouse.read(INGESTED[CURRENT]).count() == 2


def test_history_keeps_highest_batch_seq_regardless_of_arrival_order(warehouse):
    for row in (
        forecast_row(5, "A", 1),
        forecast_row(2, "A", 9),
        forecast_row(5, "A", 0),
    ):
        apply_micro_batch(FORECAST_HISTORY, warehouse, [row])
    assert values(warehouse.read(HISTORY[FORECAST]), "batch_seq", "time") == [
        (5, timestamp_at_hour(1))
    ]


def test_late_row_can_update_board_previous_temperature(warehouse):
    temperatures = []
    for batch_seq in (9, 9, 2, 5, 3, 12):
        apply_micro_batch(
            CURRENT_BOARD,
            warehouse,
            [current_row(batch_seq, "A", temperature_2m=float(batch_seq))],
        )
        temperatures += values(
            warehouse.read(BOARD), "temperature_2m", "previous_temperature"
        )
    assert temperatures == [
        (9.0, None),
        (9.0, None),
        (9.0, 2.0),
        (9.0, 5.0),
        (9.0, 5.0),
        (12.0, 9.0),
    ]


def test_alerts_are_raised_extended_split_and_retracted(warehouse):
    def get_alerts_after_batch(batch_seq, hours, rain=1.0, city="A"):
        apply_micro_batch(
            rain_alerts(),
            warehouse,
            [forecast_row(batch_seq, city, hour, rain=rain) for hour in hours],
        )
        return values(
            warehouse.read(ALERTS).filter("city = 'A'"), "first_hour", "n_hours"
        )

    assert get_alerts_after_batch(1, range(20, 25)) == []
    assert get_alerts_after_batch(1, [25]) == [(timestamp_at_hour(20), 6)]
    assert get_alerts_after_batch(1, range(26, 80)) == [(timestamp_at_hour(20), 60)]
    assert get_alerts_after_batch(1, [80]) == [(timestamp_at_hour(20), 61)]
    assert get_alerts_after_batch(1, range(70, 90), city="B") == [
        (timestamp_at_hour(20), 61)
    ]
    assert get_alerts_after_batch(3, [74], rain=None) == [
        (timestamp_at_hour(20), 54),
        (timestamp_at_hour(75), 6),
    ]
    assert get_alerts_after_batch(2, [74]) == [
        (timestamp_at_hour(20), 54),
        (timestamp_at_hour(75), 6),
    ]
    assert get_alerts_after_batch(4, [80], rain=0.0) == [(timestamp_at_hour(20), 54)]
