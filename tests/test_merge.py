"""Tests for history deduplication and for merging CSV files from landing directories."""

import math

import pytest

from fairskies.datasets import ARCHIVE, CURRENT, FORECAST
from fairskies.plans.merge import (
    IncompleteBatchError,
    merge_all_files,
    merge_as_newest,
    merge_files_for_date,
    merge_rows,
    next_batch_seq,
    upsert_archive_days,
)
from fairskies.plans.tables import HISTORY, LATEST_ARCHIVE
from fairskies.sources.raw_files import read_landing_folder
from tests.builders import (
    RUN_DATE,
    archive_row,
    current_row,
    day,
    forecast_row,
    frame,
    timestamp_at_hour,
    readings,
)
from tests.comparing import values


def merge_and_read(warehouse, dataset, rows, merge_fn=merge_rows):
    with warehouse.transaction() as transaction:
        merge_fn(transaction, {dataset: readings(warehouse.spark, dataset, rows)})
    return warehouse.read(HISTORY[dataset])


def test_merge_deduplicates_forecast_readings_and_keeps_revisions(warehouse):
    merge_and_read(
        warehouse, FORECAST, [forecast_row(1, "A", 1), forecast_row(1, "A", 2)]
    )
    history = merge_and_read(
        warehouse, FORECAST, [forecast_row(2, "A", 2, temperature_2m=16.0)]
    )
    assert values(history, "batch_seq", "time", "temperature_2m") == [
        (1, timestamp_at_hour(2), 15.0),
        (2, timestamp_at_hour(2), 16.0),
    ]


def test_deduplication_treats_nan_as_null(warehouse):
    rows = [
        archive_row(1, "A", rain_sum=math.nan),
        archive_row(2, "A", rain_sum=None),
        archive_row(3, "A"),
    ]
    assert values(
        merge_and_read(warehouse, ARCHIVE, rows), "batch_seq", "rain_sum"
    ) == [(2, None), (3, 0.0)]


def test_merge_as_newest_takes_precedence_over_later_run_dates(warehouse):
    merge_and_read(
        warehouse, CURRENT, [current_row(0, "A", run_date=day(1))], merge_as_newest
    )
    merge_and_read(warehouse, CURRENT, [current_row(50, "A", run_date=day(5))])
    history = merge_and_read(warehouse, CURRENT, [current_row(0, "A")], merge_as_newest)
    assert values(history, "batch_seq", "run_date") == [(51, RUN_DATE)]


def test_next_batch_seq_ignores_empty_unnumbered_and_older_batches(warehouse):
    for batch_seqs, expected in [
        ([], 1),
        ([None], 1),
        ([-5], -4),
        ([9, 9, None], 10),
        ([3], 10),
        ([], 10),
    ]:
        merge_and_read(
            warehouse,
            CURRENT,
            [current_row(batch_seq, "A") for batch_seq in batch_seqs],
        )
        assert next_batch_seq(warehouse.snapshot()) == expected


def test_next_batch_seq_falls_back_to_history_when_metadata_is_missing(
    spark, warehouse
):
    with warehouse.transaction() as transaction:
        transaction.upsert(
            HISTORY[ARCHIVE], readings(spark, ARCHIVE, [archive_row(50, "A")])
        )
    merge_and_read(warehouse, CURRENT, [current_row(3, "A")])
    assert next_batch_seq(warehouse.snapshot()) == 51


def test_merge_handles_empty_files_null_cities_and_duplicate_rows(spark, warehouse):
    def build_files(run_date, current_csv):
        contents = {ARCHIVE: "", FORECAST: "city\n", CURRENT: current_csv}
        return [
            (f"raw/{d.folder}/{run_date}/{d.name}_meteo_A.csv", text)
            for d, text in contents.items()
        ]

    files = [
        *build_files(RUN_DATE, None),
        *build_files(day(1), "city,rain\n,1\n,1\n\nA,NaN\nA,\n"),
    ]
    assert merge_all_files(
        warehouse, frame(spark, files, "path string, content string")
    ) == {RUN_DATE: "ok", day(1): "ok"}
    assert values(warehouse.read(HISTORY[CURRENT]), "batch_seq", "city", "rain") == [
        (2, None, 1.0),
        (2, "A", None),
    ]
    assert (
        warehouse.read(HISTORY[ARCHIVE]).isEmpty()
        and warehouse.read(HISTORY[FORECAST]).isEmpty()
    )


def test_partial_refetch_does_not_rewrite_older_month_partitions(warehouse):
    merge_and_read(
        warehouse, ARCHIVE, [archive_row(1, "A", day(-40)), archive_row(1, "A")]
    )
    merge_and_read(warehouse, ARCHIVE, [archive_row(2, "A")])
    assert warehouse.snapshot().versions(HISTORY[ARCHIVE]) == {
        "2024-08-01": 1,
        "2024-10-01": 2,
    }


def test_upsert_of_older_or_replayed_batches_updates_only_first_batch_seq(
    spark, warehouse
):
    for batch_seq, rain in [(5, None), (2, 1.0), (5, None), (2, 1.0)]:
        with warehouse.transaction() as transaction:
            upsert_archive_days(
                transaction,
                readings(spark, ARCHIVE, [archive_row(batch_seq, "A", rain_sum=rain)]),
            )
    assert values(
        warehouse.read(LATEST_ARCHIVE), "batch_seq", "rain_sum", "first_batch_seq"
    ) == [(5, None, 2)]


def test_merge_rejects_batch_until_complete_and_maps_columns_by_header(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing zone"

    def write_file(path, text):
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(text, encoding="utf-8")

    def merge():
        merge_files_for_date(
            warehouse, read_landing_folder(spark, str(landing_dir), RUN_DATE), RUN_DATE
        )

    with pytest.raises(IncompleteBatchError, match="missing_folder"):
        merge()
    write_file(f"raw/archive/{RUN_DATE}/archive_meteo_New Town.csv", "city,date\n")
    write_file(
        f"raw/forecast/{RUN_DATE}/forecast_meteo_New Town.csv",
        "\N{BYTE ORDER MARK}weather_code,city\n3.0,New Town\n",
    )
    write_file(f"raw/forecast/{RUN_DATE}/notes.txt", "not data")
    with pytest.raises(IncompleteBatchError, match="missing_dataset"):
        merge()
    assert warehouse.snapshot().version == 0

    write_file(
        f"raw/forecast/{RUN_DATE}/current_meteo_100% [new], Town.csv",
        "rain,city,extra\n0.5,New Town,x\n",
    )
    merge()
    merge()
    assert values(
        warehouse.read(HISTORY[FORECAST]), "run_date", "city", "weather_code"
    ) == [(RUN_DATE, "New Town", 3)]
    assert values(warehouse.read(HISTORY[CURRENT]), "city", "rain", "snowfall") == [
        ("New Town", 0.5, None)
    ]


def test_zero_byte_files_count_as_present(spark, warehouse, tmp_path):
    paths = [
        f"raw/{d.folder}/{RUN_DATE}/{d.name}_meteo_Île 100%+.csv"
        for d in (ARCHIVE, CURRENT, FORECAST)
    ]
    for path in paths:
        (tmp_path / "new zone" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "new zone" / path).write_text(
            "city\nA\n" if path is paths[0] else ""
        )
    files = read_landing_folder(spark, str(tmp_path / "new zone"), RUN_DATE)
    assert values(files, "path", "content") == list(zip(paths, ["city\nA\n", "", ""]))
    merge_files_for_date(warehouse, files, RUN_DATE)
    assert values(warehouse.read(HISTORY[ARCHIVE]), "city") == [("A",)]
