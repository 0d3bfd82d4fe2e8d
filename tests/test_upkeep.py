"""Test maintenance jobs: retiring unlisted cities and importing data from another installation."""

import json

import pytest

from fairskies.datasets import ARCHIVE, FORECAST
from fairskies.plans.merge import merge_rows
from fairskies.plans.retire import retire_unlisted
from fairskies.plans.retry import retry
from fairskies.plans.tables import FACTS, HISTORY, MART
from fairskies.plans.takeover import InvalidDimensionError, import_folder
from fairskies.sources.warehouse import Warehouse
from tests.builders import (
    archive_row,
    frame,
    timestamp_at_hour,
    readings,
    responses,
)
from tests.comparing import assert_tables_equal, values


def listed(spark, *cities):
    return frame(spark, [(city,) for city in cities], "city string")


def with_failing_mart_write(warehouse) -> Warehouse:
    def fail_on_mart(table):
        if table is MART:
            raise OSError("disk full")

    return Warehouse(warehouse.spark, warehouse.root.path, before_write=fail_on_mart)


def write_files(folder, contents: dict[str, str]) -> str:
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    return str(folder)


@pytest.mark.parametrize("n_merges", [1, 2])
def test_retire_keeps_null_city_and_date_rows_without_duplicates(
    spark, warehouse, n_merges
):
    retained = [
        archive_row(1, "Kept"),
        archive_row(1, "Kept", date=None),
        archive_row(1, None),
    ]
    batch = readings(
        spark,
        ARCHIVE,
        [
            *retained,
            *retained,
            archive_row(1, "Gone"),
            archive_row(1, "Gone", date=None),
        ],
    )
    for _ in range(n_merges):
        with warehouse.transaction() as transaction:
            merge_rows(transaction, {ARCHIVE: batch})
    assert retire_unlisted(warehouse, listed(spark, "Kept", "Kept", None)) == 1
    assert_tables_equal(
        warehouse.read(HISTORY[ARCHIVE]), readings(spark, ARCHIVE, retained)
    )
    assert warehouse.read(FACTS[ARCHIVE]).count() == 3


def test_import_keeps_last_duplicate_in_file_order_and_allows_missing_histories(
    warehouse, tmp_path
):
    files = {
        "star_schema/dim_ville.csv": "city_id,city\n4,New Town\n",
        "processed/forecast_meteo_global.csv": "time,city,weather_code\n2024-10-09T09:00,New Town,61.0\n",
        "processed/forecast_meteo_global/part-0.csv": (
            "city,weather_code,time\nNew Town,61,2024-10-09T05:00\nNew Town,61,2024-10-09T03:00\n"
        ),
    }
    import_folder(warehouse, write_files(tmp_path / "old", files))
    assert values(
        warehouse.read(HISTORY[FORECAST]), "city", "time", "weather_code"
    ) == [("New Town", timestamp_at_hour(3), 61)]
    assert values(warehouse.read(MART)) == [(4, None, None, 61.0)]


@pytest.mark.parametrize("lines", ["1,A\n,B", "1,A\n1,B", "1,A\n2,A"])
def test_import_rejects_missing_or_conflicting_ids_before_writing(
    warehouse, tmp_path, lines
):
    with pytest.raises(InvalidDimensionError):
        import_folder(
            warehouse,
            write_files(
                tmp_path / "old",
                {"star_schema/dim_ville.csv": f"city_id,city\n{lines}"},
            ),
        )
    assert not warehouse.root.exists()
