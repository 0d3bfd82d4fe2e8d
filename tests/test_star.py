"""Test the star schema's dimension, fact and mart tables, and CSV table reads."""

import csv
import string
from pathlib import Path

import pytest

from fairskies.datasets import ARCHIVE, CURRENT, FORECAST
from fairskies.plans.merge import merge_rows
from fairskies.plans.star import (
    seed_dimension,
    initial_load,
    refresh_mart_cities,
    refresh_star,
)
from fairskies.plans.tables import DIMENSION, FACTS, MART
from fairskies.sources.csv_tables import read_csv_table
from tests.builders import archive_row, current_row, day, forecast_row, frame, readings
from tests.comparing import values


def load(warehouse, archive=(), forecast=(), current=()):
    rows = {ARCHIVE: archive, FORECAST: forecast, CURRENT: current}
    with warehouse.transaction() as transaction:
        merge_rows(
            transaction,
            {d: readings(warehouse.spark, d, list(batch)) for d, batch in rows.items()},
        )
        refresh_star(transaction)


def build_forecast_rows(batch_seq, city, *temperatures):
    return [
        forecast_row(batch_seq, city, hour, temperature_2m=value)
        for hour, value in enumerate(temperatures)
    ]


def test_city_ids_increment_from_max_and_are_immutable(spark, warehouse):
    initial_load(warehouse, frame(spark, [(1, "A"), (7, "B")], DIMENSION.schema), {})
    load(warehouse, [archive_row(1, city) for city in "ADC"])
    load(warehouse, [archive_row(2, "AA")])
    assert values(warehouse.read(DIMENSION)) == [
        (1, "A"),
        (7, "B"),
        (8, "C"),
        (9, "D"),
        (10, "AA"),
    ]
    with pytest.raises(
        ValueError, match="ids never change"
    ), warehouse.transaction() as transaction:
        seed_dimension(transaction, frame(spark, [], DIMENSION.schema))


def test_medians_are_interpolated_and_skip_nulls(warehouse):
    rows = build_forecast_rows(1, "A", 1.0, 2.0, 3.0, 10.0, None) + build_forecast_rows(
        1, "B", None
    )
    load(warehouse, [archive_row(1, "A"), archive_row(1, "B")], rows)
    assert values(warehouse.read(MART)) == [(1, 2.5, 0.0, 0.0), (2, None, 0.0, 0.0)]


def test_city_id_is_null_until_city_appears_in_archive(warehouse):
    load(
        warehouse,
        forecast=build_forecast_rows(1, "Late", 5.0),
        current=[current_row(1, "Late")],
    )
    assert values(warehouse.read(FACTS[FORECAST]), "city_id") == [(None,)]
    assert warehouse.read(MART).isEmpty()

    load(warehouse, [archive_row(2, "Late")])
    for table in (FACTS[FORECAST], FACTS[CURRENT], MART):
        assert values(warehouse.read(table), "city_id") == [(1,)]


def test_refresh_updates_only_changed_partitions(warehouse):
    cities = string.ascii_uppercase
    load(
        warehouse,
        [archive_row(1, city) for city in cities],
        [forecast_row(1, city) for city in cities],
    )
    load(warehouse, [archive_row(2, "A")], build_forecast_rows(2, "A", 25.0))
    snapshot = warehouse.snapshot()
    assert sorted(snapshot.versions(FACTS[FORECAST]).values()) == [1, 1, 1, 2]
    assert snapshot.last_changed(DIMENSION) == 1
    assert [median for _, median, *_ in values(snapshot.read(MART))] == [20.0] + [
        15.0
    ] * 25

    with warehouse.transaction() as transaction:
        refresh_star(transaction)
    assert warehouse.snapshot().version == snapshot.version


def test_mart_refresh_updates_only_selected_cities_and_is_idempotent(spark, warehouse):
    load(
        warehouse,
        [archive_row(1, "A"), archive_row(1, "B")],
        build_forecast_rows(1, "A", 1.0) + build_forecast_rows(1, "B", 1.0),
    )
    batch = readings(
        spark,
        FORECAST,
        build_forecast_rows(2, "A", 3.0) + build_forecast_rows(2, "B", 3.0),
    )
    for _ in range(2):
        with warehouse.transaction() as transaction:
            merge_rows(transaction, {FORECAST: batch})
            refresh_mart_cities(transaction, frame(spark, [("A",)], "city string"))
        assert values(warehouse.read(MART)) == [(1, 2.0, 0.0, 0.0), (2, 1.0, 0.0, 0.0)]


def data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root.path.removeprefix("file:")).glob("[!_]*/**/part-*"))


def test_csv_schema_is_inferred_when_not_specified(spark, tmp_path):
    (tmp_path / "table.csv").write_text("city,rain,code\nA,0.5,3\nB,,4\n")
    df = read_csv_table(spark, str(tmp_path / "table.csv"))
    assert df.dtypes == [("city", "string"), ("rain", "double"), ("code", "int")]
    assert values(df) == [("A", 0.5, 3), ("B", None, 4)]
