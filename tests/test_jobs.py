"""Tests for the daily job's guarantees, reporting, quarantine and the CLI."""

import json

import pytest

from fairskies import cli
from fairskies.datasets import ARCHIVE, DATASETS
from fairskies.plans import report
from fairskies.plans.quarantine import CLEAN, QUARANTINE, validate
from fairskies.plans.training import WET_PROBABILITIES
from fairskies.sources.inputs import Inputs
from fairskies.sources.responses import ENDPOINTS, land_responses
from fairskies.streaming.files import LOAD_LOG
from fairskies.streaming.responses import HEALTH
from tests.builders import RUN_DATE, build_attempt_responses, day, responses
from tests.comparing import assert_tables_equal, values


def test_report_plot_data_matches_measures_with_ok_status(
    spark, warehouse, awkward_dir
):
    with warehouse.transaction() as transaction:
        report.write_report(
            transaction, Inputs(spark, awkward_dir).all_rows(), n_cities=20
        )
    plots = warehouse.read(report.PLOTS)
    assert {status for (status,) in values(plots, "status")} == {
        "ok",
        "no_data",
        "column_absent",
    }

    plotted = values(plots.filter("status = 'ok'"), "city", "measure", "n_values")
    assert (
        values(warehouse.read(report.HISTOGRAMS).groupBy("city", "measure").sum("n"))
        == plotted
    )
    curves = values(warehouse.read(report.DENSITIES).groupBy("city", "measure").count())
    assert curves and set(curves) <= {
        (city, measure, 200) for city, measure, _ in plotted
    }
    assert [
        warehouse.read(t).count()
        for t in (report.SHAPES, report.PREVIEWS, report.STATISTICS)
    ] == [3, 15, 19]


def test_validate_routes_every_row_to_clean_or_quarantine(
    spark, warehouse, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    with warehouse.transaction() as transaction:
        validate(
            transaction, {dataset: inputs.delivered(dataset) for dataset in DATASETS}
        )
    assert not warehouse.read(QUARANTINE[ARCHIVE]).isEmpty()
    for dataset in DATASETS:
        combined = warehouse.read(CLEAN[dataset]).union(
            warehouse.read(QUARANTINE[dataset]).drop("rules")
        )
        assert_tables_equal(combined, inputs.rows(dataset))


def test_cli_streams_from_landing_directories(spark, warehouse, tmp_path):
    csv_path = tmp_path / f"raw/forecast/{RUN_DATE}/current_meteo_New Town.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("city,rain\nNew Town,0.5\n")
    land_responses(
        responses(spark, build_attempt_responses(1, "A")), str(tmp_path / "responses")
    )

    cli.main(
        [
            "stream",
            "file_ingest",
            "--root",
            warehouse.root.path,
            "--landing",
            str(tmp_path),
        ]
    )
    cli.main(
        [
            "stream",
            "endpoint_health",
            "--root",
            warehouse.root.path,
            "--landing",
            str(tmp_path / "responses"),
        ]
    )
    assert values(warehouse.read(LOAD_LOG)) == [
        (str(csv_path.relative_to(tmp_path)), "current", RUN_DATE, 1, 1)
    ]
    assert dict(
        values(warehouse.read(HEALTH), "endpoint", "n_responses")
    ) == dict.fromkeys(ENDPOINTS, 1)


def test_cli_writes_query_result_to_output_path(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "history_shapes",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
