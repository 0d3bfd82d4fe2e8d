"""Test the models against reference implementations and check their accuracy on held-out data."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from fairskies.models import bias, seasonal, wet_days
from fairskies.models.climate_types import FEATURES, fit_climate_clusters
from fairskies.models.similarity import assign_cells, find_nearest_neighbours
from fairskies.plans.training import SEASONAL_CURVES
from fairskies.queries import learning
from tests import awkward_tables
from tests.builders import RUN_DATE, archive_row, day, forecast_row, frame
from tests.comparing import assert_tables_equal, values

FEATURE_SCHEMA = "city string, mean_max double, std_max double, mean_rain double"


@pytest.fixture(scope="module")
def modelled_dir(tmp_path_factory) -> str:
    """Synthetic data for five climates with autocorrelated rain, cold-biased forecasts, bad values and duplicates."""
    rng = random.Random(6)

    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice([None, math.nan, 99.9])
            if rng.random() < 0.004
            else round(value, 1)
        )

    archive, forecast = [], []
    for i in range(25):
        city, climate, is_wet = f"City {i}", i % 5, False
        for offset in range(-640 if i else -14, 6):
            is_wet = rng.random() < (0.7 if is_wet else 0.03 * (climate + 1))
            high = (
                6 * climate
                + (2 + 2 * climate) * math.sin(offset / 58.1)
                + rng.gauss(0, 1.5)
            )
            measures = {
                "rain_sum": maybe_corrupt(4.0 * is_wet),
                "temperature_2m_max": maybe_corrupt(high),
            }
            archive += [
                archive_row(9, city, day(offset), **measures),
                archive_row(1, city, day(offset)),
            ]
            for batch_seq in (1, 2) if offset >= -10 else ():
                predicted = high - 1 - i / 10 + rng.gauss(0, 0.5)
                hours = range(24 * offset, 24 * offset + 24)
                forecast += [
                    forecast_row(
                        batch_seq, city, hour, temperature_2m=maybe_corrupt(predicted)
                    )
                    for hour in hours
                ]

    folder = tmp_path_factory.mktemp("modelled")
    awkward_tables.write(
        folder,
        {
            "raw_archive": archive + archive[::7],
            "raw_forecast": forecast + forecast[::7],
        },
    )
    return str(folder)


@pytest.fixture(params=["sample_dir", "modelled_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def latest_days(data_dir: str) -> pd.DataFrame:
    archive = pd.read_parquet(f"{data_dir}/raw_archive.parquet").astype(
        {"date": "datetime64[ns]"}
    )
    return archive.sort_values("batch_seq").drop_duplicates(
        ["city", "date"], keep="last"
    )


def check_approximate_recall(profiles: dict[str, np.ndarray], result) -> float:
    """Validate the neighbours and return the fraction within 1.05 times the true fifth-nearest distance."""
    points = np.array(list(profiles.values()))
    neighbours_by_city = result.toPandas().sort_values("rank").groupby("city")
    assert neighbours_by_city.groups.keys() == profiles.keys()
    within_tolerance = []
    for city, rows in neighbours_by_city:
        assert (
            rows["rank"].tolist() == [1, 2, 3, 4, 5]
            and len({city, *rows["similar_city"]}) == 6
        )
        exact_distances = [
            np.linalg.norm(profiles[city] - profiles[neighbour])
            for neighbour in rows["similar_city"]
        ]
        np.testing.assert_allclose(rows["distance"], sorted(exact_distances), atol=1e-9)
        fifth_distance = np.partition(
            np.linalg.norm(points - profiles[city], axis=1), 5
        )[5]
        within_tolerance += [
            distance <= 1.05 * fifth_distance + 1e-6 for distance in exact_distances
        ]
    return float(np.mean(within_tolerance))


def test_similar_cities_have_full_recall_on_small_archive(spark, data_dir):
    days = latest_days(data_dir)
    means = (
        days.groupby(["city", days["date"].dt.month])[
            ["temperature_2m_max", "rain_sum"]
        ]
        .mean()
        .unstack()
        .dropna()
    )
    profiles = dict(zip(means.index, means.to_numpy()))
    assert (
        check_approximate_recall(
            profiles, learning.similar_climate_cities(spark, data_dir)
        )
        == 1
    )


def test_small_input_is_partitioned_into_multiple_cells(spark):
    rows = [(f"City {i}", [float(i), 0.0]) for i in range(40)]
    assigned_df = assign_cells(
        frame(spark, rows, "city string, profile array<double>"), count=5, divisions=1
    )
    sizes = [
        size
        for _, size in assigned_df.selectExpr("explode(cells) AS cell")
        .groupBy("cell")
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 30


@pytest.mark.parametrize("n_copies", [0, 1500])
def test_partitioned_neighbour_search_has_high_recall(spark, n_copies):
    rng, n_cities = np.random.default_rng(5), 4000
    seasonality = np.cos(np.arange(12) * np.pi / 6)
    highs = (
        rng.normal(18, 8, (n_cities, 1)) + rng.normal(0, 8, (n_cities, 1)) * seasonality
    )
    highs += rng.normal(0, 0.7, (n_cities, 12))
    points = np.hstack(
        [highs, rng.gamma(2, 1, (n_cities, 1)) * rng.gamma(6, 1 / 6, (n_cities, 12))]
    )
    points[:n_copies], points[-1] = points[0], 500
    profiles = {f"City {i}": point for i, point in enumerate(points)}
    rows = [(city, point.tolist()) for city, point in profiles.items()]
    profiles_df = frame(spark, rows, "city string, profile array<double>")
    assert (
        check_approximate_recall(
            profiles, find_nearest_neighbours(profiles_df, cell_size=256)
        )
        >= 0.98
    )


@pytest.mark.parametrize("n_cities", [1, 3])
def test_neighbour_search_returns_all_pairs_for_few_cities(spark, n_cities):
    rows = [(f"City {i}", [float(i), 0.0]) for i in range(n_cities)]
    result = find_nearest_neighbours(
        frame(spark, rows, "city string, profile array<double>")
    )
    assert result.count() == n_cities * (n_cities - 1)


def test_climate_clusters_are_compact_and_deterministic(spark, data_dir):
    result = learning.climate_clusters(spark, data_dir)
    cities = result.toPandas().sort_values("city")
    highs, rain = (
        latest_days(data_dir).groupby("city")[name]
        for name in ("temperature_2m_max", "rain_sum")
    )
    features = pd.concat([highs.mean(), highs.std(ddof=0), rain.mean()], axis=1)
    np.testing.assert_allclose(
        cities[list(FEATURES)], features[(highs.count() >= 365) & (rain.count() >= 365)]
    )

    points = (
        (cities[list(FEATURES)] - cities[list(FEATURES)].mean())
        / cities[list(FEATURES)].std(ddof=0)
    ).to_numpy()
    assert sorted(cities["cluster"].unique()) == [0, 1, 2, 3, 4]

    centroids = np.array(
        [points[cities["cluster"] == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cities["cluster"]).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), cities["cluster"]].sum()
        <= 0.5 * (points**2).sum()
    )

    repartitioned_df = result.drop("cluster").repartition(3)
    assert_tables_equal(
        fit_climate_clusters(repartitioned_df).assign(repartitioned_df), result
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, n_distinct):
    rows = [(f"Copy {n}", 0.0, 1.0, 0.1) for n in range(300)]
    rows += [(f"Own {n}", 0.001 * n, 1.0, 0.1) for n in range(1, n_distinct)]
    features = frame(spark, rows, FEATURE_SCHEMA)
    clusters = (
        fit_climate_clusters(features).assign(features).select("cluster").distinct()
    )
    assert values(clusters) == [(cluster,) for cluster in range(min(n_distinct, 5))]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_seasonal_curves_match_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    days = latest_days(data_dir).query("-90 <= temperature_2m_max <= 60")
    expected = {}
    for city, rows in days.groupby("city"):
        if len(rows) >= 365:
            angle = (
                2 * np.pi * (rows["date"] - pd.Timestamp("2023-01-01")).dt.days / 365.25
            )
            design = np.column_stack([np.ones(len(rows)), np.cos(angle), np.sin(angle)])
            coefficients, rss, *_ = np.linalg.lstsq(design, rows["temperature_2m_max"])
            expected[city] = pytest.approx(
                [len(rows), *coefficients, np.sqrt(rss[0] / len(rows))], abs=2e-9
            )
    curves = learning.seasonal_temperature_model(spark, data_dir).collect()
    assert curves and {city: fit_stats for city, *fit_stats in curves} == expected


def test_seasonal_curve_predicts_high_for_arbitrary_date(spark):
    curves = frame(spark, [("A", 365, 20.0, -5.0, 3.0, 1.0)], SEASONAL_CURVES.schema)
    city_dates = frame(
        spark, [("A", date(2027, 1, 1)), ("B", RUN_DATE)], "city string, date date"
    )
    assert values(
        seasonal.predict_highs(curves, city_dates), "city", "expected_max"
    ) == [
        ("A", pytest.approx(15.0)),
        ("B", None),
    ]


def test_expected_highs_start_after_per_city_forecast_horizon(spark, tmp_path):
    archive = [
        archive_row(1, city, day(n))
        for city in ("Short", "Long", "Absent")
        for n in range(-400, -1)
    ]
    archive += [
        archive_row(1, "Absent", day(-1), temperature_2m_max=None),
        archive_row(1, "Young"),
    ]
    forecast = [
        forecast_row(1, "Short", 47),
        forecast_row(1, "Long", 168),
        forecast_row(2, "Long", 0),
    ]
    awkward_tables.write(
        tmp_path,
        {"raw_archive": archive, "raw_forecast": [*forecast, forecast_row(1, "Young")]},
    )
    start_offsets = {"Absent": -1, "Long": 8, "Short": 2}
    assert values(
        learning.expected_highs_beyond_forecast(spark, str(tmp_path), n_days=2)
    ) == [
        (city, day(start + n), 20.0)
        for city, start in start_offsets.items()
        for n in range(2)
    ]


def test_bias_correction_reduces_error_on_held_out_days(spark, data_dir):
    hours = pd.read_parquet(f"{data_dir}/raw_forecast.parquet").drop_duplicates()
    hours = hours[
        hours["time"] >= pd.Timestamp(hours["run_date"].max()) - pd.Timedelta(days=4)
    ]
    by_day = hours.groupby(["batch_seq", "city", hours["time"].dt.date])[
        "temperature_2m"
    ]

    predictions = (
        learning.forecast_bias_correction(spark, data_dir)
        .toPandas()
        .sort_values(["batch_seq", "city", "day"])
    )
    assert (
        predictions["forecast_max"].tolist()
        == by_day.max()[by_day.count() == 24].tolist()
    )
    assert np.isfinite(predictions["corrected_max"]).all()
    errors = (
        predictions[["corrected_max", "forecast_max"]]
        .sub(predictions["actual_max"], axis=0)
        .abs()
        .dropna()
    )
    assert len(errors) >= 200
    assert errors["corrected_max"].median() <= 0.75 * errors["forecast_max"].median()


def test_wet_day_probabilities_outperform_base_rate_on_held_out_days(spark, data_dir):
    observed = latest_days(data_dir).dropna(subset="rain_sum")
    pairs = observed.merge(
        observed[["city"]].assign(date=observed["date"] + pd.Timedelta(days=1))
    )
    is_training = pairs["date"] < "2024-01-01"

    predictions = learning.wet_day_probability(spark, data_dir).toPandas()
    assert (
        len(predictions) == (~is_training).sum()
        and predictions["probability"].between(0, 1).all()
    )
    baseline_brier_score = (
        ((pairs["rain_sum"][is_training] >= 1).mean() - predictions["wet"]) ** 2
    ).mean()
    assert (
        (predictions["probability"] - predictions["wet"]) ** 2
    ).mean() <= 0.75 * baseline_brier_score


def test_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path):
    cutoff = day(-3)
    tables = awkward_tables.build()
    for row in tables["raw_archive"]:
        if row["date"] >= cutoff and row["rain_sum"] is not None:
            row.update(rain_sum=row["rain_sum"] * 0 + 50, temperature_2m_max=-40.0)
    awkward_tables.write(tmp_path, tables)

    def get_predictions(data_dir):
        probabilities = (
            learning.wet_day_probability(spark, data_dir)
            .where(f"date <= '{cutoff}'")
            .drop("wet")
        )
        return probabilities, learning.forecast_bias_correction(spark, data_dir).drop(
            "actual_max"
        )

    for original, perturbed in zip(
        get_predictions(awkward_dir), get_predictions(str(tmp_path))
    ):
        assert_tables_equal(original, perturbed)


def test_unseen_cities_fall_back_to_global_estimate(spark):
    schema = "city string, day date, forecast_max double, actual_max double"
    bias_train_df = frame(
        spark,
        [("A", day(n), 20.0, actual) for n, actual in enumerate([22.0, 22.0, 99.9])],
        schema,
    )
    corrected = bias.apply_bias_correction(
        bias.fit_offsets(bias_train_df),
        frame(spark, [("New", RUN_DATE, 10.0, None)], schema),
    )
    assert values(corrected, "corrected_max") == [(12.0,)]

    schema = "city string, state string, wet int"
    wet_train_df = frame(spark, [("A", "wet", 1)] * 2, schema).selectExpr(
        "city", "state", "wet = 1 AS wet"
    )
    wet_test_df = frame(spark, [("New", "wet", 0), ("New", "dry", 0)], schema)
    assert values(
        wet_days.predict_wet(
            wet_days.fit_transition_probabilities(wet_train_df), wet_test_df
        ),
        "probability",
    ) == [(0.5,), (0.75,)]
