"""Tests for distributed algorithms against naive references, on random data with deliberate hotspots, ties and skew."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from fairskies.operators.components import find_alias_groups
from fairskies.operators.distributions import density_curves, histograms
from fairskies.operators.history import latest
from fairskies.operators.ordering import (
    compute_slice_boundaries,
    with_position_and_neighbours,
    with_global_position,
)
from fairskies.operators.skyline import skyline
from fairskies.operators.summaries import describe
from fairskies.operators.trips import find_drier_neighbours
from tests.builders import frame
from tests.comparing import assert_tables_equal, settings, values


def distances_km(coordinates) -> np.ndarray:
    latitude, longitude = np.radians(np.array(coordinates, dtype=float)).T
    haversine = np.sin((latitude[:, None] - latitude) / 2) ** 2
    haversine += (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    return np.round(2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1))), 6)


def test_sliced_ordering_matches_unsliced_window(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randrange(4))
        for n in range(-300, 300)
    ]
    df = frame(spark, [*rows, ("hot", None, 1)], "city string, n int, weight int")
    slice_boundaries = compute_slice_boundaries(df, ["n"], slice_size=10)
    assert 30 < len(df.select(slice_boundaries).first()[0]) < 120
    assert_tables_equal(
        *(
            with_position_and_neighbours(
                df, ["city"], "n", boundaries, "weight", ["weight"]
            )
            for boundaries in (slice_boundaries, None)
        )
    )


def test_global_position_is_sequential_across_range_partitions(spark):
    names = [(f"City {n:04}",) for n in range(500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_global_position(
            frame(spark, random.Random(1).sample(names, 500), "city string"), ["city"]
        )
    assert len(result_df.inputFiles()) > 1
    assert values(result_df) == [
        (name, position) for position, (name,) in enumerate(names, 1)
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 2000])
def test_statistics_and_histograms_match_pandas_and_numpy(spark, tiny_slices, size):
    sample = np.random.default_rng(size).gamma(2.0, 3.0, size)
    df = frame(
        spark,
        [("A", value) for value in [*sample.tolist(), None]],
        "city string, rain double",
    )

    stats = (
        describe(df, ["city"], ["rain"])
        .drop("city", "measure")
        .toPandas()
        .iloc[0]
        .astype(float)
    )
    np.testing.assert_allclose(stats, pd.Series(sample).describe())

    counts, edges = np.histogram(sample, "auto")
    bins = histograms(df, ["city"], ["rain"]).orderBy("bin").toPandas()
    assert bins["n"].tolist() == counts.tolist()
    np.testing.assert_allclose(bins["lo"], edges[:-1], atol=1e-9)


def test_density_curve_supports_custom_grid_size(spark):
    rows = [("A", value) for value in (1.0, 2.0, 3.0, 10.0)] + [("Constant", 2.0)] * 2
    curve_df = density_curves(
        frame(spark, rows, "city string, rain double"), ["city"], ["rain"], points=10
    )
    points = values(curve_df, "x", "density")
    assert [x for x, _ in points] == list(range(1, 11))
    assert points[1][1] == pytest.approx(0.094565, abs=1e-6)


@pytest.mark.parametrize("n_rows", [4, 600, 2000])
def test_skyline_matches_brute_force(spark, n_rows):
    rng = random.Random(2)
    rows = []
    for row_id in range(n_rows):
        x = rng.randrange(12)
        y = rng.choice([0, rng.randrange(12)])
        # In group 0 the third dimension is anti-correlated with the other two, so many rows are non-dominated.
        z = rng.randrange(12) if row_id % 3 else 24 - x - y + rng.randrange(2)
        rows.append((row_id, row_id % 3, float(x), float(y), float(z)))

    def dominates(a, b):
        return (
            a[1] == b[1]
            and a[2:] != b[2:]
            and all(p <= q for p, q in zip(a[2:], b[2:]))
        )

    df = frame(spark, rows, "id int, day int, a double, b double, c double")
    non_dominated = [
        row for row in rows if not any(dominates(other, row) for other in rows)
    ]
    assert values(skyline(df, "day", ("a", "b", "c")), *df.columns) == non_dominated


def test_alias_groups_handle_long_chains_and_skewed_coordinates(spark):
    names = [f"Chain {n:03}" for n in random.Random(3).sample(range(120), 120)]
    chain_rows = [
        (name, float(n + step), 0.0) for n, name in enumerate(names) for step in (0, 1)
    ]
    colocated_rows = [(f"Crowd {n:03}", -5.0, 5.0) for n in range(200)]
    rows = [
        *chain_rows,
        *colocated_rows,
        (" crowd_007 ", -6.0, 6.0),
        ("Alone", -7.0, 7.0),
    ]
    locations_df = frame(spark, rows, "city string, latitude double, longitude double")
    groups_df = (
        find_alias_groups(locations_df, locations_df)
        .groupBy("group_city", "group_size")
        .count()
    )
    assert values(groups_df) == [
        (" crowd_007 ", 201, 201),
        ("Alone", 1, 1),
        ("Chain 000", 120, 120),
    ]


@pytest.mark.parametrize("radius_km", [0.0, 50.0, 25_000.0])
def test_drier_neighbours_match_brute_force(spark, radius_km):
    rng = random.Random(4)
    points = [
        *((48.0, 2.0) for _ in range(150)),
        *((rng.gauss(48, 0.002), rng.gauss(2, 0.002)) for _ in range(200)),
        *((rng.gauss(48, 0.4), rng.gauss(2, 0.6)) for _ in range(400)),
        *((rng.gauss(-17, 0.2), (rng.gauss(0, 0.3) % 360) - 180) for _ in range(100)),
        *((min(rng.gauss(90, 0.3), 90), rng.uniform(-180, 180)) for _ in range(120)),
        *((0.0, step / 10) for step in range(-9, 10)),
    ]
    names = [f"City {n:04}" for n in rng.sample(range(len(points)), len(points))]
    wet_shares = [rng.randrange(12) / 12 for _ in points]

    expected = []
    for name, wet_share, distances in zip(
        names, wet_shares, distances_km(points).tolist()
    ):
        neighbours = [
            other
            for other in zip(distances, names, wet_shares)
            if other[0] <= radius_km
        ]
        distance, city, neighbour_wet_share = min(
            (other for other in neighbours if other[2] < wet_share), default=(None,) * 3
        )
        expected.append(
            (name, wet_share, len(neighbours) - 1, city, distance, neighbour_wet_share)
        )

    rows = [
        (name, *point, wet_share)
        for name, point, wet_share in zip(names, points, wet_shares)
    ]
    cities_df = frame(
        spark, rows, "city string, latitude double, longitude double, wet_share double"
    )
    assert values(find_drier_neighbours(cities_df, radius_km)) == sorted(expected)
