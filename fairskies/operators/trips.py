"""Searches for drier nearby cities and for the driest route from each city."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fairskies.functions.clock import covers_whole_day
from fairskies.operators.frames import join_skewed
from fairskies.operators.history import get_latest_batch_per_city
from fairskies.operators.places import OTHER_PLACE_COLUMNS, PLACE_COLUMNS, PlaceIndex
from fairskies.session import materialize


def compute_wet_hour_ratios(forecast: DataFrame) -> DataFrame:
    """Return each city's coordinates and wet hour ratio in its latest batch, excluding cities without rain data."""
    return (
        get_latest_batch_per_city(
            forecast.select("city", "batch_seq", "time", *PLACE_COLUMNS, "rain")
        )
        .distinct()
        .groupBy("city")
        .agg(
            *(min_by(name, "time").alias(name) for name in PLACE_COLUMNS),
            expr("avg(double(rain > 0)) AS wet_share"),
        )
        .filter("wet_share IS NOT NULL")
    )


def _select_candidate_cities(cities: DataFrame) -> DataFrame:
    """Keep cities whose name sorts before all drier cities at the same place, as only they can win the tie-break."""
    drier_or_equal_window = Window.partitionBy(PLACE_COLUMNS).orderBy("wet_share")
    return (
        cities.groupBy(*PLACE_COLUMNS, "wet_share")
        .agg(F.min("city").alias("drier_city"))
        .withColumn("first_so_far", F.min("drier_city").over(drier_or_equal_window))
        .filter("drier_city = first_so_far")
        .select(*PLACE_COLUMNS, "drier_city", "wet_share")
        .toDF(*OTHER_PLACE_COLUMNS, "drier_city", "drier_wet_share")
    )


def find_drier_neighbours(cities: DataFrame, radius_km: float) -> DataFrame:
    """For each city, count the other cities within the radius and find the nearest drier one.

    ``cities`` is the output of ``compute_wet_hour_ratios``. Ties on distance are broken by ascending city name.
    """
    cities = materialize(cities)
    index = PlaceIndex(cities, radius_km)
    nearby_counts = index.combine(
        index.surroundings(), cities.groupBy(PLACE_COLUMNS).count(), "count", F.sum
    )
    nearest_drier = (
        join_skewed(
            index.nearest_below(cities, "wet_share"),
            _select_candidate_cities(cities),
            OTHER_PLACE_COLUMNS,
        )
        .filter("drier_wet_share < wet_share")
        .groupBy(*PLACE_COLUMNS, "wet_share")
        .agg(
            F.min(struct("drier_city", "distance_km", "drier_wet_share")).alias(
                "answer"
            )
        )
    )
    return join_skewed(
        join_skewed(cities, nearby_counts, PLACE_COLUMNS),
        nearest_drier,
        [*PLACE_COLUMNS, "wet_share"],
        "left",
    ).selectExpr("city", "wet_share", "count - 1 AS n_nearby", "answer.*")


def _build_candidate_stops(
    hourly_forecast: DataFrame, start_date: date, n_days: int
) -> DataFrame:
    """Count ``wet_hours`` per city and fully forecast trip ``day`` (0-based).

    Coordinates are taken from the city's last forecast hour.
    """
    latest_coordinates = max_by(struct(*PLACE_COLUMNS), "day").over(
        Window.partitionBy("city")
    )
    return (
        hourly_forecast.filter(col("time") >= lit(start_date).cast("timestamp_ntz"))
        .groupBy(
            "city", datediff(col("time").cast("date"), lit(start_date)).alias("day")
        )
        .agg(
            *(max_by(name, "time").alias(name) for name in PLACE_COLUMNS),
            covers_whole_day(when(col("rain").isNotNull(), col("time"))).alias("whole"),
            expr("int(count_if(rain > 0)) AS wet_hours"),
        )
        .withColumn("place", latest_coordinates)
        .filter(col("whole") & (col("day") < n_days))
        .select("city", "day", "wet_hours", "place.*")
    )


def find_driest_trips(
    hourly_forecast: DataFrame, start_date: date, n_days: int, max_step_km: float
) -> DataFrame:
    """Find the ``route`` with the fewest ``wet_hours`` from each city, visiting one city per day.

    Uses dynamic programming backwards from the last day, keeping only the best continuation from each place, so the
    work per day scales with the number of places rather than routes. ``stay_wet_hours`` is the total for staying in
    the start city.

    Args:
        hourly_forecast: The latest forecast row per city and hour.
        max_step_km: The maximum distance between consecutive stops.
    """
    stops = materialize(_build_candidate_stops(hourly_forecast, start_date, n_days))
    index = PlaceIndex(stops, max_step_km)
    covering_nodes = index.surroundings()

    trips = stops.filter(col("day") == n_days - 1).selectExpr(
        "*", "struct(wet_hours, array(city) AS route) AS trip"
    )
    extended_trip = expr(
        "struct(wet_hours + trip.wet_hours AS wet_hours, array_prepend(trip.route, city) AS route)"
    )
    for day in reversed(range(n_days - 1)):
        best_continuations = index.combine(
            covering_nodes,
            trips.groupBy(PLACE_COLUMNS).agg(F.min("trip").alias("trip")),
            "trip",
            F.min,
        )
        trips = join_skewed(
            stops.filter(col("day") == day), best_continuations, PLACE_COLUMNS
        ).withColumn("trip", extended_trip)

    stay_totals = stops.groupBy("city").agg(
        F.min("day").alias("first_day"),
        when(count("*") == n_days, F.sum("wet_hours").cast("int")).alias(
            "stay_wet_hours"
        ),
    )
    return (
        stay_totals.filter("first_day = 0")
        .join(trips.select("city", "trip"), "city", "left")
        .selectExpr(
            "city AS start_city", "trip.wet_hours", "stay_wet_hours", "trip.route"
        )
    )
