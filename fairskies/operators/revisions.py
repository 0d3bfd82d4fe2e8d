"""Change detection between consecutive batches of archive values, forecasts and coordinates.

A frequently extracted city has an unbounded number of batches, so these comparisons order rows in slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from fairskies.datasets import ARCHIVE, COORDINATE_COLUMNS, FORECAST
from fairskies.functions.geo import great_circle_km
from fairskies.operators.ordering import (
    compute_slice_boundaries,
    with_position_and_neighbours,
)


def _detect_changes(
    df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    boundaries: Column | None,
) -> DataFrame:
    """Return the first row per key and every row whose tracked columns differ from the ``previous`` batch."""
    is_unchanged = " AND ".join(
        f"{column} <=> previous.{column}" for column in tracked_columns
    )
    lagged = with_position_and_neighbours(
        df.distinct(), keys, "batch_seq", boundaries, carry=tracked_columns
    )
    return lagged.filter(f"previous IS NULL OR NOT ({is_unchanged})").select(
        *df.columns, "previous"
    )


def archive_versions(archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every ``version`` per city and day, with the batch range in which it was valid."""
    boundaries = compute_slice_boundaries(archive, ["batch_seq"])
    readings = archive.select(*ARCHIVE.slot_key, "batch_seq", *ARCHIVE.measures)
    changes = _detect_changes(
        readings, ARCHIVE.slot_key, ARCHIVE.measures, boundaries
    ).drop("previous")
    return with_position_and_neighbours(
        changes, ARCHIVE.slot_key, "batch_seq", boundaries
    ).selectExpr(
        *ARCHIVE.slot_key,
        "int(position) AS version",
        *ARCHIVE.measures,
        "batch_seq AS from_batch_seq",
        "next.batch_seq AS to_batch_seq",
    )


def detect_coordinate_changes(current: DataFrame) -> DataFrame:
    """Return each batch in which a city's geocoded coordinates changed, with the distance from the previous ones."""
    coordinates = current.select("city", "batch_seq", "run_date", *COORDINATE_COLUMNS)
    return (
        _detect_changes(
            coordinates,
            ["city"],
            COORDINATE_COLUMNS,
            compute_slice_boundaries(current, ["batch_seq"]),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "city",
            "batch_seq",
            "run_date",
            *(f"previous.{c} AS old_{c}" for c in COORDINATE_COLUMNS),
            *COORDINATE_COLUMNS,
        )
        .withColumn(
            "distance_km",
            great_circle_km("old_latitude", "old_longitude", *COORDINATE_COLUMNS),
        )
    )


def compute_forecast_stability(forecast: DataFrame) -> DataFrame:
    """Measure how much forecasts differ from the previous forecast for the same hour, per city and run date."""
    measures = ["temperature_2m", "rain"]
    readings = (
        forecast.select(*FORECAST.slot_key, "batch_seq", "run_date", *measures)
        .dropna(subset=measures)
        .distinct()
    )
    temperature_change = F.abs(col("temperature_2m") - col("previous.temperature_2m"))
    return (
        with_position_and_neighbours(
            readings,
            FORECAST.slot_key,
            "batch_seq",
            compute_slice_boundaries(forecast, ["batch_seq"]),
            carry=measures,
        )
        .filter("previous IS NOT NULL")
        .groupBy("city", "run_date")
        .agg(
            count("*").alias("n_pairs"),
            avg(temperature_change).alias("mean_temperature_change"),
            F.max(temperature_change).alias("max_temperature_change"),
            expr("count_if((rain > 0) != (previous.rain > 0)) AS n_rain_flips"),
        )
    )
