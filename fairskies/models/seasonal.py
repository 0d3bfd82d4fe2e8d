"""Per-city seasonal temperature curves for predicting highs on travel dates beyond the forecast horizon."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    covar_pop,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    sin,
    to_date,
)

from fairskies.datasets import ARCHIVE_START
from fairskies.operators.frames import round_doubles

_DAYS_PER_YEAR = 365.25


def _seasonal_features(day: Column) -> dict[str, Column]:
    angle = datediff(day, lit(ARCHIVE_START)) * (2 * math.pi / _DAYS_PER_YEAR)
    return {"cos": cos(angle), "sin": sin(angle)}


def fit_curves(days: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit ``intercept + cos_weight * cos + sin_weight * sin`` to each city's daily highs by least squares.

    The normal equations need only means and covariances, so all cities are fitted in one aggregation. Out-of-range
    highs are excluded, as are cities with fewer than ``min_days`` valid highs.

    Args:
        days: The latest archive row per city and date.
    """
    examples = days.filter("temperature_2m_max BETWEEN -90 AND 60").withColumns(
        _seasonal_features(col("date"))
    )
    terms = {"c": "cos", "s": "sin", "t": "temperature_2m_max"}
    moments = examples.groupBy("city").agg(
        expr("int(count(*)) AS n_days"),
        *(avg(column).alias(f"mean_{term}") for term, column in terms.items()),
        *(
            covar_pop(terms[a], terms[b]).alias(a + b)
            for a, b in ("cc", "cs", "ss", "ct", "st", "tt")
        ),
    )
    curves = (
        moments.filter(col("n_days") >= min_days)
        .selectExpr(
            "*",
            "try_divide(ct * ss - st * cs, cc * ss - cs * cs) AS cos_weight",
            "try_divide(st * cc - ct * cs, cc * ss - cs * cs) AS sin_weight",
        )
        .selectExpr(
            "city",
            "n_days",
            "mean_t - cos_weight * mean_c - sin_weight * mean_s AS intercept",
            "cos_weight",
            "sin_weight",
            "sqrt(greatest(tt - cos_weight * ct - sin_weight * st, 0)) AS rmse",
        )
    )
    return round_doubles(curves, 9)


def days_beyond_forecast(
    forecast: DataFrame, archive: DataFrame, n_days: int
) -> DataFrame:
    """Return the ``n_days`` dates after each city's last forecast date, falling back to its last observed high."""
    last_forecast = forecast.groupBy("city").agg(
        to_date(F.max("time")).alias("foretold")
    )
    last_observed = (
        archive.filter("temperature_2m_max IS NOT NULL")
        .groupBy("city")
        .agg(F.max("date").alias("measured"))
    )
    last_day = coalesce("foretold", "measured")
    dates = explode(sequence(date_add(last_day, 1), date_add(last_day, n_days))).alias(
        "date"
    )
    return last_forecast.join(last_observed, "city", "full").select("city", dates)


def predict_highs(curves: DataFrame, city_dates: DataFrame) -> DataFrame:
    """Add ``expected_max`` to rows with a ``city`` and a ``date``; null for a city without a curve."""
    features = _seasonal_features(col("date"))
    expected = (
        col("intercept")
        + col("cos_weight") * features["cos"]
        + col("sin_weight") * features["sin"]
    )
    return city_dates.join(curves, "city", "left").select(
        *city_dates.columns, expected.alias("expected_max")
    )
