"""Bias correction for the provider's forecast daily highs, fitted on historical forecasts.

The model has a global offset and one offset per city with history. Offsets use medians to be robust to outliers in the
recorded temperatures. Each city's median is shrunk toward the global median, more strongly for cities with fewer days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, median

from fairskies.operators.frames import join_skewed
from fairskies.operators.outlook import aggregate_complete_days
from fairskies.operators.quantiles import medians

# Prior weight of the global offset, in equivalent days of a city's observations.
_PRIOR_DAYS = 1.0


def build_daily_high_examples(forecast: DataFrame, days: DataFrame) -> DataFrame:
    """Return ``forecast_max`` and ``actual_max`` (null if not archived) per batch, city and complete forecast day."""
    predicted = aggregate_complete_days(
        forecast,
        ["batch_seq", "city"],
        ["temperature_2m"],
        forecast_max=F.max("temperature_2m"),
    )
    observed = days.selectExpr(
        "city", "date AS day", "temperature_2m_max AS actual_max"
    )
    return join_skewed(predicted, observed, ["city", "day"], "left")


def fit_offsets(examples: DataFrame) -> DataFrame:
    """Fit an additive forecast ``offset`` per ``city``. The row with a null city holds the global default."""
    errors = examples.selectExpr(
        "city", "day", "actual_max - forecast_max AS error"
    ).filter("error IS NOT NULL")
    global_offset = medians(errors, [], {"error": "median"}).selectExpr(
        "coalesce(median, 0) AS offset"
    )

    # Forecast errors for the same day are correlated, so each day counts as one observation.
    # This also bounds each city's group size by the number of calendar days.
    city_medians = (
        medians(errors, ["city", "day"], {"error": "error"})
        .groupBy("city")
        .agg(median("error").alias("median"), count("*").alias("n_days"))
    )
    smoothed = (
        col("n_days") * col("median") + _PRIOR_DAYS * global_offset.scalar()
    ) / (col("n_days") + _PRIOR_DAYS)
    return city_medians.select("city", smoothed.alias("offset")).unionByName(
        global_offset, allowMissingColumns=True
    )


def apply_bias_correction(offsets: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``corrected_max`` to rows with a ``city`` and a ``forecast_max``. Unseen cities use the global offset."""
    global_offset = offsets.filter("city IS NULL").select("offset").scalar()
    corrected = col("forecast_max") + coalesce("offset", global_offset)
    return forecasts.join(offsets, "city", "left").select(
        *forecasts.columns, corrected.alias("corrected_max")
    )
