"""Daily aggregations of hourly forecasts, and comparisons with archived observations.

``hourly_forecast`` is the latest forecast row per city and hour, and ``daily_archive`` is the latest archive row per
city and date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, datediff, month

from fairskies.datasets import FORECAST_DAYS
from fairskies.functions.clock import covers_whole_day, hours_since_epoch
from fairskies.operators.frames import join_skewed, round_doubles
from fairskies.operators.ordering import with_run_id


def _day() -> Column:
    return col("time").cast("date").alias("day")


def aggregate_complete_days(
    forecast: DataFrame,
    keys: list[str],
    required_columns: list[str],
    **aggregations: Column
) -> DataFrame:
    """Aggregate by key and calendar ``day``, keeping days where ``required_columns`` are non-null for all 24 hours."""
    return (
        forecast.dropna(subset=required_columns)
        .groupBy(*keys, _day())
        .agg(
            covers_whole_day(col("time")).alias("whole"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        .filter("whole")
        .drop("whole")
    )


def daily_outlook(hourly_forecast: DataFrame) -> DataFrame:
    """Summarize temperature, rain, cloud cover and worst weather code per city and day, including incomplete days."""
    return hourly_forecast.groupBy("city", _day()).agg(
        F.expr("int(count(*)) AS n_hours"),
        F.min("temperature_2m").alias("temperature_min"),
        F.max("temperature_2m").alias("temperature_max"),
        F.sum("rain").alias("rain_sum"),
        avg("cloud_cover").alias("mean_cloud_cover"),
        F.max("weather_code").alias("worst_weather_code"),
        F.expr("int(count_if(rain > 0)) AS n_wet_hours"),
    )


def daily_discomfort(hourly_forecast: DataFrame, ideal_temperature: float) -> DataFrame:
    """Compute discomfort metrics per city and complete forecast day.

    The metrics are deviation from the ideal temperature, total rain and mean cloud cover. Lower is better for each.
    """
    metrics = aggregate_complete_days(
        hourly_forecast.filter("rain >= 0"),
        ["city"],
        ["temperature_2m", "cloud_cover"],
        temperature_gap=F.abs(avg("temperature_2m") - ideal_temperature),
        rain_sum=F.sum("rain"),
        mean_cloud_cover=avg("cloud_cover"),
    )
    return round_doubles(metrics, 6)


def compute_temperature_anomalies(
    hourly_forecast: DataFrame, daily_archive: DataFrame
) -> DataFrame:
    """Compare each complete forecast day's high with the city's highs in the same calendar month of earlier years."""
    forecast_highs = aggregate_complete_days(
        hourly_forecast,
        ["city"],
        ["temperature_2m"],
        forecast_max=F.max("temperature_2m"),
    )
    historical_highs = (
        daily_archive.dropna(subset=["temperature_2m_max"])
        .groupBy("city", month("date").alias("month"))
        .agg(
            F.expr(
                "collect_list(struct(year(date) AS year, temperature_2m_max AS high)) AS past"
            )
        )
    )
    return (
        forecast_highs.withColumn("month", month("day"))
        .join(historical_highs, ["city", "month"], "left")
        .selectExpr(
            "*",
            "coalesce(filter(past, p -> p.year < year(day)).high, array()) AS baseline",
        )
        .selectExpr(
            "*",
            "try_divide(aggregate(baseline, 0D, (total, high) -> total + high), size(baseline)) AS normal",
        )
        .selectExpr(
            "city",
            "day",
            "forecast_max",
            "size(baseline) AS n_baseline",
            "round(normal, 9) AS normal_max",
            "round(forecast_max - normal, 9) AS anomaly",
            "try_divide(size(filter(baseline, high -> high < forecast_max)), size(baseline)) AS share_cooler",
        )
    )


def accuracy_by_lead(
    forecast: DataFrame, daily_archive: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Compute daily high and rain forecast accuracy per city and lead time in days, across all delivered batches."""
    predicted = aggregate_complete_days(
        forecast,
        ["batch_seq", "run_date", "city"],
        ["temperature_2m", "rain"],
        forecast_max=F.max("temperature_2m"),
        forecast_wet=bool_or(col("rain") > 0),
    ).withColumn("lead_days", datediff("day", "run_date"))
    observed = daily_archive.selectExpr(
        "city", "date AS day", "temperature_2m_max", "rain_sum"
    ).dropna()
    error = col("forecast_max") - col("temperature_2m_max")
    return (
        join_skewed(
            predicted.filter(col("lead_days").between(0, horizon_days - 1)),
            observed,
            ["city", "day"],
        )
        .groupBy("city", "lead_days")
        .agg(
            count("*").alias("n_days"),
            F.round(avg(error), 9).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            F.expr("avg(double(forecast_wet = (rain_sum > 0))) AS rain_agreement"),
        )
    )


def find_rain_spells(hourly_forecast: DataFrame, min_hours: int) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive wet hours per city. A missing hour ends a run."""
    return (
        with_run_id(
            hourly_forecast.filter("rain > 0"), ["city"], hours_since_epoch(col("time"))
        )
        .groupBy("city", "run")
        .agg(
            F.min("time").alias("first_hour"),
            F.max("time").alias("last_hour"),
            F.expr("int(count(*)) AS n_hours"),
            F.sum("rain").alias("total_rain"),
        )
        .filter(col("n_hours") >= min_hours)
        .drop("run")
    )
