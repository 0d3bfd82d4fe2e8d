"""Historical weather queries: best travel months, top destinations and the dashboard's drill-downs."""

from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import ARCHIVE
from fairskies.operators import climate
from fairskies.operators.cleaning import fill_date_gaps
from fairskies.operators.climate import PleasantDay
from fairskies.queries.common import Views


def monthly_climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average temperature, rain, snow and daylight per city and calendar month."""
    return climate.monthly_normals(Views(spark, data_dir).latest(ARCHIVE))


def best_month_per_city(
    spark: SparkSession, data_dir: str, pleasant: PleasantDay = PleasantDay()
) -> DataFrame:
    """Return the month with the highest share of pleasant days for each city."""
    return climate.best_months(Views(spark, data_dir).latest(ARCHIVE), pleasant)


def top_destinations_by_month(
    spark: SparkSession,
    data_dir: str,
    pleasant: PleasantDay = PleasantDay(),
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` cities for each month, ranked by share of pleasant days."""
    return climate.best_cities_by_month(
        Views(spark, data_dir).latest(ARCHIVE), pleasant, count
    )


def weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical weather at every drill-down level, with the year-over-year change."""
    return climate.drill_down(Views(spark, data_dir).latest(ARCHIVE))


def rolling_weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 30-day temperature and rain for every city and day."""
    return climate.trailing_trends(Views(spark, data_dir).latest(ARCHIVE))


def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's longest dry spell and its number of dry spells lasting a week or more."""
    return climate.dry_spells(Views(spark, data_dir).latest(ARCHIVE))


def clean_daily_series(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Build a continuous daily series per city: null invalid values, interpolate and flag short temperature gaps."""
    return fill_date_gaps(Views(spark, data_dir).latest(ARCHIVE), max_gap_days)
