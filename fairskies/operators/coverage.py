"""Filter rows to an extraction's expected time range and detect coverage gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    least,
    lit,
    when,
)

from fairskies.datasets import ARCHIVE, ARCHIVE_START, FORECAST_DAYS


def within_archive_range(archive: DataFrame, start: date = ARCHIVE_START) -> DataFrame:
    """Return archive rows dated from ``start`` to their own run date, inclusive."""
    return archive.filter(col("date").between(lit(start), col("run_date")))


def within_forecast_horizon(
    forecast: DataFrame, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast rows within a horizon of ``days`` days from the start of their own run date."""
    return forecast.filter(
        datediff(col("time").cast("date"), "run_date").between(0, days - 1)
    )


def find_coverage_gaps(archive: DataFrame, start: date = ARCHIVE_START) -> DataFrame:
    """Find date ranges with no measures in any batch, per city, from ``start`` to the city's latest run date."""
    is_covered = (col("date") >= lit(start)) & coalesce(*ARCHIVE.measures).isNotNull()
    days = (
        archive.groupBy("city", when(is_covered, col("date")).alias("day"))
        .agg(F.max("run_date").alias("run_date"))
        .withColumn(
            "end", date_add(F.max("run_date").over(Window.partitionBy("city")), 1)
        )
    )

    # Gaps lie between consecutive boundaries: the covered days, plus a sentinel day just outside each end of the range.
    before_start = date_sub(lit(start), 1)
    day_window = Window.partitionBy("city").orderBy("day")
    boundaries = days.select(
        "city",
        least(coalesce(lag("day").over(day_window), before_start), "end").alias(
            "earlier"
        ),
        least(coalesce("day", before_start), "end").alias("fence"),
        when(lead("city").over(day_window).isNull(), col("end")).alias("closing"),
    )
    return (
        boundaries.selectExpr(
            "city", "stack(2, earlier, fence, fence, closing) AS (opened, closed)"
        )
        .selectExpr(
            "city",
            "date_add(opened, 1) AS gap_start",
            "date_sub(closed, 1) AS gap_end",
            "datediff(closed, opened) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )
