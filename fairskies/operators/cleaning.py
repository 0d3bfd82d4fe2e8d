"""Build a continuous daily series per city for charts, nullifying invalid values and interpolating short gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    last,
    lead,
    sequence,
    when,
)

from fairskies.datasets import ARCHIVE
from fairskies.operators.validation import nullify_invalid_values
from fairskies.session import estimate_task_count

# Maps each temperature column to the column that records its provenance.
_SOURCE_COLUMNS = {
    "temperature_2m_min": "min_source",
    "temperature_2m_max": "max_source",
}
_DECIMALS = 9


def _repartition_by_city(days: DataFrame) -> DataFrame:
    """Repartition by city, sizing the partition count for the full date ranges, including missing days."""
    spans = days.groupBy("city").agg(
        (datediff(F.max("date"), F.min("date")) + 1).alias("n_days")
    )
    n_tasks = estimate_task_count(
        days.sparkSession, spans.agg(F.sum("n_days")).first()[0] or 0
    )
    return days.repartition(n_tasks, "city") if n_tasks else days.repartition("city")


def fill_date_gaps(days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return one row per city and calendar day, from the city's first date to its last.

    Temperature gaps of at most ``max_gap_days`` are linearly interpolated if there is a value on both sides.
    Each temperature's source is 'observed', 'interpolated' or 'missing'. Rain and snowfall are never filled.

    Args:
        days: The latest archive row per city and date. The date range bounds a city's rows, so city windows are safe.
    """
    date_window = Window.partitionBy("city").orderBy("date")
    lookback_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
    lookahead_window = (
        Window.partitionBy("city")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    neighbours = {
        f"{side}_{name}": last(
            expr(f"if({name} IS NULL, NULL, struct(date, {name} AS value))"), True
        ).over(window)
        for name in _SOURCE_COLUMNS
        for side, window in (("before", lookback_window), ("after", lookahead_window))
    }
    date_spine = (
        _repartition_by_city(nullify_invalid_values(days, ARCHIVE))
        .withColumn(
            "last_absent", coalesce(date_sub(lead("date").over(date_window), 1), "date")
        )
        .withColumn("day", explode(sequence("date", "last_absent")))
        .selectExpr(
            "city",
            "day AS date",
            *(f"if(day = date, {name}, NULL) AS {name}" for name in ARCHIVE.measures),
        )
        .withColumns(neighbours)
    )

    values, sources = [], []
    for name, source in _SOURCE_COLUMNS.items():
        before = col(f"before_{name}")
        after = col(f"after_{name}")
        span = datediff(after["date"], before["date"])
        interpolated = (
            before["value"]
            + (after["value"] - before["value"])
            * datediff("date", before["date"])
            / span
        )
        is_short_gap = span <= max_gap_days + 1
        values.append(
            when(span == 0, col(name))
            .when(is_short_gap, F.round(interpolated, _DECIMALS))
            .alias(name)
        )
        provenance = (
            when(span == 0, "observed")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
        )
        sources.append(provenance.alias(source))
    return date_spine.select(
        "city", "date", *values, "rain_sum", "snowfall_sum", *sources
    )
