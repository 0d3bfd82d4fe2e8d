"""Streaming jobs for weather readings: forecast history, the current conditions board, and prolonged rain alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from fairskies.datasets import CURRENT, FORECAST, LINEAGE_COLUMNS, build_ddl_schema
from fairskies.operators.dimension import distinct_cities, with_city_id
from fairskies.operators.ordering import top_per_group
from fairskies.operators.outlook import find_rain_spells
from fairskies.plans.merge import merge_rows, upsert_forecast_hours
from fairskies.plans.tables import BY_CITY, DIMENSION, LATEST_FORECAST
from fairskies.sources.inputs import nan_to_null
from fairskies.sources.warehouse import Table, Transaction
from fairskies.streaming.runner import StreamJob

_CONDITIONS = (*LINEAGE_COLUMNS, *CURRENT.measures)
_HOUR = timedelta(hours=1)

BOARD = Table(
    "live/current_board",
    f"{build_ddl_schema(('city', 'city_id', *_CONDITIONS))}, previous_temperature double, previous_batch_seq bigint",
    BY_CITY,
    sort_by=("city",),
)

ALERTS = Table(
    "live/rain_alerts",
    "city string, first_hour timestamp_ntz, last_hour timestamp_ntz, n_hours int, total_rain double",
    BY_CITY,
    sort_by=("city", "first_hour"),
)


def merge_forecast(transaction: Transaction, forecast: DataFrame) -> None:
    """Merge forecast rows into the history, resolving duplicates by ``batch_seq`` rather than arrival order."""
    merge_rows(transaction, {FORECAST: forecast})


def update_board(transaction: Transaction, current: DataFrame) -> None:
    """Upsert each city's latest conditions and previous temperature.

    The previous temperature's ``batch_seq`` is stored too, so a late-arriving row between the two can replace it.
    """
    buckets = transaction.partitions_of(BOARD, current)
    board = transaction.read(BOARD, buckets)
    previous = board.selectExpr(
        "city",
        "previous_batch_seq AS batch_seq",
        "previous_temperature AS temperature_2m",
    )
    candidates = (
        board.select("city", *_CONDITIONS)
        .unionByName(nan_to_null(current, CURRENT).select("city", *_CONDITIONS))
        .unionByName(previous.filter("batch_seq IS NOT NULL"), allowMissingColumns=True)
        .dropDuplicates(["city", "batch_seq"])
    )
    updated = (
        top_per_group(candidates, ["city"], [desc("batch_seq")], 2)
        .groupBy("city")
        .agg(
            *(
                expr(f"max(if(rank = 1, {column}, NULL)) AS {column}")
                for column in _CONDITIONS
            ),
            expr("max(if(rank = 2, temperature_2m, NULL)) AS previous_temperature"),
            expr("max(if(rank = 2, batch_seq, NULL)) AS previous_batch_seq"),
        )
    )
    transaction.replace(
        BOARD, with_city_id(updated, transaction.read(DIMENSION)), buckets
    )


def update_alerts(
    transaction: Transaction, forecast: DataFrame, min_hours: int
) -> None:
    """Insert, update and delete rain alerts for the cities in a batch, using a bounded lookback.

    Only rain spells ending no earlier than one hour before the batch's first hour can change. The part of such a spell
    that precedes the batch is either too short for an alert or the start of an existing one.
    """
    batch_start = forecast.agg(F.min("time")).first()[0]
    if batch_start is None:
        return
    upsert_forecast_hours(transaction, forecast)

    def at_or_after(column: str, timestamp) -> str:
        return f"{column} >= TIMESTAMP_NTZ '{timestamp}'"

    cities = distinct_cities(forecast)
    buckets = transaction.partitions_of(ALERTS, cities)
    existing = transaction.read(ALERTS, buckets)
    can_change = at_or_after("last_hour", batch_start - _HOUR)
    earliest_alert_start = (
        existing.filter(can_change).agg(F.min("first_hour")).first()[0] or batch_start
    )
    lookback_start = min(earliest_alert_start, batch_start - min_hours * _HOUR)

    days = [
        day
        for day in transaction.versions(LATEST_FORECAST)
        if day >= lookback_start.date().isoformat()
    ]
    hours = (
        transaction.read(LATEST_FORECAST, days)
        .filter(at_or_after("time", lookback_start))
        .join(cities, "city", "left_semi")
    )
    unchanged = existing.filter(f"NOT {can_change}").union(
        existing.filter(can_change).join(cities, "city", "left_anti")
    )
    transaction.replace(
        ALERTS,
        unchanged.union(find_rain_spells(hours, min_hours).filter(can_change)),
        buckets,
    )


def rain_alerts(min_hours: int = 6) -> StreamJob:
    """Build the job that maintains an alert for every spell of at least ``min_hours`` consecutive rainy hours."""
    return StreamJob(
        "rain_alerts",
        build_ddl_schema(FORECAST.stored_columns),
        lambda transaction, forecast: update_alerts(transaction, forecast, min_hours),
    )


FORECAST_HISTORY = StreamJob(
    "forecast_history", build_ddl_schema(FORECAST.stored_columns), merge_forecast
)
CURRENT_BOARD = StreamJob(
    "current_board", build_ddl_schema(CURRENT.stored_columns), update_board
)
