"""Queries that maintain the history tables and the latest-reading tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairskies.datasets import (
    ARCHIVE,
    ARCHIVE_START,
    CURRENT,
    FORECAST,
    FORECAST_DAYS,
    Dataset,
)
from fairskies.operators.coverage import within_archive_range, within_forecast_horizon
from fairskies.operators.history import split_latest_run
from fairskies.plans.merge import (
    remerge_run_date,
    merge_rows,
    upsert_archive_days,
    upsert_forecast_hours,
)
from fairskies.plans.tables import HISTORY, LATEST_ARCHIVE, LATEST_FORECAST
from fairskies.sources.inputs import Inputs
from fairskies.sources.warehouse import Transaction, Warehouse


def _backfill_and_load_latest(
    rows: DataFrame, load_batch: Callable[[Transaction, DataFrame], None]
) -> Warehouse:
    """Create a scratch warehouse, backfill all earlier run dates, then load the latest one incrementally."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    for batch_df in split_latest_run(rows):
        with warehouse.transaction() as transaction:
            load_batch(transaction, batch_df)
    return warehouse


def _build_merged_history(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    df = Inputs(spark, data_dir).rows(dataset)
    warehouse = _backfill_and_load_latest(
        df, lambda transaction, batch: merge_rows(transaction, {dataset: batch})
    )
    return warehouse.read(HISTORY[dataset])


def filter_archive_range(
    spark: SparkSession, data_dir: str, start: date = ARCHIVE_START
) -> DataFrame:
    """Filter archive rows to the requested extraction range, from `start` through their run date."""
    return within_archive_range(Inputs(spark, data_dir).rows(ARCHIVE), start)


def filter_forecast_horizon(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Filter forecast rows to the forecast horizon of their run date."""
    return within_forecast_horizon(Inputs(spark, data_dir).rows(FORECAST), days)


def merge_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge refetched archive data into a deduplicated history table, keeping the latest copy of each row."""
    return _build_merged_history(spark, data_dir, ARCHIVE)


def merge_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge forecasts into a deduplicated history table, keeping the latest row per distinct reading."""
    return _build_merged_history(spark, data_dir, FORECAST)


def merge_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current conditions into a history table of distinct readings per city."""
    return _build_merged_history(spark, data_dir, CURRENT)


def remerge_old_run_date(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Re-merge a past run date (the earliest by default) and return the resulting forecast history."""
    forecast_df = Inputs(spark, data_dir).rows(FORECAST)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        merge_rows(transaction, {FORECAST: forecast_df})
    with warehouse.transaction() as transaction:
        remerge_run_date(
            transaction,
            forecast_df,
            FORECAST,
            run_date or forecast_df.agg(F.min("run_date")).first()[0],
        )
    return warehouse.read(HISTORY[FORECAST]).drop("batch_seq")


def upsert_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts into a table with exactly one row per city and hour."""
    return _backfill_and_load_latest(
        Inputs(spark, data_dir).rows(FORECAST), upsert_forecast_hours
    ).read(LATEST_FORECAST)


def upsert_latest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archive data into a table with exactly one row per city and day, keeping the latest revision."""
    return _backfill_and_load_latest(
        Inputs(spark, data_dir).rows(ARCHIVE), upsert_archive_days
    ).read(LATEST_ARCHIVE)
