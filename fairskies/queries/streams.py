"""Queries that replay an input table through a streaming job in micro-batches and return the final output table."""

from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import CURRENT, FORECAST
from fairskies.plans.star import seed_dimension, star_report
from fairskies.plans.tables import HISTORY
from fairskies.sources.inputs import Inputs
from fairskies.sources.warehouse import Snapshot, Warehouse
from fairskies.streaming import files, readings, responses
from fairskies.streaming.runner import StreamJob, backfill


def _after(
    job: StreamJob, rows: DataFrame, dimension: DataFrame | None = None
) -> Snapshot:
    warehouse = Warehouse.scratch(rows.sparkSession)
    if dimension is not None:
        with warehouse.transaction() as transaction:
            seed_dimension(transaction, dimension)
    backfill(job, warehouse, rows)
    return warehouse.snapshot()


def incremental_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge responses into the history tables and return star schema row counts and medians per city."""
    inputs = Inputs(spark, data_dir)
    report_df = star_report(
        _after(
            responses.STAR_FROM_RESPONSES, inputs.responses(), inputs.city_dimension()
        )
    )
    return report_df.filter("n_forecast > 0").select(
        "city", *report_df.drop("city").columns
    )


def stream_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider API calls, failures and affected cities per endpoint and hour."""
    return _after(responses.ENDPOINT_HEALTH, Inputs(spark, data_dir).responses()).read(
        responses.HEALTH
    )


def stream_raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each raw CSV file exactly once into three typed tables, and return the load log."""
    return _after(files.FILE_INGEST, Inputs(spark, data_dir).files()).read(
        files.LOAD_LOG
    )


def stream_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast history incrementally, handling late, duplicate and out-of-order rows."""
    return _after(
        readings.FORECAST_HISTORY, Inputs(spark, data_dir).delivered(FORECAST)
    ).read(HISTORY[FORECAST])


def stream_current_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest current conditions along with its previous temperature."""
    inputs = Inputs(spark, data_dir)
    snapshot = _after(
        readings.CURRENT_BOARD, inputs.delivered(CURRENT), inputs.city_dimension()
    )
    return snapshot.read(readings.BOARD).drop("previous_batch_seq")


def stream_rain_alerts(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Return active alerts for prolonged rain, which are created, updated and retracted as forecasts are revised."""
    return _after(
        readings.rain_alerts(min_hours), Inputs(spark, data_dir).delivered(FORECAST)
    ).read(readings.ALERTS)
