"""Queries on the raw CSV files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import WEATHER_TYPES
from fairskies.operators.frames import union_datasets
from fairskies.plans.merge import merge_all_files, merge_rows
from fairskies.plans.tables import HISTORY
from fairskies.sources import raw_files
from fairskies.sources.inputs import Inputs
from fairskies.sources.warehouse import Warehouse


def route_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as archive, forecast, current or ignored, based on its directory and name."""
    return raw_files.route_files(Inputs(spark, data_dir).files()).select(
        "path", "kind", "run_date", "file_city"
    )


def check_batch_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run date has the files required for a merge."""
    return raw_files.batch_completeness(Inputs(spark, data_dir).files())


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all data files into typed rows by header name, tolerating reordered, missing or extra columns."""
    return raw_files.read_rows(Inputs(spark, data_dir).files()).select(
        "path", "dataset", "run_date", *WEATHER_TYPES
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the CSV files and report schema drift in their headers."""
    return raw_files.infer_column_types(Inputs(spark, data_dir).files())


def merge_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each complete run date's files into the three history tables and return their union."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        merge_rows(transaction, inputs.all_rows())
    merge_all_files(warehouse, inputs.files())
    return union_datasets(warehouse.snapshot().read_each(HISTORY)).select(
        "dataset", "run_date", *WEATHER_TYPES
    )
