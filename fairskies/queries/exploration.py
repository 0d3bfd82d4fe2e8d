"""Queries for profiling the history tables: sizes, previews, statistics and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairskies.datasets import ARCHIVE, COORDINATE_COLUMNS
from fairskies.operators.distributions import (
    PLOTTED_MEASURES,
    density_curves,
    histograms,
)
from fairskies.operators.frames import union_datasets
from fairskies.operators.summaries import (
    describe,
    describe_approximately,
    measure_series,
)
from fairskies.plans import report
from fairskies.plans.merge import merge_rows
from fairskies.plans.tables import HISTORY
from fairskies.queries.common import Views
from fairskies.sources.warehouse import Warehouse


def history_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and city counts of each history table."""
    return report.shapes(Views(spark, data_dir).histories())


def history_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each history table in stored order."""
    return report.previews(Views(spark, data_dir).histories())


def describe_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of each history table."""
    return report.statistics(Views(spark, data_dir).histories())


def approx_describe_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each history table's numeric columns, with relative rank error <= 0.001."""
    histories = Views(spark, data_dir).histories()
    summaries = {
        dataset: describe_approximately(df, dataset.numeric_columns)
        for dataset, df in histories.items()
    }
    return union_datasets(summaries).withColumnRenamed("measure", "column_name")


def describe_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics per city and archive measure, for use in box plots."""
    return describe(Views(spark, data_dir).history(ARCHIVE), ["city"], ARCHIVE.measures)


def histogram_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of daily min/max temperature and rainfall per city, with automatic binning."""
    return histograms(
        Views(spark, data_dir).history(ARCHIVE), ["city"], PLOTTED_MEASURES
    )


def kde_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian kernel density estimates of daily min/max temperature and rainfall per city."""
    return density_curves(
        Views(spark, data_dir).history(ARCHIVE), ["city"], PLOTTED_MEASURES
    )


def city_measure_series(
    spark: SparkSession, data_dir: str, city: str = "Port Velmarou"
) -> DataFrame:
    """Return one city's archive time series, dropping missing values independently for each measure."""
    city_df = Views(spark, data_dir).history(ARCHIVE).filter(col("city") == city)
    return measure_series(city_df, ["date", *COORDINATE_COLUMNS], PLOTTED_MEASURES)


def profile_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return data availability per plot for the first three cities."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        merge_rows(transaction, Views(spark, data_dir).all_rows())
        report.write_report(transaction, transaction.read_each(HISTORY))
    return warehouse.read(report.PLOTS)
