"""Data quality queries: invalid readings, coverage gaps, revisions and merge audits."""

from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import ARCHIVE, CURRENT, FORECAST
from fairskies.operators import audits, revisions
from fairskies.operators.components import find_alias_groups
from fairskies.operators.coverage import find_coverage_gaps
from fairskies.operators.dimension import audit_city_status
from fairskies.operators.frames import union_datasets, union_all
from fairskies.operators.outlook import accuracy_by_lead
from fairskies.plans.quarantine import quarantine_report, validate
from fairskies.queries.common import Views
from fairskies.sources.warehouse import Warehouse


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine physically impossible readings and return each with the rule it violates."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        validate(transaction, Views(spark, data_dir).all_rows())
    return quarantine_report(warehouse.snapshot())


def reconcile_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile names across the city list, dimension and datasets, flagging cities the mart would exclude."""
    views = Views(spark, data_dir)
    return audit_city_status(
        views.city_list(), views.city_dimension(), views.all_rows()
    )


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city names that may refer to the same place, matching on normalized spelling or shared coordinates."""
    views = Views(spark, data_dir)
    current_df = views.rows(CURRENT)
    city_names_df = union_all(
        df.select("city")
        for df in (current_df, views.city_dimension(), views.city_list())
    )
    return find_alias_groups(city_names_df, current_df)


def merge_growth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, new and retained rows per dataset and run date."""
    dataset_dfs = Views(spark, data_dir).all_rows()
    return union_datasets(
        {
            dataset: audits.growth_by_run_date(dataset_dfs[dataset], dataset)
            for dataset in dataset_dfs
        }
    )


def approx_history_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth of each history table by run date, without running the merges."""
    return audits.estimated_growth(Views(spark, data_dir).all_rows())


def forecast_dedup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how omitting time from the forecast dedup key affects retained hours and median temperature per city."""
    return audits.audit_key_without_time(Views(spark, data_dir).rows(FORECAST))


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's date ranges with no archive measurements, so they can be backfilled."""
    return find_coverage_gaps(Views(spark, data_dir).rows(ARCHIVE))


def archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each archive day, with the batch range in which each version was valid."""
    return revisions.archive_versions(Views(spark, data_dir).rows(ARCHIVE))


def coordinate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect geocoding changes, which duplicate a city's history or mix in data from a city with the same name."""
    return revisions.detect_coordinate_changes(Views(spark, data_dir).rows(CURRENT))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each city's forecast between consecutive batches."""
    return revisions.compute_forecast_stability(Views(spark, data_dir).rows(FORECAST))


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past forecasts against the archive, per city and lead time in days."""
    views = Views(spark, data_dir)
    return accuracy_by_lead(views.rows(FORECAST), views.latest(ARCHIVE))
