"""Queries that run warehouse maintenance jobs: retrying failed fetches, retiring cities and importing CSV tables."""

from pyspark.sql import DataFrame, SparkSession

from fairskies.operators.frames import get_run_dates
from fairskies.plans import retire, retry, takeover
from fairskies.plans.extract import extract
from fairskies.plans.merge import merge_extractions
from fairskies.plans.star import seed_dimension, initial_load, refresh_star
from fairskies.sources.inputs import Inputs
from fairskies.sources.layer_files import split_files_into_lines
from fairskies.sources.provider import make_retry_replay_transport
from fairskies.sources.warehouse import Warehouse


def retry_failed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the cities missing from each run by replaying responses offline, and report the rows added per city."""
    inputs = Inputs(spark, data_dir)
    run_dates = get_run_dates(inputs.responses())
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        seed_dimension(transaction, inputs.city_dimension())
        extract(transaction, inputs.responses())
        merge_extractions(transaction, run_dates)
        refresh_star(transaction)
    snapshot_before = warehouse.snapshot()
    retry.retry(
        warehouse,
        inputs.city_list(),
        run_dates,
        make_retry_replay_transport(inputs.retry_responses()),
        max_tries=None,
    )
    return retry.retry_report(
        snapshot_before, warehouse.snapshot(), inputs.city_list(), run_dates
    )


def retire_unlisted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove cities no longer in the city list from the history tables and star schema, and report on every city."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_load(warehouse, inputs.city_dimension(), inputs.all_rows())
    with warehouse.transaction() as transaction:
        refresh_star(transaction)
    snapshot_before = warehouse.snapshot()
    retire.retire_unlisted(warehouse, inputs.city_list())
    return retire.retirement_report(snapshot_before, warehouse.snapshot())


def import_csv_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the tables of a legacy CSV-based installation, and report each city's ID, row counts and medians."""
    warehouse = Warehouse.scratch(spark)
    takeover.import_layers(
        warehouse, split_files_into_lines(Inputs(spark, data_dir).layer_files())
    )
    return takeover.inventory_report(warehouse.snapshot())
