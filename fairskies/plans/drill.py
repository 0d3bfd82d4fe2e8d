"""Recovery drill that injects a failure during the daily job's merge to simulate losing the cluster."""

import logging

from pyspark.sql import DataFrame

from fairskies.datasets import FORECAST
from fairskies.operators.attempts import attempt_status
from fairskies.operators.frames import get_run_dates
from fairskies.plans.daily import run_day
from fairskies.plans.tables import HISTORY
from fairskies.sources.responses import parse_responses
from fairskies.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


class _InjectedFailure(Exception):
    """Raised to abort a run deliberately."""


def _fail_at_forecast_history(table: Table) -> None:
    if table is HISTORY[FORECAST]:
        raise _InjectedFailure


def run_with_injected_failure(warehouse: Warehouse, responses: DataFrame) -> None:
    """Run each date that has data to merge, and abort the last run after it writes two of the three history tables.

    Raises:
        RuntimeError: The injected failure was not triggered, so a restart would not test recovery.
    """
    run_dates = get_run_dates(attempt_status(parse_responses(responses)).filter("ok"))
    if not run_dates:
        return
    for run_date in run_dates[:-1]:
        run_day(warehouse, responses, run_date)
    failing_warehouse = Warehouse(
        warehouse.spark, warehouse.root.path, before_write=_fail_at_forecast_history
    )
    try:
        run_day(failing_warehouse, responses, run_dates[-1])
    except _InjectedFailure:
        logger.info("Stopped the run of %s during its merge", run_dates[-1])
    else:
        raise RuntimeError(f"The drill did not stop the run of {run_dates[-1]}")
