"""Retries: refetch only the cities missing from a run, and merge them without affecting other cities."""

import itertools
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fairskies.operators.attempts import attempt_status
from fairskies.operators.dimension import distinct_cities
from fairskies.operators.frames import count_rows_by_key, union_all
from fairskies.plans.daily import LANDING
from fairskies.plans.export import STAR, export_csv
from fairskies.plans.extract import extract
from fairskies.plans.fetch import (
    get_max_attempt_id,
    execute_attempts,
    create_attempts,
    cross_join_run_dates,
)
from fairskies.plans.merge import merge_extractions
from fairskies.plans.star import refresh_star
from fairskies.plans.tables import ATTEMPTS, HISTORY
from fairskies.sources.provider import Transport
from fairskies.sources.responses import land_responses, parse_responses
from fairskies.sources.warehouse import Snapshot, Warehouse

logger = logging.getLogger(__name__)

MAX_TRIES = 5


def find_pending_extractions(
    snapshot: Snapshot, city_list_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each pair of listed ``city`` and ``run_date`` with no successful attempt recorded."""
    successful_df = snapshot.read(ATTEMPTS, run_dates).filter("ok")
    return cross_join_run_dates(city_list_df, run_dates).join(
        successful_df, ["city", "run_date"], "left_anti"
    )


def retry(
    warehouse: Warehouse,
    city_list_df: DataFrame,
    run_dates: Sequence[date],
    transport: Transport,
    landing_dir: str | None = None,
    max_tries: int | None = MAX_TRIES,
) -> int:
    """Retry pending extractions up to ``max_tries`` times, publish the successful ones and return their count.

    Responses are landed after each try. All other changes are committed atomically, so after a failure the same cities
    remain pending. A city for which the transport returns no response is not retried, even if ``max_tries`` is None.
    """
    landing_dir = landing_dir or warehouse.root / LANDING
    with warehouse.transaction() as transaction:
        pending_df = transaction.stage(
            find_pending_extractions(transaction, city_list_df, run_dates)
        )
        if not (n_pending := pending_df.count()):
            return 0
        max_recorded_id = (
            transaction.read(ATTEMPTS).agg(F.max("attempt_id")).first()[0] or 0
        )
        attempts_df = create_attempts(
            pending_df,
            max(max_recorded_id, get_max_attempt_id(warehouse.spark, landing_dir)),
            transaction.stage,
        )

        response_dfs, status_dfs = [], []
        for try_number in itertools.count(1):
            response_dfs.append(
                execute_attempts(
                    attempts_df, transport, transaction.stage, nth_try=try_number
                )
            )
            land_responses(response_dfs[-1], landing_dir)
            status_dfs.append(
                transaction.stage(attempt_status(parse_responses(response_dfs[-1])))
            )
            attempts_df = (
                status_dfs[-1]
                .filter("NOT ok")
                .withColumn("attempt_id", col("attempt_id") + n_pending)
            )
            if try_number == max_tries or attempts_df.isEmpty():
                break

        extract(transaction, union_all(response_dfs))
        recovered_df = transaction.stage(
            union_all(status_dfs).filter("ok").select("city", "run_date")
        )
        if n_recovered := recovered_df.count():
            merge_extractions(
                transaction, run_dates, only=recovered_df, since=transaction.version - 1
            )
            refresh_star(transaction)
            export_csv(transaction, STAR)
    logger.info("Recovered %d of %d extractions", n_recovered, n_pending)
    return n_recovered


def run_retry_job(
    spark: SparkSession,
    root: str,
    run_date: date,
    city_list_df: DataFrame,
    transport: Transport,
) -> int:
    """Scheduler entry point: run ``retry`` for one run date on the warehouse at ``root`` after a daily run."""
    return retry(Warehouse(spark, root), city_list_df, [run_date], transport)


def retry_report(
    before: Snapshot,
    after: Snapshot,
    city_list_df: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Count pending dates, tries, recoveries, history rows and added rows per city that is listed or has history."""
    new_attempts_df = after.read(ATTEMPTS).join(
        before.read(ATTEMPTS), "attempt_id", "left_anti"
    )
    total_rows_sql = "n_archive + n_forecast + n_current"
    metrics_df = union_all(
        [
            distinct_cities(city_list_df),
            find_pending_extractions(before, city_list_df, run_dates).selectExpr(
                "city", "1 AS n_due"
            ),
            new_attempts_df.selectExpr(
                "city", "1 AS n_tries", "int(ok) AS n_recovered"
            ),
            count_rows_by_key(after.read_each(HISTORY), ["city"]).selectExpr(
                "*", f"{total_rows_sql} AS n_added"
            ),
            count_rows_by_key(before.read_each(HISTORY), ["city"]).selectExpr(
                "city", f"-({total_rows_sql}) AS n_added"
            ),
        ]
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics_df.columns[1:]
    )
    return metrics_df.groupBy("city").agg(*sum_exprs)
