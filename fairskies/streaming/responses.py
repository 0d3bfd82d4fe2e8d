"""Streaming jobs for API responses: refreshing the star schema and monitoring endpoint health."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, expr, when

from fairskies.datasets import DATASETS, Dataset
from fairskies.operators.attempts import attempt_status, flatten
from fairskies.plans.extract import record_attempts
from fairskies.plans.merge import merge_rows
from fairskies.plans.star import refresh_star
from fairskies.plans.tables import BY_RUN_DATE
from fairskies.session import run_in_parallel
from fairskies.sources.inputs import RESPONSE_SCHEMA
from fairskies.sources.responses import (
    ENDPOINTS,
    FIRST_ERROR_STATUS,
    PARSED_SCHEMA,
    SECTIONS,
    parse_responses,
)
from fairskies.sources.warehouse import Partitioning, Table, Transaction
from fairskies.streaming.runner import StreamJob

_RESPONSE_KEY = ["attempt_id", "endpoint"]
_BY_DAY_FETCHED = Partitioning("day", "date(hour_start)", few_per_write=True)

PENDING_RESPONSES = Table("live/waiting_responses", PARSED_SCHEMA, BY_RUN_DATE)

CALLS = Table(
    "live/calls",
    "attempt_id bigint, endpoint string, hour_start timestamp_ntz, status int, failed_city string",
    _BY_DAY_FETCHED,
)

HEALTH = Table(
    "live/endpoint_health",
    "endpoint string, hour_start timestamp_ntz, n_responses bigint, n_network_failures bigint, "
    "n_http_errors bigint, n_cities_failed bigint",
    _BY_DAY_FETCHED,
)


def _get_pending_responses(parsed: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the responses of incomplete attempts. If one has already failed, keep only what determines its status."""
    complete = statuses.filter(col("n_responses") == len(ENDPOINTS))
    pending = parsed.join(complete, "attempt_id", "left_anti").dropDuplicates(
        _RESPONSE_KEY
    )
    has_fault = expr(
        "city IS NULL OR response_fault IS NOT NULL OR content_fault IS NOT NULL"
    )
    has_failed = bool_or(has_fault).over(Window.partitionBy("attempt_id"))
    weather_columns = {
        section.key: when(~has_failed, col(section.key))
        for section in SECTIONS.values()
    }
    return pending.withColumns({**weather_columns, "results": F.slice("results", 1, 1)})


def merge_responses(transaction: Transaction, responses: DataFrame) -> None:
    """Merge the successful attempts completed by these responses and refresh the star schema.

    Responses of an incomplete attempt are buffered with no timeout, and the attempt is recorded as failed meanwhile.
    Rows use their attempt ID as ``batch_seq``, so the history tables do not depend on arrival order.
    """
    run_dates = transaction.partitions_of(PENDING_RESPONSES, responses)
    parsed = transaction.stage(
        transaction.read(PENDING_RESPONSES, run_dates).unionByName(
            parse_responses(responses)
        )
    )
    statuses = transaction.stage(attempt_status(parsed))

    def write_pending() -> None:
        transaction.replace(
            PENDING_RESPONSES, _get_pending_responses(parsed, statuses), run_dates
        )

    def stage_valid_rows(dataset: Dataset) -> DataFrame:
        rows = flatten(parsed, statuses.filter("ok"), dataset)
        return transaction.stage(rows.withColumnRenamed("attempt_id", "batch_seq"))

    def merge_valid_rows() -> None:
        batches = run_in_parallel(
            transaction.spark,
            [partial(stage_valid_rows, dataset) for dataset in DATASETS],
        )
        merge_rows(transaction, dict(zip(DATASETS, batches)))
        refresh_star(transaction)

    record_statuses = partial(record_attempts, transaction, statuses, run_dates)
    run_in_parallel(
        transaction.spark, [merge_valid_rows, write_pending, record_statuses]
    )


def count_calls(transaction: Transaction, responses: DataFrame) -> None:
    """Log new responses without their bodies and recompute endpoint health metrics for their fetch dates."""
    is_failure = f"status IS NULL OR status >= {FIRST_ERROR_STATUS}"
    calls = responses.selectExpr(
        *_RESPONSE_KEY,
        "cast(date(fetched_at) AS timestamp_ntz) + make_dt_interval(0, hour(fetched_at)) AS hour_start",
        "status",
        f"if({is_failure}, city, NULL) AS failed_city",
    )
    days = transaction.partitions_of(CALLS, calls)
    transaction.append(
        CALLS,
        calls.distinct().join(
            transaction.read(CALLS, days), _RESPONSE_KEY, "left_anti"
        ),
    )
    counts = (
        transaction.read(CALLS, days)
        .groupBy("endpoint", "hour_start")
        .agg(
            count("*").alias("n_responses"),
            expr("count_if(status IS NULL) AS n_network_failures"),
            expr(f"count_if(status >= {FIRST_ERROR_STATUS}) AS n_http_errors"),
            count_distinct("failed_city").alias("n_cities_failed"),
        )
    )
    transaction.replace(HEALTH, counts, days)


STAR_FROM_RESPONSES = StreamJob("star_from_responses", RESPONSE_SCHEMA, merge_responses)
ENDPOINT_HEALTH = StreamJob("endpoint_health", RESPONSE_SCHEMA, count_calls)
