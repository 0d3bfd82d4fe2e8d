"""Fetch job: call the provider for every city that is due, and write all responses and failures to the landing folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from fairskies.datasets import COORDINATE_COLUMNS, DATASETS
from fairskies.functions.names import city_slug, raw_file_path
from fairskies.operators.dimension import distinct_cities
from fairskies.operators.frames import join_skewed, union_all
from fairskies.operators.ordering import with_global_position
from fairskies.session import Stage
from fairskies.sources.folders import Folder, staging
from fairskies.sources.provider import TIMEOUT_SECONDS, Transport, build_requests
from fairskies.sources.responses import (
    ATTEMPT_KEY,
    land_responses,
    parse_responses,
    read_landed_responses,
)


def build_extraction_tasks(city_list: DataFrame, run_date: date) -> DataFrame:
    """Build each city's ``task_id`` and raw file paths. ``clash`` flags task ID collisions between different names."""
    tasks = distinct_cities(city_list).withColumn(
        "task_id", concat(lit("extract_"), city_slug(col("city")))
    )
    collisions = tasks.groupBy("task_id").agg(expr("count(*) > 1 AS clash"))
    paths = (
        raw_file_path(d, lit(run_date), col("city")).alias(f"{d.name}_path")
        for d in DATASETS
    )
    return join_skewed(tasks, collisions, ["task_id"]).select(
        "city", "task_id", *paths, "clash"
    )


def cross_join_run_dates(city_list: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return every combination of distinct ``city`` and ``run_date``."""
    return distinct_cities(city_list).withColumn(
        "run_date", explode(lit(list(run_dates)).cast("array<date>"))
    )


def get_max_attempt_id(spark: SparkSession, landing_path: str) -> int:
    """Return the highest attempt ID in a landing folder, or 0 if there is none."""
    if not Folder(spark, landing_path).exists():
        return 0
    return (
        read_landed_responses(spark, landing_path).agg(F.max("attempt_id")).first()[0]
        or 0
    )


def create_attempts(pending: DataFrame, last_id: int, stage: Stage) -> DataFrame:
    """Create one attempt per ``city`` and ``run_date``, with sequential IDs starting after ``last_id``."""
    attempts = with_global_position(pending, ["city", "run_date"], stage)
    return attempts.select(
        (last_id + col("position")).alias("attempt_id"), "city", "run_date"
    )


def execute_attempts(
    attempts: DataFrame,
    transport: Transport,
    stage: Stage,
    timeout_seconds: float = TIMEOUT_SECONDS,
    nth_try: int = 1,
) -> DataFrame:
    """Execute the attempts and return their responses.

    Each attempt calls the geocoding, archive and forecast endpoints in order, stopping at the first failure. Each
    step's responses are staged before the next begins, so losing an executor only reruns its unfinished tasks.
    """

    def call_endpoint(remaining: DataFrame, endpoint: str) -> DataFrame:
        return stage(
            transport(build_requests(remaining, endpoint, timeout_seconds, nth_try))
        )

    def filter_successful(responses: DataFrame) -> DataFrame:
        parsed = parse_responses(responses).selectExpr(
            *ATTEMPT_KEY, "response_fault", "get(results, 0) AS place"
        )
        return stage(parsed).filter("response_fault IS NULL")

    geocoding = call_endpoint(attempts, "geocoding")
    geocoded_attempts = filter_successful(geocoding).select(
        *ATTEMPT_KEY, *(f"place.{name}" for name in COORDINATE_COLUMNS)
    )
    archive = call_endpoint(geocoded_attempts, "archive")
    forecast = call_endpoint(
        geocoded_attempts.join(filter_successful(archive), "attempt_id", "left_semi"),
        "forecast",
    )
    return union_all([geocoding, archive, forecast])


def fetch(
    city_list: DataFrame,
    run_dates: Sequence[date],
    transport: Transport,
    landing_path: str,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> None:
    """Execute one attempt per listed city and run date, and append the responses to the landing folder."""
    spark = city_list.sparkSession
    with staging(spark) as stage:
        attempts = create_attempts(
            cross_join_run_dates(city_list, run_dates),
            get_max_attempt_id(spark, landing_path),
            stage,
        )
        land_responses(
            execute_attempts(attempts, transport, stage, timeout_seconds), landing_path
        )
