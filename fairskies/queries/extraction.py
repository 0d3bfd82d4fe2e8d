"""Queries that fetch, validate and flatten the provider's API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import ARCHIVE, CURRENT, DATASETS, FORECAST, Dataset
from fairskies.operators import attempts
from fairskies.operators.frames import get_run_dates, union_all
from fairskies.plans.extract import extract, extraction_report, record_attempts
from fairskies.plans.fetch import build_extraction_tasks, fetch
from fairskies.plans.tables import ATTEMPTS, RAW
from fairskies.session import materialize, scratch_path
from fairskies.sources.inputs import Inputs
from fairskies.sources.provider import make_replay_transport
from fairskies.sources.raw_files import to_csv_files
from fairskies.sources.responses import (
    ATTEMPT_KEY,
    SECTIONS,
    parse_responses,
    read_landed_responses,
)
from fairskies.sources.warehouse import Snapshot, Warehouse


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(Inputs(spark, data_dir).responses())


def _extract_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    other_sections = (
        section.key for section in SECTIONS.values() if section.dataset is not dataset
    )
    parsed_df = materialize(
        _load_parsed_responses(spark, data_dir).drop(*other_sections)
    )
    latest_successful_df = attempts.latest_sound(attempts.attempt_status(parsed_df))
    return attempts.flatten(parsed_df, latest_successful_df, dataset).drop("attempt_id")


def _build_raw_layer(spark: SparkSession, data_dir: str) -> Snapshot:
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        extract(transaction, Inputs(spark, data_dir).responses())
    return warehouse.snapshot()


def plan_extraction_tasks(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 10, 27)
) -> DataFrame:
    """Return each listed city's task ID and raw file paths for a run date, flagging task ID collisions."""
    return build_extraction_tasks(Inputs(spark, data_dir).city_list(), run_date)


def fetch_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetch offline for every listed city and recorded run date, and return the landed responses."""
    inputs = Inputs(spark, data_dir)
    recorded_df = inputs.responses()
    landing_path = scratch_path(spark, "landing")
    fetch(
        inputs.city_list(),
        get_run_dates(recorded_df),
        make_replay_transport(recorded_df),
        landing_path,
    )
    return read_landed_responses(spark, landing_path)


def classify_extract_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return each attempt's success flag and failure reason: network, missing_field or other."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        record_attempts(
            transaction,
            attempts.attempt_status(_load_parsed_responses(spark, data_dir)),
        )
    return warehouse.read(ATTEMPTS).select(*ATTEMPT_KEY, "ok", "reason")


def geocode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all geocoding candidates, to help identify ambiguous city names."""
    return attempts.candidate_places(_load_parsed_responses(spark, data_dir))


def geocode_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of the first geocoding candidate per city and run date."""
    return attempts.first_matches(_load_parsed_responses(spark, data_dir))


def ambiguous_geocodes(
    spark: SparkSession, data_dir: str, apart_km: float = 50.0
) -> DataFrame:
    """Find cities with a same-name geocoding candidate more than `apart_km` from the first candidate.

    The first candidate is always used, so their weather data may be for the wrong location.
    """
    return attempts.distant_namesakes(_load_parsed_responses(spark, data_dir), apart_km)


def flatten_archive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city, run date and archive day from the latest successful attempt."""
    return _extract_dataset(spark, data_dir, ARCHIVE)


def flatten_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city, run date and forecast hour from the latest successful attempt."""
    return _extract_dataset(spark, data_dir, FORECAST)


def project_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conditions per city and run date from the latest successful attempt."""
    return _extract_dataset(spark, data_dir, CURRENT)


def to_report_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hourly forecast timestamps from each response's time zone to the reporting time zone."""
    return attempts.hours_on_report_clock(_load_parsed_responses(spark, data_dir))


def cities_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed cities with no successful extraction for a run date, so they can be retried."""
    statuses_df = attempts.attempt_status(_load_parsed_responses(spark, data_dir))
    return attempts.missing_extractions(
        statuses_df, Inputs(spark, data_dir).city_list()
    )


def extract_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw layer from all responses and return attempt and row counts per city and run date."""
    return extraction_report(_build_raw_layer(spark, data_dir))


def render_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the raw layer as one CSV file (path and content) per dataset, run date and city, for CSV-based tools."""
    snapshot = _build_raw_layer(spark, data_dir)
    latest_successful_df = attempts.latest_sound(snapshot.read(ATTEMPTS))
    return union_all(
        to_csv_files(snapshot.read(RAW[dataset]), dataset, latest_successful_df)
        for dataset in DATASETS
    )
