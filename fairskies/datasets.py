"""Columns, types and deduplication keys of the three weather datasets."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

ARCHIVE_START = date(2023, 1, 1)
FORECAST_DAYS = 5
REPORT_TIMEZONE = "Europe/Moscow"

# The merge batch that loaded a row (higher is later) and the run date of its extraction.
LINEAGE_TYPES = {"batch_seq": "bigint", "run_date": "date"}

# Timestamps are wall-clock times. Units: degrees Celsius, mm of rain, cm of snow, percent cloud cover.
WEATHER_TYPES = {
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "date": "date",
    "sunrise": "timestamp_ntz",
    "sunset": "timestamp_ntz",
    "rain_sum": "double",
    "snowfall_sum": "double",
    "temperature_2m_min": "double",
    "temperature_2m_max": "double",
    "time": "timestamp_ntz",
    "weather_code": "int",
    "rain": "double",
    "temperature_2m": "double",
    "snowfall": "double",
    "cloud_cover": "int",
}

COLUMN_TYPES = {**LINEAGE_TYPES, **WEATHER_TYPES, "city_id": "bigint"}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)
COORDINATE_COLUMNS = ("latitude", "longitude")


def build_ddl_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns, which must be in ``COLUMN_TYPES``."""
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


@dataclass(frozen=True)
class Dataset:
    """Definition of a weather dataset.

    Attributes:
        name: Used in table and file names.
        folder: Landing folder for the dataset's CSV files, under ``raw/``.
        times: Date and timestamp columns; the first is the event time.
        measures: Measurement columns.
        merge_order: Ordering columns that determine which duplicate is the latest.
    """

    name: str
    folder: str
    times: tuple[str, ...]
    measures: tuple[str, ...]
    merge_order: tuple[str, ...] = ("batch_seq",)

    @property
    def columns(self) -> tuple[str, ...]:
        """The published columns, in order."""
        return ("city", *COORDINATE_COLUMNS, *self.times, *self.measures)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """The lineage columns followed by the published columns."""
        return (*LINEAGE_COLUMNS, *self.columns)

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        """The columns included in summary statistics."""
        return (*COORDINATE_COLUMNS, *self.measures)

    @property
    def history_key(self) -> tuple[str, ...]:
        """The deduplication key of the history table."""
        return tuple(
            column for column in self.columns if column not in self.merge_order
        )

    @property
    def slot_key(self) -> tuple[str, ...]:
        """The city plus the event time column, if any. A batch contains one reading per key."""
        return ("city", *self.times[:1])


ARCHIVE = Dataset(
    name="archive",
    folder="archive",
    times=("date", "sunrise", "sunset"),
    measures=("rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max"),
)

# Forecast time orders rows but is not part of the key, so hours with identical readings deduplicate to the latest one.
FORECAST = Dataset(
    name="forecast",
    folder="forecast",
    times=("time",),
    measures=("weather_code", "rain", "temperature_2m", "cloud_cover"),
    merge_order=("batch_seq", "time"),
)

CURRENT = Dataset(
    name="current",
    folder="forecast",
    times=(),
    measures=("weather_code", "temperature_2m", "rain", "snowfall", "cloud_cover"),
)

DATASETS = (ARCHIVE, FORECAST, CURRENT)
