"""Expressions derived from a city name: slugs for task names, raw file paths and normalized names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, lower, pandas_udf, replace, trim

from fairskies.datasets import Dataset


def city_slug(city: Column) -> Column:
    """Lowercase the name and replace spaces with underscores, without trimming or Unicode normalization."""
    return replace(lower(city), lit(" "), lit("_"))


def raw_file_path(dataset: Dataset, run_date: Column, city: Column) -> Column:
    """Return the path of a city's CSV file for a dataset and run date, relative to the landing folder."""
    return format_string(
        f"raw/{dataset.folder}/%s/{dataset.name}_meteo_%s.csv",
        run_date.cast("string"),
        city,
    )


def normalize_city_name(city: Column) -> Column:
    """Normalize a name's Unicode composition and case, trim it, and replace spaces with underscores."""

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return city_slug(trim(normalize_nfc(city)))
