"""Read and write CSV tables with headers: exports for BI tools and tables written by external tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_csv

from fairskies.datasets import COLUMN_TYPES
from fairskies.functions.text import parse_as

# Escape quotes by doubling, preserve leading and trailing whitespace in names, and use minute-precision timestamps.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm",
}

# Spark reads an empty field as null regardless of nullValue. Overriding the default keeps a quoted "" an empty string.
_NULL_SENTINEL = "\0"


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize the given columns as one CSV line in the export dialect."""
    return to_csv(struct(*columns), _DIALECT)


def write_export(df: DataFrame, folder: str) -> None:
    """Write a table as CSV to a new folder. Every file has a header, and nulls are written as empty fields."""
    df.write.options(**_DIALECT).csv(folder)


def read_export(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    """Read a CSV export, failing on a header mismatch or an unparsable value."""
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
    }
    return spark.read.schema(schema).options(**_DIALECT, **strict_options).csv(folders)


def read_header(spark: SparkSession, folders: list[str]) -> list[str]:
    """Return the column names from an export's header."""
    return spark.read.options(**_DIALECT).csv(folders).columns


def read_csv_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV table written by an external tool.

    If given, the weather ``columns`` are selected by header name and parsed leniently, and missing ones are null.
    Otherwise, all columns are returned with inferred types.
    """
    reader = spark.read.options(**_DIALECT, enforceSchema=False)
    if columns is None:
        return reader.csv(path, inferSchema=True)
    raw_df = reader.csv(path)
    raw_df = raw_df.withColumns(
        {
            name: lit(None).cast("string")
            for name in columns
            if name not in raw_df.columns
        }
    )
    return raw_df.select(
        *(parse_as(col(name), COLUMN_TYPES[name]).alias(name) for name in columns)
    )
