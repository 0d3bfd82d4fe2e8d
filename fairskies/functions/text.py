"""Parse CSV text into typed values. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d{2}:\d{2}"
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Matches a comma and the field after it. A quoted field may lack its closing quote if the line was truncated.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?|[^,]*+)[^,]*+'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Empty strings and NaN become null, and integers may be written as ``3.0``."""
    if data_type == "string":
        return when(text != "", text)
    if data_type == "date":
        return when(is_full_match(text, DATE_PATTERN), text.try_cast(data_type))
    if data_type == "timestamp_ntz":
        return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        return when(
            is_full_match(text, f" *{DECIMAL_PATTERN} *"), text.try_cast(data_type)
        )
    if data_type in ("int", "bigint"):
        is_integer = is_full_match(text, rf" *{INTEGER_PATTERN}(?:\.0*)? *")
        return when(is_integer, substring_index(text, ".", 1).try_cast(data_type))
    raise ValueError(f"No text format is defined for {data_type}")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this does not need the field count in advance."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1), unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))
