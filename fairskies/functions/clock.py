"""Arithmetic on wall-clock timestamps, independent of the session time zone."""

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    convert_timezone,
    find_in_set,
    hour,
    lit,
    try_make_timestamp_ltz,
    unix_date,
    when,
)

from fairskies.datasets import REPORT_TIMEZONE

HOURS_PER_DAY = 24


@cache
def _iana_zone_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def valid_timezone_or_null(zone: Column) -> Column:
    """Return ``zone`` if it is an IANA time zone that Spark supports, otherwise null."""
    is_iana = find_in_set(zone, lit(_iana_zone_names())) > 0
    timestamp_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return when(
        is_iana & try_make_timestamp_ltz(*timestamp_parts, zone).isNotNull(), zone
    )


def to_report_timezone(
    local_time: Column, zone: Column, report_zone: str = REPORT_TIMEZONE
) -> Column:
    """Convert a local time to the reporting time zone. Return null if ``zone`` is null.

    An ambiguous local time resolves to its first occurrence. A time in a DST gap uses the offset before the transition.
    """
    return convert_timezone(zone, lit(report_zone), local_time)


def hours_since_epoch(timestamp: Column) -> Column:
    """Return wall-clock hours since the Unix epoch, so that consecutive hours differ by one."""
    return unix_date(timestamp.cast("date")).cast("bigint") * HOURS_PER_DAY + hour(
        timestamp
    )


def covers_whole_day(timestamp: Column) -> Column:
    """Return an aggregate expression that checks whether a day's rows include all 24 hours.

    A bitmask with one bit per hour ignores duplicate rows and avoids the shuffle of a distinct count.
    """
    return (
        bit_count(bit_or(call_function("shiftleft", lit(1), hour(timestamp))))
        == HOURS_PER_DAY
    )
