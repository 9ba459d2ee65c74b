"""Timestamp and UTC date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    right,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339_PATTERN = rf"\A(?!0000)\d\d\d\d-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp with microsecond precision; return null for invalid input."""
    timestamp = coalesce(text.try_cast("timestamp"), _parse_wide_offset(text))
    return when(text.rlike(_RFC_3339_PATTERN), timestamp)


def _parse_wide_offset(text: Column) -> Column:
    """Apply the UTC offset manually: RFC 3339 allows up to 23:59, Spark's cast only 18:00."""
    local_as_utc = regexp_replace(text, r"[+-]\d\d:\d\d\z", "Z").try_cast("timestamp")
    offset_minutes = (
        right(text, lit(6)).try_cast("interval hour to minute").cast("bigint")
    )
    return timestamp_micros(unix_micros(local_as_utc) - offset_minutes * MINUTE)


def floor_micros(micros: Column, interval_micros: int) -> Column:
    """Round `micros` down to a multiple of `interval_micros`, including pre-epoch values."""
    return micros - pmod(micros, lit(interval_micros))


def floor_time(instant: Column | str, interval_micros: int) -> Column:
    """Round `instant` down to the start of its UTC-aligned interval."""
    return timestamp_micros(floor_micros(unix_micros(instant), interval_micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_date(instant: Column | str) -> Column:
    midnight_micros = floor_micros(unix_micros(instant), DAY)
    return date_from_unix_date((midnight_micros / DAY).cast("int"))


def utc_iso_text(instant: Column | str) -> Column:
    """The instant in the fixed shape 2026-01-02T00:00:00.000001+00:00."""
    micros_of_day = pmod(unix_micros(instant), lit(DAY))

    def format_part(unit: int, period: int, width: int) -> Column:
        return lpad(floor(micros_of_day % period / unit).cast("string"), width, "0")

    hms = concat_ws(
        ":",
        format_part(HOUR, DAY, 2),
        format_part(MINUTE, HOUR, 2),
        format_part(SECOND, MINUTE, 2),
    )
    date = utc_date(instant).cast("string")
    return concat(
        date, lit("T"), hms, lit("."), format_part(1, SECOND, 6), lit("+00:00")
    )
