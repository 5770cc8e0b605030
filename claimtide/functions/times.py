"""Claim timestamp parsing and truncation. Days and hours are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

# ISO 8601 date-time components. A plain Spark cast would also accept "2026", "2026-1-5" or "10:30".
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"[T ]\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# Accepted formats and the suffix that completes each. _NO_SECONDS_PATTERN needs seconds inserted before the offset.
_SUFFIX_BY_PATTERN = {
    rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z": "Z",
    rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z": "",
    rf"\A{_DATE_PATTERN}\z": "T00:00:00Z",
    rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z": ":00Z",
}
_NO_SECONDS_PATTERN = rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_OFFSET_PATTERN}\z"


def written_date(text: Column) -> Column:
    """Parse the date prefix of ``text``, ignoring any UTC offset; null if it is not a valid date."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:[T ]|\z)"),
        text.substr(1, 10).try_cast("date"),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO date or date-time as a timestamp, assuming UTC if it has no offset; null if invalid."""
    candidates = [
        F.when(text.rlike(pattern), F.concat(text, F.lit(suffix)))
        for pattern, suffix in _SUFFIX_BY_PATTERN.items()
    ]
    with_seconds = F.when(
        text.rlike(_NO_SECONDS_PATTERN), F.overlay(text, F.lit(":00"), 17, 0)
    )
    return F.coalesce(*candidates, with_seconds).try_cast("timestamp")


def parse_time_sql(text: str) -> str:
    """Return the Spark SQL equivalent of :func:`parse_time`, for views persisted in the catalog."""
    cases = " ".join(
        f"when {text} rlike r'{pattern}' then {text} || '{suffix}'"
        for pattern, suffix in _SUFFIX_BY_PATTERN.items()
    )
    no_seconds_case = f"when {text} rlike r'{_NO_SECONDS_PATTERN}' then overlay({text} placing ':00' from 17 for 0)"
    return f"try_cast(case {cases} {no_seconds_case} end as timestamp)"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, SECONDS_PER_DAY) * SECONDS_PER_DAY
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def _periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / period_seconds)
