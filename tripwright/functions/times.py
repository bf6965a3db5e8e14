"""Helpers for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert these timestamps through the session time zone, shifting
them around daylight saving transitions. The expressions here are independent of the session time zone.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Timestamp format for JSON output.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Accepted ISO 8601 formats: a date, or a date and time with an optional offset. Group 1 excludes the offset.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6})?"
_OFFSET_PATTERN = "Z|[+-][0-9]{2}:[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = f"({_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}|(?!{_OFFSET_PATTERN})))(?:{_OFFSET_PATTERN})?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_event_time(text: str = "timestamp") -> Column:
    """Parse an ISO 8601 string as ``TIMESTAMP_NTZ``, or return null if invalid. Any UTC offset is ignored."""
    return F.expr(
        rf"try_cast(regexp_extract({text}, r'^{_ISO_TIMESTAMP_PATTERN}\z', 1) AS TIMESTAMP_NTZ)"
    )


def parse_time_argument(value: str | datetime) -> datetime:
    """Parse a job argument using the rules of :func:`parse_event_time`, raising ``ValueError`` if it is invalid."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    match = re.fullmatch(_ISO_TIMESTAMP_PATTERN, value)
    if not match:
        raise ValueError(
            f"{value!r} is not a time: expected YYYY-MM-DD or YYYY-MM-DDTHH:MM:SS[.ffffff]"
        )
    try:
        return datetime.fromisoformat(match.group(1))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a time: {error}") from error


def time_literal(value: str | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret a ``datetime`` in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{parse_time_argument(value).isoformat()}'")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of whole microseconds since the Unix epoch."""
    return F.expr(f"(({timestamp}) - {_EPOCH}) DIV {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return F.expr(f"((({end}) - ({start})) DIV {_MICROSECOND}) / {MICROS_PER_SECOND}D")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"
    )


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return F.expr(f"date_sub(CAST({timestamp} AS DATE), weekday({timestamp}))")
