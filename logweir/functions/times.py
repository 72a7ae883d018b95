"""Epoch-based time arithmetic, which keeps all intervals and dates in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from logweir.functions.text import ColumnOrName, full_match_pattern

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Range of epoch seconds covering the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = full_match_pattern(
    rf"({_DATE_PATTERN})(?:[T ]({_HOUR_MINUTE_PATTERN})(?:(:[0-5]\d)(?:\.\d+)?)?(?:[+-]\d\d:\d\d)?)?"
)
_LEADING_ISO_TIME_PATTERN = rf"\A{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= as_utc(start)
    if end is not None:
        condition &= col(column) <= as_utc(end)
    return condition


def period_start(time: ColumnOrName, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def ceil_to_interval(time: ColumnOrName, seconds: int) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def latency_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of seconds from ``start`` to ``end``, truncated toward zero."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(MICROS_PER_SECOND)
    )


def epoch_to_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999, where the conversion could overflow."""
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp_seconds(seconds))


def epoch_millis_to_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return when(
        (millis / 1000).between(*_EPOCH_SECONDS_RANGE), timestamp_millis(millis)
    )


def normalize_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as a UTC timestamp truncated to seconds; null if it is invalid.

    Every ``Z`` is ignored, and any UTC offset is dropped without adjusting the wall-clock time.
    """
    stripped = translate(text, "Z", "")
    normalized = regexp_replace(stripped, _ISO_TIME_PATTERN, "$1 $2$3")
    return when(
        stripped.rlike(_ISO_TIME_PATTERN),
        _to_utc_timestamp(overlay(lit("0000-00-00 00:00:00"), normalized, 1)),
    )


def parse_leading_iso_time(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD HH:MM:SS`` as a UTC timestamp; null if there is none."""
    return when(
        text.rlike(_LEADING_ISO_TIME_PATTERN), _to_utc_timestamp(substring(text, 1, 19))
    )


def _to_utc_timestamp(wall_clock: Column) -> Column:
    return concat(wall_clock, lit("Z")).try_cast("timestamp_ltz")
