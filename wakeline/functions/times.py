"""Timestamp expressions. All operate in UTC and are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    overlay,
    pmod,
    replace,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from wakeline.functions.columns import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?\z"
)
_POSITION_AFTER_MINUTES = len("2026-01-01T00:00") + 1


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Direct timestamp subtraction would be affected by DST in the session time zone."""
    return unix_micros(end) - unix_micros(start)


def period_number(
    period: timedelta, column: str = "ts", shift: timedelta = timedelta()
) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp plus `shift`."""
    epoch_micros = unix_micros(column)
    return floor_div(
        epoch_micros + micros(shift) if shift else epoch_micros, micros(period)
    )


def period_start(period: timedelta, column: str = "ts") -> Column:
    """Truncate the timestamp to the start of its UTC period."""
    epoch_micros = unix_micros(column)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(period))))


def utc_hour(column: str = "ts") -> Column:
    """Truncate the timestamp to the UTC hour."""
    return period_start(HOUR, column)


def utc_day(column: str = "ts") -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_number(DAY, column).cast("int"))


def utc_timestamp_ntz(column: str = "ts") -> Column:
    """Convert the timestamp to a TIMESTAMP_NTZ in UTC."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def format_instant(column: str = "ts") -> Column:
    """ISO 8601 text in UTC, such as `2026-01-01T09:00:00.250000+00:00`; a zero fraction is left out."""
    text = date_format(
        utc_timestamp_ntz(column), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )
    return replace(text, lit(".000000"))


def parse_instant(column: str, zone_column: str | None = None) -> Column:
    """Parse an ISO 8601 timestamp, returning null for other formats and invalid times.

    Seconds are optional. Values without an offset use the time zone in `zone_column`, or UTC by default. Ambiguous
    or nonexistent local times (DST overlaps and gaps) use the offset in effect before the transition.
    """
    text = col(column)
    # Spark's cast only accepts an offset after seconds, and parses naive timestamps in the session time zone.
    has_seconds = substring(text, _POSITION_AFTER_MINUTES, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), _POSITION_AFTER_MINUTES, 0)
    )
    has_offset = text.endswith("Z") | substring(text, -len("+00:00"), 1).isin("+", "-")
    default_zone = concat(lit(" "), zone_column) if zone_column else lit("Z")
    normalized = concat(with_seconds, when(has_offset, "").otherwise(default_zone))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))
