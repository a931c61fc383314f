"""Time arithmetic on epoch microseconds, so results do not depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = date(1970, 1, 1)


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(epoch_micros: int | None) -> Column:
    """Return a timestamp literal from microseconds since the epoch."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact floor division for values between -2^62 and 2^62.

    Spark's ``div`` truncates towards zero, so the value is first offset by a multiple of the
    divisor to make it non-negative.
    """
    offset = 2**62 // divisor
    return call_function("div", value + offset * divisor, lit(divisor)) - offset


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / micros(SECOND)


def bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of size ``width`` that contains ``ts``."""
    return floor_div(unix_micros(ts), micros(width))


def bucket_start(bucket_index: Column, width: timedelta) -> Column:
    return timestamp_micros(bucket_index.cast("bigint") * micros(width))


def period_start(ts: Column | str, width: timedelta) -> Column:
    return bucket_start(bucket(ts, width), width)


def period_end(ts: Column | str, width: timedelta) -> Column:
    return bucket_start(bucket(ts, width) + 1, width)


def week_start(ts: Column | str) -> Column:
    """Return UTC midnight of the Monday on or before ``ts``."""
    monday_offset = _EPOCH.weekday() * DAY
    return shift_timestamp(
        period_start(shift_timestamp(ts, monday_offset), WEEK), -monday_offset
    )


def to_local_timestamp(ts: Column | str, zone: str = "UTC") -> Column:
    """Convert ``ts`` to local time in ``zone``, as a ``timestamp_ntz``."""
    epoch = lit(_EPOCH.isoformat()).cast("timestamp_ntz")
    utc_ts = epoch + unix_micros(ts) * lit(MICROSECOND)
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` in UTC with at least one fractional digit, e.g. ``2024-03-10 18:05:00.0``."""
    return regexp_replace(to_local_timestamp(ts).cast("string"), r":\d\d$", "$0.0")


def to_local_date(ts: Column | str, zone: str = "UTC") -> Column:
    if zone == "UTC":
        return date_from_unix_date(bucket(ts, DAY).cast("int"))
    return to_local_timestamp(ts, zone).cast("date")


def utc_day_start(day: date) -> Column:
    """Return the timestamp of UTC midnight at the start of ``day``."""
    return timestamp_micros(lit(micros(day - _EPOCH)))
