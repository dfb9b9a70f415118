"""Clock helpers.

The feed stores epoch milliseconds (UTC).  Analyses run on the agency's local
clock, a fixed offset without daylight saving.  All conversions are integer
arithmetic on seconds so that results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of the agency's local clock from UTC, in seconds (UTC-7, no DST).
LOCAL_OFFSET_SEC = -7 * 3600
SECONDS_PER_DAY = 86400

# Day types used by the timetable and profile: Sunday is day 1, Saturday day 7.
SUNDAY, SATURDAY, WEEKDAY = "Sunday", "Saturday", "Weekday"
DAY_TYPES = (WEEKDAY, SATURDAY, SUNDAY)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds cut to whole seconds (bigint)."""
    ms = _col(epoch_ms)
    return ((ms - F.pmod(ms, F.lit(1000))) / 1000).cast("bigint")


def local_seconds(epoch_ms: Column | str, offset_sec: int = LOCAL_OFFSET_SEC) -> Column:
    """Whole seconds since 1970-01-01 00:00 on the local clock."""
    return epoch_seconds(epoch_ms) + F.lit(offset_sec)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def seconds_to_ntz(local_sec: Column | str) -> Column:
    """Local seconds since the epoch as a zone-free timestamp."""
    return F.timestamp_add("SECOND", _col(local_sec), _epoch_ntz())


def local_timestamp(epoch_ms: Column | str, offset_sec: int = LOCAL_OFFSET_SEC) -> Column:
    """Epoch ms to a local `timestamp_ntz`, whole seconds."""
    return seconds_to_ntz(local_seconds(epoch_ms, offset_sec))


def ntz_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch of a `timestamp_ntz` (inverse of `seconds_to_ntz`)."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts))


def seconds_of_day(local_sec: Column | str) -> Column:
    """Seconds since local midnight (0..86399) of local epoch seconds."""
    return F.pmod(_col(local_sec), F.lit(SECONDS_PER_DAY)).cast("int")


def time_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a timestamp; null stays null."""
    t = _col(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int")


def local_date(local_sec: Column | str) -> Column:
    """Local calendar date of local epoch seconds."""
    s = _col(local_sec)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def day_type(day_of_week: Column | str) -> Column:
    """Sunday for day 1, Saturday for day 7, anything else (null too) Weekday."""
    d = _col(day_of_week)
    return F.when(d == 1, F.lit(SUNDAY)).when(d == 7, F.lit(SATURDAY)).otherwise(F.lit(WEEKDAY))


def previous_day_type(dtype: Column | str) -> Column:
    """Day type of the day before: Sunday follows Saturday, everything else a weekday."""
    return F.when(_col(dtype) == SUNDAY, F.lit(SATURDAY)).otherwise(F.lit(WEEKDAY))


def day_name(ts_or_date: Column | str) -> Column:
    """English weekday name (Monday, ...)."""
    return F.date_format(_col(ts_or_date), "EEEE")


def shift_tod(tod: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a time of day, wrapping at midnight."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.pmod(_col(tod) + s, F.lit(SECONDS_PER_DAY)).cast("int")


def round_half_away(x: Column | str) -> Column:
    """Round to a whole number, halves away from zero (as a decimal cast does)."""
    return F.round(_col(x), 0).cast("bigint")


def hhmm_text(tod: Column | str) -> Column:
    """A time of day as HH:mm:ss text."""
    t = _col(tod)
    return F.format_string("%02d:%02d:%02d", (t / 3600).cast("int"), (F.pmod(t, F.lit(3600)) / 60).cast("int"), F.pmod(t, F.lit(60)))
