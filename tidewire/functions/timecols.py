"""Time arithmetic on epoch microseconds.

Days, hours and file-name stamps are computed from the instant itself, so
results are in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_col(ts))


def micros_to_ts(us: Column | str) -> Column:
    """Timestamp of epoch microseconds."""
    return F.timestamp_micros(_col(us))


def floor_micros(us: Column | str, width_us: Column | int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` holding ``us``."""
    w = width_us if isinstance(width_us, Column) else F.lit(width_us)
    u = _col(us)
    return u - F.pmod(u, w)


def window_bounds(ts: Column | str, width_seconds: int) -> tuple[Column, Column]:
    """(start, end) timestamps of the tumbling, epoch-aligned window of
    ``width_seconds`` that holds ``ts``."""
    w = width_seconds * MICROS_PER_SECOND
    start = floor_micros(micros(ts), w)
    return micros_to_ts(start), micros_to_ts(start + F.lit(w))


def day_of(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def hhmm_utc(ts: Column | str) -> Column:
    """'HH:mm' of a timestamp in UTC."""
    us = micros(ts)
    hours = F.pmod(F.floor(us / F.lit(MICROS_PER_HOUR)), F.lit(24))
    minutes = F.pmod(F.floor(us / F.lit(MICROS_PER_MINUTE)), F.lit(60))
    return F.format_string("%02d:%02d", hours.cast("int"), minutes.cast("int"))


def stamp_utc(ts: Column | str) -> Column:
    """yyyyMMdd'T'HHmmss of a timestamp in UTC."""
    us = micros(ts)
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
    sec_of_day = F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND))
    return F.format_string(
        "%sT%02d%02d%02d",
        F.date_format(day, "yyyyMMdd"),
        F.floor(sec_of_day / 3600).cast("int"),
        F.pmod(F.floor(sec_of_day / 60), F.lit(60)).cast("int"),
        F.pmod(sec_of_day, F.lit(60)).cast("int"),
    )
