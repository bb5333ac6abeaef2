"""Wall-clock time helpers.

Telemetry times are naive wall-clock values (``TIMESTAMP_NTZ``). Every helper here works
on the clock fields or on exact second offsets, so results never depend on the session
time zone, and no value is shifted by a daylight-saving gap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """1970-01-01 00:00:00 as a wall-clock time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# yyyy-MM-dd HH:mm:ss and yyyy/MM/dd HH:mm:ss, the whole text and nothing else.
DASHED = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
SLASHED = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
# yyyyMMddHHmmss, as used in store file names.
COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value) -> _dt.datetime:
    """A parameter as a naive ``datetime``."""
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.strptime(str(value), "%Y-%m-%d %H:%M:%S")


def floor_hour(col) -> Column:
    """The clock hour that holds a wall-clock time."""
    t = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def plus_seconds(col, seconds) -> Column:
    """A wall-clock time moved by a number of seconds (negative moves back)."""
    t = F.col(col) if isinstance(col, str) else col
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s)


def plus_days(col, days) -> Column:
    t = F.col(col) if isinstance(col, str) else col
    d = days if isinstance(days, Column) else F.lit(int(days))
    return t + F.make_dt_interval(d)


def epoch_seconds(col) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time, from its clock fields."""
    t = F.col(col) if isinstance(col, str) else col
    days = F.unix_date(F.to_date(t)).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, without passing through any time zone."""
    return epoch_seconds(end) - epoch_seconds(start)


def to_instant(col) -> Column:
    """A wall-clock time as an instant (``TIMESTAMP``), reading the clock as UTC.

    Streaming watermarks need instants; this mapping is exact and zone independent.
    """
    return F.timestamp_seconds(epoch_seconds(col))


def from_instant(col) -> Column:
    """The inverse of :func:`to_instant`."""
    t = F.col(col) if isinstance(col, str) else col
    return plus_seconds(epoch(), F.unix_seconds(t))


def parse_strict(text, pattern: str = DASHED) -> Column:
    """Parse text that must match ``pattern`` exactly and name a real time; else null."""
    s = F.col(text) if isinstance(text, str) else text
    parts = [F.regexp_extract(s, pattern, i) for i in range(1, 7)]
    year, month, day, hour, minute, second = [p.try_cast("int") for p in parts]
    return F.when(
        s.rlike(pattern),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def compact_stamp(col) -> Column:
    """yyyyMMddHHmmss text of a wall-clock time, as in store file names."""
    t = F.col(col) if isinstance(col, str) else col
    return F.date_format(t, "yyyyMMddHHmmss")


def text_stamp(col) -> Column:
    """yyyy-MM-dd HH:mm:ss text of a wall-clock time."""
    t = F.col(col) if isinstance(col, str) else col
    return F.date_format(t, "yyyy-MM-dd HH:mm:ss")


def compact_label(value) -> str:
    """yyyyMMddHHmmss text of a ``datetime`` parameter."""
    return as_datetime(value).strftime("%Y%m%d%H%M%S")
