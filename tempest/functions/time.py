"""Time arithmetic on UTC wall times (TIMESTAMP_NTZ).

Everything here is independent of the session time zone: it never converts
through a zoned TIMESTAMP, so a session in New York computes the same days,
hours and differences as one in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The reporting date the shipped tables are cut at; every windowed report
# takes ``as_of`` as a parameter and uses this only as its default.
DEFAULT_AS_OF = _dt.date(2025, 12, 1)


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal; constant-folded and pushed to the Parquet scan."""
    return F.expr(f"TIMESTAMP_NTZ'{as_datetime(value).isoformat(sep=' ')}'")


def trailing_cutoff(as_of, days: int) -> Column:
    """Midnight ``days`` days before ``as_of``: the first instant a trailing window keeps."""
    return ntz_literal(as_date(as_of) - _dt.timedelta(days=days))


def epoch_micros(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 of a wall time (floor)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def from_epoch_seconds(seconds) -> Column:
    """Epoch seconds to UTC wall time; never shifted by the session zone."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH))


def seconds_between(start, end) -> Column:
    """``end - start`` in whole seconds, negative when ``end`` is earlier."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end)


def minutes_between(start, end) -> Column:
    """``end - start`` in fractional minutes (microsecond exact)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def floor_time(ts, seconds: int) -> Column:
    """Floor a wall time to a multiple of ``seconds`` since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    unit = seconds * 1_000_000
    micros = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(unit)), F.expr(EPOCH))


def month_start(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")
