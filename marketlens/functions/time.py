"""Durations and calendar labels on ``timestamp_ntz`` columns.

Durations are exact microsecond differences; a day is 86,400 seconds, as the
analyses define it.  Sums of microseconds are taken as ``decimal(38, 0)``
because a ``long`` sum overflows at a few million multi-week durations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds; NULL when either side is NULL."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def sum_micros(micros: Column) -> Column:
    """Overflow-safe sum of microsecond durations."""
    return F.sum(micros.cast(DecimalType(20, 0)))


def month_label(ts: Column | str) -> Column:
    """Calendar month as text ``yyyy-MM``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """Start of the hour of a ``timestamp_ntz``, by wall clock (no time zone involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    into_hour = F.pmod(F.timestamp_diff("MICROSECOND", _epoch(), ts), F.lit(MICROS_PER_HOUR))
    return F.timestamp_add("MICROSECOND", -into_hour, ts)
