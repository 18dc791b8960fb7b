"""Exact ratios and means, rounded half away from zero.

Spark's ``avg`` on decimals rounds the quotient to a fixed scale before a
caller can round it again, and dividing by a double loses exactness.  Every
mean, share and percentage here is therefore computed from an exact sum and
an exact count with integer arithmetic:

    round(a / b, s) = sign(a / b) * ((2 |a| 10^s + |b|) div (2 |b|)) * 10^-s

for integers ``a`` and ``b``.  Money (scale 2) and microseconds are turned into
integers first; ``div`` is Spark's exact integral division.  The rounding
is applied once per output group, so its cost does not grow with the rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)


def as_decimal(col: Column, scale: int) -> Column:
    """Cast to ``decimal(38, scale)``, the output type of rounded measures."""
    return col.cast(DecimalType(38, scale))


def _integer(col: Column | str, scale: int) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    if scale:
        col = col * F.lit(10**scale)
    return col.cast(WIDE)


def round_ratio(
    num: Column | str,
    den: Column | str,
    digits: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    times: int = 1,
) -> Column:
    """``times * num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` and ``den`` are exact numbers with at most ``num_scale`` and
    ``den_scale`` decimals.  NULL when either side is NULL or ``den`` is zero.
    The result is ``decimal(38, digits)``.
    """
    a = _integer(num, num_scale) * F.lit(times * 10**den_scale)
    b = _integer(den, den_scale) * F.lit(10**num_scale)
    two_b = F.abs(b) * F.lit(2)
    q = F.call_function(
        "div", F.abs(a) * F.lit(2 * 10**digits) + F.abs(b), F.nullif(two_b, F.lit(0))
    )
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -q).otherwise(q).cast(WIDE)
    unit = F.lit(Decimal(1).scaleb(-digits)) if digits else F.lit(1)
    return as_decimal(signed * unit, digits)


def exact_mean(total: Column | str, count: Column | str, digits: int, *, scale: int = 0) -> Column:
    """Mean of values with ``scale`` decimals from their exact sum and count."""
    return round_ratio(total, count, digits, num_scale=scale)


def mean_duration(total_micros: Column | str, count: Column | str, unit_micros: int, digits: int = 1) -> Column:
    """Mean duration in units such as days, from exact microseconds and a count of any size."""
    number = F.col(count) if isinstance(count, str) else count
    return round_ratio(total_micros, number.cast(DecimalType(20, 0)) * F.lit(unit_micros), digits)


def percent(part: Column | str, whole: Column | str, digits: int = 2, *, scale: int = 0) -> Column:
    """``100 * part / whole`` rounded to ``digits`` decimals."""
    return round_ratio(part, whole, digits, num_scale=scale, den_scale=scale, times=100)


def rounded_days_per_row(micros: Column, digits: int = 1, unit_micros: int = 86_400_000_000) -> Column:
    """Per-row duration in days (or another unit) rounded to ``digits`` decimals.

    Works on ``long`` microseconds with long arithmetic so that it stays
    inside whole-stage code generation; exact for durations below ~14,000
    years.
    """
    q = F.call_function(
        "div", F.abs(micros) * F.lit(2 * 10**digits) + F.lit(unit_micros), F.lit(2 * unit_micros)
    )
    signed = F.when(micros < 0, -q).otherwise(q)
    return (signed.cast(DecimalType(20, 0)) * F.lit(Decimal(1).scaleb(-digits))).cast(
        DecimalType(20, digits)
    )
