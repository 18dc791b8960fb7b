"""Period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_ratio


def period_growth(df: DataFrame, period: str, value: str, *, partition_by: Sequence[str] = (),
                  prev: str = "prev", growth: str = "growth_percent", scale: int = 2,
                  digits: int = 1) -> DataFrame:
    """Previous row's ``value`` (in ``period`` order) and the percent change.

    ``df`` holds one row per partition key and period.  Periods without rows
    are not filled, so the comparison is with the last earlier period that
    has rows.  Growth is NULL on the first row and after a zero value.
    The window is partitioned by ``partition_by``; without keys it holds one
    row per period, which stays small.
    """
    w = Window.partitionBy(*partition_by).orderBy(period) if partition_by else Window.orderBy(period)
    v, p = F.col(value), F.col(prev)
    return (df.withColumn(prev, F.lag(value).over(w))
            .withColumn(growth, round_ratio(v - p, p, digits, num_scale=scale, den_scale=scale,
                                            times=100)))
