"""Group summaries: counts, exact sums and means, deadline hit rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean, percent


def value_summary(df: DataFrame, keys: Sequence[str | Column], value: str, *,
                  distinct_of: str | None = None, scale: int = 2, digits: int = 2,
                  names: Sequence[str] = ("count", "total", "mean")) -> DataFrame:
    """Per group: row count (or distinct count of ``distinct_of``), exact sum and mean.

    The mean is the exact sum over the count of non-NULL values, rounded once
    half away from zero; ``scale`` is the number of decimals of ``value``.
    """
    count = (F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))).alias(names[0])
    return (df.groupBy(*keys)
            .agg(count, F.sum(value).alias(names[1]), F.count(value).alias("_nonnull"))
            .withColumn(names[2], exact_mean(F.col(names[1]), F.col("_nonnull"), digits, scale=scale))
            .drop("_nonnull"))


def deadline_rate(df: DataFrame, keys: Sequence[str | Column], actual: str, due: str, *,
                  names: Sequence[str] = ("total", "met", "missed", "miss_rate"),
                  digits: int = 2) -> DataFrame:
    """Per group: rows, rows done by the deadline, rows late, and the late percentage.

    A row with a NULL on either side counts in the total only.
    """
    a, d = F.col(actual), F.col(due)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(names[0]), F.count_if(a <= d).alias(names[1]),
                 F.count_if(a > d).alias(names[2]))
            .withColumn(names[3], percent(F.col(names[2]), F.col(names[0]), digits)))
