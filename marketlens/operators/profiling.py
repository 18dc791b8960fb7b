"""Counting and profiling operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent


def row_counts(named: Iterable[tuple[str, DataFrame]], label: str = "table_name",
               count: str = "total_rows") -> DataFrame:
    """One labelled row count per DataFrame, as a single lazy union plan.

    Each count is a global aggregate, so an empty input gives 0.
    """
    parts = [df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(name).alias(label), count)
             for name, df in named]
    return reduce(DataFrame.unionByName, parts)


def time_coverage(df: DataFrame, ts: str, grain: str = "month",
                  names: Sequence[str] = ("earliest", "latest", "periods")) -> DataFrame:
    """Smallest and largest value of ``ts`` and the number of distinct periods.

    ``grain`` is a ``trunc`` unit (``month``, ``year``, ``week``) or ``day``.
    Empty input gives NULL, NULL, 0.
    """
    col = F.col(ts)
    period = col.cast("date") if grain == "day" else F.trunc(col, grain)
    return df.agg(F.min(col).alias(names[0]), F.max(col).alias(names[1]),
                  F.count_distinct(period).alias(names[2]))


def null_profile(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
                 total: str = "total_rows") -> DataFrame:
    """Row total and NULL count per column, in one pass over ``df``."""
    names = list(names or [f"nulls_in_{c}" for c in cols])
    return df.agg(F.count(F.lit(1)).alias(total),
                  *[(F.count(F.lit(1)) - F.count(c)).alias(n) for c, n in zip(cols, names)])


def share_of_total(df: DataFrame, keys: Sequence[str | Column], *, count: str = "n",
                   share: str = "percentage", digits: int = 2,
                   measures: Sequence[Column] = ()) -> DataFrame:
    """Rows per group, the group's percentage of all rows, and extra measures.

    The grand total is a scalar subquery over the grouped result, so no
    window gathers the groups into one task and the grouping shuffle is
    shared between the two.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), *measures)
    total = grouped.select(F.sum(count)).scalar()
    return grouped.withColumn(share, percent(F.col(count), total, digits))
