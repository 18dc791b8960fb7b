"""Banding of values and durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import rounded_days_per_row
from marketlens.functions.time import MICROS_PER_DAY, elapsed_micros


def band(value: Column, bounds: Sequence[object], labels: Sequence[str], *, descending: bool = False,
         null_label: str | None = None) -> Column:
    """Label of the first band that ``value`` falls in.

    Ascending: ``value < bounds[i]`` picks ``labels[i]``, else the last label.
    Descending: ``value >= bounds[i]`` picks ``labels[i]``, else the last label.
    A NULL value gets ``null_label``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one label more than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = value >= F.lit(bound) if descending else value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.otherwise(labels[-1])
    if null_label is not None:
        expr = F.when(value.isNull(), null_label).otherwise(expr)
    return expr


def duration_bands(df: DataFrame, start: str, end: str, thresholds: Sequence[object],
                   labels: Sequence[str], *, days: str = "days", label: str = "band",
                   digits: int = 1, unit_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Append ``end - start`` in days rounded per row, and its descending band."""
    rounded = rounded_days_per_row(elapsed_micros(start, end), digits, unit_micros)
    return (df.withColumn(days, rounded)
            .withColumn(label, band(F.col(days), thresholds, labels, descending=True)))
