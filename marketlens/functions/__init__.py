"""Column expressions shared by the analyses."""

from marketlens.functions.numeric import (
    as_decimal,
    exact_mean,
    percent,
    round_ratio,
    rounded_days_per_row,
)
from marketlens.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    elapsed_micros,
    month_label,
    sum_micros,
)

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "as_decimal",
    "elapsed_micros",
    "exact_mean",
    "month_label",
    "percent",
    "round_ratio",
    "rounded_days_per_row",
    "sum_micros",
]
