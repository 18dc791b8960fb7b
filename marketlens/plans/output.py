"""Shaping results: column order and declared output types."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = re.compile(r",\s*(?![^()]*\))")


def typed(df: DataFrame, columns: str) -> DataFrame:
    """Select ``columns`` (``"name type, name type, ..."``) in that order and type."""
    cols = []
    for part in _SPLIT.split(columns.strip()):
        name, dtype = part.split(None, 1)
        cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)
