"""Text normalisation helpers.

Spark has no built-in Unicode canonical decomposition, so accent removal is
a vectorised pandas UDF for names in any script.  Callers apply it to distinct
spellings after aggregation, never to every row; running text takes
``plain_latin``, which stays in built-in functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def fold_name(text: str | None) -> str | None:
    """Trim, collapse white space to one space, lower-case and drop accents."""
    if text is None:
        return None
    collapsed = " ".join(text.split()).lower()
    decomposed = unicodedata.normalize("NFD", collapsed)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def _fold_names(values: pd.Series) -> pd.Series:
    return values.map(fold_name, na_action="ignore")


def normalized_name(col: Column | str) -> Column:
    """Spelling-insensitive form of a place name (see ``fold_name``)."""
    return _fold_names(F.col(col) if isinstance(col, str) else col)


# Small Latin letters with an accent, and the letters below the accents.
ACCENTED = [c for c in map(chr, range(0xE0, 0x180)) if c.islower() and unicodedata.decomposition(c) and not unicodedata.decomposition(c).startswith("<")]
UNACCENTED = [unicodedata.normalize("NFD", c)[0] for c in ACCENTED]


def plain_latin(col: Column | str) -> Column:
    """Lower-cased text without the accents of Latin letters."""
    text = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.regexp_replace(F.translate(text, "".join(ACCENTED), "".join(UNACCENTED)), r"\p{M}+", "")


def words(col: Column | str) -> Column:
    """Array of maximal runs of Unicode letters of the lower-cased text."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(col), F.lit(r"\p{L}+"), 0)


def has_text(col: Column | str) -> Column:
    """True when the text is not NULL and holds something besides white space."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & (F.length(F.regexp_replace(col, r"(?U)\s+", "")) > 0)
