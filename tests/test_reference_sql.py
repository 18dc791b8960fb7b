"""Each analysis equals its reference SQL run in DuckDB on the same tables.

Runs on the 0.01 scale tables and on the small copy with NULLs, repeated
rows and repeated keys.  Values must match exactly, including rounding.
"""

from __future__ import annotations

import pytest

from marketlens.catalog import QUERIES, reference_sql
from reference import duckdb_rows, folder, normalized

WITH_SQL = sorted(n for n in QUERIES if reference_sql(n) is not None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, name, tables):
    src = folder(tables)
    df = QUERIES[name](spark, src)
    cols, expected = duckdb_rows(src, reference_sql(name))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalized(got) == normalized(expected)
