"""Stored tables that stay whole when a job is stopped at any point and run again.

Growing tables only ever get new rows appended, each key once.  Tables that
change as a whole are written as a new version beside the old one; readers
take the latest version whose write was completed.  All reads use a declared
schema, so what a failed first write leaves behind reads as an empty table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.workspace import path_exists


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was stored there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_new(rows: DataFrame, table: str, schema: str, keys: Sequence[str], partition: str) -> list:
    """Append the rows whose ``keys`` are not in ``table`` yet; return the ``partition`` values of all ``rows``.

    Rows with equal keys are copies and share their partition, so only the
    keys of these partitions are read.  Appending the same rows again adds
    nothing.
    """
    fresh = rows.dropDuplicates(list(keys))
    touched = [r[0] for r in fresh.select(partition).distinct().collect()]
    if touched:
        place = F.col(partition)
        seen = read_stored(rows.sparkSession, table, schema).where(place.isin([t for t in touched if t is not None]) | place.isNull())
        (fresh.join(seen.select(*keys), list(keys), "left_anti")
         .write.mode("append").partitionBy(partition).parquet(table))
    return touched


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Numbers of all versions of ``table``, and whether each was written completely."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("version-")]
    return {int(p.getName().removeprefix("version-")): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the latest complete version of ``table``, if there is one."""
    done = [n for n, complete in _versions(spark, table).items() if complete]
    return os.path.join(table, f"version-{max(done):08d}") if done else None


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return its folder.

    ``df`` may read earlier versions, which stay as they are.
    """
    number = max(_versions(df.sparkSession, table), default=0) + 1
    path = os.path.join(table, f"version-{number:08d}")
    df.write.parquet(path)
    return path
