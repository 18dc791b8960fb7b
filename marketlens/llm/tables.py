"""Reading input tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.workspace import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``; the folder can be any path Spark reads."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
