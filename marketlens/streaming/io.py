"""Reading tables as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import SCHEMAS
from marketlens.sources.workspace import is_directory


def table_folder(source: object) -> str:
    """The folder of Parquet tables behind ``source``."""
    if isinstance(source, (str, os.PathLike)):
        return os.fspath(source)
    folder = getattr(source, "folder", None)
    if folder is None:
        raise TypeError("a stream reads files; pass the folder of the tables")
    return folder


def read_stream(spark: SparkSession, source: object, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    The table is ``<folder>/<name>.parquet``, either a directory of files (new
    files are picked up as they land) or a single file.
    """
    folder = table_folder(source)
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream on everything available now, and wait until it is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
