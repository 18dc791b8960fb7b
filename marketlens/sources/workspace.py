"""Shared folders for written tables, checkpoints and stream progress.

On a cluster every executor must see the same folder, so written tables and
checkpoints live under the folder the session names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so a job never
overwrites or removes anything it did not make in the same run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for checkpoints and tables."""


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder, also installed as the checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "marketlens", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
