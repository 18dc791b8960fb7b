"""Incremental refresh of the monthly trend equals a full run after every batch,
also when a refresh stopped midway is run again."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketlens.plans import incremental, revenue
from reference import folder, normalized

TABLES = ("order_headers", "payments")


def batches(spark, src: str, parts: int) -> list[dict[str, list[str]]]:
    """Split both tables into ``parts`` batches of files; a few rows of each
    batch repeat rows of the batch before, as a re-sent export would."""
    root = tempfile.mkdtemp(prefix="marketlens-batches-")
    out = []
    for t in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        df = df.withColumn("_k", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts)))
        for k in range(parts):
            part = df.where(F.col("_k") == k)
            if k:
                part = part.unionByName(df.where(F.col("_k") == k - 1).limit(5))
            path = os.path.join(root, f"batch{k}", t)
            part.drop("_k").coalesce(1).write.parquet(path)
    for k in range(parts):
        out.append({t: os.path.join(root, f"batch{k}", t) for t in TABLES})
    return out


def full_run(spark, landed: dict[str, list[str]]):
    frames = {t: spark.read.parquet(*landed[t]) for t in TABLES}
    return revenue.monthly_revenue_trend(spark, frames)


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_refresh_equals_full_run_after_each_batch(spark):
    src = folder("odd")
    state = tempfile.mkdtemp(prefix="marketlens-inc-")
    inbox = {t: tempfile.mkdtemp(prefix=f"inbox-{t}-") for t in TABLES}
    landed = {t: [] for t in TABLES}
    for k, batch in enumerate(batches(spark, src, 3)):
        for t in TABLES:
            target = os.path.join(inbox[t], f"b{k}")
            os.symlink(batch[t], target)
            landed[t].append(target)
        got = incremental.refresh_monthly_trend(spark, inbox["order_headers"], inbox["payments"], state)
        assert rows(got.select(*full_run(spark, landed).columns)) == rows(full_run(spark, landed))


def test_interrupted_refresh_reruns_cleanly(spark):
    src = folder("odd")
    state = tempfile.mkdtemp(prefix="marketlens-inc2-")
    parts = batches(spark, src, 2)
    inbox = {t: tempfile.mkdtemp(prefix=f"inbox2-{t}-") for t in TABLES}
    for t in TABLES:
        os.symlink(parts[0][t], os.path.join(inbox[t], "b0"))
    incremental.refresh_monthly_trend(spark, inbox["order_headers"], inbox["payments"], state)
    for t in TABLES:
        os.symlink(parts[1][t], os.path.join(inbox[t], "b1"))
    # the second refresh stores its rows, then stops before publishing or logging
    files = {t: incremental.list_files(spark, inbox[t]) for t in TABLES}
    incremental.land_files(spark, state, files["order_headers"], files["payments"])
    got = incremental.refresh_monthly_trend(spark, inbox["order_headers"], inbox["payments"], state)
    frames = {t: spark.read.parquet(os.path.join(inbox[t], "b0"), os.path.join(inbox[t], "b1")) for t in TABLES}
    want = revenue.monthly_revenue_trend(spark, frames)
    assert rows(got.select(*want.columns)) == rows(want)


def test_refresh_after_failed_writes(spark):
    """Unfinished files of a first and of a later refresh change nothing."""
    src, state = folder("odd"), tempfile.mkdtemp(prefix="marketlens-inc3-")
    for name in ("orders", "payments", "processed", "monthly/version-00000001", "trend/version-00000001"):
        os.makedirs(os.path.join(state, name, "_temporary"))
    want = rows(revenue.monthly_revenue_trend(spark, src))
    assert rows(incremental.monthly_trend_incremental_refresh(spark, src, state)) == want
    for name in ("monthly/version-00000003", "trend/version-00000003"):
        os.makedirs(os.path.join(state, name, "_temporary"))
    assert rows(incremental.monthly_trend_incremental_refresh(spark, src, state)) == want
