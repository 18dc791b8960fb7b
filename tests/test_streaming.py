"""Streaming jobs: final tables equal the batch results, whatever the batch
boundaries, and a job stopped and restarted resumes without loss or repeats."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import status
from marketlens.sources.stored import latest_version
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming import alerts, jobs
from reference import folder, normalized

TABLES = ("customers", "sellers", "products", "order_headers", "order_items", "payments", "reviews",
          "order_updates", "category_names")


def split_copy(spark, src: str, parts: int) -> str:
    """Copy the tables to a new folder; the feed tables become directories of
    ``parts`` files holding consecutive runs of rows in stored (arrival)
    order, with increasing modification times, so a stream reads them in
    that order."""
    dst = tempfile.mkdtemp(prefix="marketlens-stream-")
    for t in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        out = os.path.join(dst, f"{t}.parquet")
        if t in ("order_updates", "payments"):
            indexed = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
            total = indexed.count()
            step = -(-total // parts)
            for k in range(parts):
                chunk = indexed.where((F.col("_pos") >= k * step) & (F.col("_pos") < (k + 1) * step))
                chunk.drop("_pos").coalesce(1).write.mode("append").parquet(out)
                for name in os.listdir(out):
                    path = os.path.join(out, name)
                    if name.endswith(".parquet") and os.stat(path).st_mtime > 1e9 + k:
                        os.utime(path, (1e9 + k, 1e9 + k))
        else:
            df.coalesce(1).write.parquet(out)
    return dst


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split(spark):
    return split_copy(spark, folder("odd"), 4)


def test_stream_upsert_equals_batch_merge(spark, split):
    work = tempfile.mkdtemp(prefix="marketlens-state-")
    got = jobs.order_updates_stream_upsert(spark, split, state=os.path.join(work, "s"),
                                           checkpoint=os.path.join(work, "c"), max_files=1)
    want = status.order_updates_upsert(spark, split, target=os.path.join(work, "batch"))
    assert rows(got) == rows(want)


def test_stream_upsert_resumes_after_restart(spark, split):
    """Run on the first half of the feed files, stop, add the rest, restart."""
    work = tempfile.mkdtemp(prefix="marketlens-restart-")
    feed = os.path.join(split, "order_updates.parquet")
    files = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    staged = tempfile.mkdtemp(prefix="marketlens-feed-")
    for t in TABLES:
        if t != "order_updates":
            os.symlink(os.path.join(split, f"{t}.parquet"), os.path.join(staged, f"{t}.parquet"))
    os.mkdir(os.path.join(staged, "order_updates.parquet"))
    for f in files[:2]:
        os.symlink(os.path.join(feed, f), os.path.join(staged, "order_updates.parquet", f))
    state, ckpt = os.path.join(work, "s"), os.path.join(work, "c")
    jobs.order_updates_stream_upsert(spark, staged, state=state, checkpoint=ckpt, max_files=1)
    for f in files[2:]:
        os.symlink(os.path.join(feed, f), os.path.join(staged, "order_updates.parquet", f))
    got = jobs.order_updates_stream_upsert(spark, staged, state=state, checkpoint=ckpt, max_files=1)
    want = status.order_updates_upsert(spark, split, target=os.path.join(work, "batch"))
    assert rows(got) == rows(want)


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_jobs_start_over_after_a_failed_first_write(spark, split):
    """A write that fails leaves a folder without finished files; the job run again gives the full result."""
    work = tempfile.mkdtemp(prefix="marketlens-failed-")
    place = {name: os.path.join(work, name) for name in ("state", "feed", "windows/table", "windows/events", "history")}
    for path in place.values():
        os.makedirs(os.path.join(path, "_temporary"))
    os.makedirs(os.path.join(place["state"], "version-00000001", "_temporary"))
    run = lambda job, name: rows(job(spark, split, place[name], os.path.join(work, "progress", name), max_files=2))
    raw = spark.read.parquet(os.path.join(split, "order_updates.parquet")).distinct()
    assert run(jobs.order_updates_stream_upsert, "state") == rows(status.order_updates_upsert(spark, split, target=os.path.join(work, "batch")))
    assert run(jobs.order_updates_stream_dedupe, "feed") == rows(raw.select(*[f.name for f in SCHEMAS["order_updates"].fields]))
    assert sum(r[2] for r in jobs.status_change_windows(spark, split, place["windows/table"], os.path.join(work, "progress", "w")).collect()) == raw.count()
    assert status.order_status_history(spark, split, place["history"]).count() == raw.count()


def test_new_event_leaves_stored_files_alone(spark, split):
    work = tempfile.mkdtemp(prefix="marketlens-append-")
    state, history = os.path.join(work, "state"), os.path.join(work, "history")
    before = jobs.order_updates_stream_upsert(spark, split, state, os.path.join(work, "progress")).collect()
    length = status.order_status_history(spark, split, history).count()
    stored = files(work)
    order_id = next(r.order_id for r in before if r.last_update_id is not None)
    event = spark.sql(f"select 10000000001L update_id, {order_id}L order_id, 'made up' order_status, timestamp_ntz'2030-01-01' status_at, timestamp_ntz'2030-01-01' ingested_at")
    jobs.apply_feed_batch(event, latest_version(spark, state))
    for _ in range(2):
        after = status.merge_status_history(spark, history, event).where(f"order_id = {order_id}").collect()
    assert stored.items() <= files(work).items()
    for _ in range(2):
        assert sorted(r.order_status == "made up" for r in jobs.current_order_state(spark, state).collect()) == [False] * (len(before) - 1) + [True]
        jobs.compact_order_state(spark, state)
    assert status.merge_status_history(spark, history, event.limit(0)).count() == length + 1
    assert [r.order_status for r in after if r.is_current] == ["made up"]
    assert sum(r.valid_to is not None and r.valid_to.year == 2030 for r in after) == 1


def test_history_merged_in_parts_equals_one_merge(spark, split):
    """Batches in any order give the same intervals, and a merge stores rows of its own orders only."""
    work = tempfile.mkdtemp(prefix="marketlens-history-")
    whole = rows(status.order_status_history(spark, split, os.path.join(work, "whole")))
    events = spark.read.parquet(os.path.join(split, "order_updates.parquet"))
    target = os.path.join(work, "parts")
    for part in (2, 0, 1):
        merged = status.merge_status_history(spark, target, events.where(f"pmod(xxhash64(update_id), 3) = {part}"))
    assert rows(merged.select("update_id", "order_id", "order_status", "valid_from", "valid_to", "is_current")) == whole
    before = files(target)
    event = spark.sql("select 10000000002L update_id, order_id, 'made up' order_status, timestamp_ntz'1990-01-01' status_at, ingested_at from {events} order by order_id limit 1", events=events)
    status.merge_status_history(spark, target, event)
    added = spark.read.parquet(*(files(target).keys() - before.keys()))
    assert [r.update_id for r in added.collect()] == [10000000002]


def test_stream_dedupe_holds_each_event_once(spark, split):
    work = tempfile.mkdtemp(prefix="marketlens-dedupe-")
    got = jobs.order_updates_stream_dedupe(spark, split, target=os.path.join(work, "t"),
                                           checkpoint=os.path.join(work, "c"), max_files=1)
    raw = spark.read.parquet(os.path.join(split, "order_updates.parquet"))
    assert got.count() == raw.select("update_id").distinct().count()
    assert rows(got) == rows(raw.distinct().select(*[f.name for f in SCHEMAS["order_updates"].fields]))


def test_status_windows_match_batch_counts(spark, split):
    work = tempfile.mkdtemp(prefix="marketlens-windows-")
    got = jobs.status_change_windows(spark, split, target=os.path.join(work, "t"),
                                     checkpoint=os.path.join(work, "c"), max_files=1)
    raw = spark.read.parquet(os.path.join(split, "order_updates.parquet"))
    want = (raw.groupBy(F.date_trunc("hour", "status_at").cast("timestamp_ntz").alias("window_start"),
                        "order_status").agg(F.count_distinct("update_id").alias("events")))
    assert rows(got) == rows(want)


def test_payment_totals_count_copies_once(spark, split):
    work = tempfile.mkdtemp(prefix="marketlens-pay-")
    got = jobs.payment_method_stream(spark, split, target=os.path.join(work, "t"),
                                     checkpoint=os.path.join(work, "c"), max_files=1)
    raw = spark.read.parquet(os.path.join(split, "payments.parquet")).distinct()
    want = raw.groupBy("payment_type").agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"))
    assert rows(got) == rows(want.select("payment_type", "n", F.col("v").cast("decimal(38,2)")))


def test_handoff_alerts_in_any_batches_and_after_a_restart(spark, split, tmp_path):
    want = rows(alerts.missed_handoff_alerts(spark, folder("odd")))
    feed, staged = os.path.join(split, "order_updates.parquet"), tmp_path / "tables"
    (staged / "order_updates.parquet").mkdir(parents=True)
    os.symlink(os.path.join(split, "order_items.parquet"), staged / "order_items.parquet")
    files = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    seen = []
    for part in (files[2:], files[:2]):  # the later events come first
        for f in part:
            os.symlink(os.path.join(feed, f), staged / "order_updates.parquet" / f)
        seen.append(rows(alerts.missed_handoff_alerts(spark, str(staged), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"), max_files=1)))
    assert seen[-1] == want and seen[0] != want
