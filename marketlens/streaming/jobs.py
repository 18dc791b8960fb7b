"""The streaming jobs: current order state, clean feed, hourly status counts,
running payment totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import hour_start
from marketlens.plans.output import typed
from marketlens.plans.status import STATE_COLUMNS, merge_order_state, order_state, winning_events
from marketlens.sources.stored import append_new, latest_version, read_stored, write_version
from marketlens.sources.tables import SCHEMAS, marketplace
from marketlens.sources.workspace import run_folder
from marketlens.streaming.io import read_stream, run_available

FEED_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_updates"].fields)


def _folders(spark: SparkSession, job: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_folder(spark, job) if target is None or checkpoint is None else None
    return (target or os.path.join(base, "table"), checkpoint or os.path.join(base, "checkpoint"))


MERGED_COLUMNS = f"{STATE_COLUMNS}, status_ingested_at timestamp_ntz"
CHANGE_COLUMNS = ("order_id bigint, order_status string, status_at timestamp_ntz, ingested_at timestamp_ntz, "
                  "update_id bigint")


def _changes(version: str) -> str:
    """Where the changes since a version of the order state are kept."""
    folder, name = os.path.split(version)
    return os.path.join(folder, name.replace("version", "changes"))


def apply_feed_batch(batch: DataFrame, version: str) -> None:
    """Append the winning event of each order in the batch to the changes of a state version.

    No stored file is touched, and a batch applied again after a failure
    changes nothing, because equal events win alike.
    """
    winning_events(batch).withColumnRenamed("event_status", "order_status").write.mode("append").parquet(_changes(version))


def current_order_state(spark: SparkSession, state: str) -> DataFrame:
    """The latest complete version of the order state with the changes since."""
    version = latest_version(spark, state)
    return merge_order_state(read_stored(spark, version, MERGED_COLUMNS), read_stored(spark, _changes(version), CHANGE_COLUMNS))


def compact_order_state(spark: SparkSession, state: str) -> None:
    """Write the current order state as a new version without changes, while no stream is running on it."""
    write_version(current_order_state(spark, state), state)


def order_updates_stream_upsert(spark: SparkSession, source: object, state: str | None = None,
                                checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the current order state up to date from the status feed read as a stream.

    The state starts from the order export unless a complete version exists;
    each micro-batch appends its changes, which are merged on reading.
    Progress lives in ``checkpoint``, so a restarted job resumes with the
    first unprocessed file.
    """
    state, checkpoint = _folders(spark, "order_state_stream", state, checkpoint)
    version = latest_version(spark, state)
    if version is None:
        m = marketplace(spark, source)
        version = write_version(order_state(m.orders, m.updates.limit(0)), state)
    stream = read_stream(spark, source, "order_updates", max_files)
    run_available(stream.writeStream.foreachBatch(lambda df, _epoch: apply_feed_batch(df, version)), checkpoint)
    return typed(current_order_state(spark, state), STATE_COLUMNS)


MONTHLY_FEED_COLUMNS = f"{FEED_COLUMNS}, month string"


def _feed_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("status_at", "yyyy-MM"))


def order_updates_stream_dedupe(spark: SparkSession, source: object, target: str | None = None,
                                checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Write the status feed, read as a stream, to a table holding each event once.

    Each micro-batch is anti-joined on ``update_id`` against the events
    already written to the same month of effect (copies are identical, so
    they share it); copies are caught however far apart they arrive, no
    state grows outside the table, and a replayed batch appends nothing.
    """
    target, checkpoint = _folders(spark, "feed_dedupe", target, checkpoint)
    stream = read_stream(spark, source, "order_updates", max_files)

    def write(batch: DataFrame, _epoch: int) -> None:
        append_new(_feed_month(batch), target, MONTHLY_FEED_COLUMNS, ["update_id"], "month")

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    return typed(read_stored(spark, target, MONTHLY_FEED_COLUMNS), FEED_COLUMNS)


WINDOW_COLUMNS = "window_start timestamp_ntz, order_status string, events bigint"


def status_change_windows(spark: SparkSession, source: object, target: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly counts of distinct status events by status, by the hour the
    status took effect, from the feed read as a stream.

    Each micro-batch adds its new events to a clean event table partitioned
    by month of effect and recounts the hours of the months it touched, so
    an event is counted whenever it arrives (30 days late or more) and the
    counts do not depend on arrival order, batch boundaries or restarts.
    """
    target, checkpoint = _folders(spark, "status_windows", target, checkpoint)
    events_table = os.path.join(os.path.dirname(target.rstrip("/")), "events")
    stream = read_stream(spark, source, "order_updates", max_files)

    def write(batch: DataFrame, _epoch: int) -> None:
        touched = append_new(_feed_month(batch), events_table, MONTHLY_FEED_COLUMNS, ["update_id"], "month")
        if not touched:
            return
        months = [t for t in touched if t is not None]
        events = read_stored(spark, events_table, MONTHLY_FEED_COLUMNS).where(F.col("month").isin(months) | F.col("month").isNull())
        counts = (events.groupBy("month", hour_start("status_at").alias("window_start"),
                                 "order_status")
                  .agg(F.count(F.lit(1)).alias("events")))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    return typed(read_stored(spark, target, f"{WINDOW_COLUMNS}, month string"), WINDOW_COLUMNS)


def payment_method_stream(spark: SparkSession, source: object, target: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count and value of payments per payment type from the payments stream.

    Repeated rows are removed on the payment key (rows sharing order and
    sequence number are copies) in the state store, even across batches; the
    totals are a complete-mode aggregate that overwrites the small totals
    table after each batch.
    """
    target, checkpoint = _folders(spark, "payment_totals", target, checkpoint)
    totals = (read_stream(spark, source, "payments", max_files)
              .dropDuplicates(["order_id", "payment_sequential"])
              .groupBy("payment_type")
              .agg(F.count(F.lit(1)).alias("total_payments"), F.sum("payment_value").alias("total_value")))

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return typed(spark.read.parquet(target), "payment_type string, total_payments bigint, total_value decimal(38,2)")
