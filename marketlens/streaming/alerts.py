"""Alerts on orders that sellers haven't handed to the carrier in time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.output import typed
from marketlens.sources.stored import latest_version, read_stored, write_version
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import path_exists, run_folder
from marketlens.streaming.io import read_stream, run_available

ALERT_COLUMNS = "order_id bigint, seller_id bigint, deadline timestamp_ntz, handed_over_at timestamp_ntz"
DEADLINE_COLUMNS = "order_id bigint, seller_id bigint, deadline timestamp_ntz"
NEWS_COLUMNS = "order_id bigint, handed_over_at timestamp_ntz, canceled_at timestamp_ntz, latest timestamp_ntz"


def order_news(events: DataFrame) -> DataFrame:
    """Per order: its first handover, its first cancellation and its latest event.

    These combine in any order and any number of times, so batches can be
    summed up apart and a batch that is applied again changes nothing.
    """
    first = lambda *statuses: F.min(F.when(F.col("order_status").isin(*statuses), F.col("status_at")))
    return events.groupBy("order_id").agg(first("shipped", "delivered").alias("handed_over_at"), first("canceled").alias("canceled_at"), F.max("status_at").alias("latest"))


def current_alerts(deadlines: DataFrame, news: DataFrame) -> DataFrame:
    """Missed handoffs as the news so far have them.

    An alert needs a deadline before the latest event of the whole feed, no
    handover by then, and an order that wasn't canceled by then either.
    """
    known = news.groupBy("order_id").agg(F.min("handed_over_at").alias("handed_over_at"), F.min("canceled_at").alias("canceled_at"))
    passed = deadlines.where(F.col("deadline") < news.select(F.max("latest")).scalar())
    late = F.col("handed_over_at").isNull() | (F.col("handed_over_at") > F.col("deadline"))
    going = F.col("canceled_at").isNull() | (F.col("canceled_at") > F.col("deadline"))
    return passed.join(known, "order_id").where(late & going).select("order_id", "seller_id", "deadline", "handed_over_at")


def missed_handoff_alerts(spark: SparkSession, source: object, target: str | None = None, checkpoint: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Alerts on missed handoffs, corrected with every batch of the status feed, which is read as a stream.

    ``target`` holds the deadlines, taken from the item lines when the job
    first starts, the news of each batch, and the alerts after the latest
    one.  An event that arrives late can withdraw an alert or fill in its
    handover.  A restarted job goes on with the first file it hasn't read.
    """
    base = run_folder(spark, "handoff_alerts") if target is None or checkpoint is None else ""
    target, checkpoint = target or os.path.join(base, "table"), checkpoint or os.path.join(base, "checkpoint")
    due, news, alerts = (os.path.join(target, name) for name in ("deadlines", "news", "alerts"))
    if latest_version(spark, due) is None:
        write_version(marketplace(spark, source).items.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("deadline")), due)
    deadlines = read_stored(spark, latest_version(spark, due), DEADLINE_COLUMNS)

    def apply(batch: DataFrame, _epoch: int) -> None:
        order_news(batch).write.mode("append").parquet(news)
        write_version(current_alerts(deadlines, read_stored(spark, news, NEWS_COLUMNS)), alerts)

    run_available(read_stream(spark, source, "order_updates", max_files).writeStream.foreachBatch(apply), checkpoint)
    found = latest_version(spark, alerts) if path_exists(spark, alerts) else None
    return typed(read_stored(spark, found or alerts, ALERT_COLUMNS), ALERT_COLUMNS)
