"""Order status from the export and the change feed: current state, state as
of a moment, and the validity history of every status.

An order's winning event is its feed event with the latest ``status_at``;
ties go to the latest ``ingested_at``, then the largest ``update_id``.  The
winner is the maximum of a struct key, so it combines map-side and an event
that arrives late but took effect earlier never overrides a newer one.
Applying the same events again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ranking import with_successor
from marketlens.plans.output import typed
from marketlens.sources.stored import read_stored
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import run_folder

STATE_COLUMNS = ("order_id bigint, customer_id bigint, order_purchase_timestamp timestamp_ntz, "
                 "order_status string, status_changed_at timestamp_ntz, last_update_id bigint")

# Number of hash buckets of order_id in stored tables; a merge looks for known
# rows only in the buckets that its own rows fall into.
STATE_BUCKETS = 64


def event_key() -> F.Column:
    """Ordering key of feed events: effect time, arrival time, event id."""
    return F.struct(F.col("status_at"), F.col("ingested_at"), F.col("update_id"), F.col("order_status"))


def winning_events(updates: DataFrame) -> DataFrame:
    """Per order, the winning feed event: order_id, status, status_at, ingested_at, update_id."""
    return (updates.groupBy("order_id").agg(F.max(event_key()).alias("w"))
            .select("order_id", F.col("w.order_status").alias("event_status"), F.col("w.status_at").alias("status_at"),
                    F.col("w.ingested_at").alias("ingested_at"), F.col("w.update_id").alias("update_id")))


def order_state(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Current order state: the export full-outer-joined to the winning events.

    Keeps the winner's arrival time (``status_ingested_at``) so later merges
    can compare events.
    """
    export = orders.select("order_id", "customer_id", "order_purchase_timestamp",
                           F.col("order_status").alias("export_status"))
    joined = export.join(winning_events(updates), "order_id", "full")
    return joined.select(
        "order_id", "customer_id", "order_purchase_timestamp",
        F.coalesce("event_status", "export_status").alias("order_status"),
        F.col("status_at").alias("status_changed_at"), F.col("update_id").alias("last_update_id"),
        F.col("ingested_at").alias("status_ingested_at"))


def merge_order_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply feed events to a stored state table (with ``status_ingested_at``).

    The stored winner and the new events compete under the same key, so the
    result equals a recomputation from all events, in any arrival order and
    however often an event is applied.
    """
    stored = state.select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_status",
        F.when(F.col("last_update_id").isNotNull(),
               F.struct(F.col("status_changed_at").alias("status_at"), F.col("status_ingested_at").alias("ingested_at"),
                        F.col("last_update_id").alias("update_id"), F.col("order_status"))).alias("w"))
    fresh = updates.groupBy("order_id").agg(F.max(event_key()).alias("n"))
    joined = stored.join(fresh, "order_id", "full")
    best = F.when(F.col("w").isNull(), F.col("n")).when(F.col("n").isNull(), F.col("w")).otherwise(
        F.greatest("w", "n"))
    return (joined.withColumn("b", best)
            .select("order_id", "customer_id", "order_purchase_timestamp",
                    F.coalesce(F.col("b.order_status"), F.col("order_status")).alias("order_status"),
                    F.col("b.status_at").alias("status_changed_at"), F.col("b.update_id").alias("last_update_id"),
                    F.col("b.ingested_at").alias("status_ingested_at")))


def with_bucket(df: DataFrame, key: str = "order_id", buckets: int = STATE_BUCKETS) -> DataFrame:
    """Add the storage bucket of ``key``, used as the partition column of state tables."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def write_order_state(state: DataFrame, target: str) -> None:
    """Write a state table partitioned by bucket, replacing only buckets present in ``state``."""
    (with_bucket(state).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))


def order_updates_upsert(spark: SparkSession, source: object, target: str | None = None) -> DataFrame:
    """Merge the status feed into the order export and write the current order
    state table; orders known only to the feed are inserted.

    The table is written under ``target`` (by default a new folder under the
    session's shared folder) and read back.  Re-running on the same inputs
    rewrites the same rows.
    """
    m = marketplace(spark, source)
    target = target or run_folder(spark, "order_state")
    write_order_state(order_state(m.orders, m.updates), target)
    return typed(read_stored(spark, target, STATE_COLUMNS), STATE_COLUMNS)


def order_status_as_of(spark: SparkSession, source: object,
                       as_of: dt.datetime = dt.datetime(2018, 9, 1)) -> DataFrame:
    """Each order's status as it stood at ``as_of``, from the feed and the export."""
    m = marketplace(spark, source)
    moment = F.lit(as_of).cast("timestamp_ntz")
    events = winning_events(m.table_where("order_updates", F.col("status_at") <= moment))
    export = (m.table_where("order_headers", F.col("order_purchase_timestamp") <= moment)
              .select("order_id", F.col("order_status").alias("export_status")))
    out = (events.join(export, "order_id", "full")
           .select("order_id", F.coalesce("event_status", "export_status").alias("order_status"), "status_at"))
    return typed(out, "order_id bigint, order_status string, status_at timestamp_ntz")


HISTORY_COLUMNS = ("update_id bigint, order_id bigint, order_status string, valid_from timestamp_ntz, "
                   "valid_to timestamp_ntz, is_current boolean")


def status_history(updates: DataFrame) -> DataFrame:
    """Validity interval of every event: from its status_at to the next event's.

    Events of an order follow each other by status time, then arrival, then
    update id; the next event is found with ``with_successor``, so even an
    order with a very large share of all events is spread over many tasks.
    Columns of ``updates`` beyond the event's own are carried along.
    """
    extra = [c for c in updates.columns if c not in ("update_id", "order_id", "order_status", "status_at")]
    linked = with_successor(updates, "order_id", ["status_at", "ingested_at", "update_id"],
                            ["status_at", "update_id"])
    return linked.select("update_id", "order_id", "order_status", F.col("status_at").alias("valid_from"),
                         F.col("next_status_at").alias("valid_to"),
                         F.col("next_update_id").isNull().alias("is_current"), *extra)


STORED_HISTORY = HISTORY_COLUMNS + ", ingested_at timestamp_ntz, bucket int"


def read_status_history(spark: SparkSession, target: str) -> DataFrame:
    """The history stored at ``target`` with the latest interval of every event.

    A later merge can only end an interval, or end it earlier, so the latest
    one is the smallest; it is found without any order among the merges.
    """
    event = ["update_id", "order_id", "order_status", "valid_from", "ingested_at", "bucket"]
    return (read_stored(spark, target, STORED_HISTORY).groupBy(*event)
            .agg(F.min(F.struct("is_current", "valid_to")).alias("latest"))
            .select(*event, "latest.valid_to", "latest.is_current"))


def merge_status_history(spark: SparkSession, target: str, new_events: DataFrame) -> DataFrame:
    """Add new feed events to the history stored at ``target`` and return the whole history.

    Only orders with new events are worked out again, and only intervals that
    are new or end differently are appended.  Stored files stay as they are,
    and merging the same events again adds nothing.
    """
    events = with_bucket(new_events.select("update_id", "order_id", "order_status", "status_at", "ingested_at"))
    touched = [r[0] for r in events.select("bucket").distinct().collect()]
    if touched:
        known = (read_status_history(spark, target).where(F.col("bucket").isin(touched))
                 .join(events.select("order_id").distinct(), "order_id", "left_semi"))
        past = known.withColumnRenamed("valid_from", "status_at").select(*events.columns)
        intervals = status_history(events.unionByName(past).dropDuplicates(["update_id"]))
        same = known.select("update_id", F.col("valid_to").alias("_to"), F.col("is_current").alias("_current"))
        unchanged = F.col("is_current").eqNullSafe(F.col("_current")) & F.col("valid_to").eqNullSafe(F.col("_to"))
        (intervals.join(same, "update_id", "left").where(~unchanged).drop("_to", "_current")
         .write.mode("append").partitionBy("bucket").parquet(target))
    return read_status_history(spark, target)


def order_status_history(spark: SparkSession, source: object, target: str | None = None) -> DataFrame:
    """Every status of every order with the time it was valid, from the feed merged into the stored history."""
    m = marketplace(spark, source)
    return typed(merge_status_history(spark, target or run_folder(spark, "status_history"), m.updates), HISTORY_COLUMNS)
