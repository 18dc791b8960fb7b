"""Incremental refresh of the monthly revenue trend as order and payment files land.

State kept under one folder:

* ``processed/`` -- paths of input files already consumed;
* ``orders/``    -- distinct order rows (order_id, month, delivered), partitioned by hash bucket of order_id;
* ``payments/``  -- distinct payment rows (order_id, payment_sequential, payment_value), same buckets;
* ``monthly/``   -- one row per month: delivered orders with payments and their revenue, in versions;
* ``trend/``     -- the published trend, in versions.

A refresh reads only files not yet processed, anti-joins their rows against
the stored rows of the buckets they touch (so repeats count once, also across
batches), recomputes the monthly totals of the months that hold one of the
new rows' orders, and rebuilds the trend from the small monthly table, which
also updates the growth of the month after each changed month.  Every step
can be repeated without changing the result, a version counts only once it is
complete, and the file log is written last, so a refresh that fails midway is
simply run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import month_label
from marketlens.plans.output import typed
from marketlens.plans.revenue import trend_from_monthly
from marketlens.plans.status import with_bucket
from marketlens.sources.stored import append_new, latest_version, read_stored, write_version
from marketlens.sources.tables import conform
from marketlens.sources.workspace import run_folder, shared_folder
from marketlens.streaming.io import table_folder

TREND_COLUMNS = ("month string, total_orders bigint, revenue decimal(38,2), prev_month_revenue decimal(38,2), "
                 "mom_growth_percent decimal(38,1)")

ORDER_COLUMNS = "order_id bigint, month string, delivered boolean, bucket int"
PAYMENT_COLUMNS = "order_id bigint, payment_sequential int, payment_value decimal(18,2), bucket int"
MONTHLY_COLUMNS = "month string, total_orders bigint, revenue decimal(38,2)"


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (the path itself when it is a file), as fully qualified names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return [status.getPath().toString()]
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith(("_", ".")):
            out.append(p.toString())
    return sorted(out)


def _new_files(spark: SparkSession, state: str, paths: list[str]) -> list[str]:
    found = spark.createDataFrame([(p,) for p in paths], "path string")
    known = read_stored(spark, os.path.join(state, "processed"), "path string")
    return [r.path for r in found.join(known, "path", "left_anti").collect()]


def land_files(spark: SparkSession, state: str, order_files: list[str], payment_files: list[str]) -> list[str]:
    """Store the distinct new rows of the given files; return the months their orders touch."""
    orders = (conform(spark.read.parquet(*order_files), "order_headers").dropDuplicates()
              .select("order_id", month_label("order_purchase_timestamp").alias("month"),
                      (F.col("order_status") == "delivered").alias("delivered"))) if order_files else None
    payments = (conform(spark.read.parquet(*payment_files), "payments").dropDuplicates()
                .select("order_id", "payment_sequential", "payment_value")) if payment_files else None
    ids = [df.select("order_id") for df in (orders, payments) if df is not None]
    if not ids:
        return []
    touched_ids = with_bucket(ids[0] if len(ids) == 1 else ids[0].unionByName(ids[1])).distinct().checkpoint()
    touched = [r.bucket for r in touched_ids.select("bucket").distinct().collect()]
    if orders is not None:
        append_new(with_bucket(orders), os.path.join(state, "orders"), ORDER_COLUMNS, ["order_id"], "bucket")
    if payments is not None:
        append_new(with_bucket(payments), os.path.join(state, "payments"), PAYMENT_COLUMNS,
                   ["order_id", "payment_sequential"], "bucket")
    stored = read_stored(spark, os.path.join(state, "orders"), ORDER_COLUMNS).where(F.col("bucket").isin(touched))
    months = stored.join(touched_ids.select("order_id"), "order_id").where("delivered").select("month").distinct()
    return [r.month for r in months.collect()]


def publish(spark: SparkSession, state: str, months: list[str]) -> DataFrame:
    """Recompute the totals of ``months`` and rebuild the trend from the monthly table."""
    monthly_table, trend_table = os.path.join(state, "monthly"), os.path.join(state, "trend")
    monthly = latest_version(spark, monthly_table)
    if months:
        orders = read_stored(spark, os.path.join(state, "orders"), ORDER_COLUMNS).where(F.col("delivered") & F.col("month").isin(months))
        payments = read_stored(spark, os.path.join(state, "payments"), PAYMENT_COLUMNS)
        # joined before grouping, so that only payments of the affected orders are summed
        paid = (orders.select("order_id", "month").join(payments.select("order_id", "payment_value"), "order_id")
                .groupBy("order_id", "month").agg(F.sum("payment_value").alias("paid")))
        table = typed(paid.groupBy("month").agg(F.count(F.lit(1)).alias("total_orders"), F.sum("paid").alias("revenue")), MONTHLY_COLUMNS)
        if monthly is not None:
            table = read_stored(spark, monthly, MONTHLY_COLUMNS).where(~F.col("month").isin(months)).unionByName(table)
        monthly = write_version(table, monthly_table)
    if monthly is None:
        return spark.createDataFrame([], TREND_COLUMNS)
    trend = typed(trend_from_monthly(read_stored(spark, monthly, MONTHLY_COLUMNS)), TREND_COLUMNS)
    return read_stored(spark, write_version(trend, trend_table), TREND_COLUMNS)


def refresh_monthly_trend(spark: SparkSession, orders_path: str, payments_path: str, state: str) -> DataFrame:
    """Process files under ``orders_path`` and ``payments_path`` not processed
    yet and return the refreshed trend."""
    shared_folder(spark)
    order_files = _new_files(spark, state, list_files(spark, orders_path))
    payment_files = _new_files(spark, state, list_files(spark, payments_path))
    months = land_files(spark, state, order_files, payment_files)
    trend = publish(spark, state, months)
    if order_files or payment_files:
        spark.createDataFrame([(p,) for p in order_files + payment_files], "path string") \
            .write.mode("append").parquet(os.path.join(state, "processed"))
    return trend


def monthly_trend_incremental_refresh(spark: SparkSession, source: object, state: str | None = None) -> DataFrame:
    """Refresh the stored monthly revenue trend from the order and payment files of ``source``."""
    folder = table_folder(source)
    state = state or run_folder(spark, "monthly_trend")
    trend = refresh_monthly_trend(spark, os.path.join(folder, "order_headers.parquet"),
                                  os.path.join(folder, "payments.parquet"), state)
    return typed(trend, TREND_COLUMNS).orderBy("month")
