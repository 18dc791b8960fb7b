"""Approximate answers with stated error bounds: distinct buyers, delivery
quantiles and heavy-hitter products."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import MICROS_PER_DAY, elapsed_micros, month_label
from marketlens.plans.common import delivered_lines
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import shared_folder


def approx_buyers_by_state_month(spark: SparkSession, source: object, rsd: float = 0.008) -> DataFrame:
    """Approximate distinct buying persons (HyperLogLog++) and exact orders per state and month.

    With relative standard deviation ``rsd`` (0.8%) the estimate is within 2%
    (2.5 standard deviations) in about 99% of groups; it is capped by the order
    count, which it can never exceed.
    """
    m = marketplace(spark, source)
    orders = (m.orders.select("customer_id", "order_purchase_timestamp")
              .join(m.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id"))
    out = (orders.groupBy("customer_state", month_label("order_purchase_timestamp").alias("month"))
           .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("_est"), F.count(F.lit(1)).alias("orders"))
           .withColumn("buyers", F.least("_est", "orders")))
    return typed(out, "customer_state string, month string, buyers bigint, orders bigint")


def approx_delivery_quantiles(spark: SparkSession, source: object, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of delivery days per seller state.

    ``percentile_approx`` with ``accuracy`` keeps the rank error within
    ``1 / accuracy`` of the group's row count, in bounded memory per group.
    """
    m = marketplace(spark, source)
    lines = delivered_lines(m).where(F.col("order_delivered_customer_date").isNotNull())
    pairs = (lines.join(m.sellers.select("seller_id", "seller_state"), "seller_id")
             .select("seller_state", "order_id", "order_purchase_timestamp", "order_delivered_customer_date")
             .dropDuplicates(["seller_state", "order_id"]))
    days = elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date") / F.lit(float(MICROS_PER_DAY))
    q = F.percentile_approx(days, [0.5, 0.95], accuracy)
    out = (pairs.groupBy("seller_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
           .select("seller_state", "orders", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p95_days")))
    return typed(out, "seller_state string, orders bigint, p50_days double, p95_days double")


def misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's ``item`` column.

    Emits up to ``counters`` rows (item, count) plus one row with a NULL item
    holding the partition's row total and ``cut``, the total amount
    subtracted; for every item, ``count + cut`` (``cut`` when absent) is an
    upper bound of its true count exceeding it by at most ``cut``, and
    ``cut <= rows / (counters + 1)``.
    """
    counts = pd.Series(dtype="int64")
    cut = 0
    rows = 0
    for batch in batches:
        rows += len(batch)
        counts = counts.add(batch["item"].value_counts(), fill_value=0).astype("int64")
        if len(counts) > counters:
            threshold = int(counts.nlargest(counters + 1).iloc[-1])
            counts = counts - threshold
            cut += threshold
            counts = counts[counts > 0]
    kept = pd.DataFrame({"item": counts.index.astype("int64"), "count": counts.to_numpy(dtype="int64"),
                         "rows": 0, "cut": 0})
    total = pd.DataFrame({"item": [None], "count": [0], "rows": [rows], "cut": [cut]})
    yield pd.concat([kept, total], ignore_index=True).astype({"count": "int64", "rows": "int64", "cut": "int64"})


def approx_top_products(spark: SparkSession, source: object, support: float = 0.001,
                        error: float = 0.0005) -> DataFrame:
    """Products selling at least ``support`` of all item lines, found with
    mergeable Misra-Gries summaries in one pass of bounded memory per task.

    Each partition keeps ``1 / error`` counters.  A product's estimate is the
    sum of its counts over the partitions that kept it plus the sum of all
    partitions' cuts: it never undercounts and overcounts by at most
    ``error`` of all lines, so every product at ``support`` is returned and
    none below ``support - error``.  The summaries are stored, so that counts
    and cuts come from the same pass.
    """
    m = marketplace(spark, source)
    shared_folder(spark)
    counters = int(round(1 / error))
    summaries = m.items.select(F.col("product_id").alias("item")).mapInPandas(
        lambda it: misra_gries(it, counters), "item long, count long, rows long, cut long").checkpoint()
    totals = summaries.where(F.col("item").isNull()).agg(F.sum("rows").alias("n"), F.sum("cut").alias("cut"))
    n, cut = totals.select("n").scalar(), totals.select("cut").scalar()
    estimates = (summaries.where(F.col("item").isNotNull()).groupBy("item")
                 .agg(F.sum("count").alias("_c"))
                 .withColumn("returned_lines", F.col("_c") + cut))
    out = estimates.where(F.col("returned_lines") * F.lit(round(1 / support)) >= n).withColumnRenamed("item", "product_id")
    return typed(out, "product_id bigint, returned_lines bigint")
