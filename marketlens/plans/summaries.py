"""Stored summaries that later reports read in place of the orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import month_label
from marketlens.plans.common import delivered_lines
from marketlens.plans.output import typed
from marketlens.sources.stored import latest_version, read_stored, write_version
from marketlens.sources.tables import SCHEMAS, marketplace
from marketlens.sources.workspace import run_folder

SUMMARY_COLUMNS = "day date, customer_state string, buyers binary"
SKETCH_BITS = 15  # a summary has at most 2 ** SKETCH_BITS bytes and a standard error of about 0.6 %


def add_buyers(orders: DataFrame, customers: DataFrame, table: str) -> None:
    """Merge the buyers of ``orders`` into the stored summaries, one per purchase day and state.

    A summary is a HyperLogLog sketch; merging the same buyers again changes
    nothing, and no earlier order is read.
    """
    spark = orders.sparkSession
    fresh = (orders.select("customer_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
             .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
             .groupBy("day", "customer_state").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers")))
    known = latest_version(spark, table)
    if known is not None:
        fresh = (read_stored(spark, known, SUMMARY_COLUMNS).unionByName(fresh)
                 .groupBy("day", "customer_state").agg(F.hll_union_agg("buyers").alias("buyers")))
    write_version(fresh, table)


def buyers_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct buyers from ``start`` to ``end`` by state, and of all states together, from the summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(start), F.lit(end)))
    states = days.groupBy("customer_state").agg(F.hll_union_agg("buyers").alias("all"))
    every = states.agg(F.hll_union_agg("all").alias("all"), F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(None).cast("string").alias("customer_state"), "all", F.lit(True).alias("all_states"))
    out = states.withColumn("all_states", F.lit(False)).unionByName(every).withColumn("buyers", F.hll_sketch_estimate("all"))
    return typed(out, "customer_state string, all_states boolean, buyers bigint")


def buyer_summaries_build(spark: SparkSession, source: object, target: str | None = None,
                          start_date: dt.date = dt.date(2017, 11, 15), end_date: dt.date = dt.date(2018, 2, 14)) -> DataFrame:
    """Store the buyers of every day and state, and count those of one period from what was stored."""
    m = marketplace(spark, source)
    target = target or run_folder(spark, "buyer_summaries")
    add_buyers(m.orders, m.customers, target)
    return buyers_between(read_stored(spark, latest_version(spark, target), SUMMARY_COLUMNS), start_date, end_date)


CUBE_COLUMNS = ("by_state boolean, by_category boolean, by_month boolean, customer_state string, product_category_name string, "
                "month string, orders bigint, lines bigint, revenue decimal(38,2)")


def revenue_cube_build(spark: SparkSession, source: object, target: str | None = None) -> DataFrame:
    """Delivered item revenue by customer state, category and purchase month, with every subtotal, as a stored table.

    An order has one state and one month but may have several categories.
    Lines are summed per order and category, then per order; the totals with
    and without the category are made from one of these each, so orders are
    counted as rows and never compared again.
    """
    m = marketplace(spark, source)
    lines = (delivered_lines(m).join(m.customers.select("customer_id", "customer_state"), "customer_id")
             .join(m.products.select("product_id", "product_category_name"), "product_id")
             .withColumn("month", month_label("order_purchase_timestamp")))
    sums = [F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")]
    by_category = lines.groupBy("order_id", "customer_state", "month", "product_category_name").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    by_order = by_category.groupBy("order_id", "customer_state", "month").agg(*sums).withColumn("product_category_name", F.lit(None).cast("string"))
    parts = []
    for rows, kept in ((by_category, ["product_category_name"]), (by_order, [])):
        state, month = F.col("customer_state"), F.col("month")
        fixed = [F.col(c) for c in kept]
        cube = rows.groupingSets([[*fixed, state, month], [*fixed, state], [*fixed, month], fixed], state, month, *fixed).agg(
            (F.grouping("customer_state") == 0).alias("by_state"), F.lit(bool(kept)).alias("by_category"), (F.grouping("month") == 0).alias("by_month"), F.count(F.lit(1)).alias("orders"), *sums)
        parts.append(cube if kept else cube.withColumn("product_category_name", F.lit(None).cast("string")))
    target = target or run_folder(spark, "revenue_cube")
    typed(parts[0].unionByName(parts[1]).where("lines > 0"), CUBE_COLUMNS).write.parquet(target)
    return read_stored(spark, target, CUBE_COLUMNS)


HEADER = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_headers"].fields)
# The fields of each list's entries, in the order by which the entries are sorted.
ENTRIES = {
    "items": ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    "payments": ["payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "reviews": ["review_creation_date", "review_id", "review_score", "review_answer_timestamp", "review_comment_title", "review_comment_message"],
}


def order_bundle_build(spark: SparkSession, source: object, target: str | None = None) -> DataFrame:
    """One stored record per order with its item lines, payments and reviews as sorted lists.

    Each table is gathered per order on its own, so no entry is multiplied by
    another table's; an order without entries has an empty list.
    """
    m = marketplace(spark, source)
    bundles, columns = m.orders, HEADER
    for name, table in (("items", m.items), ("payments", m.payments), ("reviews", m.reviews)):
        entries = table.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*ENTRIES[name]))).alias(name))
        columns += f", {name} {entries.schema[name].dataType.simpleString()}"
        bundles = bundles.join(entries, "order_id", "left").withColumn(name, F.coalesce(name, F.array().cast(entries.schema[name].dataType)))
    target = target or run_folder(spark, "order_bundles")
    bundles.write.parquet(target)
    return read_stored(spark, target, columns)
