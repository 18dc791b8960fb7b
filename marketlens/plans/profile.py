"""Exploration: sizes, time span, status mix, NULLs, payment and review mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean
from marketlens.operators.profiling import null_profile, row_counts, share_of_total, time_coverage
from marketlens.plans.output import typed
from marketlens.sources.tables import CORE_TABLES, marketplace


def table_row_counts(spark: SparkSession, source: object) -> DataFrame:
    """Stored rows of each of the seven core tables, repeats and NULLs included."""
    m = marketplace(spark, source)
    counts = row_counts((label, m.raw(name)) for label, name in CORE_TABLES)
    return typed(counts, "table_name string, total_rows bigint")


def order_date_range(spark: SparkSession, source: object) -> DataFrame:
    """First and last purchase time and the number of months with purchases."""
    m = marketplace(spark, source)
    span = time_coverage(m.raw("order_headers"), "order_purchase_timestamp", "month",
                         ("earliest_order", "latest_order", "total_months"))
    return typed(span, "earliest_order timestamp_ntz, latest_order timestamp_ntz, total_months bigint")


def order_status_distribution(spark: SparkSession, source: object) -> DataFrame:
    """Orders per status and their share of all orders, largest first."""
    m = marketplace(spark, source)
    dist = share_of_total(m.orders, ["order_status"], count="total_orders", share="percentage")
    dist = dist.orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_last())
    return typed(dist, "order_status string, total_orders bigint, percentage decimal(38,2)")


def order_null_audit(spark: SparkSession, source: object) -> DataFrame:
    """Orders and the NULL counts of approval, carrier and delivery times."""
    m = marketplace(spark, source)
    audit = null_profile(
        m.orders,
        ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"],
        ["nulls_in_orders_approved_at", "nulls_in_carrier_date", "nulls_in_customer_date"])
    return typed(audit, "total_rows bigint, nulls_in_orders_approved_at bigint, "
                        "nulls_in_carrier_date bigint, nulls_in_customer_date bigint")


def payment_method_breakdown(spark: SparkSession, source: object) -> DataFrame:
    """Payment rows, mean value and mean installments per payment type."""
    m = marketplace(spark, source)
    out = (m.payments.groupBy("payment_type")
           .agg(F.count(F.lit(1)).alias("total_payments"),
                F.sum("payment_value").alias("_value"), F.count("payment_value").alias("_nv"),
                F.sum(F.col("payment_installments").cast("long")).alias("_inst"),
                F.count("payment_installments").alias("_ni"))
           .withColumn("avg_payment_value", exact_mean(F.col("_value"), F.col("_nv"), 2, scale=2))
           .withColumn("avg_installments", exact_mean(F.col("_inst"), F.col("_ni"), 1))
           .orderBy(F.col("total_payments").desc(), F.col("payment_type").asc_nulls_last()))
    return typed(out, "payment_type string, total_payments bigint, "
                      "avg_payment_value decimal(38,2), avg_installments decimal(38,1)")


def review_score_distribution(spark: SparkSession, source: object) -> DataFrame:
    """Review rows per score and their share of all review rows."""
    m = marketplace(spark, source)
    dist = share_of_total(m.reviews, ["review_score"], count="total_reviews", share="percentage")
    dist = dist.orderBy(F.col("review_score").desc_nulls_first())
    return typed(dist, "review_score int, total_reviews bigint, percentage decimal(38,2)")
