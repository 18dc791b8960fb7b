"""Revenue: by customer state, category and payment method, and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean
from marketlens.functions.time import month_label
from marketlens.operators.ranking import top_n
from marketlens.operators.series import period_growth
from marketlens.operators.summary import value_summary
from marketlens.plans.common import delivered_lines, payments_per_order
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace


def _paid_delivered_orders(m) -> DataFrame:
    """Delivered orders with their payment totals; orders without payments drop out."""
    orders = m.delivered_orders().select("order_id", "customer_id", "order_purchase_timestamp")
    return orders.join(payments_per_order(m), "order_id")


def revenue_by_state(spark: SparkSession, source: object) -> DataFrame:
    """Payment revenue of delivered orders per customer state.

    Payments are summed per order before the customer join, so each order is
    one row when rows move to the customer key, and the distinct order count
    becomes a plain count.
    """
    m = marketplace(spark, source)
    joined = _paid_delivered_orders(m).join(m.customers.select("customer_id", "customer_state"),
                                            "customer_id")
    out = (joined.groupBy("customer_state")
           .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("paid").alias("total_revenue"),
                F.sum("entries").alias("_rows"))
           .withColumn("avg_order_value", exact_mean(F.col("total_revenue"), F.col("_rows"), 2, scale=2))
           .orderBy(F.col("total_revenue").desc(), F.col("customer_state").asc_nulls_last()))
    return typed(out, "customer_state string, total_orders bigint, total_revenue decimal(38,2), "
                      "avg_order_value decimal(38,2)")


def revenue_by_category(spark: SparkSession, source: object, n: int = 10) -> DataFrame:
    """Top ``n`` product categories by item revenue of delivered orders."""
    m = marketplace(spark, source)
    lines = delivered_lines(m).join(m.products.select("product_id", "product_category_name"),
                                    "product_id")
    grouped = value_summary(lines, ["product_category_name"], "price", distinct_of="order_id",
                            names=("total_orders", "total_revenue", "avg_item_price"))
    out = top_n(grouped, [F.col("total_revenue").desc(), F.col("product_category_name").asc_nulls_last()], n)
    return typed(out, "product_category_name string, total_orders bigint, "
                      "total_revenue decimal(38,2), avg_item_price decimal(38,2)")


def payment_behaviour(spark: SparkSession, source: object) -> DataFrame:
    """Volume, revenue and installments per defined payment type, all statuses."""
    m = marketplace(spark, source)
    defined = m.payments.where(F.col("payment_type") != "not_defined")
    out = (defined.groupBy("payment_type")
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.sum("payment_value").alias("total_revenue"), F.count("payment_value").alias("_nv"),
                F.sum(F.col("payment_installments").cast("long")).alias("_inst"),
                F.count("payment_installments").alias("_ni"),
                F.max("payment_installments").alias("max_installments"))
           .withColumn("avg_payment_value", exact_mean(F.col("total_revenue"), F.col("_nv"), 2, scale=2))
           .withColumn("avg_installments", exact_mean(F.col("_inst"), F.col("_ni"), 1))
           .orderBy(F.col("total_revenue").desc(), F.col("payment_type").asc_nulls_last()))
    return typed(out, "payment_type string, total_transactions bigint, total_revenue decimal(38,2), "
                      "avg_payment_value decimal(38,2), avg_installments decimal(38,1), "
                      "max_installments int")


def monthly_revenue_trend(spark: SparkSession, source: object) -> DataFrame:
    """Monthly payment revenue of delivered orders and growth over the previous month with rows."""
    m = marketplace(spark, source)
    return monthly_trend_of(_paid_delivered_orders(m))


def monthly_trend_of(paid_orders: DataFrame) -> DataFrame:
    """Trend from one row per paid delivered order (``order_purchase_timestamp``, ``paid``)."""
    monthly = (paid_orders.groupBy(month_label("order_purchase_timestamp").alias("month"))
               .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("paid").alias("revenue")))
    return trend_from_monthly(monthly)


def trend_from_monthly(monthly: DataFrame) -> DataFrame:
    """Trend from one row per month (``month``, ``total_orders``, ``revenue``)."""
    out = period_growth(monthly, "month", "revenue", prev="prev_month_revenue",
                        growth="mom_growth_percent").orderBy("month")
    return typed(out, "month string, total_orders bigint, revenue decimal(38,2), "
                      "prev_month_revenue decimal(38,2), mom_growth_percent decimal(38,1)")
