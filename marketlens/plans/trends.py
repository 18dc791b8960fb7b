"""Activity over time: weekly and monthly growth per state, category and seller,
payment mixes, cancellations, daily volume, purchase hours and stage lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import mean_duration, percent, round_ratio
from marketlens.functions.time import MICROS_PER_HOUR, elapsed_micros, month_label, sum_micros
from marketlens.operators.profiling import share_of_total
from marketlens.operators.series import period_growth
from marketlens.plans.common import delivered_lines, payments_per_order
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace

PURCHASE = "order_purchase_timestamp"


def weekly_order_growth(spark: SparkSession, source: object) -> DataFrame:
    """Delivered orders and item revenue per Monday-based purchase week, with
    growth over the previous week that has orders."""
    m = marketplace(spark, source)
    per_order = m.items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    orders = m.delivered_orders().select("order_id", PURCHASE).join(per_order, "order_id")
    monday = F.date_sub(F.to_date(PURCHASE), (F.dayofweek(PURCHASE) + 5) % 7)
    weekly = (orders.groupBy(monday.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    out = period_growth(weekly, "week_start", "revenue", prev="prev_revenue").orderBy("week_start")
    return typed(out, "week_start date, orders bigint, revenue decimal(38,2), prev_revenue decimal(38,2), "
                      "growth_percent decimal(38,1)")


def revenue_by_state_month(spark: SparkSession, source: object) -> DataFrame:
    """Monthly delivered payment revenue per customer state with growth over
    the state's previous month with rows."""
    m = marketplace(spark, source)
    orders = m.delivered_orders().select("order_id", "customer_id", PURCHASE).join(payments_per_order(m), "order_id")
    joined = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    monthly = (joined.groupBy("customer_state", month_label(PURCHASE).alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("revenue")))
    out = period_growth(monthly, "month", "revenue", partition_by=["customer_state"], prev="prev_revenue")
    return typed(out, "customer_state string, month string, orders bigint, revenue decimal(38,2), "
                      "prev_revenue decimal(38,2), growth_percent decimal(38,1)")


def category_monthly_trend(spark: SparkSession, source: object) -> DataFrame:
    """Monthly delivered item revenue per category with growth over the
    category's previous month with rows."""
    m = marketplace(spark, source)
    lines = delivered_lines(m).join(m.products.select("product_id", "product_category_name"), "product_id")
    monthly = (lines.groupBy("product_category_name", month_label(PURCHASE).alias("month"))
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    out = period_growth(monthly, "month", "revenue", partition_by=["product_category_name"],
                        prev="prev_revenue")
    return typed(out, "product_category_name string, month string, lines bigint, revenue decimal(38,2), "
                      "prev_revenue decimal(38,2), growth_percent decimal(38,1)")


def seller_monthly_growth(spark: SparkSession, source: object) -> DataFrame:
    """Monthly delivered item revenue of every seller with growth over the
    seller's previous month with sales."""
    m = marketplace(spark, source)
    monthly = (delivered_lines(m).groupBy("seller_id", month_label(PURCHASE).alias("month"))
               .agg(F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")))
    out = period_growth(monthly, "month", "revenue", partition_by=["seller_id"], prev="prev_revenue")
    return typed(out, "seller_id bigint, month string, orders bigint, revenue decimal(38,2), "
                      "prev_revenue decimal(38,2), growth_percent decimal(38,1)")


def payment_mix_by_month(spark: SparkSession, source: object) -> DataFrame:
    """Each payment type's share of the month's payment value, all statuses."""
    m = marketplace(spark, source)
    joined = m.payments.join(m.orders.select("order_id", PURCHASE), "order_id")
    mix = (joined.groupBy(month_label(PURCHASE).alias("month"), "payment_type")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value")))
    month_total = F.sum("value").over(Window.partitionBy("month"))
    out = mix.withColumn("value_percent", percent(F.col("value"), month_total, scale=2))
    return typed(out, "month string, payment_type string, payments bigint, value decimal(38,2), "
                      "value_percent decimal(38,2)")


def cancellation_rate_by_month(spark: SparkSession, source: object) -> DataFrame:
    """Share of orders per purchase month that were canceled or unavailable."""
    m = marketplace(spark, source)
    out = (m.orders.groupBy(month_label(PURCHASE).alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("canceled"))
           .withColumn("cancel_rate_percent", percent(F.col("canceled"), F.col("orders"))))
    return typed(out, "month string, orders bigint, canceled bigint, cancel_rate_percent decimal(38,2)")


def split_payment_share(spark: SparkSession, source: object) -> DataFrame:
    """Monthly share of orders paid with several payment entries, and voucher value."""
    m = marketplace(spark, source)
    per_order = (m.payments.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("entries"),
                      F.sum(F.when(F.col("payment_type") == "voucher", F.col("payment_value"))).alias("voucher")))
    joined = m.orders.select("order_id", PURCHASE).join(per_order, "order_id")
    out = (joined.groupBy(month_label(PURCHASE).alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("entries") >= 2).alias("split_orders"),
                F.coalesce(F.sum("voucher"), F.lit(0)).alias("voucher_value"))
           .withColumn("split_percent", percent(F.col("split_orders"), F.col("orders"))))
    return typed(out, "month string, orders bigint, split_orders bigint, split_percent decimal(38,2), "
                      "voucher_value decimal(38,2)")


def daily_orders_rolling(spark: SparkSession, source: object) -> DataFrame:
    """Orders and payment value per calendar day, gaps filled, with a trailing
    seven-day mean of orders.

    The calendar is generated from the first and last purchase dates; the
    rolling window runs over one row per day, which stays small.
    """
    m = marketplace(spark, source)
    orders = m.orders.select("order_id", F.to_date(PURCHASE).alias("day"))
    daily = (orders.join(payments_per_order(m), "order_id", "left")
             .groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("value")))
    calendar = (orders.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
                .where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    filled = (calendar.join(daily, "day", "left")
              .select("day", F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("value", F.lit(0)).alias("value")))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    out = filled.withColumn("avg_orders_7d", round_ratio(F.sum("orders").over(w), F.count(F.lit(1)).over(w), 2))
    return typed(out.orderBy("day"), "day date, orders bigint, value decimal(38,2), avg_orders_7d decimal(38,2)")


def weekday_hour_orders(spark: SparkSession, source: object) -> DataFrame:
    """Orders by weekday (1 Monday .. 7 Sunday) and hour of purchase, with their share."""
    m = marketplace(spark, source)
    weekday = ((F.dayofweek(PURCHASE) + 5) % 7 + 1).alias("weekday")
    out = share_of_total(m.orders, [weekday, F.hour(PURCHASE).alias("hour")], count="orders",
                         share="share_percent")
    return typed(out, "weekday int, hour int, orders bigint, share_percent decimal(38,2)")


def order_stage_lags(spark: SparkSession, source: object) -> DataFrame:
    """Mean hours from purchase to approval, approval to carrier and carrier to
    delivery, per purchase month of delivered orders."""
    m = marketplace(spark, source)
    stages = m.delivered_orders().select(
        month_label(PURCHASE).alias("month"),
        elapsed_micros(PURCHASE, "order_approved_at").alias("_approve"),
        elapsed_micros("order_approved_at", "order_delivered_carrier_date").alias("_carrier"),
        elapsed_micros("order_delivered_carrier_date", "order_delivered_customer_date").alias("_transit"))
    aggs = [F.count(F.lit(1)).alias("orders")]
    for s in ("_approve", "_carrier", "_transit"):
        aggs += [sum_micros(F.col(s)).alias(f"{s}_sum"), F.count(s).alias(f"{s}_n")]
    grouped = stages.groupBy("month").agg(*aggs)
    for s, name in (("_approve", "approve_hours"), ("_carrier", "carrier_hours"), ("_transit", "transit_hours")):
        grouped = grouped.withColumn(name, mean_duration(F.col(f"{s}_sum"), F.col(f"{s}_n"), MICROS_PER_HOUR))
    return typed(grouped, "month string, orders bigint, approve_hours decimal(38,1), "
                          "carrier_hours decimal(38,1), transit_hours decimal(38,1)")


def late_rate_by_state_month(spark: SparkSession, source: object) -> DataFrame:
    """Monthly late-delivery rate per customer state."""
    m = marketplace(spark, source)
    d, e = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    orders = (m.delivered_orders().where(d.isNotNull() & e.isNotNull())
              .select("customer_id", PURCHASE, d.alias("d"), e.alias("e")))
    joined = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    out = (joined.groupBy("customer_state", month_label(PURCHASE).alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("d") > F.col("e")).alias("late"))
           .withColumn("late_rate_percent", percent(F.col("late"), F.col("orders"))))
    return typed(out, "customer_state string, month string, orders bigint, late bigint, "
                      "late_rate_percent decimal(38,2)")
