"""Customers as persons: recency, frequency, spend, segments, repeat rate, cohorts, lifetime value.

A person is ``customer_unique_id``; every order carries its own account
(``customer_id``), so orders are joined to customers to find the person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent, round_ratio
from marketlens.functions.time import MICROS_PER_DAY, elapsed_micros, month_label
from marketlens.operators.ranking import global_index, ntile_of, top_n_per_group
from marketlens.plans.common import payments_per_order
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import shared_folder

PURCHASE = "order_purchase_timestamp"


def _person_orders(m, orders: DataFrame) -> DataFrame:
    """Orders with the ordering person; orders without a customers row drop out."""
    return orders.join(m.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")


def rfm_frame(m) -> DataFrame:
    """Per person with a delivered order: last purchase, recency in whole days
    before the latest purchase of the export, order count and payments."""
    reference = m.orders.select(F.max(PURCHASE)).scalar()
    orders = (m.delivered_orders().select("order_id", "customer_id", PURCHASE)
              .join(payments_per_order(m), "order_id", "left"))
    per_person = (_person_orders(m, orders).groupBy("customer_unique_id")
                  .agg(F.max(PURCHASE).alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
                       F.coalesce(F.sum("paid"), F.lit(0)).alias("monetary")))
    recency = F.call_function("div", elapsed_micros(F.col("last_purchase"), reference), F.lit(MICROS_PER_DAY))
    return per_person.withColumn("recency_days", recency.cast("int"))


def customer_rfm(spark: SparkSession, source: object) -> DataFrame:
    """Recency, frequency and monetary value per person from delivered orders."""
    m = marketplace(spark, source)
    return typed(rfm_frame(m), "customer_unique_id bigint, last_purchase timestamp_ntz, recency_days int, "
                               "frequency bigint, monetary decimal(38,2)")


def rfm_segments(spark: SparkSession, source: object, tiles: int = 5) -> DataFrame:
    """Quintile scores for recency, frequency and spend of every person, and the segment code.

    Each score is an n-tile over all persons, computed with the distributed
    ``global_index`` rather than a single-task window.
    """
    m = marketplace(spark, source)
    shared_folder(spark)
    rfm = rfm_frame(m).select("customer_unique_id", "recency_days", "frequency", "monetary").checkpoint()
    total = rfm.select(F.count(F.lit(1))).scalar()
    key = F.col("customer_unique_id").asc()
    scores = []
    for name, order in (("r_score", F.col("recency_days").desc()), ("f_score", F.col("frequency").asc()),
                        ("m_score", F.col("monetary").asc())):
        ranked = global_index(rfm, [order, key], "_i")
        scores.append(ranked.select("customer_unique_id", ntile_of(F.col("_i"), total, tiles).alias(name)))
    out = scores[0].join(scores[1], "customer_unique_id").join(scores[2], "customer_unique_id")
    out = out.withColumn("segment", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))
    return typed(out, "customer_unique_id bigint, r_score int, f_score int, m_score int, segment string")


def repeat_purchase_rate(spark: SparkSession, source: object) -> DataFrame:
    """Per customer state, the share of persons with two or more orders.

    A person's state is the state of their latest order (ties: largest
    order id), taken with a struct-keyed maximum that combines map-side.
    """
    m = marketplace(spark, source)
    orders = _person_orders(m, m.orders.select("order_id", "customer_id", PURCHASE))
    latest = F.struct(F.col(PURCHASE), F.col("order_id"), F.col("customer_state"))
    people = (orders.groupBy("customer_unique_id")
              .agg(F.max(latest).getField("customer_state").alias("customer_state"),
                   F.count(F.lit(1)).alias("orders")))
    out = (people.groupBy("customer_state")
           .agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("orders") >= 2).alias("repeat_people"))
           .withColumn("repeat_percent", percent(F.col("repeat_people"), F.col("people"))))
    return typed(out, "customer_state string, people bigint, repeat_people bigint, repeat_percent decimal(38,2)")


def cohort_retention(spark: SparkSession, source: object) -> DataFrame:
    """Persons by month of first order, counted again in each later month they ordered."""
    m = marketplace(spark, source)
    orders = _person_orders(m, m.orders.select("customer_id", PURCHASE))
    active = orders.select("customer_unique_id", F.trunc(PURCHASE, "month").alias("month")).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    offsets = active.join(first, "customer_unique_id").withColumn(
        "month_offset", (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort"))
    grouped = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_people"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_people"))).over(Window.partitionBy("cohort"))
    out = (grouped.withColumn("cohort_size", size)
           .withColumn("retention_percent", percent(F.col("active_people"), F.col("cohort_size")))
           .withColumn("cohort_month", F.date_format("cohort", "yyyy-MM")))
    return typed(out, "cohort_month string, month_offset int, cohort_size bigint, active_people bigint, "
                      "retention_percent decimal(38,2)")


def customer_lifetime_value(spark: SparkSession, source: object) -> DataFrame:
    """Lifetime payments, orders and mean days between orders per person, non-canceled orders."""
    m = marketplace(spark, source)
    kept = m.orders.where(~F.col("order_status").isin("canceled", "unavailable"))
    orders = kept.select("order_id", "customer_id", PURCHASE).join(payments_per_order(m), "order_id", "left")
    per_person = (_person_orders(m, orders).groupBy("customer_unique_id")
                  .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("paid"), F.lit(0)).alias("total_paid"),
                       F.min(PURCHASE).alias("first_purchase"), F.max(PURCHASE).alias("last_purchase")))
    span = elapsed_micros(F.col("first_purchase"), F.col("last_purchase"))
    out = per_person.withColumn(
        "avg_days_between", round_ratio(span, F.nullif(F.col("orders") - 1, F.lit(0)) * MICROS_PER_DAY, 1))
    return typed(out, "customer_unique_id bigint, orders bigint, total_paid decimal(38,2), "
                      "first_purchase timestamp_ntz, last_purchase timestamp_ntz, avg_days_between decimal(38,1)")


def _placed(m) -> DataFrame:
    """Orders of any status with the person who placed them."""
    return (m.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(m.customers.select("customer_id", "customer_unique_id"), "customer_id"))


def time_to_second_order(spark: SparkSession, source: object) -> DataFrame:
    """Share of people still without a second order by days since their first (Kaplan-Meier).

    A person with one order so far has waited until the latest purchase of
    all; their wait counts for as long as it is known.  Only the first two
    orders of a person leave the task that reads them.
    """
    placed = _placed(marketplace(spark, source)).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    bought = F.col("order_purchase_timestamp")
    people = (top_n_per_group(placed, ["customer_unique_id"], ["order_purchase_timestamp", "order_id"], 2)
              .groupBy("customer_unique_id").agg(F.min(bought).alias("first"), F.max(bought).alias("second"), F.count(F.lit(1)).alias("n")))
    end = F.when(F.col("n") > 1, F.col("second")).otherwise(placed.select(F.max(bought)).scalar())
    waits = (people.select(F.call_function("div", elapsed_micros(F.col("first"), end), F.lit(MICROS_PER_DAY)).alias("days"), (F.col("n") > 1).alias("back"))
             .groupBy("days").agg(F.count_if("back").alias("returned"), F.count(F.lit(1)).alias("ended")))
    # one row per number of days from here on
    at_risk = waits.withColumn("at_risk", F.sum("ended").over(Window.orderBy(F.col("days").desc()))).where("returned > 0")
    out = at_risk.withColumn("not_returned_share", F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days")))
    return typed(out, "days int, at_risk bigint, returned bigint, not_returned_share double")


def new_vs_returning_revenue(spark: SparkSession, source: object) -> DataFrame:
    """Each month's delivered revenue from people's first orders and from later ones."""
    m = marketplace(spark, source)
    placed = _placed(m)
    first = placed.groupBy("customer_unique_id").agg(F.min(F.struct("order_purchase_timestamp", "order_id")).alias("f")).select(F.col("f.order_id").alias("order_id"), F.lit(True).alias("new"))
    rows = placed.where("order_status = 'delivered'").join(payments_per_order(m), "order_id").join(first, "order_id", "left")
    new = F.coalesce("new", F.lit(False))
    none = F.lit(0).cast("decimal(18,2)")
    paid = lambda which: F.coalesce(F.sum(F.when(which, F.col("paid"))), none)
    out = (rows.groupBy(month_label("order_purchase_timestamp").alias("month"))
           .agg(F.count_if(new).alias("new_orders"), F.count_if(~new).alias("returning_orders"), paid(new).alias("new_revenue"), paid(~new).alias("returning_revenue"))
           .withColumn("returning_percent", percent(F.col("returning_revenue"), F.col("new_revenue") + F.col("returning_revenue"), scale=2)))
    return typed(out, "month string, new_orders bigint, returning_orders bigint, new_revenue decimal(38,2), returning_revenue decimal(38,2), returning_percent decimal(38,2)")
