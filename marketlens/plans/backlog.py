"""Orders under way at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace


def open_orders_by_day(spark: SparkSession, source: object) -> DataFrame:
    """Orders awaiting delivery at the end of each day, those at the carrier and those past their estimate.

    An order opens on one day and closes on another, so it adds one to the
    first and takes one from the second; running sums over the days give the
    counts.  No order is repeated for the days that it stays open.
    """
    orders = marketplace(spark, source).orders
    day = lambda c: F.col(c).cast("date")
    bought, delivered = day("order_purchase_timestamp"), day("order_delivered_customer_date")
    counted = ~F.col("order_status").isin("canceled", "unavailable") & ((F.col("order_status") != "delivered") | delivered.isNotNull())

    def span(start: Column, place: int) -> list[Column]:
        """The first and last change that an interval makes to one of the three counts; none if it is empty."""
        change = lambda n: [F.lit(n if i == place else 0).alias(name) for i, name in enumerate(("o", "c", "e"))]
        real = start.isNotNull() & (delivered.isNull() | (start < delivered))
        return [F.struct(F.when(real, start).alias("day"), *change(1)), F.struct(F.when(real, delivered).alias("day"), *change(-1))]

    later = lambda c: F.when(day(c).isNotNull(), F.greatest(bought, day(c)))
    changes = [*span(bought, 0), *span(later("order_delivered_carrier_date"), 1), *span(later("order_estimated_delivery_date"), 2)]
    daily = (orders.where(counted).select(F.inline(F.array(*changes))).where("day is not null")
             .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("o", "c", "e")]))
    days = orders.agg(F.min(bought).alias("a"), F.max(bought).alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")  # one row per calendar day
    out = days.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(name) for c, name in (("o", "open_orders"), ("c", "with_carrier"), ("e", "overdue"))])
    return typed(out, "day date, open_orders bigint, with_carrier bigint, overdue bigint")
