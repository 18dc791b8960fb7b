"""Join and pre-aggregation steps shared by several analyses.

Tables are summed up per order before they are joined, so each later join
moves one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Marketplace


def payments_per_order(m: Marketplace) -> DataFrame:
    """order_id, paid (exact sum of payment_value), entries (payment rows)."""
    return (m.payments.groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("entries")))


def reviews_per_order(m: Marketplace) -> DataFrame:
    """order_id, review_rows, score_sum over every review row of the order."""
    return (m.reviews.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("review_rows"),
                 F.count("review_score").alias("scored_rows"),
                 F.sum("review_score").alias("score_sum")))


def delivered_lines(m: Marketplace) -> DataFrame:
    """Item lines of delivered orders, with the order's timestamps and customer."""
    orders = m.delivered_orders().select(
        "order_id", "customer_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    return m.items.join(orders, "order_id")
