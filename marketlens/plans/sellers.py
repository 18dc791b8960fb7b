"""Sellers: top sellers, the ranked scorecard and revenue tiers of all sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import mean_duration, exact_mean, percent, round_ratio
from marketlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros, sum_micros
from marketlens.operators.ranking import global_index, rank_tiers, top_n, top_n_per_group, top_ranked
from marketlens.plans.common import delivered_lines, reviews_per_order
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import shared_folder


def top_sellers(spark: SparkSession, source: object, n: int = 10) -> DataFrame:
    """Top ``n`` sellers by delivered item revenue in whole currency units.

    Lines are aggregated per seller before the seller attributes are joined,
    so a seller holding a large share of the lines is combined map-side and
    the join only sees one row per seller.
    """
    m = marketplace(spark, source)
    per_seller = (delivered_lines(m).groupBy("seller_id")
                  .agg(F.count_distinct("order_id").alias("total_orders"),
                       F.sum("price").alias("_revenue"), F.count("price").alias("_n")))
    sellers = m.sellers.select("seller_id", "seller_city", "seller_state")
    scored = (per_seller.join(sellers, "seller_id")
              .withColumn("total_revenue", F.round("_revenue", 0).cast("long"))
              .withColumn("avg_item_price", exact_mean(F.col("_revenue"), F.col("_n"), 2, scale=2)))
    out = top_n(scored, [F.col("total_revenue").desc(), F.col("seller_id").asc()], n)
    return typed(out, "seller_id bigint, seller_city string, seller_state string, "
                      "total_orders bigint, total_revenue bigint, avg_item_price decimal(38,2)")


def seller_metrics(m) -> DataFrame:
    """Per seller: distinct orders, revenue, mean price and mean review score,
    over delivered lines left-joined to every review row of their order.

    Instead of multiplying lines by reviews, reviews are counted per order
    first: a line weighs ``max(review rows, 1)`` in the sums and contributes
    its order's score sum and count to the review mean.  The result equals
    the row-level join.
    """
    reviews = reviews_per_order(m)
    lines = delivered_lines(m).join(reviews, "order_id", "left")
    weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    per_seller = (lines.groupBy("seller_id")
                  .agg(F.count_distinct("order_id").alias("total_orders"),
                       F.sum(F.col("price") * weight).alias("total_revenue"),
                       F.sum(weight).alias("_rows"),
                       F.sum("score_sum").alias("_score"), F.sum("scored_rows").alias("_scored")))
    return (per_seller
            .withColumn("avg_item_price", exact_mean(F.col("total_revenue"), F.col("_rows"), 2, scale=2))
            .withColumn("avg_review_score", exact_mean(F.col("_score"), F.col("_scored"), 2))
            .drop("_rows", "_score", "_scored"))


def seller_ranking(spark: SparkSession, source: object, n: int = 20, tiles: int = 4) -> DataFrame:
    """Seller scorecard with revenue rank, dense rank and quartile among all
    sellers; the first ``n`` by rank are kept."""
    m = marketplace(spark, source)
    sellers = m.sellers.select("seller_id", "seller_city", "seller_state")
    shared_folder(spark)
    metrics = seller_metrics(m).join(sellers, "seller_id").checkpoint()  # read for the first rows and for the count
    out = top_ranked(metrics, "total_revenue", "seller_id", n, tiles=tiles, rank="revenue_rank",
                     dense="revenue_dense_rank", tile="revenue_quartile")
    out = out.orderBy("revenue_rank", "seller_id")
    return typed(out, "seller_id bigint, seller_city string, seller_state string, total_orders bigint, "
                      "total_revenue decimal(38,2), avg_item_price decimal(38,2), "
                      "avg_review_score decimal(38,2), revenue_rank int, revenue_dense_rank int, "
                      "revenue_quartile int")


def seller_tiers_all(spark: SparkSession, source: object, tiles: int = 4) -> DataFrame:
    """Revenue rank, dense rank and quartile of every seller with delivered sales."""
    m = marketplace(spark, source)
    revenue = m.items.join(m.delivered_orders().select("order_id"), "order_id") \
        .groupBy("seller_id").agg(F.sum("price").alias("total_revenue"))
    out = rank_tiers(revenue, "total_revenue", "seller_id", tiles=tiles, rank="revenue_rank",
                     dense="revenue_dense_rank", tile="revenue_quartile")
    return typed(out, "seller_id bigint, total_revenue decimal(38,2), revenue_rank int, "
                      "revenue_dense_rank int, revenue_quartile int")


def top_sellers_per_state(spark: SparkSession, source: object, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue sellers of each seller state."""
    m = marketplace(spark, source)
    per_seller = (delivered_lines(m).groupBy("seller_id")
                  .agg(F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")))
    located = per_seller.join(m.sellers.select("seller_id", "seller_state"), "seller_id")
    out = top_n_per_group(located, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], n,
                          position="state_rank")
    return typed(out, "seller_state string, state_rank int, seller_id bigint, orders bigint, revenue decimal(38,2)")


def _seller_orders(m) -> DataFrame:
    """Distinct (seller_id, order_id) pairs of delivered item lines, with the order's dates."""
    return (delivered_lines(m)
            .groupBy("seller_id", "order_id")
            .agg(F.first("order_delivered_customer_date").alias("delivered"),
                 F.first("order_estimated_delivery_date").alias("estimate")))


def late_rate_by_seller(spark: SparkSession, source: object, min_orders: int = 30) -> DataFrame:
    """Late delivery rate per seller with at least ``min_orders`` delivered orders."""
    m = marketplace(spark, source)
    pairs = _seller_orders(m).where(F.col("delivered").isNotNull() & F.col("estimate").isNotNull())
    out = (pairs.groupBy("seller_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(F.col("delivered") > F.col("estimate")).alias("late"))
           .where(F.col("orders") >= min_orders)
           .withColumn("late_rate_percent", percent(F.col("late"), F.col("orders"))))
    return typed(out, "seller_id bigint, orders bigint, late bigint, late_rate_percent decimal(38,2)")


def shipping_deadline_by_seller(spark: SparkSession, source: object) -> DataFrame:
    """Per seller, lines handed to the carrier by the shipping deadline and lines that missed it."""
    m = marketplace(spark, source)
    orders = (m.orders.where(F.col("order_delivered_carrier_date").isNotNull())
              .select("order_id", "order_delivered_carrier_date"))
    lines = m.items.select("order_id", "seller_id", "shipping_limit_date").join(orders, "order_id")
    carrier, limit = F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    out = (lines.groupBy("seller_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.count_if(carrier <= limit).alias("met"),
                F.count_if(carrier > limit).alias("missed"))
           .withColumn("miss_rate_percent", percent(F.col("missed"), F.col("lines"))))
    return typed(out, "seller_id bigint, lines bigint, met bigint, missed bigint, miss_rate_percent decimal(38,2)")


def seller_review_scorecard(spark: SparkSession, source: object) -> DataFrame:
    """Per seller, the review score counted once per reviewed order.

    An order's score is the mean of its review rows (kept at 18 decimals);
    the seller's score is the mean over its orders, rounded once.
    """
    m = marketplace(spark, source)
    pairs = delivered_lines(m).select("seller_id", "order_id").distinct()
    scored = pairs.join(reviews_per_order(m), "order_id", "left").withColumn(
        "_score", F.col("score_sum").cast("decimal(20,0)") / F.col("scored_rows").cast("decimal(20,0)"))
    out = (scored.groupBy("seller_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.count("_score").alias("reviewed_orders"),
                F.sum("_score").alias("_sum"), F.count_if(F.col("_score") <= 2).alias("low_review_orders"))
           .withColumn("avg_review_score", F.round(F.col("_sum") / F.col("reviewed_orders"), 2)))
    return typed(out, "seller_id bigint, orders bigint, reviewed_orders bigint, avg_review_score decimal(38,2), "
                      "low_review_orders bigint")


def sellers_without_sales(spark: SparkSession, source: object) -> DataFrame:
    """Sellers with no item line in a delivered order; ``any_lines`` tells
    whether they have lines of other statuses or without an order header."""
    m = marketplace(spark, source)
    selling = m.items.join(m.delivered_orders().select("order_id"), "order_id").select("seller_id").distinct()
    listed = m.items.select("seller_id").distinct().withColumn("any_lines", F.lit(True))
    out = (m.sellers.join(selling, "seller_id", "left_anti").join(listed, "seller_id", "left")
           .withColumn("any_lines", F.coalesce("any_lines", F.lit(False))))
    return typed(out, "seller_id bigint, seller_city string, seller_state string, any_lines boolean")


def seller_revenue_concentration(spark: SparkSession, source: object) -> DataFrame:
    """Concentration of delivered item revenue among sellers: top-1 and top-10
    shares and the Gini coefficient.

    The Gini sum needs each seller's position in ascending revenue order; it
    comes from the distributed ``global_index`` (ties may take any order
    among themselves without changing the sum).
    """
    m = marketplace(spark, source)
    revenue = (m.items.join(m.delivered_orders().select("order_id"), "order_id")
               .groupBy("seller_id").agg(F.sum("price").alias("r")))
    indexed = global_index(revenue, [F.col("r").asc(), F.col("seller_id").asc()], "i")
    sums = indexed.agg(F.count(F.lit(1)).alias("sellers"), F.sum("r").alias("total"), F.max("r").alias("top1"),
                       F.sum(F.col("i").cast("decimal(20,0)") * F.col("r")).alias("weighted"))
    top10 = top_n(revenue, [F.col("r").desc(), F.col("seller_id").asc()], 10).select(F.sum("r")).scalar()
    n, total = F.col("sellers"), F.col("total")
    gini_num = F.lit(2) * F.col("weighted") - (n + 1).cast("decimal(20,0)") * total
    out = (sums.withColumn("top1_percent", percent(F.col("top1"), total, scale=2))
           .withColumn("top10_percent", percent(top10, total, scale=2))
           .withColumn("gini", round_ratio(gini_num, n.cast("decimal(20,0)") * total, 4, num_scale=2, den_scale=2)))
    return typed(out, "sellers bigint, top1_percent decimal(38,2), top10_percent decimal(38,2), gini decimal(38,4)")


def seller_customer_state_flow(spark: SparkSession, source: object) -> DataFrame:
    """Delivered item revenue and delivery days from each seller state to each customer state.

    Lines are first combined per (seller, customer) so each state join moves
    one row per pair rather than one per line.
    """
    m = marketplace(spark, source)
    took = elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date")
    pairs = (delivered_lines(m).withColumn("_took", took)
             .groupBy("seller_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"),
                  sum_micros(F.col("_took")).alias("_took_sum"), F.count("_took").alias("_took_n")))
    joined = (pairs.join(m.sellers.select("seller_id", "seller_state"), "seller_id")
              .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    out = (joined.groupBy("seller_state", "customer_state")
           .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                F.sum("_took_sum").alias("_s"), F.sum("_took_n").alias("_n"))
           .withColumn("avg_delivery_days", mean_duration(F.col("_s"), F.col("_n"), MICROS_PER_DAY)))
    return typed(out, "seller_state string, customer_state string, lines bigint, revenue decimal(38,2), "
                      "avg_delivery_days decimal(38,1)")


def review_reply_rate_by_seller(spark: SparkSession, source: object, hours: int = 48) -> DataFrame:
    """Share of each seller's reviews that were answered within two days."""
    m = marketplace(spark, source)
    waited = elapsed_micros("review_creation_date", "review_answer_timestamp")
    reviews = m.reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(waited <= hours * MICROS_PER_HOUR).alias("quick"))
    pairs = delivered_lines(m).select("seller_id", "order_id").distinct()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    out = (pairs.join(reviews, "order_id", "left").groupBy("seller_id").agg(total("n").alias("reviews"), total("quick").alias("answered_in_two_days"))
           .withColumn("reply_rate_percent", percent(F.col("answered_in_two_days"), F.col("reviews"))))
    return typed(out, "seller_id bigint, reviews bigint, answered_in_two_days bigint, reply_rate_percent decimal(38,2)")
