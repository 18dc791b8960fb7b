"""Products, categories, baskets, freight and payment structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean, percent
from marketlens.operators.bands import band
from marketlens.operators.ranking import top_n, top_n_per_group
from marketlens.plans.common import delivered_lines
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import shared_folder

# Product weight bands in grams: upper bounds and labels; NULL weight is 'unknown'.
WEIGHT_BOUNDS_G = (500, 2000, 10000)
WEIGHT_LABELS = ("under 0.5 kg", "0.5 to 2 kg", "2 to 10 kg", "10 kg or more")

# Credit card payment value bands: upper bounds and labels.
VALUE_BOUNDS = (50, 100, 200, 500)
VALUE_LABELS = ("under 50", "50 to 100", "100 to 200", "200 to 500", "500 or more")


def category_share(spark: SparkSession, source: object) -> DataFrame:
    """Share of delivered item lines and item revenue per product category."""
    m = marketplace(spark, source)
    lines = delivered_lines(m).join(m.products.select("product_id", "product_category_name"), "product_id")
    grouped = (lines.groupBy("product_category_name")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    totals = grouped.agg(F.sum("lines").alias("l"), F.sum("revenue").alias("r"))
    out = (grouped.withColumn("line_percent", percent(F.col("lines"), totals.select("l").scalar()))
           .withColumn("revenue_percent", percent(F.col("revenue"), totals.select("r").scalar(), scale=2)))
    return typed(out, "product_category_name string, lines bigint, line_percent decimal(38,2), "
                      "revenue decimal(38,2), revenue_percent decimal(38,2)")


def top_products(spark: SparkSession, source: object, n: int = 20) -> DataFrame:
    """The ``n`` products with the highest delivered item revenue.

    Lines are summed per product before the catalogue join, so a best-selling
    product is combined map-side and joined as one row.
    """
    m = marketplace(spark, source)
    per_product = (delivered_lines(m).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("order_id").alias("orders"),
                        F.sum("price").alias("revenue")))
    best = top_n(per_product, [F.col("revenue").desc(), F.col("product_id").asc()], n)
    out = (best.join(m.products.select("product_id", "product_category_name"), "product_id", "left")
           .orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return typed(out, "product_id bigint, product_category_name string, units bigint, orders bigint, "
                      "revenue decimal(38,2)")


def top_categories_per_state(spark: SparkSession, source: object, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue product categories of each customer state."""
    m = marketplace(spark, source)
    lines = (delivered_lines(m)
             .join(m.products.select("product_id", "product_category_name"), "product_id")
             .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    grouped = (lines.groupBy("customer_state", "product_category_name")
               .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    out = top_n_per_group(grouped, ["customer_state"],
                          [F.col("revenue").desc(), F.col("product_category_name").asc_nulls_last()], n,
                          position="category_rank")
    return typed(out, "customer_state string, category_rank int, product_category_name string, "
                      "lines bigint, revenue decimal(38,2)")


def category_english_revenue(spark: SparkSession, source: object) -> DataFrame:
    """Delivered item revenue per English category name and department.

    Revenue is summed per Portuguese category first; the lookup table has a
    fixed, small size and is broadcast.
    """
    m = marketplace(spark, source)
    lines = delivered_lines(m).join(m.products.select("product_id", "product_category_name"), "product_id")
    per_category = (lines.groupBy("product_category_name")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))
    named = per_category.join(F.broadcast(m.category_names), "product_category_name", "left")
    english = F.when(F.col("product_category_name").isNotNull(),
                     F.coalesce("product_category_name_english", "product_category_name"))
    out = (named.groupBy(english.alias("category_en"), F.col("department"))
           .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    return typed(out, "category_en string, department string, lines bigint, revenue decimal(38,2)")


def freight_by_weight_band(spark: SparkSession, source: object) -> DataFrame:
    """Mean freight and freight share of price per product weight band, all statuses."""
    m = marketplace(spark, source)
    weights = m.products.select("product_id", "product_weight_g")
    lines = m.items.select("product_id", "price", "freight_value").join(weights, "product_id")
    out = (lines.groupBy(band(F.col("product_weight_g"), WEIGHT_BOUNDS_G, WEIGHT_LABELS,
                              null_label="unknown").alias("weight_band"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("_freight"),
                F.sum("price").alias("_price"))
           .withColumn("avg_freight", exact_mean(F.col("_freight"), F.col("lines"), 2, scale=2))
           .withColumn("freight_percent", percent(F.col("_freight"), F.col("_price"), scale=2)))
    return typed(out, "weight_band string, lines bigint, avg_freight decimal(38,2), freight_percent decimal(38,2)")


def freight_ratio_by_state(spark: SparkSession, source: object) -> DataFrame:
    """Freight relative to item price per customer state, delivered orders.

    Lines are summed per order before the customer join.
    """
    m = marketplace(spark, source)
    per_order = (m.items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"),
                      F.sum("freight_value").alias("freight")))
    orders = m.delivered_orders().select("order_id", "customer_id").join(per_order, "order_id")
    joined = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    out = (joined.groupBy("customer_state")
           .agg(F.sum("lines").alias("lines"), F.sum("price").alias("price"), F.sum("freight").alias("freight"))
           .withColumn("freight_percent", percent(F.col("freight"), F.col("price"), scale=2))
           .withColumn("avg_freight", exact_mean(F.col("freight"), F.col("lines"), 2, scale=2)))
    return typed(out, "customer_state string, lines bigint, price decimal(38,2), freight decimal(38,2), "
                      "freight_percent decimal(38,2), avg_freight decimal(38,2)")


def basket_size_distribution(spark: SparkSession, source: object) -> DataFrame:
    """Orders by number of item lines and distinct sellers, with mean order value.

    Lines are summed per order and seller, then per order, so no order's
    lines are ever gathered in one place.
    """
    m = marketplace(spark, source)
    per_seller = (m.items.groupBy("order_id", "seller_id")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("value")))
    baskets = (per_seller.groupBy("order_id")
               .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("sellers"), F.sum("value").alias("value")))
    out = (baskets.groupBy("lines", "sellers")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("_value"))
           .withColumn("avg_order_value", exact_mean(F.col("_value"), F.col("orders"), 2, scale=2)))
    return typed(out, "lines int, sellers int, orders bigint, avg_order_value decimal(38,2)")


def product_pair_counts(spark: SparkSession, source: object, n: int = 100) -> DataFrame:
    """The ``n`` product pairs bought together in the most orders, counted exactly.

    First only pairs with the best-selling product of each order are counted,
    one per line.  The ``n``-th best of these counts is a lower bound on the
    ``n``-th best true count, so a winning pair joins two products that were
    each bought in at least as many orders.  All orders, cut down to such
    products, are then paired by a self-join on ``order_id``, which adaptive
    execution splits across tasks when one order is very large.
    """
    shared_folder(spark)
    lines = marketplace(spark, source).items.select("order_id", "product_id").distinct()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    sized = lines.join(per_product, "product_id").checkpoint()
    pair, order = ["product_a", "product_b"], [F.col("orders_together").desc(), "product_a", "product_b"]

    best_seller = sized.groupBy("order_id").agg(F.max(F.struct("orders", "product_id")).getField("product_id").alias("best"))
    with_best = (sized.join(best_seller, "order_id").where(F.col("product_id") != F.col("best"))
                 .groupBy(F.least("product_id", "best").alias("product_a"), F.greatest("product_id", "best").alias("product_b"))
                 .agg(F.count(F.lit(1)).alias("orders_together")))
    cut = top_n(with_best, order, n).agg(F.count(F.lit(1)).alias("pairs"), F.min("orders_together").alias("least")).first()
    frequent = sized.where(F.col("orders") >= (cut["least"] if cut["pairs"] == n else 1))

    a, b = (frequent.select("order_id", F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    counted = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy(*pair)
               .agg(F.count(F.lit(1)).alias("orders_together"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b")))
    return typed(top_n(counted, order, n), "product_a bigint, product_b bigint, orders_together bigint, orders_a bigint, orders_b bigint")


def order_payment_rollup(spark: SparkSession, source: object) -> DataFrame:
    """One payment summary row per order: total, entries, main method, installments.

    The main method is the type of the entry with the smallest sequence
    number (ties: largest value, then type ascending with NULL last), taken
    as the minimum of a struct key so it combines map-side.
    """
    m = marketplace(spark, source)
    t = F.col("payment_type")
    key = F.struct(F.col("payment_sequential").alias("s"), (-F.col("payment_value")).alias("v"),
                   t.isNull().alias("n"), F.coalesce(t, F.lit("")).alias("t"), t.alias("type"))
    out = (m.payments.groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("entries"), F.sum("payment_value").alias("total_paid"),
                F.min(key).getField("type").alias("main_type"),
                F.max("payment_installments").alias("max_installments"),
                F.bool_or(F.coalesce(t == "voucher", F.lit(False))).alias("uses_voucher")))
    return typed(out, "order_id bigint, entries bigint, total_paid decimal(38,2), main_type string, "
                      "max_installments int, uses_voucher boolean")


def installments_by_price_band(spark: SparkSession, source: object) -> DataFrame:
    """Credit card installment use by payment value band."""
    m = marketplace(spark, source)
    cards = m.payments.where(F.col("payment_type") == "credit_card")
    inst = F.col("payment_installments")
    out = (cards.groupBy(band(F.col("payment_value"), VALUE_BOUNDS, VALUE_LABELS).alias("value_band"))
           .agg(F.count(F.lit(1)).alias("payments"), F.sum(inst.cast("long")).alias("_inst"),
                F.count(inst).alias("_ni"), F.count_if(inst <= 1).alias("_single"),
                F.max(inst).alias("max_installments"))
           .withColumn("avg_installments", exact_mean(F.col("_inst"), F.col("_ni"), 1))
           .withColumn("single_percent", percent(F.col("_single"), F.col("payments"))))
    return typed(out, "value_band string, payments bigint, avg_installments decimal(38,1), "
                      "single_percent decimal(38,2), max_installments int")
