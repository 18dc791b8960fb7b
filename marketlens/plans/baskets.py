"""Product categories that people buy together, and one after another."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.output import typed
from marketlens.sources.tables import Marketplace, marketplace
from marketlens.sources.workspace import shared_folder


def category_baskets(m: Marketplace) -> DataFrame:
    """``order_id`` and the distinct known categories of its item lines."""
    products = m.products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    return m.items.join(products, "product_id").groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("basket"))


def _share(least: int, rows: int) -> float:
    """A minimum share of ``rows`` that stands for exactly ``least`` of them, whatever the rounding."""
    return min(1.0, (least - 0.5) / max(rows, 1))


def category_basket_rules(spark: SparkSession, source: object, min_orders: int = 2) -> DataFrame:
    """Which categories come with which others in one order, in sets of any size that ``min_orders`` baskets hold.

    Frequent sets come from FP-growth, which spreads the baskets by category.
    A rule's counts are those of its sets, so nothing is counted again.
    """
    shared_folder(spark)
    baskets = category_baskets(marketplace(spark, source)).select("basket").checkpoint()
    total = baskets.count()
    sets = (FPGrowth(itemsCol="basket", minSupport=_share(min_orders, total)).fit(baskets).freqItemsets
            .where(F.col("freq") >= min_orders).select(F.array_sort("items").alias("items"), "freq").checkpoint())
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("orders"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    left = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_left"))
    right = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_right"))
    out = (rules.join(left, "antecedent").join(right, "consequent")
           .withColumn("support", F.col("orders") / F.lit(total)).withColumn("confidence", F.col("orders") / F.col("_left"))
           .withColumn("lift", F.col("confidence") / (F.col("_right") / F.lit(total))))
    return typed(out, "antecedent array<string>, consequent string, orders bigint, support double, confidence double, lift double")


def category_purchase_sequences(spark: SparkSession, source: object, min_people: int = 2) -> DataFrame:
    """Which categories people buy in later orders after which earlier ones, in patterns that ``min_people`` persons follow.

    A pattern has two steps at least, so only persons with two such orders
    are searched, by PrefixSpan.
    """
    m = marketplace(spark, source)
    shared_folder(spark)
    orders = (m.orders.select("order_id", "customer_id", "order_purchase_timestamp")
              .join(m.customers.select("customer_id", "customer_unique_id"), "customer_id").join(category_baskets(m), "order_id"))
    steps = F.array_sort(F.collect_list(F.struct("order_purchase_timestamp", "order_id", "basket")))
    people = orders.groupBy("customer_unique_id").agg(steps.alias("steps")).where(F.size("steps") > 1).select(F.col("steps.basket").alias("sequence")).checkpoint()
    miner = PrefixSpan(minSupport=_share(min_people, people.count()), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(people).where((F.size("sequence") > 1) & (F.col("freq") >= min_people))
    return typed(found.select(F.transform("sequence", lambda step: F.array_sort(step)).alias("pattern"), F.col("freq").alias("people")), "pattern array<array<string>>, people bigint")
