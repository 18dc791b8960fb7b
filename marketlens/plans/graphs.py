"""Co-purchase graphs of products: connected components, importance and category filling."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.centrality import shared_group_rank
from marketlens.operators.graph import connected_components
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import shared_folder


def order_star_edges(m) -> DataFrame:
    """Edges linking each product of an order to the order's smallest product.

    This keeps every order's products connected with ``k - 1`` edges for
    ``k`` products, instead of the ``k (k - 1) / 2`` pairs of the order.
    """
    lines = m.items.select("order_id", "product_id")
    hub = lines.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    return (lines.join(hub, "order_id").where(F.col("product_id") != F.col("hub"))
            .select(F.col("product_id").alias("a"), F.col("hub").alias("b")).distinct())


def product_copurchase_components(spark: SparkSession, source: object) -> DataFrame:
    """Groups of products linked by being bought in the same order.

    ``component_id`` is the smallest product of the component and
    ``component_size`` its number of products; products bought only alone
    form components of one.
    """
    m = marketplace(spark, source)
    nodes = m.items.select(F.col("product_id").alias("node"))
    comp = connected_components(nodes, order_star_edges(m))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = (comp.join(sizes, "component")
           .select(F.col("node").alias("product_id"), F.col("component").alias("component_id"), "component_size"))
    return typed(out, "product_id bigint, component_id bigint, component_size bigint")


def product_copurchase_rank(spark: SparkSession, source: object) -> DataFrame:
    """How central each product is among products bought together, as a PageRank, and its number of partners.

    Links weigh as many orders as hold both products.  Only the exact count of
    distinct partners pairs the products of an order; it does so in a join
    that adaptive execution splits when one order is very large.
    """
    shared_folder(spark)
    lines = marketplace(spark, source).items.select("order_id", "product_id").distinct().checkpoint()
    partners = (lines.join(lines.select("order_id", F.col("product_id").alias("partner")), "order_id")
                .where(F.col("product_id") != F.col("partner")).select("product_id", "partner").distinct()
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("linked_products")))
    out = (shared_group_rank(lines, "order_id", "product_id").join(partners, "product_id", "left")
           .withColumn("linked_products", F.coalesce("linked_products", F.lit(0))))
    return typed(out, "product_id bigint, linked_products bigint, score double")


def category_fill_by_copurchase(spark: SparkSession, source: object) -> DataFrame:
    """Fill missing product categories from products bought in the same orders.

    In each round, every product still without a category takes the category
    seen most often among the other products of its orders (counted once per
    order and product; ties to the smaller name); filled products count as
    known in the next round.  Rounds repeat until nothing changes.  Orders
    are summarised per category first, so a large basket costs one row per
    category rather than one per pair of products.

    Returns every catalogue product with its final category,
    ``filled_round`` (0 when the catalogue had it, NULL if it stays unknown)
    and whether the catalogue had it missing.
    """
    m = marketplace(spark, source)
    shared_folder(spark)
    lines = m.items.select("order_id", "product_id").distinct().checkpoint()
    known = (m.products.select("product_id", "product_category_name")
             .withColumn("filled_round", F.when(F.col("product_category_name").isNotNull(), F.lit(0)))
             .checkpoint())
    for rnd in count(1):
        labelled = lines.join(known.where(F.col("product_category_name").isNotNull()), "product_id")
        per_order = (labelled.groupBy("order_id", "product_category_name")
                     .agg(F.count(F.lit(1)).alias("votes")))
        missing = known.where(F.col("product_category_name").isNull()).select("product_id")
        wanting = lines.join(missing, "product_id")
        tallies = (wanting.join(per_order, "order_id")
                   .groupBy("product_id", "product_category_name").agg(F.sum("votes").alias("votes")))
        best = tallies.withColumn("_k", F.row_number().over(
            Window.partitionBy("product_id").orderBy(F.col("votes").desc(), F.col("product_category_name").asc())))
        picks = best.where(F.col("_k") == 1).select("product_id", F.col("product_category_name").alias("_fill"))
        updated = (known.join(picks, "product_id", "left")
                   .select("product_id",
                           F.coalesce("product_category_name", "_fill").alias("product_category_name"),
                           F.when(F.col("filled_round").isNull() & F.col("_fill").isNotNull(), F.lit(rnd))
                           .otherwise(F.col("filled_round")).alias("filled_round"))
                   .checkpoint())
        grew = updated.where(F.col("filled_round") == rnd).limit(1).count()
        known = updated
        if grew == 0:
            break
    out = known.withColumn("was_missing", F.col("filled_round").isNull() | (F.col("filled_round") > 0))
    return typed(out, "product_id bigint, product_category_name string, filled_round int, was_missing boolean")
