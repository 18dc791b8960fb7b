"""Place names: spelling variants of cities and revenue by normalised city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import normalized_name
from marketlens.operators.ranking import top_n
from marketlens.plans.common import payments_per_order
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace


def city_name_variants(spark: SparkSession, source: object) -> DataFrame:
    """Spelling variants of customer and seller city names grouped per state
    under one normalised name, with the most frequent spelling.

    Rows are counted per raw spelling first, so the normalising UDF runs once
    per distinct spelling rather than once per row.
    """
    m = marketplace(spark, source)
    spellings = (m.customers.select(F.lit("customer").alias("role"), F.col("customer_state").alias("state"),
                                    F.col("customer_city").alias("city"))
                 .unionByName(m.sellers.select(F.lit("seller").alias("role"), F.col("seller_state").alias("state"),
                                               F.col("seller_city").alias("city")))
                 .groupBy("role", "state", "city").agg(F.count(F.lit(1)).alias("n")))
    folded = spellings.withColumn("normalized_city", normalized_name("city"))
    out = (folded.groupBy("role", "state", "normalized_city")
           .agg(F.sum("n").alias("rows"), F.count("city").alias("variants"),
                F.min_by("city", F.struct((-F.col("n")).alias("c"), F.col("city").alias("s"))).alias("top_spelling")))
    return typed(out, "role string, state string, normalized_city string, rows bigint, variants bigint, "
                      "top_spelling string")


def revenue_by_city(spark: SparkSession, source: object, n: int = 20) -> DataFrame:
    """Top ``n`` customer cities by delivered payment revenue, spelling variants merged."""
    m = marketplace(spark, source)
    orders = (m.delivered_orders().select("order_id", "customer_id").join(payments_per_order(m), "order_id")
              .join(m.customers.select("customer_id", "customer_state", "customer_city"), "customer_id"))
    per_spelling = (orders.groupBy("customer_state", "customer_city")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("revenue")))
    folded = per_spelling.withColumn("normalized_city", normalized_name("customer_city"))
    per_city = (folded.groupBy("customer_state", "normalized_city")
                .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    out = top_n(per_city, [F.col("revenue").desc(), F.col("customer_state").asc_nulls_last(),
                           F.col("normalized_city").asc_nulls_last()], n)
    return typed(out, "customer_state string, normalized_city string, orders bigint, revenue decimal(38,2)")
