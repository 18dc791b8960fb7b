"""Loading: validate raw tables into clean and quarantined tables, and build
the order-line fact table partitioned by purchase month."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.time import month_label
from marketlens.plans.output import typed
from marketlens.sources.stored import read_stored
from marketlens.sources.tables import SCHEMAS, SchemaError, conform, marketplace
from marketlens.sources.workspace import run_folder
from marketlens.streaming.io import table_folder

LOADED_TABLES = ("customers", "sellers", "products", "order_headers", "order_items", "payments", "reviews",
                 "order_updates", "category_names")


def quarantine_rule(name: str) -> Column:
    """The first rule a row of table ``name`` breaks, or NULL when it breaks none."""
    first = F.col(SCHEMAS[name].fields[0].name)
    rule = F.when(first.isNull(), F.lit("null_key"))
    if name == "order_headers":
        p = F.col("order_purchase_timestamp")
        early = ((F.col("order_approved_at") < p) | (F.col("order_delivered_carrier_date") < p)
                 | (F.col("order_delivered_customer_date") < p))
        rule = rule.when(F.coalesce(early, F.lit(False)), "time_before_purchase")
    elif name == "order_items":
        rule = rule.when(F.coalesce((F.col("price") <= 0) | (F.col("freight_value") < 0), F.lit(False)), "bad_amount")
    elif name == "payments":
        bad = (F.col("payment_value") < 0) | (F.col("payment_installments") < 0)
        rule = rule.when(F.coalesce(bad, F.lit(False)), "negative_payment")
    elif name == "reviews":
        rule = rule.when(F.coalesce(~F.col("review_score").between(1, 5), F.lit(False)), "score_out_of_range")
    return rule


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, failing when a column is missing."""
    path = os.path.join(folder, f"{name}.parquet")
    df = spark.read.parquet(path)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in df.columns]
    if missing:
        raise SchemaError(f"{path} lacks columns {missing}")
    return conform(df, name)


def validate_table(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows of a table with their number of stored copies and the rule they break."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("rule", quarantine_rule(name))
            .withColumn("outcome", F.when(F.col("rule").isNull(), "accepted").otherwise("quarantined")))


def raw_load_validate(spark: SparkSession, source: object, target: str | None = None) -> DataFrame:
    """Validate the nine raw tables and write them as clean tables.

    Every table is read with its declared schema, identical repeats are
    collapsed to one row, and rows breaking a basic rule are quarantined
    with the rule's name.  Each table is written once to
    ``<target>/<table>/outcome=accepted|quarantined`` (with columns ``rule``
    and ``copies``); the per-table report is computed from what was written.
    """
    folder = table_folder(source) if not isinstance(source, dict) else None
    m = marketplace(spark, source)
    target = target or run_folder(spark, "raw_load")
    reports = []
    for name in LOADED_TABLES:
        df = read_declared(spark, folder, name) if folder else m.raw(name)
        out = os.path.join(target, name)
        validate_table(df, name).write.mode("overwrite").partitionBy("outcome").parquet(out)
        written = read_stored(spark, out, f"{df.schema.toDDL()}, copies long, rule string, outcome string")
        reports.append(written.agg(
            F.sum("copies").alias("rows_read"), F.count_if(F.col("outcome") == "accepted").alias("rows_accepted"),
            F.count_if(F.col("outcome") == "quarantined").alias("rows_quarantined"),
            F.sum(F.col("copies") - 1).alias("rows_duplicate")).select(F.lit(name).alias("table_name"), "*"))
    report = reduce(DataFrame.unionByName, reports).fillna(0)
    return typed(report, "table_name string, rows_read bigint, rows_accepted bigint, rows_quarantined bigint, "
                         "rows_duplicate bigint")


FACT_COLUMNS = ("order_id bigint, order_item_id int, product_id bigint, seller_id bigint, customer_id bigint, "
                "order_status string, order_purchase_timestamp timestamp_ntz, purchase_month string, "
                "customer_state string, seller_state string, product_category_name string, "
                "price decimal(18,2), freight_value decimal(18,2)")


def order_facts(m) -> DataFrame:
    """One wide row per distinct item line with a header: order, customer, seller and product attributes.

    Lines join their header on ``order_id``; the three attribute joins are left joins on the lines'
    keys, which adaptive execution turns into broadcasts when a side is
    small and splits when one seller or product holds many lines.
    """
    orders = m.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    facts = (m.items.join(orders, "order_id")
             .join(m.customers.select("customer_id", "customer_state"), "customer_id", "left")
             .join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .join(m.products.select("product_id", "product_category_name"), "product_id", "left")
             .withColumn("purchase_month", month_label("order_purchase_timestamp")))
    return typed(facts, FACT_COLUMNS)


def write_order_facts(facts: DataFrame, target: str) -> None:
    """Write facts partitioned by purchase month; months absent from ``facts`` are left as they are."""
    (facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("purchase_month").parquet(target))


def read_order_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table with its declared schema (the month stays text)."""
    return typed(spark.read.schema(StructType.fromDDL(FACT_COLUMNS)).parquet(target), FACT_COLUMNS)


def order_fact_build(spark: SparkSession, source: object, target: str | None = None) -> DataFrame:
    """Build the order-line fact table, write it by purchase month and read it back."""
    m = marketplace(spark, source)
    target = target or run_folder(spark, "order_facts")
    write_order_facts(order_facts(m), target)
    return read_order_facts(spark, target)
