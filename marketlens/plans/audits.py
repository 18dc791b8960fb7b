"""Data-quality audits: NULLs, coverage, repeats, orphan keys, contradictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent
from marketlens.functions.time import elapsed_micros
from marketlens.operators.bands import band
from marketlens.plans.output import typed
from marketlens.sources.tables import SCHEMAS, marketplace

AUDITED_TABLES = ("customers", "sellers", "products", "order_headers", "order_items", "payments",
                  "reviews", "order_updates", "category_names")

# Timestamp columns whose coverage is profiled, per table.
TIMESTAMP_COLUMNS = (
    ("order_headers", ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                       "order_delivered_customer_date", "order_estimated_delivery_date")),
    ("order_items", ("shipping_limit_date",)),
    ("reviews", ("review_creation_date", "review_answer_timestamp")),
    ("order_updates", ("status_at", "ingested_at")),
)

# Foreign keys: reference name, source table, key column, target table.
REFERENCES = (
    ("order_headers.customer_id", "order_headers", "customer_id", "customers"),
    ("order_items.order_id", "order_items", "order_id", "order_headers"),
    ("order_items.product_id", "order_items", "product_id", "products"),
    ("order_items.seller_id", "order_items", "seller_id", "sellers"),
    ("payments.order_id", "payments", "order_id", "order_headers"),
    ("reviews.order_id", "reviews", "order_id", "order_headers"),
    ("order_updates.order_id", "order_updates", "order_id", "order_headers"),
)

_UNION = DataFrame.unionByName


def null_profile_all_columns(spark: SparkSession, source: object) -> DataFrame:
    """NULL count and percentage of every column of every table, one pass per table."""
    m = marketplace(spark, source)
    parts = []
    for name in AUDITED_TABLES:
        df = m.raw(name)
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                        *[(F.count(F.lit(1)) - F.count(c)).alias(c) for c in cols])
        parts.append(counts.unpivot(["total_rows"], cols, "column_name", "null_rows")
                     .withColumn("table_name", F.lit(name)))
    out = reduce(_UNION, parts).withColumn("null_percent", percent(F.col("null_rows"), F.col("total_rows")))
    return typed(out, "table_name string, column_name string, total_rows bigint, null_rows bigint, "
                      "null_percent decimal(38,2)")


def time_coverage_by_table(spark: SparkSession, source: object) -> DataFrame:
    """Earliest, latest, distinct active days and NULLs of every timestamp column, one pass per table."""
    m = marketplace(spark, source)
    parts = []
    for name, cols in TIMESTAMP_COLUMNS:
        df = m.raw(name)
        aggs = []
        for c in cols:
            aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                     F.count_distinct(F.to_date(c)).alias(f"{c}__days"),
                     (F.count(F.lit(1)) - F.count(c)).alias(f"{c}__nulls")]
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         *[F.col(f"{c}__{part}").alias(label) for part, label in (
                             ("min", "min_value"), ("max", "max_value"), ("days", "active_days"), ("nulls", "null_rows"))])
                for c in cols]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return typed(reduce(_UNION, parts), "table_name string, column_name string, min_value timestamp_ntz, "
                                        "max_value timestamp_ntz, active_days bigint, null_rows bigint")


def duplicate_row_audit(spark: SparkSession, source: object) -> DataFrame:
    """Stored rows, distinct rows, repeated rows and repeated first-column keys per table."""
    m = marketplace(spark, source)
    parts = []
    for name in AUDITED_TABLES:
        df = m.raw(name)
        first = df.columns[0]
        rows = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
                .agg(F.sum("_c").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .withColumn("keys_repeated", F.lit(None).cast("long")))
        keys = (df.groupBy(first).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
                .agg(F.count(F.lit(1)).alias("keys_repeated"))
                .select(F.lit(None).cast("long").alias("total_rows"),
                        F.lit(None).cast("long").alias("distinct_rows"), "keys_repeated"))
        parts.append(rows.unionByName(keys).withColumn("table_name", F.lit(name)))
    out = (reduce(_UNION, parts).groupBy("table_name")
           .agg(F.coalesce(F.max("total_rows"), F.lit(0)).alias("total_rows"),
                F.coalesce(F.max("distinct_rows"), F.lit(0)).alias("distinct_rows"),
                F.coalesce(F.max("keys_repeated"), F.lit(0)).alias("keys_repeated"))
           .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))
    return typed(out, "table_name string, total_rows bigint, distinct_rows bigint, "
                      "repeated_rows bigint, keys_repeated bigint")


def orphan_key_audit(spark: SparkSession, source: object) -> DataFrame:
    """For each foreign key: stored rows with a key, rows and keys with no target row."""
    m = marketplace(spark, source)
    parts = []
    for ref, table, key, target in REFERENCES:
        keyed = m.raw(table).select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
        targets = m.raw(target).select(F.col(SCHEMAS[target].fields[0].name).alias("_k"))
        total = keyed.agg(F.count(F.lit(1)).alias("rows"))
        orphans = (keyed.join(targets, "_k", "left_anti")
                   .agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_k").alias("orphan_keys")))
        parts.append(total.select(F.lit(ref).alias("reference"), "rows",
                                  F.lit(None).cast("long").alias("orphan_rows"),
                                  F.lit(None).cast("long").alias("orphan_keys"))
                     .unionByName(orphans.select(F.lit(ref).alias("reference"),
                                                 F.lit(None).cast("long").alias("rows"),
                                                 "orphan_rows", "orphan_keys")))
    out = reduce(_UNION, parts).groupBy("reference").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("rows", "orphan_rows", "orphan_keys")])
    return typed(out, "reference string, rows bigint, orphan_rows bigint, orphan_keys bigint")


# Lifecycle checks: name and the condition an order fails.  A comparison with
# a NULL side is unknown and fails nothing.
def _lifecycle_checks():
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    c, d = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    e, s = F.col("order_estimated_delivery_date"), F.col("order_status")
    return (
        ("approved_before_purchase", a < p),
        ("carrier_before_approved", c < a),
        ("delivered_before_carrier", d < c),
        ("delivered_before_purchase", d < p),
        ("delivered_without_date", (s == "delivered") & d.isNull()),
        ("date_without_delivered", d.isNotNull() & (s != "delivered")),
        ("estimate_before_purchase", e < p),
    )


def lifecycle_anomaly_audit(spark: SparkSession, source: object) -> DataFrame:
    """Orders whose lifecycle times contradict each other or their status, per check.

    One pass over the orders computes every check; the order export holds
    one row per order once repeats are removed.
    """
    m = marketplace(spark, source)
    checks = _lifecycle_checks()
    aggs = []
    for name, cond in checks:
        aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}__n"),
                 F.min(F.when(cond, F.col("order_id"))).alias(f"{name}__ex")]
    rows = [F.struct(F.lit(n).alias("check_name"), F.col(f"{n}__n").alias("orders"),
                     F.col(f"{n}__ex").alias("example_order_id")) for n, _ in checks]
    stacked = m.orders.agg(*aggs).select(F.inline(F.array(*rows)))
    return typed(stacked, "check_name string, orders bigint, example_order_id bigint")


def product_attribute_audit(spark: SparkSession, source: object) -> DataFrame:
    """Products with missing or impossible catalogue attributes, per category."""
    m = marketplace(spark, source)
    w, ln, h, wd = (F.col(c) for c in ("product_weight_g", "product_length_cm", "product_height_cm",
                                        "product_width_cm"))
    photos = F.col("product_photos_qty")
    out = (m.products.groupBy("product_category_name")
           .agg(F.count(F.lit(1)).alias("products"),
                F.count_if(w.isNull() | ln.isNull() | h.isNull() | wd.isNull()).alias("missing_dimensions"),
                F.count_if(w == 0).alias("zero_weight"),
                F.count_if(photos.isNull() | (photos == 0)).alias("no_photos"),
                F.max(ln.cast("long") * h.cast("long") * wd.cast("long")).alias("max_volume_cm3")))
    return typed(out, "product_category_name string, products bigint, missing_dimensions bigint, "
                      "zero_weight bigint, no_photos bigint, max_volume_cm3 bigint")


def review_before_delivery_audit(spark: SparkSession, source: object) -> DataFrame:
    """Reviews created before delivery or before purchase, per score."""
    m = marketplace(spark, source)
    orders = m.orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")
    joined = m.reviews.select("order_id", "review_score", "review_creation_date").join(orders, "order_id")
    created = F.col("review_creation_date")
    out = (joined.groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("reviews"),
                F.count_if(created < F.col("order_delivered_customer_date")).alias("before_delivery"),
                F.count_if(created < F.col("order_purchase_timestamp")).alias("before_purchase"),
                F.count_if(F.col("order_delivered_customer_date").isNull()).alias("no_delivery")))
    return typed(out, "review_score int, reviews bigint, before_delivery bigint, before_purchase bigint, "
                      "no_delivery bigint")


# Arrival lag bands of the status feed: upper bounds in microseconds.
LAG_BOUNDS_MICROS = (0, 3_600_000_000, 86_400_000_000, 7 * 86_400_000_000)
LAG_LABELS = ("before effect", "under 1 hour", "under 1 day", "under 7 days", "7 days or more")


def late_update_audit(spark: SparkSession, source: object) -> DataFrame:
    """Status events per source and arrival-lag band, with the largest lag."""
    m = marketplace(spark, source)
    lag = elapsed_micros("status_at", "ingested_at")
    events = m.updates.select("source_system", lag.alias("_lag"))
    out = (events.withColumn("lag_band", band(F.col("_lag"), LAG_BOUNDS_MICROS, LAG_LABELS))
           .groupBy("source_system", "lag_band")
           .agg(F.count(F.lit(1)).alias("events"),
                F.call_function("div", F.max("_lag"), F.lit(1_000_000)).alias("max_lag_seconds")))
    return typed(out, "source_system string, lag_band string, events bigint, max_lag_seconds bigint")


def order_value_reconciliation(spark: SparkSession, source: object) -> DataFrame:
    """Orders whose payments differ from item prices plus freight, or lack one side.

    Lines and payments are summed per order before they are left-joined to the export.
    """
    m = marketplace(spark, source)
    billed = m.items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("billed"))
    paid = m.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    joined = (m.orders.select("order_id", "order_status").join(billed, "order_id", "left")
              .join(paid, "order_id", "left"))
    b, p = F.col("billed"), F.col("paid")
    out = (joined.where((b.isNull() != p.isNull()) | (b != p))
           .withColumn("difference", p - b))
    return typed(out, "order_id bigint, order_status string, billed decimal(38,2), paid decimal(38,2), "
                      "difference decimal(38,2)")
