"""Delivery: lateness by state, speed against review scores, earliness buckets, promised days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import mean_duration, exact_mean, percent, round_ratio, rounded_days_per_row
from marketlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros, month_label, sum_micros
from marketlens.operators.bands import band, duration_bands
from marketlens.operators.ranking import exact_percentiles, top_n
from marketlens.operators.summary import deadline_rate
from marketlens.plans.common import reviews_per_order
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import shared_folder

# Earliness buckets of the timeliness analysis: lower bounds in days early
# (rounded to 1 decimal) and the labels, first match wins.
EARLINESS_BOUNDS = (7, 1, -3)
EARLINESS_LABELS = (
    "1. Very early (7+ days)",
    "2. Early (1-6 days)",
    "3. On time (0 to -3 days)",
    "4. Late (3+ days late)",
)

PURCHASE = "order_purchase_timestamp"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def _delivered_with_date(m) -> DataFrame:
    return m.delivered_orders().where(F.col(DELIVERY).isNotNull())


def late_delivery_by_state(spark: SparkSession, source: object, n: int = 10) -> DataFrame:
    """The ``n`` customer states with the highest share of delivered orders
    arriving after the estimate (one second past it is late)."""
    m = marketplace(spark, source)
    orders = _delivered_with_date(m).select("customer_id", DELIVERY, ESTIMATE)
    joined = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    rates = deadline_rate(joined, ["customer_state"], DELIVERY, ESTIMATE,
                          names=("total_orders", "on_time", "late", "late_rate_percent"))
    out = top_n(rates, [F.col("late_rate_percent").desc(), F.col("customer_state").asc_nulls_last()], n)
    return typed(out, "customer_state string, total_orders bigint, on_time bigint, late bigint, "
                      "late_rate_percent decimal(38,2)")


def delivery_speed_by_review(spark: SparkSession, source: object) -> DataFrame:
    """Mean delivery days and days early per review score, delivered orders.

    Every review row of an order counts, so an order reviewed twice counts
    twice; days early skip orders without an estimate.
    """
    m = marketplace(spark, source)
    orders = _delivered_with_date(m).select(
        "order_id", elapsed_micros(PURCHASE, DELIVERY).alias("_took"),
        elapsed_micros(DELIVERY, ESTIMATE).alias("_early"))
    joined = orders.join(m.reviews.select("order_id", "review_score"), "order_id")
    out = (joined.groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                sum_micros(F.col("_took")).alias("_took_sum"), F.count("_took").alias("_took_n"),
                sum_micros(F.col("_early")).alias("_early_sum"), F.count("_early").alias("_early_n"))
           .withColumn("avg_delivery_days",
                       mean_duration(F.col("_took_sum"), F.col("_took_n"), MICROS_PER_DAY))
           .withColumn("no_of_days_arrived_earlier",
                       mean_duration(F.col("_early_sum"), F.col("_early_n"), MICROS_PER_DAY))
           .orderBy(F.col("review_score").desc_nulls_first()))
    return typed(out, "review_score int, total_orders bigint, avg_delivery_days decimal(38,1), "
                      "no_of_days_arrived_earlier decimal(38,1)")


def _timeliness_rows(m) -> DataFrame:
    """Delivered orders with delivery and estimate, their rounded durations and earliness bucket."""
    orders = duration_bands(_delivered_with_date(m).where(F.col(ESTIMATE).isNotNull()), DELIVERY, ESTIMATE, EARLINESS_BOUNDS, EARLINESS_LABELS,
                            days="days_early_or_late", label="delivery_category")
    return orders.select(
        "order_id", "customer_id", "order_status",
        rounded_days_per_row(elapsed_micros(PURCHASE, DELIVERY)).alias("actual_delivery_days"),
        rounded_days_per_row(elapsed_micros(PURCHASE, ESTIMATE)).alias("estimated_delivery_days"),
        "days_early_or_late", "delivery_category")


def delivery_timeliness_detail(spark: SparkSession, source: object) -> DataFrame:
    """Per order and review row: rounded durations, score and earliness bucket."""
    m = marketplace(spark, source)
    rows = _timeliness_rows(m).join(
        m.reviews.select("order_id", "review_score"), "order_id", "left")
    return typed(rows, "order_id bigint, customer_id bigint, order_status string, "
                       "actual_delivery_days decimal(38,1), estimated_delivery_days decimal(38,1), "
                       "days_early_or_late decimal(38,1), review_score int, delivery_category string")


def delivery_timeliness(spark: SparkSession, source: object) -> DataFrame:
    """Share, mean rounded duration and mean review score per earliness bucket.

    Orders are left-joined to every review row; reviews are counted per order
    first, so an order weighs ``max(review rows, 1)`` without multiplying rows.
    """
    m = marketplace(spark, source)
    rows = _timeliness_rows(m).join(reviews_per_order(m), "order_id", "left")
    weight = F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))
    grouped = (rows.groupBy("delivery_category")
               .agg(F.sum(weight).alias("total_orders"),
                    F.sum(F.col("actual_delivery_days") * weight).alias("_days"),
                    F.sum("score_sum").alias("_score"), F.sum("scored_rows").alias("_scored")))
    total = F.sum("total_orders").over(Window.partitionBy())  # over the few categories
    out = (grouped.withColumn("pct_of_orders", percent(F.col("total_orders"), total))
           .withColumn("avg_actual_days", exact_mean(F.col("_days"), F.col("total_orders"), 1, scale=1))
           .withColumn("avg_review_score", exact_mean(F.col("_score"), F.col("_scored"), 2))
           .orderBy("delivery_category"))
    return typed(out, "delivery_category string, total_orders bigint, pct_of_orders decimal(38,2), "
                      "avg_actual_days decimal(38,1), avg_review_score decimal(38,2)")


# Approval lag bands in hours (rounded to 1 decimal): upper bounds and labels.
APPROVAL_BOUNDS_H = (1, 24, 72)
APPROVAL_LABELS = ("under 1 hour", "under 1 day", "1 to 3 days", "3 days or more")


def approval_lag_bands(spark: SparkSession, source: object) -> DataFrame:
    """Orders per band of hours from purchase to payment approval, any status."""
    m = marketplace(spark, source)
    lag = rounded_days_per_row(elapsed_micros(PURCHASE, "order_approved_at"), 1, MICROS_PER_HOUR)
    rows = m.orders.where(F.col("order_approved_at").isNotNull()).select(lag.alias("lag_hours"))
    out = (rows.groupBy(band(F.col("lag_hours"), APPROVAL_BOUNDS_H, APPROVAL_LABELS).alias("lag_band"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("lag_hours").alias("_sum"))
           .withColumn("avg_lag_hours", exact_mean(F.col("_sum"), F.col("orders"), 1, scale=1)))
    return typed(out, "lag_band string, orders bigint, avg_lag_hours decimal(38,1)")


def delivery_time_percentiles_by_state(spark: SparkSession, source: object) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery days per customer state."""
    m = marketplace(spark, source)
    orders = _delivered_with_date(m).select("customer_id", elapsed_micros(PURCHASE, DELIVERY).alias("_us"))
    joined = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    pct = exact_percentiles(joined, ["customer_state"], "_us", [("_p50", 1, 2), ("_p90", 9, 10)], count="orders")
    out = (pct.withColumn("median_days", round_ratio(F.col("_p50"), F.lit(MICROS_PER_DAY), 2))
           .withColumn("p90_days", round_ratio(F.col("_p90"), F.lit(MICROS_PER_DAY), 2)))
    return typed(out, "customer_state string, orders bigint, median_days decimal(38,2), p90_days decimal(38,2)")


def estimate_accuracy_by_state(spark: SparkSession, source: object) -> DataFrame:
    """Promised, actual and margin delivery days per customer state."""
    m = marketplace(spark, source)
    orders = (_delivered_with_date(m).where(F.col(ESTIMATE).isNotNull())
              .select("customer_id", elapsed_micros(PURCHASE, ESTIMATE).alias("_p"),
                      elapsed_micros(PURCHASE, DELIVERY).alias("_a"), elapsed_micros(DELIVERY, ESTIMATE).alias("_m")))
    joined = orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
    grouped = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), *[sum_micros(F.col(c)).alias(f"{c}s") for c in ("_p", "_a", "_m")])
    days = F.col("orders").cast("decimal(20,0)") * MICROS_PER_DAY
    out = (grouped.withColumn("avg_promised_days", round_ratio(F.col("_ps"), days, 1))
           .withColumn("avg_actual_days", round_ratio(F.col("_as"), days, 1))
           .withColumn("avg_margin_days", round_ratio(F.col("_ms"), days, 1)))
    return typed(out, "customer_state string, orders bigint, avg_promised_days decimal(38,1), "
                      "avg_actual_days decimal(38,1), avg_margin_days decimal(38,1)")


def review_response_time(spark: SparkSession, source: object) -> DataFrame:
    """Hours from review creation to answer, per review score, every review row."""
    m = marketplace(spark, source)
    rows = m.reviews.select("review_score", elapsed_micros("review_creation_date", "review_answer_timestamp").alias("_w"))
    out = (rows.groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("reviews"), F.count("_w").alias("answered"),
                sum_micros(F.col("_w")).alias("_sum"), F.max("_w").alias("_max"))
           .withColumn("avg_answer_hours", mean_duration(F.col("_sum"), F.col("answered"), MICROS_PER_HOUR))
           .withColumn("max_answer_hours", round_ratio(F.col("_max"), F.lit(MICROS_PER_HOUR), 1)))
    return typed(out, "review_score int, reviews bigint, answered bigint, avg_answer_hours decimal(38,1), "
                      "max_answer_hours decimal(38,1)")


def late_delivery_causes(spark: SparkSession, source: object) -> DataFrame:
    """Late orders per customer state, by whether the seller had missed its handoff deadline or the carrier was slow."""
    m = marketplace(spark, source)
    late = _delivered_with_date(m).where(F.col(DELIVERY) > F.col(ESTIMATE)).select("order_id", "customer_id", "order_delivered_carrier_date")
    due = m.items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("due"))
    rows = late.join(due, "order_id", "left").join(m.customers.select("customer_id", "customer_state"), "customer_id")
    handed = F.col("order_delivered_carrier_date")
    out = (rows.groupBy("customer_state")
           .agg(F.count(F.lit(1)).alias("late_orders"), F.count_if(handed > F.col("due")).alias("seller_late"), F.count_if(handed <= F.col("due")).alias("carrier_late"))
           .withColumn("unknown", F.col("late_orders") - F.col("seller_late") - F.col("carrier_late"))
           .withColumn("seller_late_percent", percent(F.col("seller_late"), F.col("late_orders"))))
    return typed(out, "customer_state string, late_orders bigint, seller_late bigint, carrier_late bigint, unknown bigint, seller_late_percent decimal(38,2)")


def delivery_promise_calibration(spark: SparkSession, source: object, width: int = 7) -> DataFrame:
    """Share of delivered orders that arrived on time, by bands of promised days."""
    rows = _delivered_with_date(marketplace(spark, source)).where(F.col(ESTIMATE).isNotNull())
    promised, band_micros = elapsed_micros(PURCHASE, ESTIMATE), F.lit(width * MICROS_PER_DAY)
    start = F.call_function("div", promised - F.pmod(promised, band_micros), band_micros) * width
    out = (rows.groupBy(start.alias("promised_days_from"))
           .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col(DELIVERY) <= F.col(ESTIMATE)).alias("on_time"), sum_micros(elapsed_micros(PURCHASE, DELIVERY)).alias("_took"))
           .withColumn("on_time_percent", percent(F.col("on_time"), F.col("orders")))
           .withColumn("avg_actual_days", mean_duration(F.col("_took"), F.col("orders"), MICROS_PER_DAY)))
    return typed(out, "promised_days_from int, orders bigint, on_time bigint, on_time_percent decimal(38,2), avg_actual_days decimal(38,1)")


def delivery_promise_backtest(spark: SparkSession, source: object, target_percent: int = 90) -> DataFrame:
    """How delivery days learned from a state's earlier deliveries would have held in each month, beside the estimates given.

    Orders are first counted per state, month of purchase, month of delivery
    and whole days needed.  All later steps work on these counts, whose number
    depends on the calendar and not on the orders.
    """
    shared_folder(spark)
    m = marketplace(spark, source)
    took = elapsed_micros(PURCHASE, DELIVERY)
    days = F.greatest(F.call_function("div", took + F.lit(MICROS_PER_DAY - 1), F.lit(MICROS_PER_DAY)), F.lit(0))
    orders = _delivered_with_date(m).where(F.col(ESTIMATE).isNotNull()).select(
        "customer_id", month_label(PURCHASE).alias("month"), month_label(DELIVERY).alias("arrived"), days.alias("days"),
        (F.col(DELIVERY) <= F.col(ESTIMATE)).alias("kept"), elapsed_micros(PURCHASE, ESTIMATE).alias("promised"))
    counts = (orders.join(m.customers.select("customer_id", "customer_state"), "customer_id")
              .groupBy("customer_state", "month", "arrived", "days")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if("kept").alias("kept"), sum_micros(F.col("promised")).alias("promised"))
              .checkpoint())

    past = counts.groupBy(F.col("customer_state").alias("state"), "arrived", "days").agg(F.sum("orders").alias("n"))
    months = counts.select("customer_state", "month").distinct()
    earlier = (months.join(past, F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("arrived") < F.col("month")))
               .groupBy("customer_state", "month", "days").agg(F.sum("n").alias("n")))
    each = Window.partitionBy("customer_state", "month")
    within = F.sum("n").over(each.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    learned = (earlier.withColumn("within", within).withColumn("all", F.sum("n").over(each))
               .where(F.col("within") * 100 >= F.col("all") * target_percent)
               .groupBy(F.col("customer_state").alias("state"), F.col("month").alias("in_month")).agg(F.min("days").alias("learned_days")))

    judged = counts.join(learned, F.col("customer_state").eqNullSafe(F.col("state")) & (F.col("month") == F.col("in_month")))
    held = F.when(F.col("days") <= F.col("learned_days"), F.col("orders")).otherwise(0)
    saved = F.col("promised") - F.col("orders").cast("decimal(18,0)") * F.col("learned_days").cast("decimal(6,0)") * F.lit(MICROS_PER_DAY)
    out = (judged.groupBy("customer_state", "month", "learned_days")
           .agg(F.sum(held).alias("_held"), F.sum("kept").alias("_kept"), F.sum(saved.cast("decimal(38,0)")).alias("_saved"), F.sum("orders").alias("orders"))
           .withColumn("learned_on_time_percent", percent(F.col("_held"), F.col("orders")))
           .withColumn("given_on_time_percent", percent(F.col("_kept"), F.col("orders")))
           .withColumn("avg_days_saved", mean_duration(F.col("_saved"), F.col("orders"), MICROS_PER_DAY)))
    return typed(out, "customer_state string, month string, orders bigint, learned_days int, learned_on_time_percent decimal(38,2), "
                      "given_on_time_percent decimal(38,2), avg_days_saved decimal(38,1)")


# Divisible by every number of reviews up to 40, so the mean score of an order
# is a whole number of these parts.  More reviews round it to the nearest part.
SCORE_PARTS = 5_342_931_457_063_200


def review_score_adjusted_by_state(spark: SparkSession, source: object) -> DataFrame:
    """Mean review score per customer state, and what it would be if every delivered order had been reviewed.

    Late orders are reviewed more or less often than early ones.  The adjusted
    score therefore weighs the mean of each earliness class with all of the
    state's orders in the class.
    """
    m = marketplace(spark, source)
    score = round_ratio(F.col("score_sum").cast("decimal(20,0)") * F.lit(SCORE_PARTS), F.col("scored_rows"), 0)
    orders = (_timeliness_rows(m).select("order_id", "customer_id", "delivery_category").join(reviews_per_order(m), "order_id", "left")
              .join(m.customers.select("customer_id", "customer_state"), "customer_id"))
    classes = (orders.groupBy("customer_state", "delivery_category")
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("scored_rows") > 0, 1)).alias("scored"), F.sum(score).alias("total")))
    n, scored, total = (c.cast("decimal(38,0)") for c in (F.col("n"), F.nullif("scored", F.lit(0)), F.col("total")))
    expected = n * F.call_function("div", total, scored) + F.call_function("div", n * (total % scored), scored)
    sums = (classes.groupBy("customer_state")
            .agg(F.sum("n").alias("orders"), F.sum("scored").alias("reviewed_orders"), F.sum("total").alias("_total"),
                 F.sum(expected.cast("decimal(38,0)")).alias("_expected"), F.sum(F.when(F.col("scored") > 0, F.col("n"))).alias("_weight")))

    def mean(total: str, count: str) -> Column:
        # each of the four classes may have lost less than one part to whole division
        return round_ratio(F.col(total) + 4, F.col(count).cast("decimal(20,0)") * F.lit(SCORE_PARTS), 2)

    out = sums.withColumn("raw_score", mean("_total", "reviewed_orders")).withColumn("adjusted_score", mean("_expected", "_weight"))
    return typed(out, "customer_state string, orders bigint, reviewed_orders bigint, raw_score decimal(38,2), adjusted_score decimal(38,2)")
