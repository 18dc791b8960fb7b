"""Review text and review selection: comment statistics, frequent words,
latest review per order, stratified sample for reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean, percent
from marketlens.functions.text import has_text, words
from marketlens.functions.time import MICROS_PER_DAY, elapsed_micros
from marketlens.operators.asof import as_of_join
from marketlens.operators.ranking import top_n_per_group
from marketlens.plans.output import typed
from marketlens.sources.tables import SCHEMAS, marketplace

# Positions among identical review copies handed to one task at a time.
COPY_CHUNK = 100_000

REVIEW_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["reviews"].fields)


def review_text_stats(spark: SparkSession, source: object) -> DataFrame:
    """Presence and length (in code points) of review comments, per score."""
    m = marketplace(spark, source)
    msg = F.col("review_comment_message")
    present = has_text(msg)
    out = (m.reviews.groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(present).alias("with_message"),
                F.sum(F.when(present, F.length(msg))).alias("_len"),
                F.max(F.when(present, F.length(msg))).alias("max_length"))
           .withColumn("avg_length", exact_mean(F.col("_len"), F.col("with_message"), 1)))
    return typed(out, "review_score int, reviews bigint, with_message bigint, avg_length decimal(38,1), max_length int")


def review_word_counts(spark: SparkSession, source: object, n: int = 50) -> DataFrame:
    """The ``n`` most frequent comment words for low (1-2) and high (4-5) scores.

    Occurrences and containing reviews are counted in one aggregation over
    two explosions of each message's words (all of them, and the distinct
    ones), combined map-side.
    """
    m = marketplace(spark, source)
    score = F.col("review_score")
    group = F.when(score <= 2, "low").when(score >= 4, "high")
    texts = (m.reviews.where(F.col("review_comment_message").isNotNull())
             .select(group.alias("score_group"), words("review_comment_message").alias("w"))
             .where(F.col("score_group").isNotNull()))
    every = texts.select("score_group", F.explode("w").alias("word"), F.lit(1).alias("o"), F.lit(0).alias("r"))
    once = texts.select("score_group", F.explode(F.array_distinct("w")).alias("word"), F.lit(0).alias("o"),
                        F.lit(1).alias("r"))
    counted = (every.unionByName(once).groupBy("score_group", "word")
               .agg(F.sum("o").alias("occurrences"), F.sum("r").alias("reviews")))
    out = top_n_per_group(counted, ["score_group"], [F.col("occurrences").desc(), F.col("word").asc()], n)
    return typed(out, "score_group string, word string, occurrences bigint, reviews bigint")


def latest_review_per_order(spark: SparkSession, source: object) -> DataFrame:
    """One review per order: latest creation, then latest answer (NULL earliest),
    then largest review id, then smallest score."""
    m = marketplace(spark, source)
    answer = F.col("review_answer_timestamp")
    key = F.struct(F.col("review_creation_date"), answer.isNotNull(), answer, F.col("review_id"),
                   -F.col("review_score"))
    row = F.struct(*[F.col(f.name) for f in SCHEMAS["reviews"].fields])
    picked = m.reviews.groupBy("order_id").agg(F.max_by(row, key).alias("r")).select("r.*")
    return typed(picked, REVIEW_COLUMNS)


def review_stratified_sample(spark: SparkSession, source: object, fraction: float = 0.05,
                             seed: int = 7, keep_below: int = 20) -> DataFrame:
    """Reviews kept independently with probability ``fraction`` within each
    score; scores with fewer than ``keep_below`` rows are kept whole.

    The draw for a row is a hash of the seed, the row and its position among
    identical copies, so the same seed and input give the same sample on any
    partitioning, and copies are drawn independently.  Identical copies are
    first counted (combined map-side), then their positions are handed out in
    chunks of ``COPY_CHUNK`` spread over tasks, so a row repeated very many
    times is never numbered within one task.
    """
    m = marketplace(spark, source)
    cols = [f.name for f in SCHEMAS["reviews"].fields]
    reviews = m.reviews
    counted = reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    chunks = (counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / COPY_CHUNK))))
              .repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk"))))
    copies = chunks.withColumn("_copy", F.explode(F.sequence(
        (F.col("_chunk") * COPY_CHUNK + 1).cast("int"),
        F.least(F.col("_c"), (F.col("_chunk") + 1) * COPY_CHUNK).cast("int"))))
    drawn = copies.withColumn(
        "_u", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy")), F.lit(1 << 53))
        / F.lit(float(1 << 53)))
    sizes = reviews.groupBy(F.col("review_score").alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    kept = (drawn.join(sizes, F.col("review_score").eqNullSafe(F.col("_s")))
            .where((F.col("_n") < keep_below) | (F.col("_u") < fraction))
            .select(*cols))
    return typed(kept, REVIEW_COLUMNS)


def review_score_by_category(spark: SparkSession, source: object) -> DataFrame:
    """Mean review score and share of low scores per product category; a
    review counts once for each distinct category among its order's lines."""
    m = marketplace(spark, source)
    categories = (m.items.select("order_id", "product_id")
                  .join(m.products.select("product_id", "product_category_name"), "product_id")
                  .select("order_id", "product_category_name").distinct())
    pairs = m.reviews.select("order_id", "review_score").join(categories, "order_id")
    out = (pairs.groupBy("product_category_name")
           .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_s"),
                F.count("review_score").alias("_n"), F.count_if(F.col("review_score") <= 2).alias("_low"))
           .withColumn("avg_score", exact_mean(F.col("_s"), F.col("_n"), 2))
           .withColumn("low_score_percent", percent(F.col("_low"), F.col("reviews"))))
    return typed(out, "product_category_name string, reviews bigint, avg_score decimal(38,2), "
                      "low_score_percent decimal(38,2)")


def review_score_drivers(spark: SparkSession, source: object) -> DataFrame:
    """Correlation of the review score with delivery, value, freight and size of the delivered order.

    All five coefficients come from one pass over the reviews, as co-moments
    that are combined across tasks.
    """
    m = marketplace(spark, source)
    days = lambda start, end: elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))
    orders = m.delivered_orders().where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_early"))
    lines = m.items.groupBy("order_id").agg(F.sum("price").cast("double").alias("item_value"), F.sum("freight_value").cast("double").alias("freight_value"),
                                            F.count(F.lit(1)).cast("double").alias("item_lines"))
    rows = m.reviews.select("order_id", F.col("review_score").cast("double").alias("score")).join(orders.join(lines, "order_id", "left"), "order_id")
    facts = ("delivery_days", "days_early", "item_value", "freight_value", "item_lines")

    def row(fact: str) -> Column:
        score = F.when(F.col(fact).isNotNull(), F.col("score"))
        varied = (F.min(fact) < F.max(fact)) & (F.min(score) < F.max(score))
        return F.struct(F.lit(fact).alias("fact"), F.count(fact).alias("reviews"), F.when(varied, F.corr("score", fact)).alias("correlation")).alias(f"_{fact}")

    out = rows.agg(*map(row, facts)).select(F.inline(F.array(*[f"_{fact}" for fact in facts])))
    return typed(out, "fact string, reviews bigint, correlation double")


def review_score_by_order_status(spark: SparkSession, source: object) -> DataFrame:
    """Review scores by the status that the order had when the review was written, for orders in the status feed."""
    m = marketplace(spark, source)
    events = m.updates.select("order_id", "status_at", "ingested_at", "update_id", "order_status")
    rows = m.reviews.select("order_id", "review_creation_date", "review_score").join(events.select("order_id").distinct(), "order_id", "left_semi")
    found = as_of_join(rows, events, "order_id", "review_creation_date", ["status_at", "ingested_at", "update_id"], ["order_status"])
    out = (found.groupBy("order_status").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_sum"), F.count("review_score").alias("_n"), F.count_if(F.col("review_score") <= 2).alias("low_reviews"))
           .withColumn("avg_review_score", exact_mean(F.col("_sum"), F.col("_n"), 2)))
    return typed(out, "order_status string, reviews bigint, avg_review_score decimal(38,2), low_reviews bigint")
