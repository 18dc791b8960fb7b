"""Held-out quality of the model queries, with labels recomputed in the test."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens.plans import models
from marketlens.sources.tables import marketplace
from reference import folder

CUT = "2018-06-01 00:00:00"


@pytest.fixture(scope="module")
def src():
    return folder("sf0.01")


def auc(df, score):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(df.withColumn("label", F.col("label").cast("double")))


def delivered(spark, src):
    return marketplace(spark, src).delivered_orders()


def test_review_score_model_auc(spark, src):
    m = marketplace(spark, src)
    labels = m.reviews.groupBy("order_id").agg(F.max(F.col("review_score") <= 2).cast("int").alias("label"))
    test_orders = delivered(spark, src).where(F.col("order_purchase_timestamp") >= F.lit(CUT).cast("timestamp_ntz"))
    want = test_orders.join(labels, "order_id").select("order_id", "label")
    got = models.review_score_model(spark, src)
    assert got.count() == want.count()
    assert auc(got.join(want, "order_id"), "low_score_probability") >= 0.65


def test_late_delivery_model_auc(spark, src):
    d = delivered(spark, src).where("order_delivered_customer_date is not null and "
                                    "order_estimated_delivery_date is not null")
    want = d.select("order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                    .cast("int").alias("label"))
    got = models.late_delivery_model(spark, src)
    assert auc(got.join(want, "order_id"), "late_probability") >= 0.65


def test_delivery_days_model_beats_median(spark, src):
    d = delivered(spark, src).where("order_delivered_customer_date is not null").select(
        "order_id", "order_purchase_timestamp",
        ((F.unix_micros(F.col("order_delivered_customer_date").cast("timestamp"))
          - F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))) / 86_400_000_000).alias("days"))
    cut = F.lit(CUT).cast("timestamp_ntz")
    median = d.where(F.col("order_purchase_timestamp") < cut).select(F.percentile("days", 0.5)).first()[0]
    got = models.delivery_days_model(spark, src).join(d, "order_id")
    row = got.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days"))).alias("mae"),
                  F.avg(F.abs(F.lit(median) - F.col("days"))).alias("base"), F.min("predicted_days").alias("lo")).first()
    assert row.lo >= 0
    assert row.mae <= 0.95 * row.base


def test_sentiment_model_auc(spark, src):
    got = models.review_sentiment_model(spark, src)
    labels = marketplace(spark, src).reviews.select("review_id", "order_id",
                                                    (F.col("review_score") >= 4).cast("int").alias("label"))
    joined = got.join(labels.dropDuplicates(["review_id", "order_id"]), ["review_id", "order_id"])
    assert auc(joined, "positive_probability") >= 0.80


def test_recommendations_skip_bought_products(spark, src):
    recs = models.product_recommendations(spark, src, k=5)
    m = marketplace(spark, src)
    bought = (m.items.join(m.orders, "order_id").join(m.customers, "customer_id")
              .select("customer_unique_id", "product_id").distinct())
    assert recs.join(bought, ["customer_unique_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_unique_id").count().agg(F.max("count")).first()[0] <= 5


def test_recommendations_fill_every_person(spark, src):
    """Everyone gets ``min(k, products - bought)`` new products, however much they bought."""
    k = 3
    recs = models.product_recommendations(spark, src, k=k, companions=2).cache()
    m = marketplace(spark, src)
    bought = (m.items.join(m.orders, "order_id").join(m.customers, "customer_id")
              .select("customer_unique_id", "product_id").distinct())
    products = bought.select("product_id").distinct().count()
    want = {r.customer_unique_id: min(k, products - r.c)
            for r in bought.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.customer_unique_id: r.c
           for r in recs.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {p: n for p, n in want.items() if n > 0}
    assert recs.join(bought, ["customer_unique_id", "product_id"]).count() == 0


def test_forecast_and_segments_shape(spark, src):
    assert models.monthly_revenue_forecast(spark, src).count() == 3
    seg = models.customer_segments_kmeans(spark, src)
    assert seg.select("segment").distinct().count() <= 4
    assert seg.count() == seg.select("customer_unique_id").distinct().count()


def test_repeat_buyers_predicted_for_new_persons_at_a_plausible_rate(spark, src):
    found = models.repeat_buyer_model(spark, src).collect()
    m = marketplace(spark, src)
    first = (m.orders.join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
             .groupBy("customer_unique_id").agg(F.min(models.PURCHASE).alias("at"), F.count(F.lit(1)).alias("n")))
    new = first.where(F.col("at") >= F.lit(models.CUTOFF).cast("timestamp_ntz")).select("customer_unique_id").collect()
    assert sorted(r[0] for r in found) == sorted(r[0] for r in new)
    share = first.select(F.avg((F.col("n") > 1).cast("double"))).first()[0]
    assert 0 < sum(r.repeat_probability for r in found) / len(found) < 2 * share
