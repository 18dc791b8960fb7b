"""Predictive models on Spark ML: review scores, lateness, delivery time,
comment sentiment, repeat buyers, recommendations, revenue forecast and
customer segments.

Training rows are orders purchased (or reviews created) before the cut-off,
test rows the rest; every model returns predictions for the test rows only.
Features are computed with DataFrame joins and aggregations per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, RegexTokenizer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import plain_latin
from marketlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros, month_label
from marketlens.operators.ranking import global_index, top_n_per_group
from marketlens.plans.common import payments_per_order, reviews_per_order
from marketlens.plans.customers import rfm_frame
from marketlens.plans.output import typed
from marketlens.sources.tables import marketplace
from marketlens.sources.workspace import run_folder, shared_folder

CUTOFF = dt.datetime(2018, 6, 1)
PURCHASE = "order_purchase_timestamp"

# Days after the first order within which another one makes a repeat buyer.
REPEAT_DAYS = 180

# Products most often ordered together with a bought one that are considered for recommendation.
COMPANIONS = 20

# A person's best companions, with their scores.
LINKED = "array<struct<item: int, product_id: bigint, score: double>>"

# Orders per partition of the stored feature rows: at most, and at least while some cores have none.
MOST_ORDERS, FEWEST_ORDERS = 50_000, 5_000


def _days(start: str, end: str) -> F.Column:
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def purchase_features(m) -> DataFrame:
    """Per order, facts known at purchase: calendar, promised days, basket,
    prices, freight, weight, customer and main seller state, main category.

    Orders without item lines keep their row, with an empty basket."""
    products = m.products.select("product_id", "product_category_name", "product_weight_g")
    lines = m.items.join(products, "product_id", "left").join(m.sellers.select("seller_id", "seller_state"),
                                                             "seller_id", "left")
    main = F.struct(F.col("price"), F.col("order_item_id"), F.col("seller_state"), F.col("product_category_name"))
    basket = (lines.groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("seller_id").alias("sellers"),
                   F.sum("price").cast("double").alias("price"), F.sum("freight_value").cast("double").alias("freight"),
                   F.sum(F.coalesce("product_weight_g", F.lit(0))).cast("double").alias("weight"),
                   F.max(main).alias("_main"))
              .select("order_id", "lines", "sellers", "price", "freight", "weight",
                      F.col("_main.seller_state").alias("seller_state"),
                      F.col("_main.product_category_name").alias("category")))
    orders = m.orders.select("order_id", "customer_id", "order_status", PURCHASE, "order_approved_at",
                             "order_delivered_carrier_date", "order_delivered_customer_date",
                             "order_estimated_delivery_date")
    return (orders.join(basket, "order_id", "left")
            .join(m.customers.select("customer_id", "customer_state"), "customer_id", "left")
            .withColumn("customer_state", F.coalesce("customer_state", F.lit("?")))
            .withColumn("seller_state", F.coalesce("seller_state", F.lit("?")))
            .withColumn("category", F.coalesce("category", F.lit("?")))
            .withColumn("promised_days", _days(PURCHASE, "order_estimated_delivery_date"))
            .withColumn("month_of_year", F.month(PURCHASE).cast("double"))
            .withColumn("weekday", F.dayofweek(PURCHASE).cast("double"))
            .withColumn("hour", F.hour(PURCHASE).cast("double"))
            .withColumn("same_state", (F.col("customer_state") == F.col("seller_state")).cast("double"))
            .withColumn("freight_share", F.col("freight") / F.greatest(F.col("price"), F.lit(0.01))))


PURCHASE_NUMERIC = ("promised_days", "month_of_year", "weekday", "hour", "lines", "sellers", "price", "freight",
                    "weight", "same_state", "freight_share")
PURCHASE_CATEGORICAL = ("customer_state", "seller_state", "category")


def _encoded(numeric, categorical) -> list:
    indexed, encoded = [f"{c}_ix" for c in categorical], [f"{c}_oh" for c in categorical]
    stages = [StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded,
                                  outputCol="features", handleInvalid="keep"))
    return stages


def _stored(rows: DataFrame) -> DataFrame:
    """Feature rows computed once; fitting and predicting read them many times."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _stored_orders(m, rows: DataFrame) -> DataFrame:
    """Feature rows of orders, computed once and stored in partitions of at most about ``MOST_ORDERS``.

    Fitting holds each row as a vector many times its stored size, and a task
    reads a whole partition of them, so partitions are made by rows and their
    number grows with the orders.
    """
    orders = m.raw("order_headers").count()
    parts = max(min(rows.sparkSession.sparkContext.defaultParallelism, orders // FEWEST_ORDERS), orders // MOST_ORDERS + 1)
    return _stored(rows.repartition(parts, "order_id"))


def _split(df: DataFrame, ts: str = PURCHASE) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(CUTOFF).cast("timestamp_ntz")
    return df.where(F.col(ts) < cut), df.where(F.col(ts) >= cut)


def _positive() -> F.Column:
    return vector_to_array("probability")[1]


def review_score_model(spark: SparkSession, source: object) -> DataFrame:
    """Probability that a delivered, reviewed order gets a low review (score 2 or less).

    Features: delivery time, lateness and margin against the estimate,
    approval and carrier lags, basket, prices, freight, payments, states and
    category.
    """
    m = marketplace(spark, source)
    reviews = (m.reviews.groupBy("order_id")
               .agg(F.max((F.col("review_score") <= 2).cast("double")).alias("label")))
    pays = payments_per_order(m).join(
        m.payments.groupBy("order_id").agg(F.max("payment_installments").cast("double").alias("installments")),
        "order_id")
    rows = (purchase_features(m).where(F.col("order_status") == "delivered")
            .join(reviews, "order_id").join(pays, "order_id", "left")
            .withColumn("delivery_days", _days(PURCHASE, "order_delivered_customer_date"))
            .withColumn("margin_days", _days("order_delivered_customer_date", "order_estimated_delivery_date"))
            .withColumn("late", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                        .cast("double"))
            .withColumn("undelivered", F.col("order_delivered_customer_date").isNull().cast("double"))
            .withColumn("approve_hours", elapsed_micros(PURCHASE, "order_approved_at") / float(MICROS_PER_HOUR))
            .withColumn("carrier_days", _days(PURCHASE, "order_delivered_carrier_date"))
            .withColumn("paid", F.col("paid").cast("double"))
            .withColumn("entries", F.col("entries").cast("double")))
    numeric = PURCHASE_NUMERIC + ("delivery_days", "margin_days", "late", "undelivered", "approve_hours",
                                  "carrier_days", "paid", "entries", "installments")
    rows = _stored_orders(m, rows.fillna(0.0, subset=list(numeric)))
    train, test = _split(rows)
    model = Pipeline(stages=_encoded(numeric, PURCHASE_CATEGORICAL) + [
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=3)]).fit(train)
    out = model.transform(test).select("order_id", _positive().alias("low_score_probability"))
    return typed(out, "order_id bigint, low_score_probability double")


def late_delivery_model(spark: SparkSession, source: object) -> DataFrame:
    """Probability, from facts known at purchase, that a delivered order arrives after its estimate."""
    m = marketplace(spark, source)
    rows = (purchase_features(m)
            .where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_estimated_delivery_date").isNotNull())
            .withColumn("label", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                        .cast("double"))
            .fillna(0.0, subset=list(PURCHASE_NUMERIC)))
    train, test = _split(_stored_orders(m, rows))
    model = Pipeline(stages=_encoded(PURCHASE_NUMERIC, PURCHASE_CATEGORICAL) + [
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=5)]).fit(train)
    out = model.transform(test).select("order_id", _positive().alias("late_probability"))
    return typed(out, "order_id bigint, late_probability double")


def delivery_days_model(spark: SparkSession, source: object) -> DataFrame:
    """Predicted days from purchase to delivery, from facts known at purchase."""
    m = marketplace(spark, source)
    rows = (purchase_features(m)
            .where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
            .withColumn("label", _days(PURCHASE, "order_delivered_customer_date"))
            .fillna(0.0, subset=list(PURCHASE_NUMERIC)))
    train, test = _split(_stored_orders(m, rows))
    model = Pipeline(stages=_encoded(PURCHASE_NUMERIC, PURCHASE_CATEGORICAL) + [
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=7,
                     lossType="absolute")]).fit(train)
    out = model.transform(test).select("order_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))
    return typed(out, "order_id bigint, predicted_days double")


def review_sentiment_model(spark: SparkSession, source: object) -> DataFrame:
    """Probability that a review comment is positive (score 4-5 rather than 1-2), from its text alone.

    Text is lower-cased and stripped of accents, split into words and
    hashed into TF-IDF features for a logistic regression.
    """
    m = marketplace(spark, source)
    msg = F.col("review_comment_message")
    rows = (m.reviews.where(msg.isNotNull() & (F.length(F.trim(msg)) > 0) & (F.col("review_score") != 3))
            .select("review_id", "order_id", "review_creation_date", plain_latin(msg).alias("text"),
                    (F.col("review_score") >= 4).cast("double").alias("label")))
    train, test = _split(rows, "review_creation_date")
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05)]).fit(train)
    out = model.transform(test).select("review_id", "order_id", _positive().alias("positive_probability"))
    return typed(out, "review_id bigint, order_id bigint, positive_probability double")


def repeat_buyer_model(spark: SparkSession, source: object) -> DataFrame:
    """Probability that a person orders again within ``REPEAT_DAYS``, from facts of their first order.

    Persons whose time to return ended before the cut-off train the model, so
    every label was known by then; persons whose first order is at or after the cut-off
    get predictions.  Features: the first order's basket, prices,
    payments, delivery, review and states.
    """
    m = marketplace(spark, source)
    people = m.orders.join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
    first = (people.groupBy("customer_unique_id").agg(F.min(F.struct(F.col(PURCHASE), F.col("order_id"))).alias("_f"))
             .select("customer_unique_id", F.col("_f.order_id").alias("first_id"), F.col(f"_f.{PURCHASE}").alias("first_at")))
    again = (F.col("order_id") != F.col("first_id")) & (F.col(PURCHASE) < F.col("first_at") + F.expr(f"interval {REPEAT_DAYS} days"))
    per_person = (people.join(first, "customer_unique_id").groupBy("customer_unique_id", F.col("first_id"))
                  .agg(F.max(again.cast("double")).alias("label")).withColumnRenamed("first_id", "order_id"))
    reviews = reviews_per_order(m).select("order_id", (F.col("score_sum") / F.col("scored_rows")).alias("score"))
    rows = (per_person.join(purchase_features(m), "order_id")
            .join(payments_per_order(m), "order_id", "left").join(reviews, "order_id", "left")
            .withColumn("paid", F.col("paid").cast("double"))
            .withColumn("delivery_days", _days(PURCHASE, "order_delivered_customer_date"))
            .withColumn("reviewed", F.col("score").isNotNull().cast("double")))
    numeric = PURCHASE_NUMERIC + ("paid", "delivery_days", "score", "reviewed")
    train, test = _split(_stored_orders(m, rows.fillna(0.0, subset=list(numeric))))
    train = train.where(F.col(PURCHASE) < F.lit(CUTOFF - dt.timedelta(days=REPEAT_DAYS)).cast("timestamp_ntz"))
    model = Pipeline(stages=_encoded(numeric, PURCHASE_CATEGORICAL) + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]).fit(train)
    out = model.transform(test).select("customer_unique_id", _positive().alias("repeat_probability"))
    return typed(out, "customer_unique_id bigint, repeat_probability double")


def product_recommendations(spark: SparkSession, source: object, k: int = 10, companions: int = COMPANIONS) -> DataFrame:
    """Up to ``k`` products per person that they have not bought, ranked by an
    implicit-feedback ALS model of which persons bought which products.

    The model scores candidates only, so the work grows with the purchases and
    not with persons times products.  Candidates are the ``companions``
    products most often ordered together with each product that the person
    bought, and the products with most buyers: for a person with ``b``
    products the first ``k + b`` of these, so that ``k`` remain without the
    bought ones.  Products are numbered by their buyers, which makes those
    numbers known without a join.

    Companions are scored where their factors are, once per purchase, and the
    best ``k`` go back to the person.  Popular products are listed and scored
    beside the person's factors, so these candidates are never shuffled; the
    factors of the few products in question are stored, and Spark sends them
    to every task while they are small.
    """
    m = marketplace(spark, source)
    bought = _stored(m.items.select("order_id", "product_id").join(m.orders.select("order_id", "customer_id"), "order_id")
                     .join(m.customers.select("customer_id", "customer_unique_id"), "customer_id")
                     .groupBy("customer_unique_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("n")))
    people = global_index(bought.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("held")), ["customer_unique_id"], "user")
    products = global_index(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")),
                            [F.col("buyers").desc(), "product_id"], "item")
    people = people.withColumn("user", F.col("user").cast("int"))
    products = products.select("product_id", F.col("item").cast("int").alias("item"))
    ratings = _stored(bought.join(people.drop("held"), "customer_unique_id").join(products, "product_id").select("user", "item", "n"))
    model = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=16, maxIter=10,
                regParam=0.05, alpha=10.0, seed=11, coldStartStrategy="drop").fit(ratings)
    tastes = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    traits = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("traits")).join(products, "item")
    score = F.aggregate(F.zip_with("taste", "traits", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    owned = ratings.select("user", "item")

    baskets = m.raw("order_items").select("order_id", "product_id").distinct()
    pairs = (baskets.alias("one").join(baskets.alias("two"), F.col("one.order_id") == F.col("two.order_id"))
             .where(F.col("one.product_id") != F.col("two.product_id"))
             .groupBy(F.col("one.product_id").alias("product_id"), F.col("two.product_id").alias("other_id"))
             .agg(F.count(F.lit(1)).alias("orders")))
    together = (pairs.join(products, "product_id")
                .join(products.select(F.col("product_id").alias("other_id"), F.col("item").alias("other")), "other_id"))
    together = top_n_per_group(together.select("item", "other", "orders"), ["item"], [F.col("orders").desc(), "other"], companions)
    together = together.select("item", "other")
    described = together.join(traits.withColumnRenamed("item", "other"), "other")
    paired = owned.join(together.select("item").distinct(), "item", "left_semi")
    linked = (paired.join(tastes, "user").join(described, "item")
              .select("user", F.col("other").alias("item"), "product_id", score.alias("score"), F.lit(True).alias("new")))
    linked = (linked.unionByName(owned.withColumn("new", F.lit(False)), allowMissingColumns=True).repartition("user")
              .groupBy("user", "item").agg(F.min("new").alias("new"), F.max("product_id").alias("product_id"), F.max("score").alias("score"))
              .where("new"))
    linked = (top_n_per_group(linked, ["user"], [F.col("score").desc(), "item"], k)
              .groupBy("user").agg(F.collect_list(F.struct("item", "product_id", "score")).alias("linked")))

    reach = k + (people.agg(F.max("held")).first()[0] or 0)
    popular = run_folder(spark, "recommendations")
    traits.where(F.col("item") <= reach).write.parquet(popular)
    popular = spark.read.schema("item int, traits array<float>, product_id bigint").parquet(popular)
    known = F.least(F.col("held") + k, F.lit(products.count())).cast("int")
    others = F.array_except(F.array_except(F.sequence(F.lit(1), known), "owned"), F.coalesce("linked.item", F.array().cast("array<int>")))
    listed = F.transform(others, lambda item: F.struct(item.alias("item"), F.lit(None).cast("bigint").alias("product_id"),
                                                       F.lit(None).cast("double").alias("score")))
    candidates = (owned.groupBy("user").agg(F.collect_list("item").alias("owned"))
                  .join(tastes, "user").join(people, "user").join(linked, "user", "left")
                  .select("user", "customer_unique_id", "taste",
                          F.explode(F.concat(F.coalesce("linked", F.array().cast(LINKED)), listed)).alias("found")))
    scored = (candidates.select("user", "customer_unique_id", "taste", "found.item", F.col("found.product_id").alias("linked_id"),
                                F.col("found.score").alias("linked_score"))
              .join(popular, "item", "left")
              .select("user", "customer_unique_id", "item", F.coalesce("linked_id", "product_id").alias("product_id"),
                      F.coalesce("linked_score", score).alias("score")))
    out = top_n_per_group(scored, ["user"], [F.col("score").desc(), "item"], k, "rank")
    return typed(out, "customer_unique_id bigint, product_id bigint, rank int, score double")


def monthly_revenue_forecast(spark: SparkSession, source: object, horizon: int = 3) -> DataFrame:
    """Forecast paid revenue of the next ``horizon`` months.

    Paid revenue is the payment total of orders not canceled or unavailable,
    by purchase month.  The last month of the data is partial and left out;
    a linear trend over all complete months before it gives the
    forecast.  The history has one row per month, so the model is small.
    """
    m = marketplace(spark, source)
    kept = m.orders.where(~F.col("order_status").isin("canceled", "unavailable")).select("order_id", PURCHASE)
    monthly = (kept.join(payments_per_order(m), "order_id")
               .groupBy(F.trunc(PURCHASE, "month").alias("month_start")).agg(F.sum("paid").alias("revenue")))
    indexed = monthly.withColumn("t", F.months_between("month_start", F.lit("2000-01-01").cast("date")).cast("double"))
    last = indexed.select(F.max("t")).scalar()
    train = (indexed.where(F.col("t") < last)
             .select(F.array("t").alias("_t"), F.col("revenue").cast("double").alias("label")))
    train = train.select(vector_from("_t"), "label")
    model = LinearRegression(featuresCol="features", labelCol="label").fit(train)
    future = (monthly.agg(F.max("month_start").alias("m"))
              .select(F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("k"), "m")
              .select(F.add_months("m", F.col("k")).alias("month_start"))
              .withColumn("t", F.months_between("month_start", F.lit("2000-01-01").cast("date")).cast("double")))
    pred = model.transform(future.select("month_start", F.array("t").alias("_t")).select("month_start", vector_from("_t")))
    out = pred.select(month_label("month_start").alias("month"),
                      F.greatest(F.col("prediction"), F.lit(0.0)).cast("decimal(38,2)").alias("forecast_revenue"))
    return typed(out, "month string, forecast_revenue decimal(38,2)")


def vector_from(array_col: str) -> F.Column:
    return array_to_vector(array_col).alias("features")


def customer_segments_kmeans(spark: SparkSession, source: object, k: int = 4) -> DataFrame:
    """Cluster persons by recency, frequency and spend of their delivered orders (k-means).

    The three measures are log-scaled and standardised before clustering.
    """
    m = marketplace(spark, source)
    rfm = rfm_frame(m).select("customer_unique_id", "recency_days", "frequency",
                              F.col("monetary").cast("double").alias("monetary"))
    feats = (rfm.withColumn("lr", F.log1p("recency_days")).withColumn("lf", F.log1p("frequency"))
             .withColumn("lm", F.log1p("monetary")))
    model = Pipeline(stages=[VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw"),
                             StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                             KMeans(featuresCol="features", k=k, seed=13, predictionCol="segment")]).fit(feats)
    out = model.transform(feats)
    return typed(out, "customer_unique_id bigint, segment int, recency_days int, frequency bigint, "
                      "monetary decimal(38,2)")
