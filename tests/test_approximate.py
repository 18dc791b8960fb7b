"""Approximate and sampling queries checked against brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import approx, report, reviews
from marketlens.sources.tables import marketplace
from reference import folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return folder(request.param)


def test_heavy_hitters_bounds(spark, tables):
    got = {r.product_id: r.returned_lines for r in approx.approx_top_products(spark, tables).collect()}
    items = marketplace(spark, tables).items
    n = items.count()
    exact = {r.product_id: r.c for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    for product, count in exact.items():
        if count * 1000 >= n:
            assert product in got
    for product, est in got.items():
        true = exact[product]
        assert true * 2000 >= n
        assert 0 <= est - true <= n * 0.0005


def test_heavy_hitters_with_tiny_summaries(spark):
    """With few counters the sketch must cut counts and still bound them."""
    rows = [(i % 7 if i % 3 else 100 + i,) for i in range(3000)]
    df = spark.createDataFrame(rows, "item long").repartition(3)
    summaries = df.mapInPandas(lambda it: approx.misra_gries(it, 10), "item long, count long, rows long, cut long")
    cut = summaries.agg(F.sum("cut")).first()[0]
    est = {r.item: r.c + cut for r in summaries.where("item is not null").groupBy("item")
           .agg(F.sum("count").alias("c")).collect()}
    exact = {}
    for (i,) in rows:
        exact[i] = exact.get(i, 0) + 1
    assert cut <= 3000 / 11 + 3
    for item, count in exact.items():
        upper = est.get(item, cut)
        assert count <= upper <= count + cut


def test_distinct_buyers_close_and_capped(spark, tables):
    got = approx.approx_buyers_by_state_month(spark, tables)
    m = marketplace(spark, tables)
    exact = (m.orders.join(m.customers, "customer_id")
             .groupBy("customer_state", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("people")))
    cmp = got.join(exact, [got.customer_state.eqNullSafe(exact.customer_state), got.month == exact.month])
    for r in cmp.collect():
        assert r.buyers <= r.orders
        assert abs(r.buyers - r.people) <= max(2, 0.05 * r.people)


def test_delivery_quantile_ranks(spark, tables):
    got = {r.seller_state: r for r in approx.approx_delivery_quantiles(spark, tables).collect()}
    m = marketplace(spark, tables)
    lines = (m.items.join(m.delivered_orders(), "order_id").where("order_delivered_customer_date is not null")
             .join(m.sellers, "seller_id").select("seller_state", "order_id", "order_purchase_timestamp",
                                                   "order_delivered_customer_date").distinct())
    days = lines.select("seller_state", ((F.unix_micros(F.col("order_delivered_customer_date").cast("timestamp"))
                                          - F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp")))
                                         / 86_400_000_000).alias("d"))
    values: dict = {}
    for r in days.collect():
        values.setdefault(r.seller_state, []).append(r.d)
    for state, vals in values.items():
        vals.sort()
        row = got[state]
        assert row.orders == len(vals)
        for q, v in ((0.5, row.p50_days), (0.95, row.p95_days)):
            rank = sum(1 for x in vals if x <= v + 1e-9)
            assert abs(rank - q * len(vals)) <= 0.01 * len(vals) + 1


def test_stratified_sample_is_stable_and_keeps_small_strata(spark, tables):
    a = reviews.review_stratified_sample(spark, tables, seed=11)
    b = reviews.review_stratified_sample(spark, tables, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    sizes = {r.review_score: r.c for r in marketplace(spark, tables).reviews.groupBy("review_score")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    kept = {r.review_score: r.c for r in a.groupBy("review_score").agg(F.count(F.lit(1)).alias("c")).collect()}
    for score, n in sizes.items():
        k = kept.get(score, 0)
        if n < 20:
            assert k == n
        else:
            expected = 0.05 * n
            assert abs(k - expected) <= 4 * (n * 0.05 * 0.95) ** 0.5 + 1


def test_sample_draws_copies_independently_in_any_chunking(spark, monkeypatch):
    """One review repeated 2,000 times beside a few distinct ones; numbering
    its copies in chunks of 7 gives the same sample as in one chunk."""
    rows = [(1, 10, 5, None, "ok", None, None)] * 2000 + [(i, 10 + i, 1, None, None, None, None) for i in range(2, 40)]
    frame = {"reviews": spark.createDataFrame(
        rows, "review_id long, order_id long, review_score int, review_comment_title string, "
              "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")}
    whole = sorted(map(tuple, reviews.review_stratified_sample(spark, frame, fraction=0.3, seed=5).collect()), key=str)
    monkeypatch.setattr(reviews, "COPY_CHUNK", 7)
    chunked = sorted(map(tuple, reviews.review_stratified_sample(spark, frame, fraction=0.3, seed=5).collect()),
                     key=str)
    assert whole == chunked
    copies = sum(1 for r in chunked if r[0] == 1)
    assert abs(copies - 600) <= 4 * (2000 * 0.3 * 0.7) ** 0.5


def test_report_runs_every_step_in_order(spark):
    out = report.analysis_report_run(spark, folder("sf0.001"))
    steps = [r.step for r in out.select("step").distinct().orderBy("step").collect()]
    assert steps == list(range(1, 16))
