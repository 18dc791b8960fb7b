"""Distributed numbering, ranking and successor operators against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_index, rank_tiers, with_successor


def test_successor_with_one_key_holding_most_rows(spark):
    """Key 1 holds 3,000 of 3,300 rows; times repeat so the tie-break matters."""
    rng = random.Random(4)
    rows = [(i, 1 if i < 3000 else rng.randint(2, 40), rng.randint(0, 50)) for i in range(3300)]
    df = spark.createDataFrame(rows, "id long, key long, t int").repartition(5)
    got = {r.id: (r.next_t, r.next_id)
           for r in with_successor(df, "key", ["t", "id"], ["t", "id"]).collect()}
    by_key = {}
    for i, k, t in rows:
        by_key.setdefault(k, []).append((t, i))
    want = {}
    for events in by_key.values():
        events.sort()
        for (t, i), nxt in zip(events, events[1:] + [None]):
            want[i] = nxt if nxt is not None else (None, None)
    assert got == want


def test_successor_matches_lead_on_spread_partitions(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("key"), (F.col("id") % 13).alias("t"))
    w = Window.partitionBy("key").orderBy("t", "id")
    lead = {r.id: r.n for r in df.select("id", F.lead("id").over(w).alias("n")).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = {r.id: r.next_id for r in with_successor(df, "key", ["t", "id"], ["id"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == lead


def test_global_index_numbers_rows_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = [(r.row_index, r.v) for r in global_index(df, ["v"]).orderBy("row_index").collect()]
    assert got == [(i + 1, i) for i in range(1000)]


def test_rank_tiers_equal_window_ranks(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([5, 5, 5, 7, 9, 1, None]) if i % 11 else 5) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, m int").where(F.col("m").isNotNull())
    got = {r.k: (r.rank, r.dense_rank, r.tile) for r in rank_tiers(df, "m", "k").collect()}
    by_value = Window.orderBy(F.col("m").desc())
    want = {r.k: (r.a, r.b, r.c) for r in df.select(
        "k", F.rank().over(by_value).alias("a"), F.dense_rank().over(by_value).alias("b"),
        F.ntile(4).over(Window.orderBy(F.col("m").desc(), F.col("k"))).alias("c")).collect()}
    assert got == want
