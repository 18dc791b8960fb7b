"""Summaries, bands, the as-of join and empty tables against values worked out apart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators.asof import as_of_join
from marketlens.operators.bands import duration_bands
from marketlens.operators.summary import value_summary
from marketlens.plans import loading, status, summaries
from marketlens.sources.stored import latest_version, read_stored
from marketlens.sources.tables import SCHEMAS, marketplace
from reference import folder


def test_buyers_of_a_period_from_batches(spark, tmp_path):
    m = marketplace(spark, folder("sf0.01"))
    start, end = dt.date(2017, 11, 15), dt.date(2018, 2, 14)
    # the second batch repeats a part of the first
    for part in ("order_id % 3 < 2", "order_id % 3 > 0"):
        summaries.add_buyers(m.orders.where(part), m.customers, str(tmp_path))
    stored = read_stored(spark, latest_version(spark, str(tmp_path)), summaries.SUMMARY_COLUMNS)
    assert stored.count() == stored.select("day", "customer_state").distinct().count()
    found = {(r.customer_state, r.all_states): r.buyers for r in summaries.buyers_between(stored, start, end).collect()}
    rows = m.orders.join(m.customers, "customer_id").where(F.col("order_purchase_timestamp").cast("date").between(F.lit(start), F.lit(end)))
    exact = {(r.customer_state, False): r.n for r in rows.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    exact[None, True] = rows.select("customer_unique_id").distinct().count()
    assert found.keys() == exact.keys()
    assert sum(abs(found[k] - n) <= max(2, 0.02 * n) for k, n in exact.items()) >= 0.95 * len(exact)
    assert summaries.buyers_between(stored, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).count() == 0


@pytest.mark.parametrize("run_bits", [2, 16])
def test_as_of_join(spark, run_bits):
    # key 1 holds most rows; times and events repeat; keys 3 and 4 stand on one side only
    events = [(1, t // 2, t % 3, f"e{t}") for t in range(60)] + [(2, 5, 0, "x"), (2, 5, 1, None), (3, 1, 0, "y")]
    rows = [(1, t, t) for t in range(-2, 40)] * 2 + [(2, 4, 0), (2, 5, 1), (2, 9, 2), (4, 3, 0)]
    want = []
    for key, at, n in rows:
        last = max(((t, k, s) for own, t, k, s in events if own == key and t <= at), key=lambda e: e[:2], default=(0, 0, None))
        want.append((key, at, n, last[2]))
    unique = [e for e in events if not any(o[:3] == e[:3] and o[3] and e[3] and o[3] > e[3] for o in events)]
    found = as_of_join(spark.createDataFrame(rows, "id long, at long, n long"), spark.createDataFrame(unique, "id long, time long, tie long, status string"), "id", "at", ["time", "tie"], ["status"], run_bits)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_value_summary_of_nulls_and_repeats(spark):
    rows = [("a", 1, "1.00"), ("a", 1, "2.01"), ("a", 2, None), ("b", 3, None), (None, 4, "-0.05"), (None, 4, "0.02")]
    df = spark.createDataFrame(rows, "g string, id long, v string").withColumn("v", F.col("v").cast("decimal(18,2)"))
    text = lambda found: {r[0]: tuple(None if x is None else str(x) for x in r[1:]) for r in found.collect()}
    assert text(value_summary(df, ["g"], "v")) == {"a": ("3", "3.01", "1.51"), "b": ("1", None, None), None: ("2", "-0.03", "-0.02")}
    assert text(value_summary(df, ["g"], "v", distinct_of="id"))["a"] == ("2", "3.01", "1.51")


def test_duration_bands_at_their_bounds(spark):
    # durations are rounded to one decimal before they are banded
    days = {6.95: "far", 6.9499: "near", 0.95: "near", 0.9499: "even", -3.05: "past", -3.0499: "even", None: "past"}
    rows = [(d, dt.datetime(2018, 1, 20), d if d is None else dt.datetime(2018, 1, 20) + dt.timedelta(days=d)) for d in days]
    found = duration_bands(spark.createDataFrame(rows, "d double, a timestamp_ntz, b timestamp_ntz"), "a", "b", (7, 1, -3), ("far", "near", "even", "past"))
    assert {r.d: r.band for r in found.collect()} == days


def test_empty_tables_load_and_merge(spark):
    none = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    report = loading.raw_load_validate(spark, none).collect()
    assert len(report) == len(loading.LOADED_TABLES) and all(tuple(r)[1:] == (0, 0, 0, 0) for r in report)
    assert status.order_updates_upsert(spark, none).count() == status.order_status_history(spark, none).count() == 0


def test_bundles_hold_every_entry_of_their_orders(spark):
    m = marketplace(spark, folder("odd"))
    bundles = summaries.order_bundle_build(spark, m)
    assert bundles.count() == bundles.select("order_id").distinct().count() == m.orders.count()
    for name, table in (("items", m.items), ("payments", m.payments), ("reviews", m.reviews)):
        fields = summaries.ENTRIES[name]
        want = table.join(m.orders.select("order_id"), "order_id", "left_semi").select("order_id", *fields)
        found = bundles.select("order_id", F.inline(name))
        assert found.columns == want.columns and sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))
        assert bundles.where(F.col(name).isNull() | (F.sort_array(name) != F.col(name))).isEmpty()
    assert not bundles.where("size(reviews) = 0").isEmpty()
