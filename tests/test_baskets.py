"""Basket rules and purchase sequences against brute force on small made-up orders."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations, product

import pytest

from marketlens.plans.baskets import category_basket_rules, category_purchase_sequences

ORDERS = [  # person, categories of one order
    (1, "ab"), (1, "c"), (1, "ab"), (2, "ab"), (2, "cd"), (3, "a"), (3, "c"), (3, ""), (4, "abcd"), (4, "abc"), (5, "d"), (None, "abcd"), (6, "b"), (6, "b"), (7, "b"), (7, "b"),
]


@pytest.fixture(scope="module")
def tables(spark):
    day = dt.datetime(2018, 1, 1)
    headers = [(i, i, "delivered", day + dt.timedelta(days=i // 2)) for i in range(len(ORDERS))]
    # product 9 has no category, and every line is stored twice
    lines = [(i, k, 9 if c == "-" else "abcd".index(c) + 1) for i, (_, cats) in enumerate(ORDERS) for k, c in enumerate(cats + "-" + cats[:1])] * 2
    return {
        "order_headers": spark.createDataFrame(headers, "order_id long, customer_id long, order_status string, order_purchase_timestamp timestamp_ntz").selectExpr(
            "*", *(f"cast(null as timestamp_ntz) {c}" for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"))),
        "order_items": spark.createDataFrame(lines, "order_id long, order_item_id int, product_id long").selectExpr(
            "*", "1L seller_id", "cast(null as timestamp_ntz) shipping_limit_date", "1.00 price", "0.00 freight_value"),
        "customers": spark.createDataFrame([(i, p) for i, (p, _) in enumerate(ORDERS) if p], "customer_id long, customer_unique_id long").selectExpr(
            "*", "'' customer_zip_code_prefix", "'' customer_city", "'' customer_state"),
        "products": spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (9, None)], "product_id long, product_category_name string").selectExpr(
            "*", *(f"cast(null as int) {c}" for c in ("product_name_length", "product_description_length", "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"))),
    }


@pytest.mark.parametrize("least", [1, 2, 3])
def test_rules(spark, tables, least):
    baskets = [set(c) for _, c in ORDERS if c]
    count = lambda items: sum(set(items) <= b for b in baskets)
    want = set()
    for n in range(2, 5):
        for items in combinations("abcd", n):
            for one in items if count(items) >= least else ():
                rest = tuple(c for c in items if c != one)
                confidence = count(items) / count(rest)
                want.add((rest, one, count(items), round(count(items) / len(baskets), 9), round(confidence, 9), round(confidence / (count(one) / len(baskets)), 9)))
    found = [(tuple(r.antecedent), r.consequent, r.orders, *(round(x, 9) for x in (r.support, r.confidence, r.lift))) for r in category_basket_rules(spark, tables, least).collect()]
    assert len(found) == len(want) and set(found) == want


def test_sequences(spark, tables):
    histories: dict[int, list[set]] = {}
    for person, cats in ORDERS:
        if person and cats:
            histories.setdefault(person, []).append(set(cats))
    subsets = lambda s: [tuple(c) for n in range(1, len(s) + 1) for c in combinations(sorted(s), n)]
    people = Counter()
    for steps in histories.values():
        people.update({p for n in range(2, len(steps) + 1) for chosen in combinations(steps, n) for p in product(*map(subsets, chosen))})
    want = {p: n for p, n in people.items() if n >= 2}
    found = {tuple(map(tuple, r.pattern)): r.people for r in category_purchase_sequences(spark, tables).collect()}
    assert found == want and (("a", "b"), ("c",)) in want


def test_without_orders(spark, tables):
    empty = tables | {"order_items": tables["order_items"].where("false")}
    assert category_basket_rules(spark, empty).count() == category_purchase_sequences(spark, empty).count() == 0
