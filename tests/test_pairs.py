"""Product pair counts checked against a brute-force count over every order."""

from __future__ import annotations

from itertools import combinations

import pytest

from marketlens.plans.catalogue import product_pair_counts
from marketlens.sources.tables import marketplace
from reference import folder


def brute_force(lines, n):
    baskets = {}
    for order_id, product_id in lines:
        baskets.setdefault(order_id, set()).add(product_id)
    together, orders = {}, {}
    for products in baskets.values():
        for p in products:
            orders[p] = orders.get(p, 0) + 1
        for a, b in combinations(sorted(products), 2):
            together[(a, b)] = together.get((a, b), 0) + 1
    ranked = sorted(together.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(a, b, c, orders[a], orders[b]) for (a, b), c in ranked]


def rows(df):
    return [(r.product_a, r.product_b, r.orders_together, r.orders_a, r.orders_b) for r in df.collect()]


@pytest.mark.parametrize("n", [100, 20, 5, 100_000])
def test_pairs_match_brute_force_on_odd_rows(spark, n):
    src = folder("odd")
    lines = [(r.order_id, r.product_id)
             for r in marketplace(spark, src).items.select("order_id", "product_id").collect()]
    assert rows(product_pair_counts(spark, src, n=n)) == brute_force(lines, n)


def test_pairs_with_one_very_large_order(spark):
    """Order 1 holds 60 products (a third of all lines); small orders repeat a few pairs."""
    lines = [(1, p) for p in range(100, 160)]
    lines += [(o, 100 + o % 7) for o in range(2, 60)] + [(o, 101 + o % 5) for o in range(2, 60)]
    lines += [(o, 150) for o in range(2, 20)] + [(2, 150)]
    items = spark.createDataFrame(
        [(o, i + 1, p, 1, None, "1.00", "0.00") for i, (o, p) in enumerate(lines)],
        "order_id long, order_item_id int, product_id long, seller_id long, shipping_limit_date timestamp_ntz, "
        "price string, freight_value string")
    for n in (100, 3, 2000):
        got = rows(product_pair_counts(spark, {"order_items": items}, n=n))
        assert got == brute_force(lines, n)
