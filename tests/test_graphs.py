"""Co-purchase graph jobs checked against a plain union-find and a hand-made graph."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators.graph import connected_components
from marketlens.plans import graphs
from marketlens.sources.tables import marketplace
from reference import folder


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    src = folder("odd")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.product_copurchase_components(spark, src).collect()}
    items = marketplace(spark, src).items.select("order_id", "product_id").collect()
    by_order = {}
    for r in items:
        by_order.setdefault(r.order_id, set()).add(r.product_id)
    pairs = [(min(s), p) for s in by_order.values() for p in s]
    nodes = {r.product_id for r in items}
    assert got == union_find(pairs, nodes)


def test_components_of_a_long_chain(spark):
    """A path 1-2-...-40 plus a separate pair and a lone node."""
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    e = spark.createDataFrame(edges, "a long, b long")
    n = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [100, 101, 500]], "node long")
    got = {r.node: r.component for r in connected_components(n, e).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[100] == got[101] == 100 and got[500] == 500


def test_category_fill_spreads_through_orders(spark):
    """Product 3 has no category; it shares orders with 1 (toys, twice) and
    2 (books, once); product 4 is only bought with 3, so it fills a round later."""
    frames = {
        "order_items": spark.createDataFrame(
            [(10, 1, 1, 1, None, "1.00", "0.00"), (10, 2, 3, 1, None, "1.00", "0.00"),
             (11, 1, 1, 1, None, "1.00", "0.00"), (11, 2, 3, 1, None, "1.00", "0.00"),
             (12, 1, 2, 1, None, "1.00", "0.00"), (12, 2, 3, 1, None, "1.00", "0.00"),
             (13, 1, 3, 1, None, "1.00", "0.00"), (13, 2, 4, 1, None, "1.00", "0.00"),
             (14, 1, 5, 1, None, "1.00", "0.00")],
            "order_id long, order_item_id int, product_id long, seller_id long, shipping_limit_date timestamp_ntz, "
            "price string, freight_value string"),
        "products": spark.createDataFrame(
            [(1, "toys"), (2, "books"), (3, None), (4, None), (5, None)],
            "product_id long, product_category_name string")
        .selectExpr("*", "cast(null as int) product_name_length", "cast(null as int) product_description_length",
                    "cast(null as int) product_photos_qty", "cast(null as int) product_weight_g",
                    "cast(null as int) product_length_cm", "cast(null as int) product_height_cm",
                    "cast(null as int) product_width_cm"),
    }
    got = {r.product_id: (r.product_category_name, r.filled_round)
           for r in graphs.category_fill_by_copurchase(spark, frames).collect()}
    assert got == {1: ("toys", 0), 2: ("books", 0), 3: ("toys", 1), 4: ("toys", 2), 5: (None, None)}


def dense_ranks(baskets, products):
    """PageRank of the co-purchase graph from its full matrix."""
    place = {p: i for i, p in enumerate(sorted(products))}
    links = np.zeros((len(place), len(place)))
    for basket in baskets:
        for a in basket:
            for b in basket - {a}:
                links[place[a], place[b]] += 1
    weight = links.sum(axis=0)
    passed = np.where(weight > 0, links / np.where(weight > 0, weight, 1), 1 / len(place))
    scores = np.linalg.solve(np.eye(len(place)) - 0.85 * passed, np.full(len(place), 0.15 / len(place)))
    return {p: (int((links[i] > 0).sum()), scores[i]) for p, i in place.items()}


@pytest.mark.parametrize("case", ["stored", "hub", "alone", "none"])
def test_product_rank_matches_the_full_matrix(spark, case):
    """The stored tables, one product bought with all others, products bought alone, and no lines at all."""
    items = marketplace(spark, folder("odd")).items
    if case != "stored":
        made = {"hub": [(o, p) for o in range(2, 60) for p in (1, o)] + [(1, p) for p in range(40, 75)] + [(99, 500)],
                "alone": [(1, 1), (2, 2), (3, 2)], "none": []}[case]
        items = spark.createDataFrame([(o, i, p, 1, None, "1.00", "0.00") for i, (o, p) in enumerate(made)],
                                      "order_id long, order_item_id int, product_id long, seller_id long, shipping_limit_date timestamp_ntz, price string, freight_value string")
    got = {r.product_id: (r.linked_products, r.score) for r in graphs.product_copurchase_rank(spark, {"order_items": items}).collect()}
    baskets = {}
    for r in items.select("order_id", "product_id").collect():
        baskets.setdefault(r.order_id, set()).add(r.product_id)
    want = dense_ranks(baskets.values(), set().union(*baskets.values())) if baskets else {}
    assert got.keys() == want.keys()
    for product, (partners, score) in want.items():
        assert got[product][0] == partners and got[product][1] == pytest.approx(score, rel=1e-4)
    assert not got or sum(score for _, score in got.values()) == pytest.approx(1, abs=1e-9)
