"""Delivery promises and adjusted review scores on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.plans import delivery

ORDERS = ("order_id long, customer_id long, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


def tables(spark, orders, scores=()):
    """One customer per order; an order is (state, purchase, days taken, days promised)."""
    day = lambda n: dt.timedelta(days=n)
    return {
        "order_headers": spark.createDataFrame([(i, i, "delivered", at, None, None, at + day(took), at + day(promised)) for i, (_, at, took, promised) in enumerate(orders)], ORDERS),
        "customers": spark.createDataFrame([(i, i, 1, "a", state) for i, (state, *_) in enumerate(orders)],
                                           "customer_id long, customer_unique_id long, customer_zip_code_prefix int, customer_city string, customer_state string"),
        "reviews": spark.createDataFrame([(i, order, score, None, None, None, None) for i, (order, score) in enumerate(scores)],
                                         "review_id long, order_id long, review_score int, review_comment_title string, review_comment_message string, "
                                         "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"),
    }


def test_promises_are_learned_from_earlier_deliveries_only(spark):
    """Nine of ten January orders take exactly 4 days, one takes 20; one more arrives only in February."""
    first, second = dt.datetime(2018, 1, 2), dt.datetime(2018, 2, 1)
    january = [(None, first, 4, 30)] * 9 + [(None, first, 20, 30), (None, first, 30, 10)]
    february = [(None, second, 4, 10), (None, second, 4.5, 3), ("SP", second, 1, 2)]
    got = [tuple(r) for r in delivery.delivery_promise_backtest(spark, tables(spark, january + february)).collect()]
    assert got == [(None, "2018-02", 2, 4, Decimal("50.00"), Decimal("50.00"), Decimal("2.5"))]


def test_unreviewed_orders_weigh_in_through_their_class(spark):
    """One of three late orders is reviewed (score 1), and the only early one (mean of 4 and 5)."""
    at = dt.datetime(2018, 1, 1)
    orders = [("SP", at, 20, 10)] * 3 + [("SP", at, 1, 20), ("RJ", at, 1, 20), ("SP", at, 9, 11)]
    got = {r[0]: tuple(r)[1:] for r in delivery.review_score_adjusted_by_state(spark, tables(spark, orders, [(0, 1), (3, 4), (3, 5)])).collect()}
    assert got == {"SP": (5, 2, Decimal("2.75"), Decimal("1.88")), "RJ": (1, 0, None, None)}
