"""The fifteen core analyses on a hand-made marketplace whose rows sit on the
boundaries: margins of exactly 6.95, 0.95 and -3.05 days, a delivery equal
to its estimate, split payments, an order reviewed twice, NULL state,
category and payment type, a zero-revenue month after a gap, and a canceled
order.  All rows are made up for the test; expected rows are in output order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.plans import delivery, profile, revenue, sellers

T = dt.datetime


def ts(s):
    return None if s is None else T.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    orders = [  # order, customer, status, purchase, delivery, estimate
        (1, 1, "delivered", "2018-01-01", "2018-01-04 01:12:00", "2018-01-11"),
        (2, 1, "delivered", "2018-01-01", "2018-01-04 01:12:01", "2018-01-11"),
        (3, 2, "delivered", "2018-01-01", "2018-01-10 01:12:00", "2018-01-11"),
        (4, 2, "delivered", "2018-03-01", "2018-03-11", "2018-03-11"),
        (5, 2, "delivered", "2018-04-01", "2018-04-14 01:11:59", "2018-04-11"),
        (6, 3, "delivered", "2018-04-01", "2018-04-14 01:12:00", "2018-04-11"),
        (7, 1, "delivered", "2018-04-01", "2018-04-06", None),
        (8, 1, "delivered", "2018-04-01", None, "2018-04-11"),
        (9, 2, "canceled", "2018-04-30 23:59:59", None, "2018-05-10"),
    ]
    header_rows = []
    for o, c, s, p, d, e in orders:
        purchase = ts(p)
        approved = None if o == 9 else purchase
        carrier = None if o in (8, 9) else purchase + dt.timedelta(days=1)
        header_rows.append((o, c, s, purchase, approved, carrier, ts(d), ts(e)))
    items = [(1, 1, 1, D("60.00")), (1, 2, 1, D("40.00")), (2, 1, 2, D("50.50")), (3, 3, 3, D("50.50")),
             (5, 2, 4, D("30.00")), (6, 3, 5, D("20.00")), (9, 1, 6, D("99.00"))]
    item_rows = []
    seq = {}
    for o, p, s, price in items:
        seq[o] = seq.get(o, 0) + 1
        item_rows.append((o, seq[o], p, s, None, price, D("0.00")))
    pays = [(1, "credit_card", 3, D("75.00")), (1, "voucher", 1, D("25.00")), (2, "boleto", 1, D("50.00")),
            (3, "credit_card", 4, D("50.01")), (4, "not_defined", 1, D("0.00")), (5, "credit_card", 10, D("30.00")),
            (6, None, 1, D("20.00")), (7, "boleto", 1, D("10.01")), (9, "debit_card", 1, D("99.00"))]
    pay_rows, seq = [], {}
    for o, t, i, v in pays:
        seq[o] = seq.get(o, 0) + 1
        pay_rows.append((o, seq[o], t, i, v))
    reviews = [(1, 5), (1, 4), (2, 5), (5, 3), (6, 1), (7, 4), (9, 1)]
    review_rows = [(100 + k, o, s, None, None, T(2018, 5, 1), None) for k, (o, s) in enumerate(reviews)]
    return {
        "customers": spark.createDataFrame([(1, 1, "01000", "x", "AA"), (2, 2, "02000", "y", "BB"), (3, 3, "03000", "z", None)],
                                           "customer_id long, customer_unique_id long, customer_zip_code_prefix string, "
                                           "customer_city string, customer_state string"),
        "sellers": spark.createDataFrame([(1, "1", "north", "AA"), (2, "2", "south", "BB"), (3, "3", "east", "BB"),
                                          (4, "4", "west", "AA"), (5, "5", "west", "AA"), (6, "6", "idle", "CC")],
                                         "seller_id long, seller_zip_code_prefix string, seller_city string, seller_state string"),
        "products": spark.createDataFrame([(1, "toys"), (2, "books"), (3, None)], "product_id long, product_category_name string")
        .selectExpr("*", *[f"cast(null as int) {c}" for c in (
            "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm")]),
        "order_headers": spark.createDataFrame(header_rows, "order_id long, customer_id long, order_status string, "
                                               "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                                               "order_delivered_carrier_date timestamp_ntz, "
                                               "order_delivered_customer_date timestamp_ntz, "
                                               "order_estimated_delivery_date timestamp_ntz"),
        "order_items": spark.createDataFrame(item_rows, "order_id long, order_item_id int, product_id long, seller_id long, "
                                             "shipping_limit_date timestamp_ntz, price decimal(18,2), "
                                             "freight_value decimal(18,2)"),
        "payments": spark.createDataFrame(pay_rows, "order_id long, payment_sequential int, payment_type string, "
                                          "payment_installments int, payment_value decimal(18,2)"),
        "reviews": spark.createDataFrame(review_rows, "review_id long, order_id long, review_score int, "
                                         "review_comment_title string, review_comment_message string, "
                                         "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"),
    }


def got(df):
    return [tuple(r) for r in df.collect()]


def test_profile(spark, shop):
    assert got(profile.table_row_counts(spark, shop)) == [
        ("customers", 3), ("sellers", 6), ("products", 3), ("orders", 9), ("order_items", 7), ("payments", 9),
        ("reviews", 7)]
    assert got(profile.order_date_range(spark, shop)) == [(T(2018, 1, 1), T(2018, 4, 30, 23, 59, 59), 3)]
    assert got(profile.order_status_distribution(spark, shop)) == [("delivered", 8, D("88.89")),
                                                                   ("canceled", 1, D("11.11"))]
    assert got(profile.order_null_audit(spark, shop)) == [(9, 1, 2, 2)]
    assert got(profile.payment_method_breakdown(spark, shop)) == [
        ("credit_card", 3, D("51.67"), D("5.7")), ("boleto", 2, D("30.01"), D("1.0")),
        ("debit_card", 1, D("99.00"), D("1.0")), ("not_defined", 1, D("0.00"), D("1.0")),
        ("voucher", 1, D("25.00"), D("1.0")), (None, 1, D("20.00"), D("1.0"))]
    assert got(profile.review_score_distribution(spark, shop)) == [
        (5, 2, D("28.57")), (4, 2, D("28.57")), (3, 1, D("14.29")), (1, 2, D("28.57"))]


def test_business_metrics(spark, shop):
    assert got(revenue.revenue_by_state(spark, shop)) == [
        ("AA", 3, D("160.01"), D("40.00")), ("BB", 3, D("80.01"), D("26.67")), (None, 1, D("20.00"), D("20.00"))]
    assert got(revenue.revenue_by_category(spark, shop)) == [
        ("toys", 2, D("110.50"), D("55.25")), (None, 2, D("70.50"), D("35.25")), ("books", 2, D("70.00"), D("35.00"))]
    assert got(sellers.top_sellers(spark, shop)) == [
        (1, "north", "AA", 1, 100, D("50.00")), (2, "south", "BB", 1, 51, D("50.50")),
        (3, "east", "BB", 1, 51, D("50.50")), (4, "west", "AA", 1, 30, D("30.00")),
        (5, "west", "AA", 1, 20, D("20.00"))]
    assert got(delivery.late_delivery_by_state(spark, shop)) == [
        (None, 1, 0, 1, D("100.00")), ("BB", 3, 2, 1, D("33.33")), ("AA", 3, 2, 0, D("0.00"))]
    assert got(revenue.payment_behaviour(spark, shop)) == [
        ("credit_card", 3, D("155.01"), D("51.67"), D("5.7"), 10), ("debit_card", 1, D("99.00"), D("99.00"), D("1.0"), 1),
        ("boleto", 2, D("60.01"), D("30.01"), D("1.0"), 1), ("voucher", 1, D("25.00"), D("25.00"), D("1.0"), 1)]
    assert got(delivery.delivery_speed_by_review(spark, shop)) == [
        (5, 2, D("3.1"), D("6.9")), (4, 2, D("4.0"), D("7.0")), (3, 1, D("13.0"), D("-3.0")), (1, 1, D("13.1"), D("-3.1"))]


def test_advanced(spark, shop):
    assert got(revenue.monthly_revenue_trend(spark, shop)) == [
        ("2018-01", 3, D("200.01"), None, None), ("2018-03", 1, D("0.00"), D("200.01"), D("-100.0")),
        ("2018-04", 3, D("60.01"), D("0.00"), None)]
    assert got(sellers.seller_ranking(spark, shop)) == [
        (1, "north", "AA", 1, D("200.00"), D("50.00"), D("4.50"), 1, 1, 1),
        (2, "south", "BB", 1, D("50.50"), D("50.50"), D("5.00"), 2, 2, 1),
        (3, "east", "BB", 1, D("50.50"), D("50.50"), None, 2, 2, 2),
        (4, "west", "AA", 1, D("30.00"), D("30.00"), D("3.00"), 4, 3, 3),
        (5, "west", "AA", 1, D("20.00"), D("20.00"), D("1.00"), 5, 4, 4)]
    assert got(sellers.seller_ranking(spark, shop, n=2)) == got(sellers.seller_ranking(spark, shop))[:2]
    rows = got(delivery.delivery_timeliness(spark, shop))
    assert [(r[0][0],) + r[1:] for r in rows] == [
        ("1", 2, D("28.57"), D("3.1"), D("4.50")), ("2", 2, D("28.57"), D("6.1"), D("5.00")),
        ("3", 2, D("28.57"), D("11.5"), D("3.00")), ("4", 1, D("14.29"), D("13.1"), D("1.00"))]


def test_whole_unit_sort_keeps_seller_order(spark, shop):
    """Raising order 3's price to 51.49 still rounds to 51, so seller 2 stays before seller 3."""
    from pyspark.sql import functions as F

    bumped = dict(shop)
    bumped["order_items"] = shop["order_items"].withColumn(
        "price", F.when(F.col("order_id") == 3, F.lit(D("51.49"))).otherwise(F.col("price")).cast("decimal(18,2)"))
    top = got(sellers.top_sellers(spark, bumped))
    assert [r[0] for r in top[:3]] == [1, 2, 3] and top[1][4] == top[2][4] == 51
