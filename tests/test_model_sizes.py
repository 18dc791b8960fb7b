"""How the order models divide the rows that they are fitted on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import models

ORDERS = 4000
MOST = 500


class Fitted(Exception):
    """Carries the rows per partition that a model would have been fitted on."""


class CountingPipeline:
    """Stands in for the pipeline and counts its rows instead of fitting."""

    def __init__(self, stages):
        pass

    def fit(self, rows):
        raise Fitted([r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()])


@pytest.fixture(scope="module")
def shop(spark):
    """Orders made up for the test: each is delivered and has one line, payment, review and person."""
    def table(*columns):
        return spark.range(ORDERS).selectExpr(*columns)

    day = "timestamp_ntz '2017-{}-01 00:00:00'"
    return {
        "customers": table("id customer_id", "id customer_unique_id", "'1' customer_zip_code_prefix",
                           "'a' customer_city", "'SP' customer_state"),
        "sellers": table("id seller_id", "'1' seller_zip_code_prefix", "'a' seller_city", "'SP' seller_state"),
        "products": table("id product_id", "'toys' product_category_name", "1 product_name_length",
                          "1 product_description_length", "1 product_photos_qty", "1 product_weight_g",
                          "1 product_length_cm", "1 product_height_cm", "1 product_width_cm"),
        "order_headers": table("id order_id", "id customer_id", "'delivered' order_status",
                               day.format("01") + " order_purchase_timestamp", day.format("01") + " order_approved_at",
                               day.format("02") + " order_delivered_carrier_date",
                               day.format("03") + " order_delivered_customer_date",
                               day.format("04") + " order_estimated_delivery_date"),
        "order_items": table("id order_id", "1 order_item_id", "id product_id", "id seller_id",
                             day.format("02") + " shipping_limit_date", "9.5 price", "1.5 freight_value"),
        "payments": table("id order_id", "1 payment_sequential", "'boleto' payment_type", "1 payment_installments",
                          "11.0 payment_value"),
        "reviews": table("id review_id", "id order_id", "5 review_score", "'' review_comment_title",
                         "'' review_comment_message", day.format("03") + " review_creation_date",
                         day.format("03") + " review_answer_timestamp"),
    }


@pytest.mark.parametrize("model", ["delivery_days_model", "late_delivery_model", "repeat_buyer_model", "review_score_model"])
def test_no_partition_grows_with_the_orders(spark, shop, monkeypatch, model):
    monkeypatch.setattr(models, "MOST_ORDERS", MOST, raising=False)
    monkeypatch.setattr(models, "Pipeline", CountingPipeline)
    with pytest.raises(Fitted) as fitted:
        getattr(models, model)(spark, shop)
    sizes = fitted.value.args[0]
    assert sum(sizes) == ORDERS
    assert max(sizes) <= 2 * MOST


def test_popular_candidates_are_not_shuffled(spark, shop):
    found = models.product_recommendations(spark, shop, k=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    after_listing = plan[:plan.index("Generate explode")]
    assert "Exchange hashpartitioning" not in after_listing
    assert found.count() == 2 * ORDERS
