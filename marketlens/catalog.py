"""Named analyses and their reference SQL.

``QUERIES`` maps each analysis name to its function ``(spark, source)``.
``reference_sql(name)`` returns the DuckDB SQL that states the same result
over the tables registered as views under their own names, or ``None``
where the result cannot be stated in SQL (models, streams, approximations).
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens.plans import (approx, audits, backlog, baskets, catalogue, customers, delivery, graphs, incremental, loading,
                              models, places, profile, report, revenue, reviews, sellers, status, summaries, trends)
from marketlens.streaming import alerts
from marketlens.streaming import jobs as streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    "table_row_counts": profile.table_row_counts,
    "order_date_range": profile.order_date_range,
    "order_status_distribution": profile.order_status_distribution,
    "order_null_audit": profile.order_null_audit,
    "payment_method_breakdown": profile.payment_method_breakdown,
    "review_score_distribution": profile.review_score_distribution,
    "revenue_by_state": revenue.revenue_by_state,
    "revenue_by_category": revenue.revenue_by_category,
    "top_sellers": sellers.top_sellers,
    "late_delivery_by_state": delivery.late_delivery_by_state,
    "payment_behaviour": revenue.payment_behaviour,
    "delivery_speed_by_review": delivery.delivery_speed_by_review,
    "monthly_revenue_trend": revenue.monthly_revenue_trend,
    "monthly_trend_incremental_refresh": incremental.monthly_trend_incremental_refresh,
    "seller_ranking": sellers.seller_ranking,
    "delivery_timeliness": delivery.delivery_timeliness,
    "delivery_timeliness_detail": delivery.delivery_timeliness_detail,
    "seller_tiers_all": sellers.seller_tiers_all,
    "null_profile_all_columns": audits.null_profile_all_columns,
    "time_coverage_by_table": audits.time_coverage_by_table,
    "duplicate_row_audit": audits.duplicate_row_audit,
    "orphan_key_audit": audits.orphan_key_audit,
    "lifecycle_anomaly_audit": audits.lifecycle_anomaly_audit,
    "product_attribute_audit": audits.product_attribute_audit,
    "review_before_delivery_audit": audits.review_before_delivery_audit,
    "late_update_audit": audits.late_update_audit,
    "order_value_reconciliation": audits.order_value_reconciliation,
    "weekly_order_growth": trends.weekly_order_growth,
    "revenue_by_state_month": trends.revenue_by_state_month,
    "category_monthly_trend": trends.category_monthly_trend,
    "seller_monthly_growth": trends.seller_monthly_growth,
    "payment_mix_by_month": trends.payment_mix_by_month,
    "cancellation_rate_by_month": trends.cancellation_rate_by_month,
    "split_payment_share": trends.split_payment_share,
    "daily_orders_rolling": trends.daily_orders_rolling,
    "weekday_hour_orders": trends.weekday_hour_orders,
    "order_stage_lags": trends.order_stage_lags,
    "late_rate_by_state_month": trends.late_rate_by_state_month,
    "category_share": catalogue.category_share,
    "top_products": catalogue.top_products,
    "top_categories_per_state": catalogue.top_categories_per_state,
    "category_english_revenue": catalogue.category_english_revenue,
    "freight_by_weight_band": catalogue.freight_by_weight_band,
    "freight_ratio_by_state": catalogue.freight_ratio_by_state,
    "basket_size_distribution": catalogue.basket_size_distribution,
    "product_pair_counts": catalogue.product_pair_counts,
    "order_payment_rollup": catalogue.order_payment_rollup,
    "installments_by_price_band": catalogue.installments_by_price_band,
    "top_sellers_per_state": sellers.top_sellers_per_state,
    "late_rate_by_seller": sellers.late_rate_by_seller,
    "shipping_deadline_by_seller": sellers.shipping_deadline_by_seller,
    "seller_review_scorecard": sellers.seller_review_scorecard,
    "sellers_without_sales": sellers.sellers_without_sales,
    "seller_revenue_concentration": sellers.seller_revenue_concentration,
    "seller_customer_state_flow": sellers.seller_customer_state_flow,
    "approval_lag_bands": delivery.approval_lag_bands,
    "delivery_time_percentiles_by_state": delivery.delivery_time_percentiles_by_state,
    "estimate_accuracy_by_state": delivery.estimate_accuracy_by_state,
    "review_response_time": delivery.review_response_time,
    "customer_rfm": customers.customer_rfm,
    "rfm_segments": customers.rfm_segments,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "cohort_retention": customers.cohort_retention,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "review_text_stats": reviews.review_text_stats,
    "review_word_counts": reviews.review_word_counts,
    "latest_review_per_order": reviews.latest_review_per_order,
    "review_stratified_sample": reviews.review_stratified_sample,
    "review_score_by_category": reviews.review_score_by_category,
    "city_name_variants": places.city_name_variants,
    "revenue_by_city": places.revenue_by_city,
    "order_updates_upsert": status.order_updates_upsert,
    "order_status_as_of": status.order_status_as_of,
    "order_status_history": status.order_status_history,
    "order_updates_stream_upsert": streams.order_updates_stream_upsert,
    "order_updates_stream_dedupe": streams.order_updates_stream_dedupe,
    "status_change_windows": streams.status_change_windows,
    "payment_method_stream": streams.payment_method_stream,
    "raw_load_validate": loading.raw_load_validate,
    "order_fact_build": loading.order_fact_build,
    "analysis_report_run": report.analysis_report_run,
    "approx_buyers_by_state_month": approx.approx_buyers_by_state_month,
    "approx_delivery_quantiles": approx.approx_delivery_quantiles,
    "approx_top_products": approx.approx_top_products,
    "product_copurchase_components": graphs.product_copurchase_components,
    "category_fill_by_copurchase": graphs.category_fill_by_copurchase,
    "product_copurchase_rank": graphs.product_copurchase_rank,
    "review_score_model": models.review_score_model,
    "late_delivery_model": models.late_delivery_model,
    "delivery_days_model": models.delivery_days_model,
    "review_sentiment_model": models.review_sentiment_model,
    "repeat_buyer_model": models.repeat_buyer_model,
    "product_recommendations": models.product_recommendations,
    "monthly_revenue_forecast": models.monthly_revenue_forecast,
    "customer_segments_kmeans": models.customer_segments_kmeans,
    "open_orders_by_day": backlog.open_orders_by_day,
    "category_basket_rules": baskets.category_basket_rules,
    "category_purchase_sequences": baskets.category_purchase_sequences,
    "buyer_summaries_build": summaries.buyer_summaries_build,
    "revenue_cube_build": summaries.revenue_cube_build,
    "order_bundle_build": summaries.order_bundle_build,
    "review_score_drivers": reviews.review_score_drivers,
    "review_score_by_order_status": reviews.review_score_by_order_status,
    "time_to_second_order": customers.time_to_second_order,
    "new_vs_returning_revenue": customers.new_vs_returning_revenue,
    "late_delivery_causes": delivery.late_delivery_causes,
    "delivery_promise_calibration": delivery.delivery_promise_calibration,
    "delivery_promise_backtest": delivery.delivery_promise_backtest,
    "review_score_adjusted_by_state": delivery.review_score_adjusted_by_state,
    "review_reply_rate_by_seller": sellers.review_reply_rate_by_seller,
    "missed_handoff_alerts": alerts.missed_handoff_alerts,
}


def reference_sql(name: str) -> str | None:
    """Reference SQL of a query: ``sql/<name>.sql`` beside the module of its code."""
    fn = QUERIES.get(name)
    if fn is None:
        return None
    module = sys.modules[fn.__module__]
    path = os.path.join(os.path.dirname(module.__file__), "sql", f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()
