"""The whole exploration, business-metric and advanced-analytics script, run end to end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import delivery, profile, revenue, sellers
from marketlens.sources.tables import marketplace

# The analyses of the script, in the order it runs them.
SCRIPT = (
    ("table_row_counts", profile.table_row_counts),
    ("order_date_range", profile.order_date_range),
    ("order_status_distribution", profile.order_status_distribution),
    ("order_null_audit", profile.order_null_audit),
    ("payment_method_breakdown", profile.payment_method_breakdown),
    ("review_score_distribution", profile.review_score_distribution),
    ("revenue_by_state", revenue.revenue_by_state),
    ("revenue_by_category", revenue.revenue_by_category),
    ("top_sellers", sellers.top_sellers),
    ("late_delivery_by_state", delivery.late_delivery_by_state),
    ("payment_behaviour", revenue.payment_behaviour),
    ("delivery_speed_by_review", delivery.delivery_speed_by_review),
    ("monthly_revenue_trend", revenue.monthly_revenue_trend),
    ("seller_ranking", sellers.seller_ranking),
    ("delivery_timeliness", delivery.delivery_timeliness),
)


def report_results(spark: SparkSession, source: object) -> list[tuple[str, DataFrame]]:
    """Each result set of the script, in order, over one shared table bundle."""
    m = marketplace(spark, source)
    return [(name, fn(spark, m)) for name, fn in SCRIPT]


def analysis_report_run(spark: SparkSession, source: object) -> DataFrame:
    """All result sets of the script as one table: step, query, row position and the row as JSON.

    Every result set is small (grouped by a bounded key or cut to a top-k),
    so numbering its rows in their sorted order is cheap.
    """
    parts = []
    for step, (name, df) in enumerate(report_results(spark, source), start=1):
        tagged = df.select(F.monotonically_increasing_id().alias("_pos"),
                           F.to_json(F.struct(*df.columns)).alias("row"))
        parts.append(tagged.select(F.lit(step).alias("step"), F.lit(name).alias("query_name"),
                                   F.row_number().over(Window.orderBy("_pos")).alias("row_number"), "row"))
    return reduce(DataFrame.unionByName, parts)
