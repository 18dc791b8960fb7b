"""marketlens: marketplace analytics on Spark.

Given the tables of an online marketplace (customers, sellers, products, order
headers, order item lines, payments, reviews, a status change feed and a
category lookup), the package profiles and audits the data, breaks revenue
down by state, category, seller and payment method, tracks growth over time,
ranks and tiers sellers, relates delivery performance to review scores, keeps
an order-state table current from the change feed (batch and streaming), and
fits a few predictive models.

Layout:

* ``sources``   -- table schemas, reading, cleaning, shared work folders
* ``functions`` -- column expressions (exact rounding, durations, text)
* ``operators`` -- schema-agnostic DataFrame -> DataFrame building blocks
* ``plans``     -- the analyses, each a function ``(spark, source) -> DataFrame``
* ``streaming`` -- Structured Streaming jobs over the feed tables
"""

__version__ = "0.1.0"
