"""Schemas of the marketplace tables and a bundle that loads and cleans them.

Every analysis takes ``(spark, source)``.  ``source`` is either a folder that
holds one Parquet file (or directory) per table, named ``<table>.parquet``,
or a mapping from table name to DataFrame, or an existing ``Marketplace``.

Four tables arrive from exports and feeds that can deliver the same row twice:
``order_headers``, ``order_items``, ``payments`` and ``order_updates``.
Analyses read them through ``Marketplace.table`` which removes identical
repeats.  In these tables rows that share the natural key are copies of one
another, so keeping one row per key removes exactly the identical repeats;
comparing keys instead of whole rows lets Spark read only the columns a
query uses.  The removal is an aggregation on the whole key: copies combine
map-side before the shuffle, and the shuffle hashes on every key column, so
one order with a very large number of lines is still spread over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", LongType()),
        ("customer_unique_id", LongType()),
        ("customer_zip_code_prefix", StringType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "sellers": _schema(
        ("seller_id", LongType()),
        ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("product_category_name", StringType()),
        ("product_name_length", IntegerType()),
        ("product_description_length", IntegerType()),
        ("product_photos_qty", IntegerType()),
        ("product_weight_g", IntegerType()),
        ("product_length_cm", IntegerType()),
        ("product_height_cm", IntegerType()),
        ("product_width_cm", IntegerType()),
    ),
    "order_headers": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", TimestampNTZType()),
        ("order_approved_at", TimestampNTZType()),
        ("order_delivered_carrier_date", TimestampNTZType()),
        ("order_delivered_customer_date", TimestampNTZType()),
        ("order_estimated_delivery_date", TimestampNTZType()),
    ),
    "order_items": _schema(
        ("order_id", LongType()),
        ("order_item_id", IntegerType()),
        ("product_id", LongType()),
        ("seller_id", LongType()),
        ("shipping_limit_date", TimestampNTZType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "payments": _schema(
        ("order_id", LongType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", IntegerType()),
        ("payment_value", MONEY),
    ),
    "reviews": _schema(
        ("review_id", LongType()),
        ("order_id", LongType()),
        ("review_score", IntegerType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", TimestampNTZType()),
        ("review_answer_timestamp", TimestampNTZType()),
    ),
    "order_updates": _schema(
        ("update_id", LongType()),
        ("order_id", LongType()),
        ("order_status", StringType()),
        ("status_at", TimestampNTZType()),
        ("ingested_at", TimestampNTZType()),
        ("source_system", StringType()),
    ),
    "category_names": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
        ("department", StringType()),
    ),
}

# The seven tables of the core analysis, in report order.  The order export is
# reported under the name ``orders``.
CORE_TABLES: tuple[tuple[str, str], ...] = (
    ("customers", "customers"),
    ("sellers", "sellers"),
    ("products", "products"),
    ("orders", "order_headers"),
    ("order_items", "order_items"),
    ("payments", "payments"),
    ("reviews", "reviews"),
)

# Tables whose identical repeated rows count once, with their natural key
# (rows sharing the key are copies).
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "order_updates": ("update_id",),
}

# Partition column for the repeat removal: the join key of later steps.
class SchemaError(ValueError):
    """A table lacks a column that the analyses need."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` with their declared types.

    Extra columns are dropped; a missing column raises ``SchemaError``.
    Identifiers stored as text are cast to ``long``.
    """
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaError(f"table {name} lacks columns {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and conform it to the declared schema."""
    path = os.path.join(folder, f"{name}.parquet")
    return conform(spark.read.parquet(path), name)


def drop_repeats(df: DataFrame, name: str) -> DataFrame:
    """Remove identical repeated rows of a feed table, one row per natural key.

    Spark runs this as a partial aggregation before the shuffle and a final
    one after it, hashed on all key columns.
    """
    if name not in FEED_KEYS:
        return df
    return df.dropDuplicates(list(FEED_KEYS[name]))


class Marketplace:
    """Lazily loaded marketplace tables.

    ``raw(name)`` is the table as stored (conformed to its schema);
    ``table(name)`` additionally removes identical repeats of the feed tables.
    DataFrames are memoised per bundle so one plan that uses a table twice
    refers to the same subtree and Spark can reuse its exchanges.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if name in self._frames:
                self._raw[name] = conform(self._frames[name], name)
            elif self.folder is not None:
                self._raw[name] = read_table(self.spark, self.folder, name)
            else:
                raise KeyError(f"no table {name}")
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._clean:
            self._clean[name] = drop_repeats(self.raw(name), name)
        return self._clean[name]

    def table_where(self, name: str, condition: Column) -> DataFrame:
        """Rows of ``table(name)`` that meet ``condition``, filtered before repeat removal.

        Copies are identical rows, so filtering first keeps the same rows;
        it lets the filter reach the Parquet scan (row-group statistics),
        which Spark cannot do through the de-duplication.
        """
        return drop_repeats(self.raw(name).where(condition), name)

    # Short names for the tables every analysis uses.
    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    def delivered_orders(self) -> DataFrame:
        """Order headers whose status is exactly ``delivered``."""
        return self.orders.where(F.col("order_status") == "delivered")


def marketplace(spark: SparkSession, source: object) -> Marketplace:
    """Turn a folder, a mapping of DataFrames or a bundle into a ``Marketplace``."""
    if isinstance(source, Marketplace):
        return source
    if isinstance(source, Mapping):
        return Marketplace(spark, frames=source)
    if isinstance(source, (str, os.PathLike)):
        return Marketplace(spark, folder=os.fspath(source))
    raise TypeError(f"cannot read marketplace tables from {type(source).__name__}")
