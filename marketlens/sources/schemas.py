"""Declared schemas of the raw marketplace extracts.

Timestamps of orders, items and reviews arrive as text and are parsed by the
jobs (see :mod:`marketlens.functions.timestamps`).  Money is ``decimal(18,2)``
so that sums do not depend on partitioning.
"""

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

_S, _I, _D, _M = StringType(), IntegerType(), DoubleType(), DecimalType(18, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS = {
    "market_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _S), ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S), ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _S), ("price", _M), ("freight_value", _M)),
    "customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
        ("customer_city", _S), ("customer_state", _S)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _M)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _S), ("review_answer_timestamp", _S)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_length", _I),
        ("product_description_length", _I), ("product_photos_qty", _I),
        ("product_weight_g", _I), ("product_length_cm", _I), ("product_height_cm", _I),
        ("product_width_cm", _I)),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _I), ("seller_city", _S),
        ("seller_state", _S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _I), ("geolocation_lat", _D), ("geolocation_lng", _D),
        ("geolocation_city", _S), ("geolocation_state", _S)),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "states": _schema(("postal", _S), ("name", _S), ("longitude", _D), ("latitude", _D)),
    "stop_words": _schema(("word", _S), ("lang", _S)),
    "lexicon": _schema(("word", _S), ("translation", _S)),
}

#: The nine transactional and catalogue extracts profiled by the report.
PROFILED_TABLES = ["market_orders", "order_items", "customers", "order_payments",
                   "order_reviews", "products", "sellers", "geolocation",
                   "category_translation"]

#: Tables whose repeated rows are identical copies within these key columns.
#: Deduplicating a projection that keeps the keys is then exact, so only the
#: columns a job needs are shuffled.
COPY_KEYS = {
    "market_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
}

#: Tables in which no row appears twice; they need no deduplication shuffle.
NO_REPEATED_ROWS = {"customers", "order_payments", "order_reviews", "products", "sellers",
                    "category_translation", "states", "stop_words", "lexicon"}

#: Column each table is hash-partitioned on before its exact repeats are
#: removed.  The whole-row deduplication is then done within partitions (its
#: grouping keys include the column), and the result stays partitioned by the
#: key that later joins use, so those joins need no second shuffle.
DEDUP_PARTITION = {
    "market_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
}

#: Text marker that the source CSV files use for a missing value.
MISSING_TEXT = "NA"
