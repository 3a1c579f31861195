"""Everything known about an order in one nested record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.session import output_dir
from marketlens.sources.loaders import ORDER_TIMESTAMPS, typed_orders
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import MarketTables

#: Lists of a record: the extract, the number or name that orders it, and its other columns.
PARTS = {
    "items": ("order_items", "order_item_id", ["product_id", "seller_id", "shipping_limit_date",
                                               "price", "freight_value"]),
    "payments": ("order_payments", "payment_sequential", ["payment_type", "payment_installments",
                                                          "payment_value"]),
    "reviews": ("order_reviews", "review_id", [
        "review_score", "review_comment_title", "review_comment_message", "review_creation_date",
        "review_answer_timestamp"]),
}

_TIMES = {"shipping_limit_date", "review_creation_date", "review_answer_timestamp"}


def order_records(t: MarketTables) -> DataFrame:
    """One row per order with its buyer and the lists of its items, payments and reviews.

    Each list is gathered before the join, so two items and two payments stay two each.  Orders
    without members of a list have an empty one.
    """
    customers = t.raw("customers").select("customer_id", "customer_unique_id", "customer_state")
    found = typed_orders(t.unique("market_orders")).join(customers, "customer_id", "left")
    for name, (table, place, values) in PARTS.items():
        member = F.struct(place, *(parse_timestamp(value).alias(value) if value in _TIMES
                                   else F.col(value) for value in values))
        rows = t.raw(table).dropDuplicates(["order_id", place])
        found = found.join(rows.groupBy("order_id").agg(
            F.array_sort(F.collect_list(member)).alias(name)), "order_id", "left") \
            .withColumn(name, F.coalesce(name, F.array().cast(
                rows.select(F.array(member).alias(name)).schema[name].dataType)))
    return found.select("order_id", "order_status", *ORDER_TIMESTAMPS, "customer_unique_id",
                        "customer_state", *PARTS)


def order_records_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the nested record of every order and return the written table."""
    base = out or output_dir(spark, "order_records")
    return write_and_read(order_records(MarketTables(spark, data_dir)), f"{base}/records")
