"""The item-by-review fact table and the delivery-time histogram built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import elapsed_days, with_parsed_timestamps
from marketlens.plans import sqlparts as q
from marketlens.session import output_dir
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import MarketTables

ORDER_TIMESTAMPS = ["order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"]

FACT_COLUMNS = ["order_id", "order_item_id", "review_id", "product_id", "seller_id",
                "customer_unique_id", "price", "freight_value", "product_category_name",
                "seller_state", "customer_state", "review_score", "order_purchase_timestamp",
                "order_delivered_customer_date", "delivery_days"]


def order_facts(t: MarketTables) -> DataFrame:
    """Items joined to products, sellers, reviews, orders and buyers.

    One row per item and matching review of its order.  Each input is
    cleaned first (blank text stays), the order timestamps are parsed and
    ``delivery_days`` is the fractional time from approval to delivery.
    Rows with any missing value are dropped at the end; since every joined
    table contributes a column that cleaning guarantees to be present, an
    unmatched left join always leaves a NULL, so the left joins followed by
    that drop equal inner joins plus non-NULL parsed timestamps -- which is
    how the plan is written, letting Spark filter before joining.
    """
    orders = with_parsed_timestamps(
        t.clean("market_orders", ["customer_id", *ORDER_TIMESTAMPS]),
        ORDER_TIMESTAMPS)
    orders = orders.where(" AND ".join(f"{c} IS NOT NULL" for c in ORDER_TIMESTAMPS))
    items = t.clean("order_items", ["product_id", "seller_id", "price", "freight_value"])
    reviews = t.clean("order_reviews").select("order_id", "review_id", "review_score")
    products = t.clean("products").select("product_id", "product_category_name")
    sellers = t.clean("sellers").select("seller_id", "seller_state")
    customers = t.clean("customers").select("customer_id", "customer_unique_id",
                                            "customer_state")
    facts = (items.join(orders, "order_id")
             .join(reviews, "order_id")
             .join(products, "product_id")
             .join(sellers, "seller_id")
             .join(customers, "customer_id")
             .withColumn("delivery_days", elapsed_days(F.col("order_delivered_customer_date"),
                                                       F.col("order_approved_at"))))
    return facts.select(*FACT_COLUMNS)


def order_facts_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the fact table, write it, and return the written table."""
    path = out or output_dir(spark, "order_facts")
    return write_and_read(order_facts(MarketTables(spark, data_dir)), path)


def _facts_sql() -> str:
    ts = ", ".join(f"{q.parse_ts('o.' + c)} AS {c}" for c in ORDER_TIMESTAMPS)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_TIMESTAMPS)
    return f"""
SELECT i.order_id, i.order_item_id, r.review_id, i.product_id, i.seller_id,
       c.customer_unique_id, i.price, i.freight_value, p.product_category_name,
       s.seller_state, c.customer_state, r.review_score,
       o.order_purchase_timestamp, o.order_delivered_customer_date,
       epoch(o.order_delivered_customer_date - o.order_approved_at) / 86400.0 AS delivery_days
FROM {q.clean('order_items')} i
JOIN (SELECT * FROM (SELECT o.order_id, o.customer_id, {ts} FROM {q.clean('market_orders')} o)
      WHERE {not_null}) o USING (order_id)
JOIN {q.clean('order_reviews')} r USING (order_id)
JOIN {q.clean('products')} p USING (product_id)
JOIN {q.clean('sellers')} s USING (seller_id)
JOIN {q.clean('customers')} c USING (customer_id)
"""


ORDER_FACTS_SQL = _facts_sql()


def delivery_time_distribution(facts: DataFrame, width: float = 2.0) -> DataFrame:
    """Histogram of delivery days in bins of ``width`` days.

    A value d falls in the bin centred on c = width * ceil((d - width/2) / width),
    which covers (c - width/2, c].  Only non-empty bins are returned; the
    count is of fact rows (items by reviews).
    """
    centre = F.lit(width) * F.ceil((F.col("delivery_days") - F.lit(width / 2)) / F.lit(width))
    return (facts.groupBy(centre.cast("double").alias("bin_centre"))
            .agg(F.count(F.lit(1)).alias("n")))


def delivery_time_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_time_distribution(order_facts(MarketTables(spark, data_dir)))


DELIVERY_TIME_DISTRIBUTION_SQL = f"""
SELECT CAST(2 * ceil((delivery_days - 1) / 2) AS DOUBLE) AS bin_centre, count(*) AS n
FROM ({ORDER_FACTS_SQL}) GROUP BY 1
"""
