"""What is bought and paid together: category pairs and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import MarketTables


def categories_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories found in one order, with their lift over chance.

    Quantities do not matter.  The categories of an order are gathered from
    distinct (order, category) rows, so an order is as large as its assortment.
    """
    category = products.where("product_category_name is not null").select(
        "product_id", F.col("product_category_name").alias("category"))
    held = items.select("order_id", "product_id").join(category, "product_id") \
        .select("order_id", "category").distinct()
    orders = held.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("held"))
    single = held.groupBy("category").agg(F.count(F.lit(1)).alias("orders"))
    total = orders.agg(F.count(F.lit(1)).alias("total"))
    pairs = orders.where(F.size("held") > 1).select(
        F.posexplode("held").alias("place", "category_a"), "held").select(
        "category_a", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("category_b"))
    counts = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.join(single.toDF("category_a", "orders_a"), "category_a") \
        .join(single.toDF("category_b", "orders_b"), "category_b").crossJoin(total).select(
        "category_a", "category_b", "orders", "orders_a", "orders_b",
        (F.col("orders").cast("double") * F.col("total") / F.col("orders_a") / F.col("orders_b"))
        .alias("lift"))


def categories_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories that orders combine more often than chance suggests."""
    t = MarketTables(spark, data_dir)
    return categories_bought_together(t.raw("order_items"), t.raw("products"))


CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
           FROM order_items i JOIN products p USING (product_id)
           WHERE p.product_category_name IS NOT NULL),
s AS (SELECT category, count(*) AS orders FROM h GROUP BY 1),
n AS (SELECT count(DISTINCT order_id) AS total FROM h),
c AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.category < b.category GROUP BY 1, 2)
SELECT c.category_a, c.category_b, c.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(c.orders AS DOUBLE) * n.total / a.orders / b.orders AS lift
FROM c JOIN s a ON a.category = c.category_a JOIN s b ON b.category = c.category_b, n
"""


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Cost and payments of every order that has items or payments.

    ``items`` holds each item once.  A total with an unknown freight is unknown.
    """
    cost = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.when(F.count("freight_value") == F.count(F.lit(1)),
               F.sum(F.col("price") + F.col("freight_value"))).cast("decimal(28,2)")
        .alias("items_total"))
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("decimal(28,2)")
        .alias("paid"))
    none = F.lit(0).cast("long")
    return cost.join(paid, "order_id", "full").select(
        "order_id", F.coalesce("items", none).alias("items"),
        F.coalesce("payments", none).alias("payments"), "items_total", "paid",
        (F.col("paid") - F.col("items_total")).cast("decimal(28,2)").alias("difference"))


def payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order's items cost against what was paid for it."""
    t = MarketTables(spark, data_dir)
    return payment_reconciliation(t.unique("order_items", ["price", "freight_value"]),
                                  t.raw("order_payments"))


PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, count(*) AS items,
                  CASE WHEN count(freight_value) = count(*) THEN sum(price + freight_value) END AS c
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid
      FROM order_payments GROUP BY 1)
SELECT order_id, coalesce(items, 0) AS items, coalesce(payments, 0) AS payments,
       CAST(c AS DECIMAL(28,2)) AS items_total, CAST(paid AS DECIMAL(28,2)) AS paid,
       CAST(paid - c AS DECIMAL(28,2)) AS difference
FROM i FULL JOIN p USING (order_id)
"""
