"""How unevenly revenue is spread over products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import running_positions
from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables


def product_revenue_concentration(items: DataFrame, products: DataFrame) -> DataFrame:
    """All products by falling revenue, with the share of all revenue that they reach together."""
    revenue = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("revenue"))
    placed = running_positions(revenue, [F.desc("revenue"), F.asc("product_id")], "revenue")
    return placed.join(products.select("product_id", "product_category_name"), "product_id", "left") \
        .select("product_id", "product_category_name", "items", "revenue", "position",
                F.try_divide(F.col("running").cast("double"), F.col("total").cast("double"))
                .alias("running_share"))


def product_revenue_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few products earn most of the money."""
    t = MarketTables(spark, data_dir)
    return product_revenue_concentration(t.unique("order_items", ["product_id", "price"]),
                                         t.raw("products"))


PRODUCT_REVENUE_CONCENTRATION_SQL = f"""
WITH r AS (SELECT product_id, count(*) AS items, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
           FROM {q.unique('order_items')} GROUP BY 1),
w AS (SELECT *, row_number() OVER o AS position, sum(revenue) OVER o AS running,
             sum(revenue) OVER () AS total
      FROM r WINDOW o AS (ORDER BY revenue DESC, product_id COLLATE "binary"))
SELECT w.product_id, p.product_category_name, items, revenue, position,
       CASE WHEN total <> 0 THEN CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share
FROM w LEFT JOIN products p USING (product_id)
"""
