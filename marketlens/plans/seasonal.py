"""Seasonal best sellers: the top products of each delivery season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.relational import rank_within
from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables


def season_of(month: Column) -> Column:
    """Southern-hemisphere season of a calendar month."""
    return (F.when(month.isin(9, 10, 11), "spring")
            .when(month.isin(12, 1, 2), "summer")
            .when(month.isin(3, 4, 5), "autumn")
            .when(month.isin(6, 7, 8), "winter"))


def seasonal_top_products(orders: DataFrame, items: DataFrame, products: DataFrame,
                          translation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of each season, ties kept.

    The season comes from the month the order was delivered; items without a
    parsed delivery date are dropped.  Products are ranked first and only
    then restricted to categories with an English name, so a season may show
    fewer than ``n`` rows.  Items are counted before they meet the catalogue,
    so that join moves one row per product and season.  The rank filter is
    planned as a per-task group limit before the shuffle, so each season's
    window sees only candidates.
    """
    seasons = (orders.select("order_id", season_of(F.month(
        parse_timestamp("order_delivered_customer_date"))).alias("season"))
        .where(F.col("season").isNotNull()))
    sold = (items.select("order_id", "product_id").join(seasons, "order_id")
            .groupBy("product_id", "season").agg(F.count(F.lit(1)).alias("total_sold"))
            .join(products.select("product_id"), "product_id", "left_semi"))
    top = rank_within(sold, ["season"], [F.desc("total_sold")], n)
    english = (products.select("product_id", "product_category_name")
               .join(translation, "product_category_name")
               .select("product_id", F.col("product_category_name_english").alias("category_english")))
    return top.join(english, "product_id").select("product_id", "season", "total_sold", "rank",
                                                  "category_english")


def seasonal_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return seasonal_top_products(t.clean("market_orders", ["order_delivered_customer_date"]),
                                 t.clean("order_items", ["product_id"]),
                                 t.clean("products"), t.raw("category_translation"))


def seasonal_category_totals(top_products: DataFrame) -> DataFrame:
    """Sales of the seasonal best sellers summed by season and English category."""
    return (top_products.groupBy("season", "category_english")
            .agg(F.sum("total_sold").alias("total_sold")))


def seasonal_category_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_category_totals(seasonal_top_products_job(spark, data_dir))


SEASONAL_TOP_PRODUCTS_SQL = f"""
WITH o AS (
  SELECT order_id, CASE WHEN m IN (9, 10, 11) THEN 'spring' WHEN m IN (12, 1, 2) THEN 'summer'
                        WHEN m IN (3, 4, 5) THEN 'autumn' WHEN m IN (6, 7, 8) THEN 'winter' END AS season
  FROM (SELECT order_id, month({q.parse_ts('order_delivered_customer_date')}) AS m
        FROM {q.clean('market_orders')})),
sold AS (
  SELECT i.product_id, o.season, count(*) AS total_sold
  FROM {q.clean('order_items')} i JOIN o USING (order_id)
  JOIN {q.clean('products')} p USING (product_id)
  WHERE o.season IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY total_sold DESC) AS INTEGER) AS rank
  FROM sold)
SELECT r.product_id, r.season, r.total_sold, r.rank, c.product_category_name_english AS category_english
FROM ranked r JOIN {q.clean('products')} p USING (product_id)
JOIN category_translation c ON c.product_category_name = p.product_category_name
WHERE r.rank <= 10
"""

SEASONAL_CATEGORY_TOTALS_SQL = f"""
SELECT season, category_english, CAST(sum(total_sold) AS BIGINT) AS total_sold
FROM ({SEASONAL_TOP_PRODUCTS_SQL}) GROUP BY 1, 2
"""
