"""Buyer and order-calendar analyses: cities, repeat buyers, order timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.relational import dense_codes, top_k
from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables


def top_cities(customers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` buyer cities with the most buyer records and each one's share of them.

    Cities are compared as exact text, so spelling variants of one place are
    separate cities.  ``pct`` divides by the total of the kept rows.
    """
    counts = customers.groupBy("customer_city").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, k, [F.desc("n"), F.asc("customer_city")])
    total = F.sum("n").over(Window.partitionBy())  # over at most k rows
    return top.select("customer_city", "n", (F.col("n") * 100.0 / total).alias("pct"), "rank")


def top_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities(MarketTables(spark, data_dir).clean("customers"))


TOP_CITIES_SQL = f"""
WITH c AS (SELECT customer_city, count(*) AS n FROM {q.clean('customers')} GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, customer_city) AS INTEGER) AS rank FROM c)
SELECT customer_city, n, 100.0 * n / sum(n) OVER () AS pct, rank FROM r WHERE rank <= 20
"""


def purchase_frequency(customers: DataFrame) -> DataFrame:
    """Buyer records (one per order) per person."""
    return customers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))


def purchase_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_frequency(MarketTables(spark, data_dir).clean("customers"))


PURCHASE_FREQUENCY_SQL = f"""
SELECT customer_unique_id, count(*) AS n FROM {q.clean('customers')} GROUP BY 1
"""


def _purchase_time(orders: DataFrame) -> DataFrame:
    return orders.select(parse_timestamp("order_purchase_timestamp").alias("ts"))


def orders_by_day_of_month(orders: DataFrame) -> DataFrame:
    """Orders per day of the month of purchase (NULL for unparsable times)."""
    return (_purchase_time(orders).groupBy(F.dayofmonth("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders per hour of the day of purchase, local time as written."""
    return (_purchase_time(orders).groupBy(F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Orders per calendar month of purchase; months without orders are absent."""
    return (_purchase_time(orders).groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketTables(spark, data_dir).clean("market_orders", ["order_purchase_timestamp"])


def orders_by_day_of_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_day_of_month(_orders(spark, data_dir))


def orders_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_by_hour(_orders(spark, data_dir))


def monthly_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_orders(_orders(spark, data_dir))


_PURCHASE_TS = q.parse_ts("order_purchase_timestamp")

ORDERS_BY_DAY_OF_MONTH_SQL = f"""
SELECT CAST(day({_PURCHASE_TS}) AS INTEGER) AS day, count(*) AS n
FROM {q.clean('market_orders')} GROUP BY 1
"""

ORDERS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_PURCHASE_TS}) AS INTEGER) AS hour, count(*) AS n
FROM {q.clean('market_orders')} GROUP BY 1
"""

MONTHLY_ORDERS_SQL = f"""
SELECT CAST(date_trunc('month', {_PURCHASE_TS}) AS DATE) AS month, count(*) AS n
FROM {q.clean('market_orders')} GROUP BY 1
"""


def state_label_encoding(customers: DataFrame) -> DataFrame:
    """1-based code of each distinct buyer state in binary order."""
    return dense_codes(customers, "customer_state", "code")


def state_label_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_label_encoding(MarketTables(spark, data_dir).raw("customers"))


STATE_LABEL_ENCODING_SQL = """
SELECT customer_state,
       CAST(row_number() OVER (ORDER BY customer_state COLLATE "binary") AS INTEGER) AS code
FROM (SELECT DISTINCT customer_state FROM customers WHERE customer_state IS NOT NULL)
"""


def order_first_item(items: DataFrame) -> DataFrame:
    """The item with the lowest item number of every order, and the order's item count."""
    item_cols = ["order_item_id", "product_id", "seller_id", "price", "freight_value"]
    # The smallest struct is the lowest item number; should one number carry
    # two different rows, the remaining fields (NULL first) decide.
    first = F.min(F.struct(*item_cols)).alias("first")
    return (items.groupBy("order_id")
            .agg(first, F.countDistinct("order_item_id").alias("n_items"))
            .select("order_id", *[F.col(f"first.{c}").alias(c) for c in item_cols], "n_items"))


def order_first_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_first_item(MarketTables(spark, data_dir).unique(
        "order_items", ["product_id", "seller_id", "price", "freight_value"]))


ORDER_FIRST_ITEM_SQL = f"""
WITH i AS {q.unique('order_items')}
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, n_items
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, product_id,
                 seller_id, price NULLS FIRST, freight_value NULLS FIRST) AS rn,
             count(DISTINCT order_item_id) OVER (PARTITION BY order_id) AS n_items
      FROM i)
WHERE rn = 1
"""


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons by the month of their first purchase who buy again so many months later.

    A person with very many orders is reduced to distinct months before the months of
    one person meet.
    """
    purchases = orders.select(
        "customer_id", F.trunc(parse_timestamp("order_purchase_timestamp"), "month").alias("month"))
    months = purchases.where("month is not null").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id") \
        .select("customer_unique_id", "month").distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    return months.join(first, "customer_unique_id").groupBy("cohort_month", later).agg(
        F.count(F.lit(1)).alias("buyers")).join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers that buys again in later months."""
    t = MarketTables(spark, data_dir)
    return customer_cohort_retention(
        t.unique("market_orders", ["customer_id", "order_purchase_timestamp"]), t.raw("customers"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT c.customer_unique_id AS person,
                  CAST(date_trunc('month', {q.parse_ts('o.order_purchase_timestamp')}) AS DATE) AS m
           FROM market_orders o JOIN customers c USING (customer_id)),
d AS (SELECT person, m, min(m) OVER (PARTITION BY person) AS first FROM p WHERE m IS NOT NULL),
s AS (SELECT first, count(DISTINCT person) AS n FROM d GROUP BY 1)
SELECT d.first AS cohort_month, CAST(datediff('month', d.first, d.m) AS INTEGER) AS months_later,
       count(*) AS buyers, any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retention
FROM d JOIN s ON s.first = d.first GROUP BY 1, 2
"""
