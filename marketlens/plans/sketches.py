"""Approximate aggregates for profiling very large tables in one pass.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summaries of ``percentile_approx``: both keep a small,
mergeable sketch per group and task, so no task ever holds a group's values.
Heavy sellers are found with an exact per-seller count, which partial
aggregation already reduces to one row per seller and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.loaders import typed_orders
from marketlens.sources.tables import MarketTables, distinct_rows

#: Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_state(customers: DataFrame) -> DataFrame:
    """Estimated distinct persons per buyer state."""
    return (customers.groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD)
                 .cast("long").alias("distinct_buyers")))


def approx_distinct_buyers_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_state(MarketTables(spark, data_dir).raw("customers"))


def approx_delivery_quantiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of fractional delivery days per buyer state."""
    days = typed_orders(orders).select("customer_id", "delivery_days") \
        .where(F.col("delivery_days").isNotNull())
    joined = days.join(customers.select("customer_id", "customer_state"), "customer_id")
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.9)])
    agg = (joined.groupBy("customer_state")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("delivery_days", probs, QUANTILE_ACCURACY).alias("q")))
    return agg.select("customer_state", "n",
                      *[F.col("q")[i].alias(name) for i, name in
                        enumerate(["p25", "p50", "p75", "p90"])])


def approx_delivery_quantiles_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return approx_delivery_quantiles_by_state(distinct_rows(t.raw("market_orders"),
                                                            "market_orders"),
                                              t.raw("customers"))


def approx_heavy_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all item rows, with their counts.

    The table is scanned once: the per-seller counts feed both the total
    (summed from them) and the filter, and Spark reuses that one exchange.
    """
    per_seller = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"))
    total = per_seller.agg(F.sum("items").alias("_n"))
    return (per_seller.crossJoin(F.broadcast(total))
            .where(F.col("items") >= F.lit(min_share) * F.col("_n"))
            .select("seller_id", "items", (F.col("items") / F.col("_n")).alias("share")))


def approx_heavy_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_sellers(MarketTables(spark, data_dir).raw("order_items"))


APPROX_HEAVY_SELLERS_SQL = """
SELECT seller_id, count(*) AS items, count(*) / (SELECT count(*) FROM order_items) AS share
FROM order_items GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
"""

QUANTILE_COLUMNS = [("order_items", "price"), ("order_items", "freight_value"),
                    ("order_payments", "payment_value"), ("products", "product_weight_g")]


def approx_summary_quantiles(t: MarketTables, columns=QUANTILE_COLUMNS) -> DataFrame:
    """Approximate quartiles of money and size columns, one sketch pass per table."""
    frames = []
    for table in dict.fromkeys(name for name, _ in columns):
        cols = [c for name, c in columns if name == table]
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        raw = t.raw(table)
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            aggs += [F.count(v).alias(f"n{i}"),
                     F.percentile_approx(v, probs, QUANTILE_ACCURACY).alias(f"q{i}")]
        wide = raw.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                                  F.col(f"q{i}").alias("q")) for i, c in enumerate(cols)])
        frames.append(wide.select(F.explode(rows).alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name", "r.n",
            F.col("r.q")[0].alias("q1"), F.col("r.q")[1].alias("median"),
            F.col("r.q")[2].alias("q3")))
    return reduce(DataFrame.unionByName, frames)


def approx_summary_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_summary_quantiles(MarketTables(spark, data_dir))
