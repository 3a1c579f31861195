"""How orders move through their stages: the open ones day by day, and where time is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables

#: Stages in order: name, and the timestamps at which each begins and ends.
STAGES = [("approval", "order_purchase_timestamp", "order_approved_at"),
          ("handover", "order_approved_at", "order_delivered_carrier_date"),
          ("transport", "order_delivered_carrier_date", "order_delivered_customer_date")]


def align_by_date(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of two daily series side by side; values of days that one of them lacks are 0."""
    return left.join(right, "date", "full").na.fill(0)


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Orders opened and closed on each day, and those still open after it.

    Orders open with their purchase and close with their delivery.  Canceled and unavailable
    ones do not count, nor do delivered ones without a delivery time, as nobody knows when they
    closed.
    """
    status = F.coalesce("order_status", F.lit(""))
    days = orders.select(
        status.alias("status"), F.to_date(parse_timestamp("order_purchase_timestamp")).alias("opened"),
        F.to_date(parse_timestamp("order_delivered_customer_date")).alias("closed")).where(
        F.col("opened").isNotNull() & ~F.col("status").isin("canceled", "unavailable")
        & ~((F.col("status") == "delivered") & F.col("closed").isNull()))

    def daily(event: str) -> DataFrame:
        return days.where(F.col(event).isNotNull()).groupBy(F.col(event).alias("date")) \
            .agg(F.count(F.lit(1)).alias(event))

    # One row per day of the calendar.
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return align_by_date(daily("opened"), daily("closed")).select(
        "date", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(until)
        .alias("backlog"))


def order_backlog_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, how many orders come in, are delivered and are still open."""
    t = MarketTables(spark, data_dir)
    return order_backlog_by_day(t.unique("market_orders", [
        "order_status", "order_purchase_timestamp", "order_delivered_customer_date"]))


ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH o AS (
  SELECT CAST({q.parse_ts('order_purchase_timestamp')} AS DATE) AS opened,
         CAST({q.parse_ts('order_delivered_customer_date')} AS DATE) AS closed, order_status
  FROM {q.unique('market_orders')}),
k AS (SELECT * FROM o WHERE opened IS NOT NULL
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
      AND NOT (coalesce(order_status, '') = 'delivered' AND closed IS NULL)),
d AS (SELECT opened AS date, 1 AS opened, 0 AS closed FROM k
      UNION ALL SELECT closed, 0, 1 FROM k WHERE closed IS NOT NULL)
SELECT date, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed,
       CAST(sum(sum(opened) - sum(closed)) OVER (ORDER BY date) AS BIGINT) AS backlog
FROM d GROUP BY date
"""


def order_stage_times(orders: DataFrame) -> DataFrame:
    """Days that orders spend in each stage, by month of purchase.

    Lengths are counted per second first, so a quantile holds distinct lengths, however many
    orders a month has.
    """
    times = {name: parse_timestamp(name) for name in dict.fromkeys(
        column for _, *ends in STAGES for column in ends)}
    month = F.trunc("order_purchase_timestamp", "month").alias("month")

    def length(stage: str, begin: str, end: str):
        apart = F.timestamp_diff("SECOND", F.col(begin), F.col(end))
        return F.struct(F.lit(stage).alias("stage"), apart.alias("seconds"))

    lengths = orders.select([value.alias(name) for name, value in times.items()]).where(
        "order_purchase_timestamp IS NOT NULL").select(
        month, F.explode(F.array(*(length(*stage) for stage in STAGES))).alias("x")) \
        .select("month", "x.*").where("seconds IS NOT NULL") \
        .groupBy("month", "stage", "seconds").agg(F.count(F.lit(1)).alias("n"))
    quantiles = F.percentile("seconds", F.array(F.lit(0.5), F.lit(0.9)), F.col("n"))
    return lengths.groupBy("month", "stage").agg(
        F.sum("n").alias("orders"), (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 86400)
        .alias("mean_days"), quantiles.alias("q")).select(
        "month", "stage", "orders", "mean_days", (F.col("q")[0] / 86400).alias("median_days"),
        (F.col("q")[1] / 86400).alias("p90_days"))


def order_stage_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which stage orders lose time: approval, hand-over to the carrier or transport."""
    return order_stage_times(MarketTables(spark, data_dir).unique("market_orders", [
        column for column in dict.fromkeys(name for _, *ends in STAGES for name in ends)]))


_STAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT month, '{stage}' AS stage, epoch({end} - {begin}) / 86400.0 AS days FROM o"
    for stage, begin, end in STAGES)

ORDER_STAGE_TIMES_SQL = f"""
WITH o AS (
  SELECT CAST(date_trunc('month', {q.parse_ts('order_purchase_timestamp')}) AS DATE) AS month,
         {', '.join(f"{q.parse_ts(name)} AS {name}" for name in
                    ('order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                     'order_delivered_customer_date'))}
  FROM {q.unique('market_orders')}),
s AS ({_STAGE_SQL})
SELECT month, stage, count(*) AS orders, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM s WHERE month IS NOT NULL AND days IS NOT NULL GROUP BY 1, 2
"""
