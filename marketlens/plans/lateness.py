"""How likely an order arrives after the promised date, judged at its purchase."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.risk import chance, fit_chance, group_odds, is_early
from marketlens.session import output_dir
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import MarketTables

#: Share of the orders, the earliest ones, that the model is learned from.
TRAINING_SHARE = 0.7

#: Longer promises count as this many days.
LONGEST_PROMISE = 60

#: What groups orders for the rates of earlier ones, and the terms of the model.
GROUPS = ["state", "days", "seller"]
TERMS = [*(f"{group}_odds" for group in GROUPS), "promise", "items", "sellers", "freight", "price",
         "winter", "spring", "weekend"]


def promised_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders with what is known at their purchase, and whether they came late.

    Every order counts once, with or without items.  ``seller`` sold its first item.
    """
    times = orders.select(
        "order_id", "customer_id",
        parse_timestamp("order_purchase_timestamp").alias("purchased"),
        F.to_date(parse_timestamp("order_estimated_delivery_date")).alias("promised"),
        F.to_date(parse_timestamp("order_delivered_customer_date")).alias("delivered")).na.drop(
        subset=["purchased", "promised", "delivered"])
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.sum("price").cast("double").alias("price"),
        F.min_by("seller_id", "order_item_id").alias("seller"))
    days = F.datediff("promised", F.to_date("purchased"))
    year = 2 * math.pi * F.dayofyear("purchased") / 365.25

    def size(name: str):
        return F.ln(1 + F.greatest(F.lit(0.0), F.coalesce(F.col(name).cast("double"), F.lit(0.0)))) \
            .alias(name)

    return times.join(customers.select("customer_id", F.col("customer_state").alias("state")),
                      "customer_id", "left").join(baskets, "order_id", "left").select(
        "order_id", "purchased", "state", "seller",
        F.greatest(F.lit(-1), F.least(days, F.lit(LONGEST_PROMISE))).alias("days"),
        F.ln(F.greatest(F.lit(0), F.least(days, F.lit(LONGEST_PROMISE))) + 1.0).alias("promise"),
        *map(size, ("items", "sellers", "freight", "price")),
        F.cos(year).alias("winter"), F.sin(year).alias("spring"),
        (F.dayofweek("purchased").isin(1, 7)).cast("double").alias("weekend"),
        (F.col("delivered") > F.col("promised")).alias("late"))


def with_group_odds(orders: DataFrame, training: DataFrame) -> DataFrame:
    """Append the log-odds of lateness of each order's groups; 0 for groups not met in training."""
    for group in GROUPS:
        odds = group_odds(training, group, "late").withColumnRenamed(group, "_group")
        orders = orders.join(odds, F.col(group).eqNullSafe(F.col("_group")), "left") \
            .drop("_group").na.fill(0.0, [f"{group}_odds"])
    return orders


def late_delivery_risk_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Chance of lateness of the latest 30% of orders, learned from the orders before them.

    Rates of buyer states, promised days and sellers come from the first half of the training
    orders when the model is fitted on the other half, so that no order explains itself; the
    scored orders use the rates of all training orders.  The model is kept in ``model`` beside
    the scored orders.
    """
    base = out or output_dir(spark, "late_delivery_risk")
    t = MarketTables(spark, data_dir)
    orders = write_and_read(promised_orders(t.unique("market_orders", [
        "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date"]), t.raw("customers"), t.unique("order_items", [
            "seller_id", "price", "freight_value"])), f"{base}/orders")
    early = is_early(orders, "purchased", ["order_id"], TRAINING_SHARE)
    first = F.xxhash64("order_id") % 2 == 0
    training = orders.where(early)
    model = write_and_read(fit_chance(with_group_odds(training.where(~first), training.where(first)),
                                      TERMS, "late"), f"{base}/model")
    scored = with_group_odds(orders.where(~early), training)
    return write_and_read(scored.select("order_id", "late", chance(model).alias("probability")),
                          f"{base}/scored")
