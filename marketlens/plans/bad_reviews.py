"""How likely a customer who is asked for a review will write a bad one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.risk import chance, fit_chance, group_odds, is_early
from marketlens.session import output_dir
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import MarketTables

#: Share of the reviews, the earliest ones, that the model is learned from, and the best
#: score that counts as bad.
TRAINING_SHARE = 0.7
BAD_SCORE = 2

GROUPS = ["seller", "state", "category", "payment"]
TERMS = [*(f"{group}_odds" for group in GROUPS), "known", "delivered", "waited", "late", "late_days",
         "items", "sellers", "price", "freight", "installments"]


def asked_reviews(t: MarketTables) -> DataFrame:
    """Every review with a creation date, and what was known of its order on that day.

    A delivery after the review was asked for counts as not having happened.  Reviews of unknown
    orders and orders without items have zeros.
    """
    orders = t.unique("market_orders", ["customer_id", "order_purchase_timestamp",
                                        "order_delivered_customer_date",
                                        "order_estimated_delivery_date"]).select(
        "order_id", "customer_id",
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("bought"),
        parse_timestamp("order_delivered_customer_date").alias("arrived"),
        F.to_date(parse_timestamp("order_estimated_delivery_date")).alias("promised"))
    first = F.min_by(F.struct("seller_id", "product_id"), "order_item_id").alias("first")
    baskets = t.unique("order_items", ["seller_id", "product_id", "price", "freight_value"]) \
        .groupBy("order_id").agg(
            first, F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"),
            F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    payments = t.raw("order_payments").groupBy("order_id").agg(
        F.max_by("payment_type", F.struct("payment_value", "payment_type")).alias("payment"),
        F.max("payment_installments").alias("installments"))
    asked = t.raw("order_reviews").select(
        "review_id", "order_id", parse_timestamp("review_creation_date").alias("asked"),
        (F.col("review_score") <= BAD_SCORE).alias("bad")).where("asked IS NOT NULL")
    rows = asked.join(orders, "order_id", "left").join(baskets, "order_id", "left") \
        .join(payments, "order_id", "left") \
        .join(t.raw("customers").select("customer_id", F.col("customer_state").alias("state")),
              "customer_id", "left") \
        .join(t.raw("products").select(F.col("product_id").alias("_product"),
                                       F.col("product_category_name").alias("category")),
              F.col("first.product_id") == F.col("_product"), "left")

    day = F.to_date("asked")
    arrived = F.coalesce(F.col("arrived") <= F.col("asked"), F.lit(False))
    reached = F.when(arrived, F.to_date("arrived")).otherwise(day)

    def number(value, name: str):
        return F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)

    def size(name: str):
        return number(F.ln(1 + F.greatest(F.lit(0.0), F.col(name).cast("double"))), name)

    late = F.greatest(F.lit(0), F.datediff(reached, "promised"))
    return rows.select(
        "review_id", "order_id", "asked", F.coalesce("bad", F.lit(False)).alias("bad"),
        F.col("first.seller_id").alias("seller"), "state", "category", "payment",
        number(F.col("bought").isNotNull(), "known"), arrived.cast("double").alias("delivered"),
        number(F.ln(1 + F.greatest(F.lit(0), F.datediff(reached, "bought"))), "waited"),
        number(late > 0, "late"), number(F.ln(1 + late), "late_days"),
        *map(size, ("items", "sellers", "price", "freight", "installments")))


def with_group_odds(reviews: DataFrame, training: DataFrame) -> DataFrame:
    """Append the log-odds of a bad review of each row's groups; 0 for groups not met before."""
    for group in GROUPS:
        odds = group_odds(training, group, "bad").withColumnRenamed(group, "_group")
        reviews = reviews.join(odds, F.col(group).eqNullSafe(F.col("_group")), "left") \
            .drop("_group").na.fill(0.0, [f"{group}_odds"])
    return reviews


def bad_review_risk_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Chance of a bad score for the latest 30% of reviews, learned from those before them.

    The rates of groups come from one half of the training reviews when the model is fitted on
    the other.  The model is kept in ``model`` beside the scored reviews.
    """
    base = out or output_dir(spark, "bad_review_risk")
    reviews = write_and_read(asked_reviews(MarketTables(spark, data_dir)), f"{base}/reviews")
    early = is_early(reviews, "asked", ["review_id", "order_id"], TRAINING_SHARE)
    first = F.xxhash64("review_id", "order_id") % 2 == 0
    training = reviews.where(early)
    model = write_and_read(fit_chance(with_group_odds(training.where(~first), training.where(first)),
                                      TERMS, "bad"), f"{base}/model")
    scored = with_group_odds(reviews.where(~early), training)
    return write_and_read(scored.select("review_id", "order_id", "bad",
                                        chance(model).alias("probability")), f"{base}/scored")
