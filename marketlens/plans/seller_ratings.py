"""What buyers think of each seller, fair to those with few reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables

#: Highest score that counts as bad, and the reviews that the general mean weighs as much as.
BAD_SCORE = 2
GENERAL_WEIGHT = 10


def seller_ratings(items: DataFrame, reviews: DataFrame, weight: int = GENERAL_WEIGHT) -> DataFrame:
    """Reviews, bad reviews and mean score per seller, and a rating that allows for chance.

    A review judges an order, so orders from several sellers do not count: nobody knows whom the
    buyer meant.  The rating is the seller's mean after ``weight`` more reviews with the mean of
    all counted ones, so that a single bad review does not put a seller last.  Sellers without
    a counted review are absent.
    """
    # One shuffle by order serves the distinct rows, their count and the join.
    sold = items.select("order_id", "seller_id").dropna().repartition("order_id").distinct() \
        .withColumn("sellers", F.count(F.lit(1)).over(Window.partitionBy("order_id"))) \
        .where("sellers = 1").drop("sellers")
    score = F.col("review_score").cast("long")
    by_seller = reviews.where("review_score IS NOT NULL").join(sold, "order_id") \
        .groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("reviews"), F.count_if(score <= BAD_SCORE).alias("bad_reviews"),
            F.sum(score).alias("total"))
    general = by_seller.agg((F.sum("total") / F.sum("reviews")).alias("general"))
    return by_seller.crossJoin(F.broadcast(general)).select(
        "seller_id", "reviews", "bad_reviews",
        (F.col("total") / F.col("reviews")).alias("mean_score"),
        ((F.col("total") + weight * F.col("general")) / (F.col("reviews") + weight)).alias("rating"))


def seller_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of every reviewed seller, to find those that disappoint their buyers."""
    t = MarketTables(spark, data_dir)
    # Repeated item rows do not change which sellers an order has.
    return seller_ratings(t.raw("order_items"), t.unique("order_reviews"))


SELLER_RATINGS_SQL = f"""
WITH o AS (SELECT order_id, any_value(seller_id) AS seller_id FROM order_items
           GROUP BY 1 HAVING count(DISTINCT seller_id) = 1),
r AS (SELECT seller_id, review_score FROM {q.unique('order_reviews')} JOIN o USING (order_id)
      WHERE review_score IS NOT NULL)
SELECT seller_id, count(*) AS reviews,
       count(*) FILTER (WHERE review_score <= {BAD_SCORE}) AS bad_reviews,
       avg(review_score) AS mean_score,
       (sum(review_score) + {GENERAL_WEIGHT} * (SELECT avg(review_score) FROM r))
       / (count(*) + {GENERAL_WEIGHT}) AS rating
FROM r GROUP BY 1
"""
