"""Recency, frequency and monetary (RFM) features and customer segments.

The report computes its RFM features over item-by-payment rows: every item
of an order is paired with every payment of that order.  Instead of
materialising that fan-out, items and payments are first reduced to one row
per order (item count, payment count, payment total); an order then stands
for ``items * payments`` rows and contributes ``items * payment total`` to
the monetary value, which is exactly the sum over the paired rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.clustering import elbow_costs, kmeans, nearest, principal_axes
from marketlens.operators.relational import exact_sample
from marketlens.operators.stats import z_scores
from marketlens.plans import sqlparts as q
from marketlens.session import output_dir
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import MarketTables

FEATURES = ["recency", "frequency", "monetary"]
Z = [f + "_z" for f in FEATURES]


def _person_orders(t: MarketTables, pays: DataFrame) -> DataFrame:
    """One row per order with an item and a payment: person, purchase date, item count, ``pays``.

    All that is known by order is joined before the person, so that only one row per order
    moves to its buyer.
    """
    orders = t.clean("market_orders", ["customer_id", "order_purchase_timestamp"]).select(
        "order_id", "customer_id",
        F.to_date(parse_timestamp("order_purchase_timestamp")).alias("date"))
    items = t.clean("order_items", []).groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    customers = t.clean("customers").select("customer_id", "customer_unique_id")
    return orders.join(items, "order_id").join(pays, "order_id").join(customers, "customer_id")


def rfm_features(t: MarketTables) -> DataFrame:
    """RFM per person exactly as the report computes it over item-by-payment rows.

    recency = last - first purchase date in days + 1 (NULL if any row has no
    date); frequency = item-by-payment rows; monetary = payment values summed
    once per item of their order.
    """
    pays = (t.raw("order_payments").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_pay"), F.sum("payment_value").alias("pay_sum")))
    rows = _person_orders(t, pays)
    complete = F.count("date") == F.count(F.lit(1))
    return (rows.groupBy("customer_unique_id")
            .agg(F.when(complete, F.datediff(F.max("date"), F.min("date")) + 1)
                 .cast("int").alias("recency"),
                 F.sum(F.col("n_items") * F.col("n_pay")).cast("long").alias("frequency"),
                 F.sum(F.col("pay_sum") * F.col("n_items")).cast("decimal(28,2)")
                 .alias("monetary")))


def rfm_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(MarketTables(spark, data_dir))


RFM_FEATURES_SQL = f"""
WITH r AS (
  SELECT c.customer_unique_id,
         CAST({q.parse_ts('o.order_purchase_timestamp')} AS DATE) AS date, p.payment_value
  FROM {q.clean('customers')} c
  JOIN {q.clean('market_orders')} o USING (customer_id)
  JOIN {q.clean('order_items')} i USING (order_id)
  JOIN order_payments p ON p.order_id = o.order_id)
SELECT customer_unique_id,
       CAST(CASE WHEN count(date) = count(*) THEN datediff('day', min(date), max(date)) + 1 END
            AS INTEGER) AS recency,
       count(*) AS frequency, CAST(sum(payment_value) AS DECIMAL(28,2)) AS monetary
FROM r GROUP BY 1
"""


def rfm_features_standard(t: MarketTables, as_of: dt.date = dt.date(2023, 9, 3)) -> DataFrame:
    """Conventional RFM at ``as_of``: days since the last purchase, distinct orders,
    and each payment once."""
    pays = (t.raw("order_payments").dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("order_id").agg(F.sum("payment_value").alias("pay_sum")))
    rows = _person_orders(t, pays)
    return (rows.groupBy("customer_unique_id")
            .agg(F.datediff(F.lit(as_of), F.max("date")).cast("int").alias("recency"),
                 F.countDistinct("order_id").alias("frequency"),
                 F.sum("pay_sum").cast("decimal(28,2)").alias("monetary")))


def rfm_features_standard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features_standard(MarketTables(spark, data_dir))


RFM_FEATURES_STANDARD_SQL = f"""
WITH o AS (
  SELECT DISTINCT c.customer_unique_id, o.order_id,
         CAST({q.parse_ts('o.order_purchase_timestamp')} AS DATE) AS date
  FROM {q.clean('customers')} c
  JOIN {q.clean('market_orders')} o USING (customer_id)
  JOIN {q.clean('order_items')} i USING (order_id)),
p AS (SELECT order_id, sum(payment_value) AS pay_sum
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY 1)
SELECT o.customer_unique_id,
       CAST(datediff('day', max(o.date), DATE '2023-09-03') AS INTEGER) AS recency,
       count(DISTINCT o.order_id) AS frequency, CAST(sum(p.pay_sum) AS DECIMAL(28,2)) AS monetary
FROM o JOIN p USING (order_id) GROUP BY 1
"""


def rfm_standardized(features: DataFrame) -> DataFrame:
    """Z-scores of the three RFM features over persons with a recency."""
    z = z_scores(features.where(F.col("recency").isNotNull()), FEATURES)
    return z.select("customer_unique_id", *Z)


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM features written once: standardising reads them twice (statistics,
    then rows), which would otherwise repeat the four-table join."""
    return write_and_read(rfm_features_job(spark, data_dir),
                          output_dir(spark, "rfm_features"))


def rfm_standardized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_standardized(features_table(spark, data_dir))


RFM_STANDARDIZED_SQL = f"""
WITH f AS (SELECT * FROM ({RFM_FEATURES_SQL}) WHERE recency IS NOT NULL),
s AS (SELECT avg(recency) AS mr, stddev_samp(recency) AS sr, avg(frequency) AS mf,
             stddev_samp(frequency) AS sf, avg(CAST(monetary AS DOUBLE)) AS mm,
             stddev_samp(CAST(monetary AS DOUBLE)) AS sm FROM f)
SELECT customer_unique_id,
       CASE WHEN sr > 0 THEN (recency - mr) / sr END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf END AS frequency_z,
       CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm END AS monetary_z
FROM f, s
"""


def _points(features: DataFrame) -> DataFrame:
    """Standardised persons without NULL z, written once for fits that read them often."""
    z = rfm_standardized(features).na.drop("any", subset=Z)
    return write_and_read(z, output_dir(features.sparkSession, "rfm_points"))


def customer_sample(points: DataFrame, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Exactly round(fraction * n) persons, drawn by a seeded hash of their id."""
    return exact_sample(points, "customer_unique_id", fraction, seed).select(
        "customer_unique_id", *Z)


def customer_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sample(rfm_standardized_job(spark, data_dir))


def rfm_elbow_curve(points: DataFrame, k_max: int = 10) -> DataFrame:
    """Within-cluster sum of squares of k-means for k = 1..k_max over all points."""
    costs = elbow_costs(points, "customer_unique_id", Z, k_max)
    return points.sparkSession.createDataFrame(list(enumerate(costs, 1)), "k int, wss double")


def rfm_elbow_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_elbow_curve(_points(features_table(spark, data_dir)))


def segment_labels(points: DataFrame, k: int = 4) -> DataFrame:
    """Cluster of each standardised person, numbered by ascending centre recency_z, then
    frequency_z."""
    centres = kmeans(points, "customer_unique_id", Z, k)
    return points.select("customer_unique_id",
                         (nearest(Z, centres) if len(centres) else F.lit(1)).alias("cluster"), *Z)


def customer_segments(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Size and mean features of each segment."""
    profile = (labels.join(features, "customer_unique_id").groupBy("cluster")
               .agg(F.count(F.lit(1)).alias("size"),
                    *[F.avg(z).alias(z) for z in Z],
                    *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]))
    return profile.select("cluster", "size", *Z, *FEATURES)


def customer_segment_spread(labels: DataFrame) -> DataFrame:
    """Squared distances within each segment and the share of all that the segments explain."""

    def squares(size):
        return sum((F.var_pop(z) for z in Z), F.lit(0.0)) * size

    total = labels.agg(squares(F.count(F.lit(1))).alias("total_ss"))
    within = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                           squares(F.count(F.lit(1))).alias("within_ss"))
    explained = within.agg(F.sum("within_ss").alias("_within"))
    return within.crossJoin(total).crossJoin(explained).select(
        "cluster", "size", "within_ss", "total_ss",
        F.try_divide(F.col("total_ss") - F.col("_within"), F.col("total_ss")).alias("explained"))


def _written_segments(spark: SparkSession, data_dir: str, out: str | None):
    """Features, written labels and their folder, which also gets the segments' spread."""
    base = out or output_dir(spark, "customer_segments")
    features = features_table(spark, data_dir)
    labels = write_and_read(segment_labels(_points(features)), f"{base}/labels")
    return features, labels, write_and_read(customer_segment_spread(labels), f"{base}/spread"), base


def customer_segments_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Four segments of persons, with their labels and spread written beside the profile."""
    features, labels, _, base = _written_segments(spark, data_dir, out)
    return write_and_read(customer_segments(labels, features), f"{base}/profile")


def customer_segment_spread_job(spark: SparkSession, data_dir: str, out: str | None = None
                                ) -> DataFrame:
    """How compact each segment is and how much of the variation the segments explain."""
    return _written_segments(spark, data_dir, out)[2]


def rfm_principal_components(points: DataFrame) -> DataFrame:
    """Each person's coordinates on the first two principal components."""
    axes = principal_axes(points, Z, 2)
    dot = [sum(F.col(z) * F.lit(float(a[i])) for i, z in enumerate(Z)) for a in axes]
    return points.select("customer_unique_id", dot[0].alias("pc1"), dot[1].alias("pc2"))


def rfm_principal_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_principal_components(rfm_standardized_job(spark, data_dir).na.drop("any", subset=Z))
