"""Order-level features, their associations, and the revenue regression.

``order_features`` reduces items to one row per order.  The revenue regression is
ordinary least squares on the item count and the state code.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType)

from marketlens.functions.distributions import f_sf_udf, t_two_sided
from marketlens.operators.profile import exact_quantiles
from marketlens.operators.regression import INTERCEPT, LinearFit, fit_linear
from marketlens.operators.relational import encode, exact_sample
from marketlens.operators.stats import chi_square_independence, correlation_matrix
from marketlens.plans import sqlparts as q
from marketlens.session import output_dir, ship_package
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import MarketTables

FEATURES = ["order_code", "total_revenue", "num_item", "state_code", "category_code"]


def order_rows(items: DataFrame, orders: DataFrame, products: DataFrame,
               translation: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order: revenue with freight, largest item number, and the state and English
    category of the item with the lowest number."""
    english = (products.select("product_id", "product_category_name")
               .join(translation, "product_category_name", "left")
               .select("product_id", F.col("product_category_name_english").alias("category")))
    rows = (items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(english, "product_id")
            .join(customers.select("customer_id", "customer_state"), "customer_id"))
    first = F.min(F.struct("order_item_id", "customer_state", "category"))
    return (rows.groupBy("order_id")
            .agg(F.sum(F.col("price") + F.col("freight_value")).cast("decimal(28,2)")
                 .alias("total_revenue"),
                 F.max("order_item_id").alias("num_item"),
                 first.alias("_first"))
            .select("order_id", "total_revenue", "num_item",
                    F.col("_first.customer_state").alias("state"),
                    F.col("_first.category").alias("category")))


def order_features(per_order: DataFrame) -> DataFrame:
    """Order rows with id, state and category as 1-based codes in binary order.

    Every encoding reads its input several times, so ``per_order`` should be a
    written table.  Orders with any NULL are dropped.
    """
    coded = encode(encode(encode(per_order, "order_id", "order_code"),
                          "state", "state_code"), "category", "category_code")
    return (coded.select("order_id", "order_code", "total_revenue", "num_item",
                         "state_code", "category_code")
            .na.drop("any"))


def order_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features of every order; the joins behind them run once."""
    t = MarketTables(spark, data_dir)
    rows = order_rows(t.clean("order_items", ["order_item_id", "product_id", "price",
                                              "freight_value"]),
                      t.clean("market_orders", ["customer_id"]),
                      t.clean("products"), t.raw("category_translation"), t.clean("customers"))
    return order_features(write_and_read(rows, output_dir(spark, "order_rows")))


_FEATURES_BASE_SQL = f"""
WITH rows AS (
  SELECT i.order_id, i.order_item_id, i.price + i.freight_value AS amount,
         c.customer_state AS state, t.product_category_name_english AS category
  FROM {q.clean('order_items')} i
  JOIN {q.clean('market_orders')} o USING (order_id)
  JOIN {q.clean('products')} p USING (product_id)
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  JOIN {q.clean('customers')} c ON c.customer_id = o.customer_id),
firsts AS (
  SELECT order_id, state, category FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, state,
                                 category NULLS FIRST) AS rn FROM rows) WHERE rn = 1),
per_order AS (
  SELECT r.order_id, CAST(sum(r.amount) AS DECIMAL(28,2)) AS total_revenue,
         max(r.order_item_id) AS num_item
  FROM rows r GROUP BY 1),
j AS (SELECT p.*, f.state, f.category FROM per_order p JOIN firsts f USING (order_id))
SELECT order_id,
       CAST(dense_rank() OVER (ORDER BY order_id COLLATE "binary") AS INTEGER) AS order_code,
       total_revenue, num_item,
       CAST(CASE WHEN state IS NOT NULL THEN dense_rank() OVER (
            ORDER BY state COLLATE "binary" NULLS LAST) END AS INTEGER) AS state_code,
       CAST(CASE WHEN category IS NOT NULL THEN dense_rank() OVER (
            ORDER BY category COLLATE "binary" NULLS LAST) END AS INTEGER) AS category_code
FROM j
"""

ORDER_FEATURES_SQL = f"""
SELECT * FROM ({_FEATURES_BASE_SQL})
WHERE order_code IS NOT NULL AND total_revenue IS NOT NULL AND num_item IS NOT NULL
  AND state_code IS NOT NULL AND category_code IS NOT NULL
"""


def order_feature_correlations(features: DataFrame) -> DataFrame:
    """Pearson correlations of every ordered pair of the five encoded features."""
    return correlation_matrix(features, FEATURES)


def features_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Order features written once under the job's folder.

    The encoding steps checkpoint and the consumers (a model fit, several
    aggregates over the same rows) read the features more than once; reading
    a written table costs one scan instead of rebuilding the joins each time.
    """
    return write_and_read(order_features_job(spark, data_dir), output_dir(spark, f"{job}/features"))


def order_feature_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_feature_correlations(features_table(spark, data_dir, "order_feature_correlations"))


def _corr_sql() -> str:
    parts = []
    for a in FEATURES:
        for b in FEATURES:
            r = (f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 AND "
                 f"stddev_samp(CAST({b} AS DOUBLE)) > 0 THEN "
                 + ("1.0" if a == b else
                    f"covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
                    f"(stddev_samp(CAST({a} AS DOUBLE)) * stddev_samp(CAST({b} AS DOUBLE)))")
                 + " END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM f")
    return f"WITH f AS ({ORDER_FEATURES_SQL})\n" + "\nUNION ALL\n".join(parts)


ORDER_FEATURE_CORRELATIONS_SQL = _corr_sql()


def revenue_item_count_chi_square(features: DataFrame) -> DataFrame:
    """Chi-square test of independence of order revenue (each value a category) and item count."""
    return chi_square_independence(features, "total_revenue", "num_item",
                                   names=("revenue_values", "item_values"))


def revenue_item_count_chi_square_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_item_count_chi_square(
        features_table(spark, data_dir, "revenue_item_count_chi_square"))


# --------------------------------------------------------------------------
# regression

TERMS = [INTERCEPT, "num_item", "state_code"]


def order_revenue_split(features: DataFrame, fraction: float = 0.7, seed: int = 123) -> DataFrame:
    """Exactly round(fraction * n) orders marked 'train', the rest 'test'."""
    flagged = exact_sample(features.select("order_id"), "order_id", fraction, seed,
                           flag_col="_train")
    return flagged.select("order_id",
                          F.when(F.col("_train"), "train").otherwise("test").alias("split"))


def order_revenue_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_revenue_split(features_table(spark, data_dir, "order_revenue_split"))


def fit_revenue(train: DataFrame) -> LinearFit:
    """Least squares of order revenue on item count and numeric state code."""
    return fit_linear(train, TERMS[1:], "total_revenue")


def residual_degrees(fit: LinearFit) -> int:
    """Orders beyond those that the intercept and the terms could fit exactly."""
    return fit.n - len(fit.terms)


def _ratio(a: float, b: float) -> float | None:
    return a / b if b > 0 else None


def predict(df: DataFrame, fit: LinearFit) -> DataFrame:
    """Append ``prediction`` and ``residual``, both NULL if there were no orders to fit."""
    return df.withColumn("prediction", fit.predict()).withColumn(
        "residual", F.col("total_revenue").cast("double") - F.col("prediction"))


_MODEL_SCHEMA = StructType([
    StructField("term", StringType()), StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()), StructField("t_value", DoubleType()),
    StructField("p_value", DoubleType()), StructField("r_squared", DoubleType()),
    StructField("adj_r_squared", DoubleType()), StructField("n_train", LongType()),
    StructField("n_test", LongType()), StructField("mse_test", DoubleType())])


def order_revenue_model(features: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on the train orders, score the test orders.

    Returns the coefficient table and the test predictions.  A term that depends on the ones
    before it, such as an item count that is the same everywhere, has NULL figures; so have all
    statistics that need more orders than there are.
    """
    rows = features.join(split, "order_id")
    fit = fit_revenue(rows.where(F.col("split") == "train"))
    scored = predict(rows.where(F.col("split") == "test"), fit).select(
        "order_id", F.col("total_revenue").cast("double").alias("total_revenue"),
        "prediction", "residual")
    test = scored.agg(F.avg(F.col("residual") ** 2).alias("mse"), F.count(F.lit(1)).alias("n")).first()
    degrees = residual_degrees(fit)
    variance = _ratio(fit.rss, degrees)
    unexplained = _ratio(fit.rss, fit.tss)
    r2 = None if unexplained is None else 1.0 - unexplained
    adjusted = None if r2 is None or degrees < 1 else 1.0 - unexplained * (fit.n - 1) / degrees
    out = []
    for term, estimate, spread in zip(fit.terms, fit.coefficients.tolist(), fit.spread.tolist()):
        known = not math.isnan(estimate)
        error = spread * math.sqrt(variance) if known and variance is not None else None
        t = estimate / error if error else None
        out.append((term, estimate if known else None, error, t,
                    None if t is None else t_two_sided(t, degrees), r2, adjusted, fit.n, test.n,
                    test.mse))
    return features.sparkSession.createDataFrame(out, _MODEL_SCHEMA), scored


def _model_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fitted model and the scored test orders of one data folder.

    The features and the split are written and read back, as the fit and the
    scores read them several times.
    """
    base = output_dir(spark, "order_revenue_model")
    features = write_and_read(order_features_job(spark, data_dir), f"{base}/features")
    split = write_and_read(order_revenue_split(features), f"{base}/split")
    return order_revenue_model(features, split)


def order_revenue_model_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    model, _ = _model_parts(spark, data_dir)
    return write_and_read(model, f"{out or output_dir(spark, 'order_revenue_model')}/model")


def order_revenue_model_summary(train: DataFrame) -> DataFrame:
    """One row about the whole fit: residual quartiles and error, and the F test.

    The F test is NULL without degrees of freedom or when the orders are fitted exactly.
    """
    ship_package(train.sparkSession)
    fit = fit_revenue(train)
    points = exact_quantiles(predict(train, fit), "residual", [0.0, 0.25, 0.5, 0.75, 1.0])
    names = ("min", "q1", "median", "q3", "max")
    degrees = residual_degrees(fit)
    variance = _ratio(fit.rss, degrees)
    f = (fit.tss - fit.rss) / (len(TERMS) - 1) / variance if variance else None
    row = (fit.n, *(points.get(p) for p in sorted(points)),
           None if variance is None else math.sqrt(variance), degrees, f)
    fields = ", ".join(f"residual_{name} double" for name in names)
    return train.sparkSession.createDataFrame(
        [row], f"n_train bigint, {fields}, residual_std_error double, df_residual bigint, f double"
    ).withColumn("p_value", f_sf_udf("f", F.lit(float(len(TERMS) - 1)),
                                     F.col("df_residual").cast("double")))


def order_revenue_model_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the revenue regression as a whole on the orders that it was fitted on."""
    features = features_table(spark, data_dir, "order_revenue_model_summary")
    return order_revenue_model_summary(
        features.join(order_revenue_split(features).where("split = 'train'"), "order_id"))


def order_revenue_predictions_job(spark: SparkSession, data_dir: str,
                                  out: str | None = None) -> DataFrame:
    """Prediction and residual of every test order under the fitted revenue model."""
    _, scored = _model_parts(spark, data_dir)
    base = out or output_dir(spark, "order_revenue_predictions")
    return write_and_read(scored, f"{base}/predictions")
