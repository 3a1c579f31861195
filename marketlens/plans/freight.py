"""What drives the freight of an item."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.distributions import t_two_sided
from marketlens.operators.regression import fit_linear
from marketlens.plans.delivery import great_circle_km, zip_positions
from marketlens.session import ship_package
from marketlens.sources.tables import MarketTables

#: Terms of the model, in the order in which dependent ones are left out.
TERMS = ["km", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
         "price"]

_SCHEMA = ("term string, estimate double, std_error double, t_value double, p_value double, "
           "n bigint, r_squared double")


def shipped_items(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                  geolocation: DataFrame, products: DataFrame) -> DataFrame:
    """Freight, distance, size and price of every item whose buyer and seller have a position."""
    zips = zip_positions(geolocation)
    buyers = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_zip_code_prefix"), "customer_id").join(
        zips.toDF("customer_zip_code_prefix", "lat_a", "lng_a"), "customer_zip_code_prefix")
    placed = sellers.select("seller_id", "seller_zip_code_prefix").join(
        zips.toDF("seller_zip_code_prefix", "lat_b", "lng_b"), "seller_zip_code_prefix")
    return items.join(buyers, "order_id").join(placed, "seller_id").join(products, "product_id") \
        .withColumn("km", great_circle_km()).select("freight_value", *TERMS)


def freight_cost_model(shipped: DataFrame) -> DataFrame:
    """Least-squares fit of freight on distance, weight, size and price; one row per term.

    Items with a missing value do not count.  A term that depends on earlier ones has NULLs.
    """
    fit = fit_linear(shipped, TERMS, "freight_value")
    degrees = fit.n - sum(not math.isnan(value) for value in fit.coefficients)
    error = math.sqrt(fit.rss / degrees) if degrees > 0 else 0.0
    r_squared = 1 - fit.rss / fit.tss if fit.tss > 0 else None
    rows = []
    for term, estimate, spread in zip(fit.terms, fit.coefficients.tolist(), fit.spread.tolist()):
        known = not math.isnan(estimate)
        std_error = spread * error if known and error else None
        t = estimate / std_error if std_error else None
        rows.append((term, estimate if known else None, std_error, t,
                     None if t is None else t_two_sided(t, degrees), fit.n, r_squared))
    return shipped.sparkSession.createDataFrame(rows, _SCHEMA)


def freight_cost_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How distance, weight, size and price drive freight, to explain and check charges."""
    ship_package(spark)
    t = MarketTables(spark, data_dir)
    return freight_cost_model(shipped_items(
        t.unique("order_items", ["seller_id", "product_id", "price", "freight_value"]),
        t.unique("market_orders", ["customer_id"]), t.raw("customers"), t.raw("sellers"),
        t.raw("geolocation"), t.raw("products")))
