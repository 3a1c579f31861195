"""Revenue breakdowns: by buyer state, seller state, category, day and seller.

Money stays ``decimal`` end to end, so totals are exact and do not depend on
how Spark partitions the work.  Item tables are aggregated *before* they are
joined to dimensions wherever the result allows it: the join then sees one
row per (product, seller) or per order instead of one per item, and the
partial aggregation absorbs the skew of the few sellers and products that
hold a large share of all items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans import sqlparts as q
from marketlens.sources.tables import MarketTables


# --------------------------------------------------------------------------
# location weights


def zip_location_counts(geolocation: DataFrame) -> DataFrame:
    """Recorded locations per zip prefix, and distinct locations beside it.

    ``locations`` counts every geolocation row, repeats included; it is the
    weight that the location-weighted revenue multiplies each item by.
    """
    cols = geolocation.columns
    per_row = geolocation.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.groupBy("geolocation_zip_code_prefix")
            .agg(F.sum("copies").alias("locations"),
                 F.count(F.lit(1)).alias("distinct_locations")))


def zip_location_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_location_counts(MarketTables(spark, data_dir).raw("geolocation"))


ZIP_LOCATION_COUNTS_SQL = """
SELECT geolocation_zip_code_prefix, count(*) AS locations,
       count(DISTINCT (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
                       geolocation_city, geolocation_state)) AS distinct_locations
FROM geolocation GROUP BY 1
"""


def _location_weights(geolocation: DataFrame) -> DataFrame:
    return (geolocation.groupBy("geolocation_zip_code_prefix")
            .agg(F.count(F.lit(1)).alias("weight")))


def _item_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue per (product, seller) for products of the catalogue.

    Aggregating first turns the items table into one row per pair before the
    product join; the semi join keeps items whose product exists (product ids
    are unique in the catalogue, so this equals the inner join).
    """
    sales = (items.groupBy("product_id", "seller_id")
             .agg(F.sum("price").alias("price_sum"),
                  F.count(F.lit(1)).alias("item_rows")))
    return sales.join(products.select("product_id"), "product_id", "left_semi")


def _weighted_sales(t: MarketTables, weighted: bool) -> DataFrame:
    """Per (product, seller): revenue, seller state and location weight."""
    sellers = t.clean("sellers").select("seller_id", "seller_zip_code_prefix", "seller_state")
    weights = _location_weights(t.raw("geolocation"))
    located = sellers.join(
        weights, sellers.seller_zip_code_prefix == weights.geolocation_zip_code_prefix, "inner")
    sales = _item_sales(t.clean("order_items", ["product_id", "seller_id", "price"]),
                        t.clean("products"))
    joined = sales.join(located.select("seller_id", "seller_state", "weight"), "seller_id")
    amount = F.col("price_sum") * F.col("weight") if weighted else F.col("price_sum")
    return joined.withColumn("amount", amount)


def seller_state_revenue(t: MarketTables, weighted: bool = True) -> DataFrame:
    """Item revenue per seller state.

    With ``weighted=True`` (the report's figure) each item counts once per
    recorded location of its seller's zip prefix, because the locations table
    is joined without deduplication.  ``weighted=False`` gives the true
    revenue of the same items.  Items of sellers with no location drop out.
    """
    return (_weighted_sales(t, weighted).groupBy("seller_state")
            .agg(F.sum("amount").alias("revenue")))


def seller_state_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_state_revenue(MarketTables(spark, data_dir), weighted=True)


def seller_state_revenue_unweighted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """True item revenue per seller state, each item once, for sellers with a recorded location."""
    return seller_state_revenue(MarketTables(spark, data_dir), weighted=False).withColumn(
        "revenue", F.col("revenue").cast("decimal(28,2)"))


_WEIGHTED_ITEMS_SQL = f"""
  FROM {q.clean('order_items')} i
  JOIN {q.clean('products')} p USING (product_id)
  JOIN {q.clean('sellers')} s USING (seller_id)
  JOIN geolocation g ON g.geolocation_zip_code_prefix = s.seller_zip_code_prefix
"""

SELLER_STATE_REVENUE_SQL = f"""
SELECT s.seller_state, CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue
{_WEIGHTED_ITEMS_SQL}
GROUP BY 1
"""

SELLER_STATE_REVENUE_UNWEIGHTED_SQL = f"""
SELECT s.seller_state, CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM {q.clean('order_items')} i
JOIN {q.clean('products')} p USING (product_id)
JOIN {q.clean('sellers')} s USING (seller_id)
WHERE s.seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
GROUP BY 1
"""


def category_revenue(t: MarketTables) -> DataFrame:
    """Location-weighted item revenue per product category with an English name."""
    sales = _weighted_sales(t, weighted=True)
    products = t.clean("products").select("product_id", "product_category_name")
    per_category = (sales.join(products, "product_id")
                    .groupBy("product_category_name")
                    .agg(F.sum("amount").alias("revenue")))
    translation = t.raw("category_translation")
    return (per_category.join(translation, "product_category_name")
            .select("product_category_name", "product_category_name_english", "revenue"))


def category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue(MarketTables(spark, data_dir))


CATEGORY_REVENUE_SQL = f"""
SELECT c.product_category_name, c.product_category_name_english, r.revenue
FROM (SELECT p.product_category_name, CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue
      {_WEIGHTED_ITEMS_SQL}
      GROUP BY 1) r
JOIN category_translation c USING (product_category_name)
"""


# --------------------------------------------------------------------------
# buyer side


def order_revenue(items: DataFrame) -> DataFrame:
    """Item revenue (price only) per order."""
    return items.groupBy("order_id").agg(F.sum("price").alias("order_revenue"))


def customer_state_spend(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Total item spend (freight excluded) per buyer state."""
    per_order = orders.select("order_id", "customer_id").join(order_revenue(items), "order_id")
    return (per_order.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(F.sum("order_revenue").cast("decimal(28,2)").alias("spend")))


def customer_state_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return customer_state_spend(t.clean("customers"), t.clean("market_orders", ["customer_id"]),
                                t.clean("order_items", ["price"]))


CUSTOMER_STATE_SPEND_SQL = f"""
SELECT c.customer_state, CAST(sum(i.price) AS DECIMAL(28,2)) AS spend
FROM {q.clean('customers')} c
JOIN {q.clean('market_orders')} o USING (customer_id)
JOIN {q.clean('order_items')} i USING (order_id)
GROUP BY 1
"""


def revenue_by_category_state(items: DataFrame, orders: DataFrame, customers: DataFrame,
                              products: DataFrame, translation: DataFrame) -> DataFrame:
    """Item revenue (price only, each item once) per English category and buyer state.

    Items are first summed per (order, product), which map-side combines repeated
    products of an order; the order's buyer state and the product's category are then
    attached by key joins, and the final sum per (category, state) is combined
    map-side again, so a hot category or state never gathers raw item rows in one task.
    """
    per_order_product = (items.groupBy("order_id", "product_id")
                         .agg(F.sum("price").alias("amount")))
    states = (orders.select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_state"), "customer_id")
              .select("order_id", "customer_state"))
    categories = (products.select("product_id", "product_category_name")
                  .join(translation.select("product_category_name",
                                           "product_category_name_english"),
                        "product_category_name")
                  .select("product_id", "product_category_name_english"))
    return (per_order_product.join(states, "order_id")
            .join(categories, "product_id")
            .groupBy("product_category_name_english", "customer_state")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("revenue")))


def revenue_by_category_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per (English category, buyer state) over all orders, whatever their status."""
    t = MarketTables(spark, data_dir)
    return revenue_by_category_state(t.unique("order_items", ["product_id", "price"]),
                                     t.unique("market_orders", ["customer_id"]),
                                     t.raw("customers"), t.raw("products"),
                                     t.raw("category_translation"))


REVENUE_BY_CATEGORY_STATE_SQL = f"""
SELECT t.product_category_name_english, c.customer_state,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM {q.unique('order_items')} i
JOIN {q.unique('market_orders')} o USING (order_id)
JOIN customers c USING (customer_id)
JOIN products p USING (product_id)
JOIN category_translation t USING (product_category_name)
GROUP BY 1, 2
"""


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Item price, freight and freight as a share of price per buyer state.

    Items of unknown freight are left out, as their price would lower the share.
    Items are summed per order first (map-side, within the order partitioning of
    the deduplicated items), so only one row per order meets the buyer join.
    """
    known = items.where("freight_value is not null")
    per_order = known.groupBy("order_id").agg(F.sum("price").alias("price"),
                                              F.sum("freight_value").alias("freight"))
    return (per_order.join(orders.select("order_id", "customer_id"), "order_id")
            .join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(F.sum("price").cast("decimal(28,2)").alias("price"),
                 F.sum("freight").cast("decimal(28,2)").alias("freight"))
            .withColumn("freight_share",
                        (F.col("freight") / F.col("price")).cast("double")))


def freight_share_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where shipping weighs most on buyers: freight against item price per buyer state."""
    t = MarketTables(spark, data_dir)
    return freight_share_by_state(t.unique("order_items", ["price", "freight_value"]),
                                  t.unique("market_orders", ["customer_id"]),
                                  t.raw("customers"))


FREIGHT_SHARE_BY_STATE_SQL = f"""
SELECT c.customer_state, CAST(sum(i.price) AS DECIMAL(28,2)) AS price,
       CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight,
       CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) AS DOUBLE) AS freight_share
FROM {q.unique('order_items')} i
JOIN {q.unique('market_orders')} o USING (order_id)
JOIN customers c USING (customer_id)
WHERE i.freight_value IS NOT NULL
GROUP BY 1
"""


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item revenue per purchase date over all orders, whatever their status.

    Orders whose purchase time does not parse form one row with NULL date.
    """
    dated = orders.select(
        "order_id", F.to_date(parse_timestamp("order_purchase_timestamp")).alias("date"))
    return (dated.join(order_revenue(items), "order_id")
            .groupBy("date")
            .agg(F.sum("order_revenue").cast("decimal(28,2)").alias("revenue")))


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return daily_revenue(t.clean("market_orders", ["order_purchase_timestamp"]),
                         t.clean("order_items", ["price"]))


DAILY_REVENUE_SQL = f"""
SELECT CAST({q.parse_ts('o.order_purchase_timestamp')} AS DATE) AS date,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM {q.clean('market_orders')} o
JOIN {q.clean('order_items')} i USING (order_id)
GROUP BY 1
"""


def top_sellers_by_revenue(items: DataFrame, sellers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the largest item revenue.

    Partial aggregation collapses each task's items to one row per seller
    before the shuffle, so a seller holding a tenth of all items costs one
    row per task, not a tenth of the data in one partition.
    """
    per_seller = (items.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("items"),
                       F.sum("price").cast("decimal(28,2)").alias("revenue"),
                       F.sum("freight_value").cast("decimal(28,2)").alias("freight")))
    top = per_seller.orderBy(F.desc("revenue"), F.asc("seller_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("seller_id"))))
    return (ranked.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "items", "revenue", "freight",
                    F.col("rank").cast("int").alias("rank")))


def top_sellers_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    return top_sellers_by_revenue(t.unique("order_items", ["seller_id", "price", "freight_value"]),
                                  t.raw("sellers"))


TOP_SELLERS_BY_REVENUE_SQL = f"""
WITH per_seller AS (
  SELECT seller_id, count(*) AS items, CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight
  FROM {q.unique('order_items')} GROUP BY 1),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank
  FROM per_seller)
SELECT r.seller_id, s.seller_state, r.items, r.revenue, r.freight, r.rank
FROM ranked r LEFT JOIN sellers s USING (seller_id)
WHERE r.rank <= 20
"""


def state_spend_map_data(states: DataFrame, spend: DataFrame, k: int = 5) -> DataFrame:
    """Every state of the state table with its buyer spend; labels for the top ``k``.

    The label is the state's name and its spend rounded half up to whole
    units with ',' as thousands separator.  The state table is small and of
    fixed size (one row per state), so ranking it in one window is bounded.
    """
    joined = states.join(spend.withColumnRenamed("customer_state", "postal"), "postal", "left")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("spend"), F.asc("postal")))
    ranked = joined.withColumn("top_five", F.col("spend").isNotNull() & (rank <= k))
    label = F.concat_ws(" ", F.col("name"),
                        F.format_number(F.round(F.col("spend"), 0), 0))
    return ranked.select("postal", "name", "longitude", "latitude", "spend", "top_five",
                         F.when(F.col("top_five"), label).alias("label"))


def state_spend_map_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables(spark, data_dir)
    spend = customer_state_spend(t.clean("customers"), t.clean("market_orders", ["customer_id"]),
                                 t.clean("order_items", ["price"]))
    return state_spend_map_data(t.raw("states"), spend)


STATE_SPEND_MAP_DATA_SQL = f"""
WITH spend AS ({CUSTOMER_STATE_SPEND_SQL}),
j AS (
  SELECT s.postal, s.name, s.longitude, s.latitude, p.spend,
         row_number() OVER (ORDER BY p.spend DESC NULLS LAST, s.postal) AS rn
  FROM states s LEFT JOIN spend p ON p.customer_state = s.postal)
SELECT postal, name, longitude, latitude, spend,
       (spend IS NOT NULL AND rn <= 5) AS top_five,
       CASE WHEN spend IS NOT NULL AND rn <= 5
            THEN name || ' ' || format('{{:,}}', CAST(round(spend, 0) AS BIGINT)) END AS label
FROM j
"""
