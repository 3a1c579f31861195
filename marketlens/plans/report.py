"""The marketplace report: headline rows and the end-to-end report run."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import customers, reviews, revenue, rfm, seasonal
from marketlens.session import output_dir
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.sinks import input_version, is_complete, write_table
from marketlens.sources.tables import BucketedTables, MarketTables, table_path


def _top_row(df: DataFrame, analysis: str, key, value: str, key_order=None) -> DataFrame:
    order = [F.desc(value), F.asc(key_order if key_order is not None else key)]
    top = df.orderBy(*order).limit(1)
    key_col = key if not isinstance(key, str) else F.col(key)
    return top.select(F.lit(analysis).alias("analysis"), key_col.cast("string").alias("top_key"),
                      F.col(value).cast("decimal(38,2)").alias("value"))


def report_top_rows(t: MarketTables) -> DataFrame:
    """The single top row of each headline analysis, as the report prints it."""
    cust = t.clean("customers")
    orders = t.clean("market_orders", ["customer_id", "order_purchase_timestamp"])
    items = t.clean("order_items", ["price"])
    cities = customers.top_cities(cust).where(F.col("rank") == 1).select(
        F.lit("top_cities").alias("analysis"), F.upper("customer_city").alias("top_key"),
        F.col("n").cast("decimal(38,2)").alias("value"))
    rows = [
        cities,
        _top_row(customers.purchase_frequency(cust), "purchase_frequency",
                 "customer_unique_id", "n"),
        _top_row(revenue.daily_revenue(orders, items).where(F.col("date").isNotNull()),
                 "daily_revenue", F.date_format("date", "dd/MM/yyyy"), "revenue",
                 key_order="date"),
        _top_row(revenue.seller_state_revenue(t), "seller_state_revenue", "seller_state",
                 "revenue"),
        _top_row(revenue.category_revenue(t), "category_revenue",
                 "product_category_name_english", "revenue"),
        _top_row(revenue.customer_state_spend(cust, orders, items), "customer_state_spend",
                 "customer_state", "spend"),
    ]
    return reduce(DataFrame.unionByName, rows)


def report_top_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_top_rows(MarketTables(spark, data_dir))


#: What the report's analyses read of the tables that most of them share, besides the keys.
SHARED_COLUMNS = {
    "market_orders": ["customer_id", "order_purchase_timestamp", "order_delivered_customer_date"],
    "order_items": ["product_id", "seller_id", "price"],
}


def report_analyses() -> dict[str, Callable[[MarketTables], DataFrame]]:
    """The analyses of the marketplace report that read the market tables, by name."""

    def purchases(t: MarketTables) -> DataFrame:
        return t.clean("market_orders", ["order_purchase_timestamp"])

    return {
        "top_cities": lambda t: customers.top_cities(t.clean("customers")),
        "purchase_frequency": lambda t: customers.purchase_frequency(t.clean("customers")),
        "daily_revenue": lambda t: revenue.daily_revenue(purchases(t),
                                                         t.clean("order_items", ["price"])),
        "orders_by_day_of_month": lambda t: customers.orders_by_day_of_month(purchases(t)),
        "orders_by_hour": lambda t: customers.orders_by_hour(purchases(t)),
        "monthly_orders": lambda t: customers.monthly_orders(purchases(t)),
        "seller_state_revenue": revenue.seller_state_revenue,
        "category_revenue": revenue.category_revenue,
        "customer_state_spend": lambda t: revenue.customer_state_spend(
            t.clean("customers"), t.clean("market_orders", ["customer_id"]),
            t.clean("order_items", ["price"])),
        "review_top_words": lambda t: reviews.review_top_words(
            t.clean("order_reviews"), t.raw("stop_words"), t.raw("lexicon")),
        "seasonal_top_products": lambda t: seasonal.seasonal_top_products(
            t.clean("market_orders", ["order_delivered_customer_date"]),
            t.clean("order_items", ["product_id"]), t.clean("products"),
            t.raw("category_translation")),
        "rfm_features": rfm.rfm_features,
    }


def report_follow_ups() -> dict[str, tuple[str, Callable[[MarketTables, DataFrame], DataFrame]]]:
    """The analyses that go on from the result of another one: its name and what they do with it."""
    return {
        "state_spend_map_data": ("customer_state_spend", lambda t, spend:
                                 revenue.state_spend_map_data(t.raw("states"), spend)),
        "seasonal_category_totals": ("seasonal_top_products", lambda t, top:
                                     seasonal.seasonal_category_totals(top)),
    }


def marketplace_report_run(spark: SparkSession, data_dir: str, out: str,
                           parallel: int = 4) -> DataFrame:
    """Run every report analysis, writing each result to ``out/<input version>/<analysis>``.

    Each folder is written atomically, so it is complete or absent; a
    restarted run skips the analyses whose folder already exists, while changed
    input files have a version and folders of their own.  Orders and items are
    cleaned and dealt out by order once for all analyses.  Up to
    ``parallel`` analyses are submitted at once, so the many small jobs of
    the report share the cluster instead of running one after another.
    Returns one row per analysis with the number of rows of its result.
    """
    analyses, follow_ups = report_analyses(), report_follow_ups()
    out = f"{out.rstrip('/')}/{input_version(spark, [table_path(data_dir, t) for t in RAW_SCHEMAS])}"

    def missing(names) -> list[str]:
        return [name for name in names if not is_complete(spark, f"{out}/{name}")]

    first = missing(analyses)
    t = BucketedTables(spark, data_dir, output_dir(spark, "report_tables"), SHARED_COLUMNS) \
        if first else MarketTables(spark, data_dir)

    def follow_up(name: str) -> None:
        source, analysis = follow_ups[name]
        write_table(analysis(t, spark.read.parquet(f"{out}/{source}")), f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda name: write_table(analyses[name](t), f"{out}/{name}"), first))
        list(pool.map(follow_up, missing(follow_ups)))
    counts = [spark.read.parquet(f"{out}/{name}")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("analysis"), "rows")
              for name in [*analyses, *follow_ups]]
    return reduce(DataFrame.unionByName, counts)


def marketplace_report_run_job(spark: SparkSession, data_dir: str, out: str | None = None
                               ) -> DataFrame:
    return marketplace_report_run(spark, data_dir,
                                  out or output_dir(spark, "marketplace_report", data_dir))


REPORT_TOP_ROWS_SQL = f"""
WITH city AS ({customers.TOP_CITIES_SQL}),
freq AS ({customers.PURCHASE_FREQUENCY_SQL}),
daily AS ({revenue.DAILY_REVENUE_SQL}),
seller AS ({revenue.SELLER_STATE_REVENUE_SQL}),
cat AS ({revenue.CATEGORY_REVENUE_SQL}),
spend AS ({revenue.CUSTOMER_STATE_SPEND_SQL})
SELECT 'top_cities' AS analysis, upper(customer_city) AS top_key,
       CAST(n AS DECIMAL(38,2)) AS value FROM city WHERE rank = 1
UNION ALL
SELECT * FROM (SELECT 'purchase_frequency', customer_unique_id, CAST(n AS DECIMAL(38,2))
               FROM freq ORDER BY n DESC, customer_unique_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'daily_revenue', strftime(date, '%d/%m/%Y'), CAST(revenue AS DECIMAL(38,2))
               FROM daily WHERE date IS NOT NULL ORDER BY revenue DESC, date LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'seller_state_revenue', seller_state, CAST(revenue AS DECIMAL(38,2))
               FROM seller ORDER BY revenue DESC, seller_state LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'category_revenue', product_category_name_english,
                      CAST(revenue AS DECIMAL(38,2))
               FROM cat ORDER BY revenue DESC, product_category_name_english LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'customer_state_spend', customer_state, CAST(spend AS DECIMAL(38,2))
               FROM spend ORDER BY spend DESC, customer_state LIMIT 1)
"""
