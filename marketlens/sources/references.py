"""Keys of the raw extracts that point to other extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import output_dir
from marketlens.sources.sinks import write_and_read
from marketlens.sources.tables import read_raw

#: Referring table and column, and the table and column that hold the key.
REFERENCES = [
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_state", "states", "postal"),
    ("sellers", "seller_state", "states", "postal"),
    ("geolocation", "geolocation_state", "states", "postal"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def orphans(rows: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows whose key is not NULL and does not occur in ``target``."""
    known = target.select(F.col(target_column).alias(column)).distinct()
    return rows.where(F.col(column).isNotNull()).join(known, column, "left_anti") \
        .select(rows.columns)


def reference_check_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count rows without a key and rows that point to nothing, for every reference.

    The orphan rows are written to ``quarantine/<table>.<column>``.
    """
    base = out or output_dir(spark, "reference_check")
    results = []
    for table, column, target, target_column in REFERENCES:
        rows = read_raw(spark, data_dir, table)
        lost = write_and_read(
            orphans(rows, column, read_raw(spark, data_dir, target), target_column),
            f"{base}/quarantine/{table}.{column}")
        totals = rows.agg(F.count(F.lit(1)).alias("rows"),
                          F.count(F.when(F.col(column).isNull(), 1)).alias("null_rows"))
        found = lost.groupBy(column).count().agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys"))
        results.append(totals.crossJoin(found).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows",
            "null_rows", "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, results)


REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (
         SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (
         SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM {table}""" for table, column, target, key in REFERENCES)
