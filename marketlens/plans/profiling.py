"""Profiles of the raw marketplace extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import profile
from marketlens.sources.schemas import PROFILED_TABLES, RAW_SCHEMAS
from marketlens.sources.tables import MarketTables, table_path

SUMMARISED_TABLES = ["order_items", "order_payments", "products", "geolocation", "order_reviews"]


def null_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the nine raw extracts, with each table's row count."""
    t = MarketTables(spark, data_dir)
    return profile.union_all([profile.null_count(t.raw(n), n) for n in PROFILED_TABLES])


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and Spark type of every column as the files hold them, with row counts."""
    return profile.union_all([
        profile.table_profile(spark.read.parquet(table_path(data_dir, n)), n)
        for n in PROFILED_TABLES])


def summary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, exact quartiles, mean, maximum and missing count of every numeric column."""
    t = MarketTables(spark, data_dir)
    return profile.union_all([profile.summary_stats(t.raw(n), n) for n in SUMMARISED_TABLES])


def _null_count_sql() -> str:
    parts = []
    for name in PROFILED_TABLES:
        for f in RAW_SCHEMAS[name].fields:
            miss = (f"{f.name} IS NULL OR isnan({f.name})" if f.dataType.simpleString() == "double"
                    else f"{f.name} IS NULL")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {miss}) AS nulls, count(*) AS total_rows "
                         f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNT_SQL = _null_count_sql()


def _summary_sql() -> str:
    parts = []
    for name in SUMMARISED_TABLES:
        for f in RAW_SCHEMAS[name].fields:
            if not isinstance(f.dataType, profile.NUMERIC):
                continue
            v = f"CAST({f.name} AS DOUBLE)"
            miss = (f"{f.name} IS NULL OR isnan({f.name})"
                    if f.dataType.simpleString() == "double" else f"{f.name} IS NULL")
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, min({v}) AS min, "
                f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
                f"avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, max({v}) AS max, "
                f"(SELECT count(*) FROM {name} WHERE {miss}) AS nulls "
                f"FROM {name} WHERE NOT ({miss})")
    return "\nUNION ALL\n".join(parts)


SUMMARY_STATS_SQL = _summary_sql()



TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {name}) AS row_count"
    for name in PROFILED_TABLES for i, f in enumerate(RAW_SCHEMAS[name].fields))
