"""Profiles of raw tables: missing cells, schemas, and numeric summaries.

Each profile scans a table once with one wide aggregation and unpivots the
result, so the cost is a single pass per table whatever its column count.
Exact quartiles use :func:`exact_quantiles`, which never gathers a column's
values in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType)

from marketlens.session import shared_dir

NUMERIC = (IntegerType, LongType, ShortType, DecimalType, DoubleType, FloatType)


def _missing(df: DataFrame, name: str):
    f = df.schema[name]
    c = F.col(f"`{name}`")
    if isinstance(f.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_count(df: DataFrame, table: str) -> DataFrame:
    """Missing cells per column (NULL, and NaN in floating columns) and the row count."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return wide.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("p"),
                       F.col("_rows").alias("total_rows")) \
        .select("table_name", "p.column_name", "p.nulls", "total_rows")


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: position, name and Spark SQL type, with the table's row count."""
    spark = df.sparkSession
    fields = [(table, f.name, i + 1, f.dataType.simpleString())
              for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(fields, "table_name string, column_name string, "
                                            "position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    return columns.crossJoin(rows)


def exact_quantiles(df: DataFrame, column: str, probs: list[float],
                    partitions: int | None = None) -> dict[float, float | None]:
    """Linearly interpolated quantiles of one column; see :func:`exact_quantiles_many`."""
    return exact_quantiles_many(df, [column], probs, partitions)[column]


def exact_quantiles_many(df: DataFrame, columns: list[str], probs: list[float],
                         partitions: int | None = None) -> dict[str, dict[float, float | None]]:
    """Quantiles interpolated at position p*(n-1) of each column's sorted values.

    All columns are handled in one pass.  Values are collapsed to
    (column, value, count) rows, so a value repeated in a third of all rows
    is a single row; these are range partitioned, each (column, partition)
    total gives its rank offset (one small row per pair), and only rows
    holding a wanted rank are returned.  NULL and NaN are left out.
    """
    spark = df.sparkSession
    shared_dir(spark)  # registers a checkpoint folder when none is set
    pairs = []
    for i, name in enumerate(columns):
        c = F.col(f"`{name}`")
        valid = ~_missing(df, name)
        pairs.append(F.when(valid, F.struct(F.lit(i).alias("c"), c.cast("double").alias("v"))))
    stacked = (df.select(F.explode(F.array(*pairs)).alias("x")).where(F.col("x").isNotNull())
               .select("x.c", "x.v"))
    hist = stacked.groupBy("c", "v").agg(F.count(F.lit(1)).alias("w"))
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the partitioned histogram is
    # checkpointed once: the offsets and the rank scan must see the same split.
    ranged = (hist.repartitionByRange(partitions, "c", "v")
              .withColumn("_p", F.spark_partition_id()).checkpoint())
    totals = sorted((r["c"], r["_p"], r["t"]) for r in ranged.groupBy("c", "_p").agg(
        F.sum("w").alias("t")).collect())
    n = {i: 0 for i in range(len(columns))}
    offsets = {}
    for c, part, t in totals:
        offsets[(c, part)] = n[c]
        n[c] += t
    wanted = {}
    for i in range(len(columns)):
        if n[i]:
            ranks = set()
            for p in probs:
                pos = p * (n[i] - 1)
                ranks.update({int(pos), min(int(pos) + 1, n[i] - 1)})
            wanted[i] = ranks
    keys = [(c, part) for c, part, t in totals
            if c in wanted and any(offsets[(c, part)] <= r < offsets[(c, part)] + t
                                   for r in wanted[c])]
    values = {}
    if keys:
        offset_of = F.create_map(*[F.lit(x) for c, part in keys
                                   for x in (c * 1_000_000 + part, offsets[(c, part)])])
        cum = F.sum("w").over(Window.partitionBy("c", "_p").orderBy("v")
                              .rowsBetween(Window.unboundedPreceding, 0))
        in_keys = F.lit(False)
        for c, part in keys:
            in_keys = in_keys | ((F.col("c") == c) & (F.col("_p") == part))
        located = (ranged.where(in_keys)
                   .withColumn("_lo", offset_of[F.col("c") * 1_000_000 + F.col("_p")]
                               + cum - F.col("w")))
        hits = F.lit(False)
        for c, ranks in wanted.items():
            for r in sorted(ranks):
                hits = hits | ((F.col("c") == c) & (F.col("_lo") <= r)
                               & (F.lit(r) < F.col("_lo") + F.col("w")))
        # only the rows holding a wanted rank reach the driver: two per quantile
        for row in located.where(hits).collect():
            for r in wanted[row["c"]]:
                if row["_lo"] <= r < row["_lo"] + row["w"]:
                    values[(row["c"], r)] = row["v"]
    out = {}
    for i, name in enumerate(columns):
        out[name] = {}
        for p in probs:
            if not n[i]:
                out[name][p] = None
                continue
            pos = p * (n[i] - 1)
            k = int(pos)
            lo, hi = values[(i, k)], values[(i, min(k + 1, n[i] - 1))]
            out[name][p] = lo + (pos - k) * (hi - lo)
    return out


def summary_stats(df: DataFrame, table: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of every numeric column, as doubles."""
    spark = df.sparkSession
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    if not numeric:
        return spark.createDataFrame([], _SUMMARY_SCHEMA)
    aggs = []
    for i, c in enumerate(numeric):
        valid = F.when(~_missing(df, c), F.col(f"`{c}`").cast("double"))
        aggs += [F.min(valid).alias(f"min{i}"), F.max(valid).alias(f"max{i}"),
                 F.avg(valid).alias(f"mean{i}"), F.count_if(_missing(df, c)).alias(f"nulls{i}")]
    wide = df.agg(*aggs).first()
    quartiles = exact_quantiles_many(df, numeric, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(numeric):
        qs = quartiles[c]
        rows.append((table, c, wide[f"min{i}"], qs[0.25], qs[0.5], wide[f"mean{i}"], qs[0.75],
                     wide[f"max{i}"], int(wide[f"nulls{i}"])))
    return spark.createDataFrame(rows, _SUMMARY_SCHEMA)


_SUMMARY_SCHEMA = ("table_name string, column_name string, min double, q1 double, "
                   "median double, mean double, q3 double, max double, nulls bigint")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
