"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import output_dir, run_id, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever their names hold."""
    return [df[f"`{name.replace('`', '``')}`"] for name in df.columns]


def document_place() -> Column:
    """Place of a (doc_id, text) row among the documents: its id.

    Rows without an id follow all others, in the order of a hash of their text; equal texts
    without an id count as one document.
    """
    return F.coalesce(F.col("doc_id").cast("long"),
                      F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61)))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def write_and_read(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and return the written table.

    Later steps then start from the files: nothing above is computed twice,
    and a lost executor costs a reread.
    """
    spark = df.sparkSession
    folder = f"{output_dir(spark, job)}/{run_id()}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def hash_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of their id, at most twice as many.

    The choice depends on the rows alone, not on partitioning, and the text decides where ids
    are missing.  It is for fitting models on a bounded sample; never for results.
    """
    total = df.count()
    if total <= rows:
        return df
    threshold = int((2 * rows / total - 1) * 2 ** 63)
    text = [F.when(F.col(id_col).isNull(), F.col("text"))] if "text" in df.columns else []
    return df.where(F.xxhash64(F.lit("sample"), F.col(id_col), *text) < F.lit(threshold)) \
        .limit(2 * rows)
