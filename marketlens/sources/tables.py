"""Readers for the raw marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import ship_package
from marketlens.sources.cleaning import drop_incomplete
from marketlens.sources.schemas import (COPY_KEYS, DEDUP_PARTITION, NO_REPEATED_ROWS,
                                        RAW_SCHEMAS)
from marketlens.sources.sinks import read_buckets, write_table


def table_path(data_dir: str, name: str) -> str:
    """Location of one extract: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract as stored, with its declared schema when it has one."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def distinct_rows(df: DataFrame, name: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of exactly repeated rows, optionally projected to ``columns``.

    * Tables whose repeats are identical copies within key columns
      (:data:`COPY_KEYS`) are projected to the keys plus ``columns`` first,
      so the deduplication shuffles only what the caller needs.  They are
      hash-partitioned on their join key (:data:`DEDUP_PARTITION`), so the
      deduplication and later joins on that key share one shuffle.
    * Tables without repeated rows (:data:`NO_REPEATED_ROWS`) are returned
      as they are, with no shuffle.
    * Any other table is deduplicated on whole rows.
    """
    name = name or ""
    keys = COPY_KEYS.get(name)
    if keys:
        if columns is not None:
            df = df.select(*dict.fromkeys(keys + list(columns)))
        return df.repartition(DEDUP_PARTITION[name]).dropDuplicates()
    if columns is not None:
        df = df.select(*columns)
    if name in NO_REPEATED_ROWS:
        return df
    part = DEDUP_PARTITION.get(name)
    if part and part in df.columns:
        df = df.repartition(part)
    return df.dropDuplicates()


class MarketTables:
    """Lazy access to the raw and cleaned tables of one data folder.

    ``raw(name)`` is the extract as read; ``clean(name)`` applies the first
    cleaning rule and keeps one copy of repeated rows; ``unique(name)`` keeps
    one copy of repeated rows without the cleaning rule.  Passing the columns
    a job needs lets the deduplication shuffle only those.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        ship_package(spark)
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def clean(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Cleaned rows, one copy of repeats; ``columns`` (plus keys) when given."""
        return distinct_rows(drop_incomplete(self.raw(name)), name, columns)

    def unique(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Rows as read, one copy of repeats; ``columns`` (plus keys) when given."""
        return distinct_rows(self.raw(name), name, columns)


class BucketedTables(MarketTables):
    """Market tables whose cleaned orders and items are written once, for many analyses.

    ``columns`` names the tables to write below ``path`` and what the analyses need of them
    besides the keys.  The rows of an order share a bucket, so dropping repeats, grouping and
    joining by order no longer shuffle them.  Anything else is read as by :class:`MarketTables`.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str, columns: dict[str, list[str]]):
        super().__init__(spark, data_dir)
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._written = {}
        for name, chosen in columns.items():
            key = DEDUP_PARTITION[name]
            rows = drop_incomplete(self.raw(name)).select(*COPY_KEYS[name], *chosen)
            write_table(rows, f"{path}/{name}", key, buckets, distinct=True)
            self._written[name] = read_buckets(spark, f"{path}/{name}", key, buckets, rows.schema)

    def clean(self, name: str, columns: list[str] | None = None) -> DataFrame:
        written = self._written.get(name)
        if written is None or columns is None or not set(columns) <= set(written.columns):
            return super().clean(name, columns)
        return written.select(*dict.fromkeys(COPY_KEYS[name] + list(columns))).dropDuplicates()
