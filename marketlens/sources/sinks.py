"""Writing result tables so that a folder is either complete or absent.

A table is written to a hidden staging folder beside its target, which readers
of the parent folder skip, and renamed into place.  Nothing is ever
replaced or deleted, so tables that earlier results still read stay as they are.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.session import run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished table."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of all files under ``paths``."""
    found = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if fs.exists(hpath):
            files = fs.listFiles(hpath, True)
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def write_table(df: DataFrame, path: str, key: str | None = None, buckets: int = 0,
                distinct: bool = False) -> str:
    """Write ``df`` as Parquet at ``path``, which must not exist yet.

    With ``key`` the rows are dealt to ``buckets`` files by that column and sorted by it;
    :func:`read_buckets` joins such files without moving them.  ``distinct`` keeps one
    copy of repeated rows, found within the buckets.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists; write to a new folder")
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{run_id()}"
    if key is None:
        df.write.parquet(staging)
    else:
        with _catalog_name(spark) as table:
            dealt = df.repartition(buckets, key)
            (dealt.dropDuplicates() if distinct else dealt).write.bucketBy(buckets, key) \
                .sortBy(key).option("path", staging).saveAsTable(table)
    _, staged = _fs(spark, staging)
    if fs.exists(target) or not fs.rename(staged, target):
        raise OSError(f"{staging} could not be renamed to {name}")
    return path


def read_buckets(spark: SparkSession, path: str, key: str, buckets: int,
                 schema: StructType | None = None) -> DataFrame:
    """All tables below ``path`` that have ``buckets`` buckets by ``key``.

    Spark knows where each key lies, so a join on it shuffles only the other side.
    Without ``schema`` only the text column ``key`` is read.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in schema] if schema else [(key, "string")]
    declared = ", ".join(f"`{name}` {kind}" for name, kind in columns)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _catalog_name(spark) as table:
        spark.sql(f"create table {table} ({declared}) using parquet "
                  "options (recursiveFileLookup 'true') "
                  f"clustered by (`{key}`) into {buckets} buckets location '{location}'")
        return spark.table(table)


@contextmanager
def _catalog_name(spark: SparkSession):
    """A name for a table on files of its own, forgotten at the end; the files stay.

    Spark reads and writes buckets only through its catalog.
    """
    name = f"marketlens_{run_id()}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
