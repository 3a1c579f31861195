"""The current stage of every order, from reports that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.streaming.orders import latest_per_key, rocksdb_state, write_batch

#: A report says that an order reached a stage, numbered from 1, at a time.
REPORT_SCHEMA = "order_id string, stage int, time timestamp_ntz"


def track_orders(spark: SparkSession, log: str, table: str, checkpoint: str):
    """Start following the report files in ``log``; returns the running query.

    For every order the state holds its highest stage with the time of that report, and one bit
    for each stage reported, so repeats and late reports need no other memory.  The rows that a
    batch of reports changes are written as that batch's part of ``table``.
    """
    reports = spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", 4).parquet(log)
    stages = reports.where("order_id IS NOT NULL AND stage IS NOT NULL").groupBy("order_id").agg(
        F.max(F.struct("stage", "time")).alias("last"),
        F.expr("bit_or(shiftleft(1L, stage)) AS seen"))
    rows = stages.select("order_id", "last.stage", F.col("last.time").alias("reached_at"),
                         F.bit_count("seen").cast("int").alias("stages"))
    with rocksdb_state(spark):
        return (rows.writeStream.outputMode("update").foreachBatch(write_batch(table))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def order_stages(spark: SparkSession, log: str, base: str) -> DataFrame:
    """Take in the reports that ``log`` holds by now and return the stage of every order.

    ``base`` keeps the progress: after a stop or with more reports, the next call goes on there.
    """
    track_orders(spark, log, f"{base}/stages", f"{base}/_checkpoint").awaitTermination()
    return latest_per_key(spark.read.parquet(f"{base}/stages").drop("batch"), ["order_id"]) \
        .select("order_id", "stage", "reached_at", "stages")
