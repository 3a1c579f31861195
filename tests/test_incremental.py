"""Restartable and incremental jobs: upserts, streams, atomic writes, the report run."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlens.plans import report, rfm
from marketlens.session import shared_dir
from marketlens.sources import tables
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.sinks import is_complete, write_table
from marketlens.sources.tables import MarketTables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_table_is_complete_or_absent(spark, scratch):
    path = scratch + "/t"
    write_table(spark.range(5), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 5
    assert sorted(os.listdir(scratch)) == ["t"]
    assert is_complete(spark, path) and not is_complete(spark, scratch + "/missing")


def test_results_of_two_runs_can_be_read_in_any_order(spark, odd):
    first = rfm.rfm_standardized_job(spark, odd)
    second = rfm.rfm_principal_components_job(spark, odd)
    assert second.count() == first.na.drop().count()


def test_report_run_skips_finished_results_and_notices_new_input(spark, odd, scratch):
    source, out = scratch + "/in", scratch + "/report"
    for name in RAW_SCHEMAS:
        MarketTables(spark, odd).raw(name).write.parquet(f"{source}/{name}.parquet")
    first = {r.analysis: r.rows for r in report.marketplace_report_run(spark, source, out).collect()}
    assert len(first) == 14 and first["top_cities"] == 20
    (version,) = os.listdir(out)
    marker = os.path.join(out, version, "top_cities")
    stamp = os.path.getmtime(marker)
    again = {r.analysis: r.rows for r in report.marketplace_report_run(spark, source, out).collect()}
    assert again == first and os.path.getmtime(marker) == stamp
    buyer = [("new", "a new person", 1, "x", "ZZ")]
    spark.createDataFrame(buyer, RAW_SCHEMAS["customers"]).write.mode("append").parquet(
        f"{source}/customers.parquet")
    third = {r.analysis: r.rows for r in report.marketplace_report_run(spark, source, out).collect()}
    assert third["purchase_frequency"] == first["purchase_frequency"] + 1


def test_report_run_reads_orders_and_items_once(spark, odd, scratch, monkeypatch):
    reads = []
    monkeypatch.setattr(tables, "read_raw",
                        lambda s, d, name, read=tables.read_raw: reads.append(name) or read(s, d, name))
    report.marketplace_report_run(spark, odd, scratch + "/report")
    assert reads.count("market_orders") == reads.count("order_items") == 1


def test_bucketed_tables_hold_the_clean_rows_and_join_without_a_shuffle(spark, scratch):
    # Orders and items made up for the test: a repeated row, a missing cell and a blank one.
    orders = [("a", "x", "s", "t1", "", "", None, "e"), ("a", "x", "s", "t1", "", "", None, "e"),
              ("b", "NA", "s", "t2", "", "", "d", "e"), ("c", "y", "s", "t1", "", "", "d", "e")]
    items = [("a", 1, "p", "q", "l", 2, 1), ("a", 2, "p", "q", "l", 2, 1),
             ("a", 2, "p", "q", "l", 2, 1), ("c", 1, "p", "q", "l", None, 1), ("c", 2, "r", "q", "l", 3, 1)]
    for name, rows in (("market_orders", orders), ("order_items", items)):
        rows = [tuple(Decimal(v) if v is not None and isinstance(f.dataType, DecimalType) else v
                      for v, f in zip(row, RAW_SCHEMAS[name])) for row in rows]
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    plain = MarketTables(spark, scratch)
    written = tables.BucketedTables(spark, scratch, scratch + "/written", report.SHARED_COLUMNS)
    for name, columns in (("market_orders", ["order_delivered_customer_date"]), ("market_orders", None),
                          ("order_items", []), ("order_items", ["price"]),
                          ("order_items", ["freight_value"])):
        assert _same(written.clean(name, columns), plain.clean(name, columns))
    joined = written.clean("market_orders", ["customer_id"]).join(
        written.clean("order_items", ["price"]).groupBy("order_id").agg(F.sum("price")).hint("merge"),
        "order_id")
    assert joined.count() == 2
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_intermediate_tables_need_shared_storage_on_a_cluster():
    class Cluster:
        master = "spark://host:7077"
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Cluster
        conf = {"spark.sql.warehouse.dir": "file:/somewhere/spark-warehouse"}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session)
