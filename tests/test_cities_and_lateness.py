"""City names and lateness against brute force over the same tables."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.risk import chance, fit_chance, is_early
from marketlens.plans import bad_reviews, cities, lateness
from marketlens.sources.tables import MarketTables


def test_city_names(spark, odd, scratch):
    t, counts = MarketTables(spark, odd), defaultdict(Counter)
    for table, prefix in (("customers", "customer"), ("sellers", "seller"),
                          ("geolocation", "geolocation")):
        for state, city in t.raw(table).select(f"{prefix}_state", f"{prefix}_city").collect():
            plain = "".join(c for c in unicodedata.normalize("NFD", (city or "").lower())
                            if not unicodedata.combining(c))
            if place := " ".join(plain.split()):
                counts[state, place][city.strip()] += 1
    found = {(r.state, r.place): (r.city, r.spellings, r.records)
             for r in cities.city_names_job(spark, odd, out=scratch).collect()}
    assert found == {key: (max(c, key=lambda s: (c[s], s.encode())), len(c), sum(c.values()))
                     for key, c in counts.items()}
    lookup = spark.read.parquet(scratch + "/lookup")
    assert lookup.count() == lookup.select("state", "text").distinct().count() > len(found)


def test_white_space_and_accents_never_split_a_place(spark):
    texts = ["São  Paulo", " SAO PAULO ", "sao　paulo", "são paulo", " ", None]
    rows = spark.createDataFrame([("SP", text) for text in texts], "state string, text string")
    (row,) = cities.city_names(cities.city_spellings(rows)).collect()
    assert (row.place, row.city, row.spellings, row.records) == ("sao paulo", "são paulo", 4, 4)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Auckland"])
def test_early_orders_are_exactly_the_first_ones(spark, zone):
    rows = [(f"o{i:03d}", dt.datetime(2022, 1, 1 + i // 40, 8, 0, i % 3), "x") for i in range(117)]
    orders = spark.createDataFrame(rows, "order_id string, purchased timestamp_ntz, other string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for share in (0.0, 0.3, 0.7, 1.0):
            for keys in (["order_id"], ["other", "order_id"]):
                early = orders.where(is_early(orders, "purchased", keys, share)).collect()
                first = sorted(rows, key=lambda row: (row[1], row[0]))[:117 * round(10 * share) // 10]
                assert {r.order_id for r in early} == {row[0] for row in first}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def log_loss(rows, event, share=None):
    chance = rows.probability if share is None else share
    return -np.mean(np.log(np.where(rows[event], chance, 1 - chance)))


def test_late_risk_beats_the_general_rate(spark, sf01, scratch):
    scored = lateness.late_delivery_risk_job(spark, sf01, out=scratch).toPandas()
    orders = spark.read.parquet(scratch + "/orders")
    n = orders.count()
    assert len(scored) == n - 7 * n // 10 and scored.probability.between(0, 1).all()
    early = orders.join(spark.createDataFrame(scored[["order_id"]]), "order_id", "left_anti")
    share = early.agg(F.avg(F.col("late").cast("int"))).first()[0]
    assert log_loss(scored, "late") < log_loss(scored, "late", share) - 0.01


def test_bad_review_risk_beats_the_general_rate(spark, sf01, scratch):
    scored = bad_reviews.bad_review_risk_job(spark, sf01, out=scratch).toPandas()
    reviews = spark.read.parquet(scratch + "/reviews")
    n = reviews.count()
    assert len(scored) == n - 7 * n // 10 and scored.probability.between(0, 1).all()
    share = (reviews.where("bad").count() - scored.bad.sum()) / (n - len(scored))
    assert log_loss(scored, "bad") < log_loss(scored, "bad", share)


def test_scores_of_later_reviews_change_no_chance(spark, sf01, tmp_path):
    reviews = bad_reviews.asked_reviews(MarketTables(spark, sf01))
    early = is_early(reviews, "asked", ["review_id", "order_id"], 0.7)
    key = F.concat("review_id", "order_id")
    later = [r.key for r in reviews.where(~early).select(key.alias("key")).limit(400).collect()]
    for name in ("market_orders", "order_items", "order_payments", "products", "customers", "sellers"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    changed = F.when(key.isin(later), 6 - F.col("review_score")).otherwise(
        F.col("review_score")).cast("int")
    spark.read.parquet(f"{sf01}/order_reviews.parquet").withColumn("review_score", changed) \
        .write.parquet(f"{tmp_path}/order_reviews.parquet")
    runs = [{(r.review_id, r.order_id): r.probability
             for r in bad_reviews.bad_review_risk_job(spark, folder).collect()}
            for folder in (sf01, str(tmp_path))]
    assert runs[0].keys() == runs[1].keys()
    assert all(abs(runs[0][key] - runs[1][key]) < 1e-6 for key in runs[0])


@pytest.mark.parametrize("rows", [[], [("a", 0), ("b", 0)], [("a", 1)]])
def test_chance_without_both_outcomes(spark, rows):
    df = spark.createDataFrame([(key, bool(event), 1.0) for key, event in rows],
                               "key string, event boolean, x double")
    model = fit_chance(df, ["x"], "event")
    found = spark.createDataFrame([(5.0,)], "x double").select(chance(model).alias("p")).first().p
    assert np.isclose(found, (sum(event for _, event in rows) + 0.5) / (len(rows) + 1))
