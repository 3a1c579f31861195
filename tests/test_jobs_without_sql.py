"""Whole-job checks of analyses whose results cannot be stated in SQL.

Each is compared with a brute-force computation over the same tables, or
with the properties its definition promises.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.plans import order_model, rfm, sketches
from marketlens.sources.tables import MarketTables


def test_distinct_buyers_within_five_percent(spark, sf01):
    got = {r.customer_state: r.distinct_buyers
           for r in sketches.approx_distinct_buyers_by_state_job(spark, sf01).collect()}
    exact = (MarketTables(spark, sf01).raw("customers").groupBy("customer_state")
             .agg(F.countDistinct("customer_unique_id").alias("n")).collect())
    for r in exact:
        assert abs(got[r.customer_state] - r.n) <= 0.05 * r.n


def _rank_ok(values, q, p):
    v = np.sort(values)
    n = len(v)
    ranks = np.nonzero(v == q)[0] + 1
    # below 50 values no integer rank may lie within 0.01 n of p n; then the
    # nearest rank (within one) is the best any estimate can do
    return len(ranks) and np.any(np.abs(ranks - p * n) <= max(0.01 * n, 1.0) + 1e-9)


def test_heavy_sellers_complete_and_exact(spark, odd):
    items = MarketTables(spark, odd).raw("order_items")
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r for r in sketches.approx_heavy_sellers_job(spark, odd).collect()}
    assert set(got) == {s for s, c in exact.items() if c >= 0.01 * n}
    for s, r in got.items():
        assert abs(r.items - exact[s]) <= 0.001 * n and math.isclose(r.share, r.items / n)


def test_summary_quantiles_rank_error(spark, sf01):
    t = MarketTables(spark, sf01)
    for r in sketches.approx_summary_quantiles_job(spark, sf01).collect():
        v = np.array([x[0] for x in t.raw(r.table_name).select(F.col(r.column_name).cast("double"))
                      .where(F.col(r.column_name).isNotNull()).collect()])
        assert r.n == len(v)
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert _rank_ok(v, q, p), (r.column_name, p)


def test_revenue_model_is_consistent(spark, sf01, scratch):
    model = {r.term: r for r in order_model.order_revenue_model_job(spark, sf01, out=scratch)
             .collect()}
    preds = order_model.order_revenue_predictions_job(spark, sf01, out=scratch)
    features = order_model.order_features_job(spark, sf01)
    n = features.count()
    one = model["intercept"]
    assert one.n_train == round(0.7 * n) and one.n_train + one.n_test == n
    assert preds.count() == one.n_test
    mse = preds.agg(F.avg(F.col("residual") ** 2)).first()[0]
    assert math.isclose(mse, one.mse_test, rel_tol=1e-9)
    train = (features.join(order_model.order_revenue_split(features), "order_id")
             .where("split = 'train'").select("num_item", "state_code", "total_revenue")
             .toPandas().astype(float))
    X = np.column_stack([np.ones(len(train)), train.num_item, train.state_code])
    beta, *_ = np.linalg.lstsq(X, train.total_revenue.to_numpy(), rcond=None)
    assert np.allclose([model[t].estimate for t in order_model.TERMS], beta, rtol=1e-6)


def test_customer_segments_fixed_point(spark, sf01, scratch):
    profile = customer_profile = rfm.customer_segments_job(spark, sf01, out=scratch)
    rows = sorted(customer_profile.collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in rows] == [1, 2, 3, 4] and all(r.size > 0 for r in rows)
    centres = np.array([[r.recency_z, r.frequency_z, r.monetary_z] for r in rows])
    assert list(map(tuple, centres[:, :2])) == sorted(map(tuple, centres[:, :2]))
    pdf = spark.read.parquet(scratch + "/labels").toPandas()
    z = pdf[rfm.Z].to_numpy()
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (np.argmin(d, axis=1) + 1 == pdf.cluster.to_numpy()).all()
    assert sum(r.size for r in rows) == len(pdf) == profile.agg(F.sum("size")).first()[0]
    spread = {r.cluster: r for r in spark.read.parquet(scratch + "/spread").collect()}
    for r in rows:
        within = d[pdf.cluster.to_numpy() == r.cluster, r.cluster - 1].sum()
        assert spread[r.cluster].size == r.size
        assert math.isclose(spread[r.cluster].within_ss, within, rel_tol=1e-9)
        assert math.isclose(spread[r.cluster].total_ss, 3 * (len(pdf) - 1), rel_tol=1e-9)
        assert 0 < spread[r.cluster].explained < 1


def test_elbow_curve_starts_at_total_sum_of_squares(spark, sf01):
    curve = {r.k: r.wss for r in rfm.rfm_elbow_curve_job(spark, sf01).collect()}
    assert sorted(curve) == list(range(1, 11))
    z = rfm.rfm_standardized_job(spark, sf01).na.drop().toPandas()[rfm.Z].to_numpy()
    assert math.isclose(curve[1], ((z - z.mean(axis=0)) ** 2).sum(), rel_tol=1e-9)
    assert curve[10] < curve[2] < curve[1]
