import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.clustering import (border_width, coreset, elbow_costs, kmeans, lloyd,
                                             nearest, principal_axes, settle)
from marketlens.operators.regression import fit_linear
from marketlens.plans import order_model

COLS = ["a", "b", "c"]


def _points(spark, rows, cols=COLS):
    return spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(rows)],
                                 "id long, " + ", ".join(f"{c} double" for c in cols))


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(8)
    centres = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 0], [0, 0, 6]], dtype=float)
    df = _points(spark, np.vstack([c + rng.normal(scale=0.5, size=(60, 3)) for c in centres]))
    found = kmeans(df, "id", COLS, 4, starts=20)
    assert found.tolist() == sorted(found.tolist())
    for c in centres:
        assert np.min(np.linalg.norm(found - c, axis=1)) < 0.3
    labels = df.select(nearest(COLS, found).alias("k")).groupBy("k").count().collect()
    assert sorted(r["count"] for r in labels) == [60, 60, 60, 60]


@pytest.mark.parametrize("border", [math.inf, 0.3, 0.0])
def test_centres_rest_whatever_the_border(spark, border):
    # Skewed points without clear clusters, a third of them equal, so the centres move far.
    rng = np.random.default_rng(21)
    points = rng.exponential(size=(900, 3)).round(2)
    points[::3] = [0.5, 0.5, 0.5]
    found = settle(_points(spark, points), COLS, points[[1, 2, 4, 5]], border)
    owner = ((points[:, None] - found) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(found, [points[owner == i].mean(axis=0) for i in range(4)], atol=1e-9)
    plain, _ = lloyd(points, np.ones(900), points[[1, 2, 4, 5]])
    assert np.allclose(found, plain[np.lexsort(plain.T[::-1])], atol=1e-3)


def test_coreset_stands_for_all_points(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(20_000, 3)), rng.normal(40, 1, size=(20, 3))])
    df = _points(spark, points)
    sample, weights = coreset(df, "id", COLS, 2000)
    assert 1000 < len(sample) < 2300 and abs(weights.sum() / len(points) - 1) < 0.1
    for centres in points[:3], points[[0, -1]], points[-2:]:
        costs = [((rows[:, None] - centres) ** 2).sum(axis=2).min(axis=1) @ mass
                 for rows, mass in ((sample, weights), (points, np.ones(len(points))))]
        assert abs(costs[0] / costs[1] - 1) < 0.1
    width = border_width(sample, weights, points[:3], 5000)
    gaps = np.diff(np.sort(np.linalg.norm(points[:, None] - points[:3], axis=2), axis=1)[:, :2])
    assert 4000 < (gaps <= width).sum() < 6000
    assert len(coreset(df.where("id < 0"), "id", COLS)[0]) == 0


def test_principal_axes_orthonormal_and_signed(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    axes = principal_axes(df, ["a", "b", "c"], 2)
    assert np.allclose(axes @ axes.T, np.eye(2), atol=1e-9)
    for a in axes:
        assert a[np.argmax(np.abs(a))] > 0


def test_regression_matches_numpy_on_badly_scaled_columns(spark):
    rng = np.random.default_rng(10)
    x = np.column_stack([rng.normal(5e6, 3, 500), rng.normal(0, 1e-6, 500), rng.integers(1, 27, 500)])
    y = 10 + x @ [2.0, 5e5, -0.5] + rng.normal(0, 0.1, 500)
    df = _points(spark, np.column_stack([x, y]), [*COLS, "y"]).repartition(7)
    gaps = spark.createDataFrame([(1, None, 1.0, 1.0, 1.0), (2, 1.0, 1.0, 1.0, None)], df.schema)
    fit = fit_linear(df.union(gaps), COLS, "y")
    centred = x - x.mean(axis=0)
    slopes, (rss,), *_ = np.linalg.lstsq(centred, y - y.mean(), rcond=None)
    assert fit.n == 500 and np.allclose(fit.coefficients[1:], slopes, rtol=1e-6)
    assert np.isclose(fit.rss, rss) and np.isclose(fit.tss, ((y - y.mean()) ** 2).sum())
    assert np.allclose(fit.spread[1:], np.sqrt(np.diag(np.linalg.inv(centred.T @ centred))))
    worst = df.select(F.max(F.abs(fit.predict() - F.col("y")))).first()[0]
    assert worst < 0.5


def test_dependent_terms_have_no_coefficient(spark):
    rows = [(i, 3 * i + 1, i * i, 7, 2.0 * i * i + i) for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, y double")
    fit = fit_linear(df, ["a", "b", "d", "c"], "y")
    assert np.isnan(fit.coefficients).tolist() == [False, False, True, True, False]
    assert np.allclose(fit.coefficients[[0, 1, 4]], [0, 1, 2], atol=1e-9)
    assert np.isnan(fit_linear(df.where("a < 0"), ["a"], "y").coefficients).all()
    assert np.allclose(fit_linear(df.where("a = 3"), ["a"], "y").coefficients[0], 21)


def test_elbow_curve_never_rises(spark):
    rng = np.random.default_rng(12)
    points = rng.exponential(size=(400, 2)).round(1)
    df = _points(spark, points, ["a", "b"])
    costs = elbow_costs(df, "id", ["a", "b"], 9)
    assert len(costs) == 9 and np.isclose(costs[0], ((points - points.mean(axis=0)) ** 2).sum())
    assert all(later <= sooner for sooner, later in zip(costs, costs[1:]))
    assert elbow_costs(df.where("id < 0"), "id", ["a", "b"], 3) == []


def test_order_features_read_the_written_order_rows(spark, odd):
    files = order_model.order_features_job(spark, odd).inputFiles()
    assert files and all("/order_rows/" in file for file in files)


def _orders(spark, rows):
    return spark.createDataFrame([(str(i), int(a), int(b), float(y)) for i, (a, b, y) in enumerate(rows)],
                                 "order_id string, num_item int, state_code int, total_revenue double")


def test_model_summary_matches_the_model(spark):
    rng = np.random.default_rng(3)
    x = np.array([(a, b, 20 * a + b + e) for a, b, e in zip(
        rng.integers(1, 5, 90), rng.integers(1, 27, 90), rng.normal(0, 9, 90))])
    df = _orders(spark, x)
    found = order_model.order_revenue_model_summary(df).first()
    design = np.column_stack([np.ones(90), x[:, :2]])
    residuals = x[:, 2] - design @ np.linalg.lstsq(design, x[:, 2], rcond=None)[0]
    names = ("min", "q1", "median", "q3", "max")
    assert np.allclose([found[f"residual_{name}"] for name in names],
                       np.quantile(residuals, [0, 0.25, 0.5, 0.75, 1]))
    r2 = 1 - residuals @ residuals / ((x[:, 2] - x[:, 2].mean()) ** 2).sum()
    assert np.isclose(found.f, r2 / 2 / ((1 - r2) / 87)) and found.df_residual == 87
    assert np.isclose(found.residual_std_error, np.sqrt(residuals @ residuals / 87))
    assert 0 <= found.p_value < 1e-6


@pytest.mark.parametrize("rows, estimated, f", [
    ([(1, 1, 5), (2, 7, 9), (3, 2, 4)], 3, False),
    ([(1, i % 5, 10 + i % 7) for i in range(30)], 2, True),
    ([(i % 3, i % 5, 7) for i in range(30)], 3, False),
    ([], 0, False)], ids=["three orders", "equal item counts", "exact fit", "no orders"])
def test_thin_data_gives_nulls(spark, rows, estimated, f):
    orders = _orders(spark, rows)
    split = orders.select("order_id", F.lit("train").alias("split")).union(
        spark.createDataFrame([("other", "test")], "order_id string, split string"))
    model, scored = order_model.order_revenue_model(
        orders.union(spark.createDataFrame([("other", 1, 1, 3.0)], orders.schema)), split)
    model = model.collect()
    assert [row.term for row in model] == order_model.TERMS
    assert sum(row.estimate is not None for row in model) == estimated
    assert {row.n_train for row in model} == {len(rows)} and {row.n_test for row in model} == {1}
    assert (scored.first().prediction is None) == (not rows)
    summary = order_model.order_revenue_model_summary(orders).first()
    assert (summary.n_train, summary.df_residual) == (len(rows), len(rows) - 3)
    assert (summary.f is not None) == (summary.p_value is not None) == f
