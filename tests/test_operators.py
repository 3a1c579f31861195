import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import profile, stats
from marketlens.operators.relational import (chronological_split, dense_codes, exact_sample,
                                             rank_within, top_k)
from marketlens.sources.cleaning import drop_incomplete


def test_exact_sample_size_and_invariance(spark):
    rows = [(f"k{i:05d}",) for i in range(2345)]
    df = spark.createDataFrame(rows, "key string")
    a = {r.key for r in exact_sample(df, "key", 0.7, seed=5).collect()}
    assert len(a) == round(0.7 * 2345)
    shuffled = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "key string")
    b = {r.key for r in exact_sample(shuffled.repartition(7), "key", 0.7, seed=5).collect()}
    assert a == b
    c = {r.key for r in exact_sample(df, "key", 0.7, seed=6).collect()}
    assert c != a and len(c) == len(a)


def test_exact_sample_takes_the_smallest_hashes(spark):
    df = spark.createDataFrame([(f"k{i:05d}",) for i in range(3000)], "key string")
    hashes = df.select("key", F.xxhash64(F.lit(9), "key").alias("h")).collect()
    want = sorted(hashes, key=lambda row: row.h % (1 << 64))[:round(0.37 * 3000)]
    assert {r.key for r in exact_sample(df, "key", 0.37, seed=9).collect()} == {r.key for r in want}
    assert exact_sample(df, "key", 0.0).count() == 0
    assert exact_sample(df.where("false"), "key", 0.5).count() == 0


def test_exact_sample_rounds_half_to_even(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(5)], "key string")
    assert exact_sample(df, "key", 0.5).count() == 2      # round(2.5) == 2
    assert exact_sample(df, "key", 1.0).count() == 5
    flagged = exact_sample(df, "key", 0.4, flag_col="in_sample")
    assert flagged.where("in_sample").count() == 2 and flagged.count() == 5


def test_dense_codes_follow_binary_order(spark):
    values = ["b", "B", "a", None, "á", "b", " a", "Z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.code for r in dense_codes(df, "v", partitions=3).collect()}
    want = {v: i + 1 for i, v in enumerate(sorted({v for v in values if v is not None},
                                                  key=lambda s: s.encode()))}
    assert got == want


def test_top_k_and_rank_with_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "k string, n int")
    assert [r.k for r in top_k(df, 2, [F.desc("n"), F.asc("k")]).orderBy("rank").collect()] \
        == ["b", "c"]
    g = spark.createDataFrame([("s", "a", 5), ("s", "b", 5), ("s", "c", 4), ("t", "d", 1)],
                              "g string, k string, n int")
    kept = rank_within(g, ["g"], [F.desc("n")], 1).collect()
    assert sorted(r.k for r in kept) == ["a", "b", "d"]


def test_chronological_split(spark):
    df = spark.createDataFrame([("s", i) for i in range(1, 617)], "key string, pos int")
    split = chronological_split(df, ["key"], "pos", 0.9)
    assert split.where("split = 'train'").agg(F.max("pos")).first()[0] == 554


def test_drop_incomplete_rule(spark):
    # made-up rows: NULL text stays (as ''), 'NA' text and NULL numbers are missing
    df = spark.createDataFrame([("x", None, 1), ("NA", "y", 2), ("x", "y", None), ("na", "", 3)],
                               "a string, b string, n int")
    got = sorted(tuple(r) for r in drop_incomplete(df).collect())
    assert got == [("na", "", 3), ("x", "", 1)]


def _box(values):
    v = np.sort(np.asarray(values, dtype=float))
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return (len(v), q1, med, q3, v[v >= lo].min(), v[v <= hi].max(),
            int(((v < lo) | (v > hi)).sum()))


def test_box_stats_against_numpy(spark):
    rng = np.random.default_rng(3)
    data = [("a", int(x)) for x in rng.integers(-5, 40, 300)] + [("a", 200), ("b", 7)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r.g: r for r in stats.box_stats(df, "g", "v").collect()}
    for g in ("a", "b"):
        want = _box([v for k, v in data if k == g])
        r = got[g]
        assert (r.n, r.lower_whisker, r.upper_whisker, r.outliers) == \
            (want[0], want[4], want[5], want[6])
        assert np.allclose([r.q1, r.median, r.q3], want[1:4])


def test_anova_and_welch_against_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {"a": rng.normal(0, 1, 50), "b": rng.normal(0.5, 2, 70), "c": rng.normal(1, 1, 30)}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, x double")
    r = stats.anova_one_way(df, "g", "x").first()
    allx = np.concatenate(list(groups.values()))
    ssb = sum(len(v) * (v.mean() - allx.mean()) ** 2 for v in groups.values())
    ssw = sum(((v - v.mean()) ** 2).sum() for v in groups.values())
    f = (ssb / 2) / (ssw / (len(allx) - 3))
    assert math.isclose(r.ss_between, ssb, rel_tol=1e-9)
    assert math.isclose(r.ss_within, ssw, rel_tol=1e-9)
    assert math.isclose(r.f, f, rel_tol=1e-9) and 0 <= r.p_value <= 1
    w = stats.welch_t_test(df, F.col("g") == "a", "x").first()
    a, b = groups["a"], np.concatenate([groups["b"], groups["c"]])
    u1, u2 = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert math.isclose(w.t, (a.mean() - b.mean()) / math.sqrt(u1 + u2), rel_tol=1e-9)
    dof = (u1 + u2) ** 2 / (u1 ** 2 / (len(a) - 1) + u2 ** 2 / (len(b) - 1))
    assert math.isclose(w.df, dof, rel_tol=1e-9)
    assert w.ci_low < a.mean() - b.mean() < w.ci_high


def _chi2(table):
    t = np.asarray(table, dtype=float)
    e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    if t.shape == (2, 2):
        return float((((np.abs(t - e) - 0.5) ** 2) / e).sum()), e.min()
    return float((((t - e) ** 2) / e).sum()), e.min()


@pytest.mark.parametrize("cells", [
    {("x", 1): 10, ("x", 2): 3, ("y", 1): 2, ("y", 2): 9},
    {("x", 1): 7, ("y", 2): 4},
    {("x", 1): 5, ("x", 2): 1, ("y", 3): 4, ("z", 1): 2, ("z", 3): 6},
])
def test_chi_square_against_brute_force(spark, cells):
    rows = [(r, c) for (r, c), n in cells.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "r string, c int")
    got = stats.chi_square_independence(df, "r", "c").first()
    rs = sorted({r for r, _ in cells})
    cs = sorted({c for _, c in cells})
    table = [[cells.get((r, c), 0) for c in cs] for r in rs]
    stat, min_e = _chi2(table)
    assert math.isclose(got.chi_square, stat, rel_tol=1e-9)
    assert math.isclose(got.min_expected, min_e, rel_tol=1e-9)
    assert got.df == (len(rs) - 1) * (len(cs) - 1)


def test_correlation_matrix_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 3))
    x[:, 1] += x[:, 0]
    df = spark.createDataFrame([tuple(map(float, r)) + (1.0,) for r in x], "a double, b double, "
                               "c double, k double")
    got = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b", "c", "k"])
           .collect()}
    want = np.corrcoef(x.T)
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert math.isclose(got[(a, b)], want[i, j], rel_tol=1e-9, abs_tol=1e-12)
    assert got[("k", "a")] is None and got[("k", "k")] is None and len(got) == 16


def test_exact_quantiles_with_a_dominant_value(spark):
    # a third of the rows hold one value
    values = [5.0] * 400 + [float(i) for i in range(800)] + [float("nan")]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = profile.exact_quantiles(df, "v", [0.25, 0.5, 0.75], partitions=4)
    want = np.quantile(np.array([v for v in values if not math.isnan(v)]), [0.25, 0.5, 0.75])
    assert np.allclose([got[0.25], got[0.5], got[0.75]], want)


def test_z_scores(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (6.0, 2.0)], "x double, c double")
    rows = stats.z_scores(df, ["x", "c"]).collect()
    xs = np.array([1.0, 2.0, 6.0])
    assert np.allclose([r.x_z for r in rows], (xs - xs.mean()) / xs.std(ddof=1))
    assert all(r.c_z is None for r in rows)


def test_constant_columns_over_many_partitions_give_null(spark):
    df = spark.range(1000, numPartitions=7).select((F.lit(0.1) + F.lit(0.2)).alias("c"),
                                                   F.col("id").cast("double").alias("x"))
    r = {(row.col_a, row.col_b): row.r for row in stats.correlation_matrix(df, ["c", "x"]).collect()}
    assert r == {("c", "c"): None, ("c", "x"): None, ("x", "c"): None, ("x", "x"): 1.0}
    assert stats.z_scores(df, ["c"]).where("c_z is not null").count() == 0
