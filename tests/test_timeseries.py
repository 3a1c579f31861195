import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators import unit_root


def _simulate(ar, n, seed):
    noise, x = np.random.default_rng(seed).normal(size=n + 200), np.zeros(n + 200)
    for t in range(len(ar), n + 200):
        x[t] = sum(a * x[t - i - 1] for i, a in enumerate(ar)) + noise[t]
    return x[200:]


def _returns_frame(spark, values, key="S"):
    return spark.createDataFrame(
        [(key, dt.date(2022, 1, 1) + dt.timedelta(i), i + 1, None if v is None else float(v))
         for i, v in enumerate(values)],
        "series_key string, date date, pos int, log_return double")


def _series_frame(spark, values, key="S"):
    return spark.createDataFrame(
        [(key, pd.Timestamp("2022-01-01").date() + pd.Timedelta(days=i), i + 1, float(v))
         for i, v in enumerate(values)],
        "series_key string, date date, pos int, revenue double") \
        .withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))


def _adf_statistic(x, k):
    """t ratio of the level by least squares on all columns."""
    x = np.asarray(x, dtype=float)
    dx, t = np.diff(x), np.arange(k + 1, len(x))
    design = np.column_stack([np.ones(len(t)), t + 1.0, x[t - 1],
                              *(dx[t - 1 - j] for j in range(1, k + 1))])
    beta, res, *_ = np.linalg.lstsq(design, dx[t - 1], rcond=None)
    s2 = res[0] / (len(t) - design.shape[1])
    return beta[2] / math.sqrt(s2 * np.linalg.inv(design.T @ design)[2, 2])


def test_integer_cube_root():
    assert [unit_root.integer_cube_root(m) for m in (0, 1, 7, 8, 26, 27, 63, 64, 124, 125, 999, 1000)] \
        == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 9, 10]
