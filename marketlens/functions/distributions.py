"""Tail probabilities of the chi-square, F and Student t distributions.

Spark SQL has no distribution functions, so the tests compute their p-values
here, in Arrow-batched pandas UDFs that only ever see aggregated rows, one per test.

On a logarithmic scale around its centre, the density of each of these
distributions is exp(h(d)) with a smooth concave h whose peak is h(0) = 0.  A tail is
the integral of that beyond a point, divided by the whole integral.  Gauss-Legendre
panels cover the range in which it matters, however narrow or wide it is, so
the work and the accuracy are the same for any degrees of freedom.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(20)

#: Panels of an integral, and how far exp(h) falls, as a power of e, before it is left out.
_PANELS = 60
_FALL = 60.0


def _beyond(h: Callable[[np.ndarray], np.ndarray], start: float, sign: int) -> tuple[float, float]:
    """Integral of exp(h(d) - h(start)) from ``start`` away from the peak, and h(start)."""
    top = float(h(np.array(start)))
    if top == -math.inf:
        return 0.0, top
    near, far = 0.0, 1e-12
    while top - h(np.array(start + sign * far)) < _FALL:
        near, far = far, 2 * far
    for _ in range(50):  # halving an interval of doubles
        middle = (near + far) / 2
        near, far = (middle, far) if top - h(np.array(start + sign * middle)) < _FALL \
            else (near, middle)
    edges = np.linspace(0.0, far, _PANELS + 1)
    half = (edges[1:] - edges[:-1])[:, None] / 2
    points = edges[:-1, None] + half * (1 + _NODES)
    return float((np.exp(h(start + sign * points) - top) * _WEIGHTS * half).sum()), top


def _upper_tail(h: Callable[[np.ndarray], np.ndarray], start: float) -> float:
    """Share of the integral of exp(h) beyond ``start``."""
    whole = _beyond(h, 0.0, 1)[0] + _beyond(h, 0.0, -1)[0]
    area, top = _beyond(h, start, 1 if start >= 0 else -1)
    share = area / whole * math.exp(top)
    return share if start >= 0 else 1.0 - share


def chi2_sf(x: float, df: float) -> float:
    """P(X > x) for X ~ chi-square(df)."""
    if x is None or df is None or math.isnan(x) or not df > 0:
        return float("nan")
    if x <= 0:
        return 1.0
    return _upper_tail(lambda d: df / 2 * (d - np.expm1(np.minimum(d, 700.0))), math.log(x / df))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(X > f) for X ~ F(d1, d2)."""
    if f is None or math.isnan(f) or not d1 > 0 or not d2 > 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if f == math.inf:
        return 0.0
    a, b, sign = d1 / 2, d2 / 2, 1
    if a > b:  # the mirrored density loses less to rounding
        a, b, sign = b, a, -1
    share = a / (a + b)

    def h(d: np.ndarray) -> np.ndarray:
        d = sign * d
        near = np.log1p(share * np.expm1(np.minimum(d, 600.0)))
        return a * d - (a + b) * (near + np.maximum(d - 600.0, 0.0))

    return _upper_tail(h, math.log(f))


def t_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for T ~ Student t(df), the tail of F(1, df) at the square of t."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    return f_sf(t * t, 1.0, df)


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided(t, df)
    return 1.0 - tail if t > 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Inverse of the Student t distribution function, by halving an interval."""
    if df is None or math.isnan(df) or df <= 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p < 0.5:
        return -t_quantile(1.0 - p, df)
    low, high = 0.0, 1.0
    while t_cdf(high, df) < p:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if t_cdf(middle, df) < p else (low, middle)
    return (low + high) / 2


def _nullable(fn, *cols: pd.Series) -> pd.Series:
    out = []
    for values in zip(*cols):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            r = fn(*[float(v) for v in values])
            out.append(None if math.isnan(r) else r)
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail of chi-square(df) at x."""
    return _nullable(chi2_sf, x, df)


@pandas_udf(DoubleType())
def f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper tail of F(d1, d2) at f."""
    return _nullable(f_sf, f, d1, d2)


@pandas_udf(DoubleType())
def t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided tail of Student t(df) at t."""
    return _nullable(t_two_sided, t, df)


@pandas_udf(DoubleType())
def t_quantile_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile p of Student t(df)."""
    return _nullable(t_quantile, p, df)
