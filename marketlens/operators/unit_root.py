"""Lag length and published p-values of the augmented Dickey-Fuller test."""

from __future__ import annotations

import math

import numpy as np


def integer_cube_root(m: int) -> int:
    """floor(m ** (1/3)) computed exactly (floating point gives 3 for 64)."""
    k = int(round(m ** (1.0 / 3.0))) if m > 0 else 0
    while k ** 3 > m:
        k -= 1
    while (k + 1) ** 3 <= m:
        k += 1
    return k


# Published Dickey-Fuller critical values for the regression with constant and
# trend (Fuller, 1976): rows are sample sizes, columns the lower-tail
# probabilities below.
DF_TREND_SIZES = [25, 50, 100, 250, 500, 100000]
DF_TREND_PROBS = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
DF_TREND_TABLE = [
    [-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15],
    [-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24],
    [-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28],
    [-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31],
    [-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32],
    [-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33],
]


def adf_p_value(stat: float, n: int) -> float:
    """Table p-value of a trend-case ADF statistic, limited to 0.01-0.99."""
    if stat is None or not math.isfinite(stat):
        return math.nan
    table = np.asarray(DF_TREND_TABLE)
    crit = np.array([np.interp(n, DF_TREND_SIZES, table[:, j]) for j in range(table.shape[1])])
    return float(np.interp(stat, crit, DF_TREND_PROBS))
