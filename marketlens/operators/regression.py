"""Least squares on any numeric columns, from triangular factors that merge.

Sums of products lose half of the digits when columns differ much in size.  Instead every task
turns its rows into the triangle of their QR factorisation, a matrix as wide as the number of
columns.  Triangles merge by factorising them again, first in a few tasks and then here, and the
last one holds all that a fit needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

#: Tasks that merge the triangles of all others.
MERGING_TASKS = 16

#: A column is dependent if less than this share of its length is left beside the columns before it.
TOLERANCE = 1e-7

#: Squares below this share of the response's are what rounding leaves of an exact fit.
ROUNDING = 1e-26

INTERCEPT = "intercept"


@dataclass
class LinearFit:
    """Coefficients of a least-squares fit, NaN for terms that depend on those before them.

    ``spread`` times the residual standard error is the standard error of each coefficient.
    ``rss`` and ``tss`` are the squared residuals and squared distances from the mean, summed.
    """

    terms: list[str]
    coefficients: np.ndarray
    spread: np.ndarray
    n: int
    rss: float
    tss: float

    def predict(self) -> Column:
        """Fitted value of a row; NULL if there was nothing to fit."""
        known = [(term, float(value)) for term, value in zip(self.terms, self.coefficients)
                 if not np.isnan(value)]
        if not known:
            return F.lit(None).cast("double")
        return sum((F.lit(value) * F.col(term).cast("double") for term, value in known
                    if term != INTERCEPT), F.lit(dict(known).get(INTERCEPT, 0.0)))


def triangular_factor(df: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows without a missing value, and the triangle of their QR factorisation."""
    ship_package(df.sparkSession)
    width = len(df.columns)
    schema = "n bigint, triangle array<double>"

    def merged(blocks: Iterator[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows, triangle = 0, np.zeros((0, width))
        for count, block in blocks:
            rows += count
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        return pa.RecordBatch.from_arrays(
            [pa.array([rows]), pa.array([triangle.ravel().tolist()], pa.list_(pa.float64()))],
            ["n", "triangle"])

    def factorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield merged((batch.num_rows, np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            for batch in batches)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield merged((row["n"], np.reshape(row["triangle"], (-1, width)))
                     for batch in batches for row in batch.to_pylist())

    numbers = df.select([F.col(name).cast("double") for name in df.columns]).na.drop()
    parts = numbers.mapInArrow(factorise, schema).repartition(MERGING_TASKS) \
        .mapInArrow(merge, schema).collect()
    last = merged((row.n, np.reshape(row.triangle, (-1, width))) for row in parts).to_pylist()[0]
    triangle = np.zeros((width, width))
    found = np.reshape(last["triangle"], (-1, width))
    triangle[:len(found)] = found
    return last["n"], triangle


def independent_columns(triangle: np.ndarray) -> list[int]:
    """Columns that are no combination of those before them."""
    kept: list[int] = []
    for column in range(triangle.shape[1]):
        trial = np.linalg.qr(triangle[:, [*kept, column]], mode="r")
        length = np.linalg.norm(triangle[:, column])
        if len(kept) < len(trial) and abs(trial[len(kept), -1]) > TOLERANCE * length:
            kept.append(column)
    return kept


def solve_triangle(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients, their spread and the squared residuals of the last column on the others."""
    width = triangle.shape[1] - 1
    kept = independent_columns(triangle[:, :width])
    coefficients, spread = np.full(width, np.nan), np.full(width, np.nan)
    reduced = np.linalg.qr(triangle[:, [*kept, width]], mode="r")
    rank = len(kept)
    if rank:
        inverse = np.linalg.inv(reduced[:rank, :rank])
        coefficients[kept] = inverse @ reduced[:rank, rank]
        spread[kept] = np.linalg.norm(inverse, axis=1)
    return coefficients, spread, float((reduced[rank:, rank] ** 2).sum())


def fit_linear(df: DataFrame, terms: list[str], response: str) -> LinearFit:
    """Least-squares fit of ``response`` on an intercept and numeric columns.

    Rows with a missing value are left out.  Terms are taken in order; one that depends on
    earlier terms gets no coefficient, and an empty table gives none at all.
    """
    n, triangle = triangular_factor(df.select(F.lit(1.0).alias(INTERCEPT), *terms,
                                              F.col(response).alias("_response")))
    coefficients, spread, rss = solve_triangle(triangle)
    squares = triangle[:, -1] ** 2
    rss, tss = (value if value > ROUNDING * squares.sum() else 0.0
                for value in (rss, float(squares[1:].sum())))
    return LinearFit([INTERCEPT, *terms], coefficients, spread, n, rss, tss)
