"""k-means segmentation and principal components of a few numeric columns.

All starts of k-means run on a coreset: a weighted sample of bounded size in which far points
are likelier, so that any centres cost about the same on it as on all points.  The best centres
then settle on all points.  Most points lie so clearly in one cluster that small moves of the
centres cannot change it; one scan sums those up per cluster and hands over the few points
near a border, which decide all further rounds until a centre has moved too far.  The result is
a true fixed point of Lloyd's iteration after a few scans.

Principal components need only the covariance matrix, one aggregation pass; the small
eigenproblem is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

#: Expected points of a coreset, and points near a border that one scan may hand over.
CORESET_POINTS = 10_000
BORDER_POINTS = 100_000


def _sq_dist(cols: list[str], centre) -> Column:
    return reduce(lambda a, b: a + b,
                  [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)])


def nearest(cols: list[str], centres) -> Column:
    """1-based number of the nearest centre; ties go to the lower number."""
    dists = [_sq_dist(cols, c) for c in centres]
    best = F.lit(1)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=2):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def coreset(points: DataFrame, key: str, cols: list[str], size: int = CORESET_POINTS
            ) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights of about ``size`` points that stand for all.

    A point takes part with a chance that grows with its squared distance from the mean, drawn
    from its key alone, and weighs the inverse of that chance.  Up to ``size`` / 2 points are
    all taken.
    """
    moments = points.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols],
                         sum((F.var_pop(c) for c in cols), F.lit(0.0)).alias("spread")).first()
    if not moments.n:
        return np.zeros((0, len(cols))), np.zeros(0)
    total = moments.n * moments.spread
    far = _sq_dist(cols, [moments[c] for c in cols]) / total if total > 0 else F.lit(1 / moments.n)
    share = F.least(F.lit(1.0), size / 2 * (1 / moments.n + far))
    chance = F.pmod(F.xxhash64(F.lit("coreset"), key), F.lit(1 << 40)) / float(1 << 40)
    found = points.select(*cols, (1 / share).alias("_weight"), key).where(chance < share) \
        .orderBy(key).drop(key).toArrow()
    table = np.column_stack([column.to_numpy() for column in found.columns])
    return table[:, :-1], table[:, -1]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((points[:, i, None] - centres[None, :, i]) ** 2 for i in range(points.shape[1]))


def _means(points: np.ndarray, weights: np.ndarray, owner: np.ndarray, centres: np.ndarray
           ) -> np.ndarray:
    """Mean of each cluster; an empty one keeps its centre."""
    k = len(centres)
    mass = np.bincount(owner, weights, k)
    sums = np.column_stack([np.bincount(owner, weights * points[:, i], k)
                            for i in range(points.shape[1])])
    return np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centres)


def lloyd(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Centres at rest and their cost on weighted points."""
    before = None
    while True:
        distances = squared_distances(points, centres)
        owner = distances.argmin(axis=1)
        cost = float(weights @ distances[np.arange(len(points)), owner])
        if before is not None and cost >= before * (1 - 1e-9):
            return centres, cost
        before, centres = cost, _means(points, weights, owner, centres)


def spread_starts(points: np.ndarray, weights: np.ndarray, k: int, start: int) -> np.ndarray:
    """``k`` points of a seeded draw, each likelier the farther it lies from those before it."""
    chance = np.random.default_rng([k, start])
    chosen = [points[chance.choice(len(points), p=weights / weights.sum())]]
    while len(chosen) < k:
        far = weights * squared_distances(points, np.array(chosen)).min(axis=1)
        if not far.sum():
            break
        chosen.append(points[chance.choice(len(points), p=far / far.sum())])
    return np.array(chosen)


def best_of_starts(points: DataFrame, key: str, cols: list[str], sizes: list[int], starts: int
                   ) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Cheapest centres on the coreset for each number of clusters, and the coreset.

    The starts are dealt to all tasks.
    """
    spark = points.sparkSession
    ship_package(spark)
    sample, weights = coreset(points, key, cols)
    if not len(sample):
        return {}, sample, weights
    shared = spark.sparkContext.broadcast((sample, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lloyd(*shared.value, spread_starts(*shared.value, k, start))
                     for k, start in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([cost for _, cost in found]),
                 pa.array([centres.ravel().tolist() for centres, _ in found])],
                ["k", "start", "cost", "centres"])

    tasks = spark.sparkContext.defaultParallelism
    trials = spark.range(len(sizes) * starts, numPartitions=tasks).select(
        F.element_at(F.lit(sizes), (F.col("id") % len(sizes) + 1).cast("int")).alias("k"),
        F.floor(F.col("id") / len(sizes)).alias("start"))
    best = trials.mapInArrow(run, "k int, start bigint, cost double, centres array<double>") \
        .groupBy("k").agg(F.min_by("centres", F.struct("cost", "start")).alias("centres")).collect()
    return {row.k: np.reshape(row.centres, (-1, len(cols))) for row in best}, sample, weights


def _in_order(centres: np.ndarray) -> np.ndarray:
    """Positions of the centres by ascending coordinates, the first column first."""
    return np.lexsort(centres.T[::-1])


def settle(points: DataFrame, cols: list[str], centres: np.ndarray, border: float = np.inf
           ) -> np.ndarray:
    """Move centres by Lloyd's iteration over all points until no point changes its cluster.

    ``border`` is the greatest difference between the distances to the two nearest centres at
    which a point counts as near a border.  Fewer such points mean less memory and more scans.
    The centres return in ascending order of their coordinates.
    """
    k = len(centres)
    while True:
        centres = scanned = centres[_in_order(centres)]
        dists = [F.sqrt(_sq_dist(cols, c)) for c in centres]
        closest = F.sort_array(F.array(*dists))
        near = closest[1] - closest[0] <= border if k > 1 else F.lit(False)
        rows = points.select(*cols, F.when(~near, nearest(cols, centres)).alias("_owner")) \
            .groupBy("_owner", *[F.when(F.col("_owner").isNull(), F.col(c)).alias(f"_{c}")
                                 for c in cols]) \
            .agg(F.count(F.lit(1)).alias("_weight"), *[F.avg(c).alias(c) for c in cols]).toArrow()
        table = np.column_stack([rows.column(name).to_numpy() for name in cols])
        weights = rows.column("_weight").to_numpy().astype(float)
        owner = np.nan_to_num(rows.column("_owner").to_numpy().astype(float), nan=0).astype(int) - 1
        loose = owner < 0
        seen: set[bytes] = set()
        while True:
            owner[loose] = squared_distances(table[loose], centres).argmin(axis=1)
            if owner.tobytes() in seen:
                return centres[_in_order(centres)]
            seen.add(owner.tobytes())
            centres = _means(table, weights, owner, centres)
            if np.sqrt(((centres - scanned) ** 2).sum(axis=1)).max() > border / 2 + 1e-12:
                break


def border_width(sample: np.ndarray, weights: np.ndarray, centres: np.ndarray,
                 points: int = BORDER_POINTS) -> float:
    """Width of a border that holds about ``points`` of the points that the coreset stands for."""
    if weights.sum() <= points or len(centres) < 2:
        return np.inf
    closest = np.sort(np.sqrt(squared_distances(sample, centres)), axis=1)
    gaps = closest[:, 1] - closest[:, 0]
    order = np.argsort(gaps)
    return float(gaps[order][np.searchsorted(np.cumsum(weights[order]), points)])


def kmeans(points: DataFrame, key: str, cols: list[str], k: int, starts: int = 100) -> np.ndarray:
    """Centres of the best of many starts, at rest on all points and in ascending order."""
    best, sample, weights = best_of_starts(points, key, cols, [k], starts)
    if not best:
        return np.zeros((0, len(cols)))
    return settle(points, cols, best[k], border_width(sample, weights, best[k]))


def elbow_costs(points: DataFrame, key: str, cols: list[str], k_max: int, starts: int = 20
                ) -> list[float]:
    """Sum of squared distances within k clusters of all points, for k = 1..k_max.

    One scan assigns every point for all k and measures each cluster around its own mean.  More
    clusters never cost more: where the best start of a k does not improve on fewer, those with
    any further centre are as good.
    """
    best, *_ = best_of_starts(points, key, cols, list(range(1, k_max + 1)), starts)
    if not best:
        return []
    owners = F.array(*[F.struct(F.lit(k).alias("k"), nearest(cols, best[k]).alias("owner"))
                       for k in sorted(best)])
    spread = sum((F.var_pop(c) for c in cols), F.lit(0.0))
    clusters = points.select(*cols, F.explode(owners).alias("_in")).groupBy("_in") \
        .agg((F.count(F.lit(1)) * spread).alias("cost"))
    found = clusters.groupBy("_in.k").agg(F.sum("cost")).orderBy("k").collect()
    return np.minimum.accumulate([cost for _, cost in found]).tolist()


def principal_axes(points: DataFrame, cols: list[str], k: int = 2) -> np.ndarray:
    """Unit eigenvectors of the sample covariance with the ``k`` largest eigenvalues.

    Each axis is signed so that its loading of largest magnitude is positive.
    """
    n = len(cols)
    aggs = [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}")
            for i in range(n) for j in range(i, n)]
    row = points.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order].T
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1.0
    return axes
