"""Chances of an event, learned from the earliest rows and given to the later ones."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose weight the general rate has against the rows of one group.
PRIOR_ROWS = 30.0

#: Penalty of the logistic model on standardised terms.
PENALTY = 1e-3


def is_early(df: DataFrame, moment: str, keys: list[str], share: float) -> Column:
    """Condition that holds for exactly the first floor(share n) rows by moment, then keys.

    ``moment`` is a timestamp without time zone and each key a text.  The last row is found by
    counting per day, then per second of that day, so the driver sees a calendar and one day's
    seconds.
    """
    places = df.select(moment, *keys)
    need = None
    for kind, part in (("date", F.to_date(moment)), ("timestamp_ntz", F.col(moment))):
        # Values travel as text, which no session time zone changes.
        counts = sorted((row["part"], row["count"]) for row in places.groupBy(
            part.cast("string").alias("part")).count().collect())
        if need is None:
            need = sum(count for _, count in counts) * round(share * 1000) // 1000
        if need == 0:
            return F.lit(False)
        for value, count in counts:
            if need <= count:
                break
            need -= count
        places = places.where(part == F.lit(value).cast(kind))
    last = places.orderBy(*keys).limit(need).agg(F.max(F.struct(*keys))).first()[0]
    here = F.lit(value).cast("timestamp_ntz")
    return F.struct(moment, *keys) <= F.struct(here, *(F.lit(last[key]) for key in keys))


def group_odds(training: DataFrame, group: str, event: str) -> DataFrame:
    """(group, <group>_odds): how far each group's log-odds lie from those of all rows.

    Small groups are drawn towards all rows.  NULL is a group of its own.
    """
    hits = F.sum(F.col(event).cast("double"))
    counts = training.groupBy(group).agg(F.count(F.lit(1)).alias("n"), hits.alias("k"))
    total = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    base = ((total.k or 0.0) + 0.5) / ((total.n or 0) + 1.0)
    rate = (F.col("k") + PRIOR_ROWS * base) / (F.col("n") + PRIOR_ROWS)
    return counts.select(group, (F.ln(rate / (1 - rate)) - math.log(base / (1 - base)))
                         .alias(f"{group}_odds"))


def fit_chance(training: DataFrame, terms: list[str], event: str) -> DataFrame:
    """(term, coefficient) of a logistic model of ``event`` on numeric terms without NULLs.

    The table has the general log-odds alone when the rows hold no event or nothing else.
    """
    spark = training.sparkSession
    n, k = training.agg(F.count(F.lit(1)), F.sum(F.col(event).cast("double"))).first()
    base = ((k or 0.0) + 0.5) / (n + 1.0)
    rows = [("intercept", math.log(base / (1 - base)))]
    if k and k < n:
        vectors = VectorAssembler(inputCols=terms, outputCol="_terms").transform(
            training.select(F.col(event).cast("double").alias("_event"), *terms))
        model = LogisticRegression(featuresCol="_terms", labelCol="_event", regParam=PENALTY,
                                   maxIter=100).fit(vectors)
        rows = [("intercept", model.intercept), *zip(terms, model.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "term string, coefficient double").coalesce(1)


def chance(model: DataFrame) -> Column:
    """Probability of the event for rows that have the terms of a fitted ``model``."""
    coefficients = dict(model.collect())
    odds = F.lit(coefficients.pop("intercept"))
    for term, coefficient in coefficients.items():
        odds = odds + F.lit(coefficient) * F.col(term)
    return 1 / (1 + F.exp(-odds))
