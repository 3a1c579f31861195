"""Connected components of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: (node, root).

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of
    an id to itself do not matter.  Ids without a link to another are absent.

    Each round points the larger neighbours of every id to its smallest
    neighbour, then the smaller ones and the id itself, until the links form
    stars around the smallest ids.  This takes a few rounds even on long
    chains, and no step gathers the neighbours of one id.  Rounds are written
    to shared storage, so an executor can be lost at any time.
    """
    links = write_and_read(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(), "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        links = write_and_read(
            smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "components")
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
