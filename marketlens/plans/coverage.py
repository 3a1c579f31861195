"""Where buyers live far from every seller."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.delivery import EARTH_RADIUS_KM, zip_positions
from marketlens.session import ship_package
from marketlens.sources.tables import MarketTables

#: Distances that a task computes at a time.
BLOCK_PAIRS = 2_000_000


def points_on_sphere(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """Unit vectors of positions in degrees."""
    lat, lng = np.radians(lat), np.radians(lng)
    return np.column_stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def shortest_km(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle distance from each unit vector to the nearest of ``others``."""
    rows = max(1, BLOCK_PAIRS // len(others))
    found = []
    for start in range(0, len(places), rows):
        block = places[start:start + rows]
        chords = sum((block[:, i, None] - others[None, :, i]) ** 2 for i in range(3))
        found.append(chords.min(axis=1))
    chord = np.sqrt(np.concatenate(found)) / 2 if found else np.zeros(0)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord, 1.0))


def buyers_far_from_sellers(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
                            ) -> DataFrame:
    """Buyers of each zip prefix, and the distance to the nearest zip prefix with a seller.

    Prefixes have five digits, so there are at most 100,000 of them, however many sellers; their
    positions go to every task.  Zip prefixes without a position are left out.
    """
    spark = customers.sparkSession
    ship_package(spark)
    zips = zip_positions(geolocation)
    buyers = customers.groupBy(F.col("customer_zip_code_prefix").alias("zip")).agg(
        F.count(F.lit(1)).alias("buyers")).join(zips, "zip")
    placed = sellers.select(F.col("seller_zip_code_prefix").alias("zip")).distinct().join(zips, "zip")
    table = placed.orderBy("zip").toArrow()
    shared = spark.sparkContext.broadcast(points_on_sphere(
        table.column("lat").to_numpy(), table.column("lng").to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            km = pa.nulls(batch.num_rows, pa.float64())
            if len(shared.value):
                km = pa.array(shortest_km(points_on_sphere(
                    batch.column("lat").to_numpy(), batch.column("lng").to_numpy()), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("zip"), batch.column("buyers"), km],
                                             ["customer_zip_code_prefix", "buyers", "km"])

    return buyers.mapInArrow(run, "customer_zip_code_prefix int, buyers bigint, km double")


def buyers_far_from_sellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where new sellers are needed most: buyers and their distance from the nearest seller."""
    t = MarketTables(spark, data_dir)
    return buyers_far_from_sellers(t.raw("customers"), t.raw("sellers"), t.raw("geolocation"))


BUYERS_FAR_FROM_SELLERS_SQL = """
WITH z AS (SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat,
                  median(geolocation_lng) AS lng
           FROM geolocation WHERE NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
             AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY 1),
s AS (SELECT DISTINCT zip, lat, lng FROM z JOIN sellers ON zip = seller_zip_code_prefix),
b AS (SELECT zip, lat, lng, count(*) AS buyers
      FROM z JOIN customers ON zip = customer_zip_code_prefix GROUP BY ALL)
SELECT b.zip AS customer_zip_code_prefix, any_value(buyers) AS buyers,
       min(2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - b.lat) / 2), 2)
           + cos(radians(b.lat)) * cos(radians(s.lat))
           * pow(sin(radians(s.lng - b.lng) / 2), 2))))) AS km
FROM b LEFT JOIN s ON true GROUP BY b.zip
"""
