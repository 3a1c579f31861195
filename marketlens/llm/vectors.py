"""Near-duplicate embeddings: binary codes, multi-index tables, exact reranking.

Iterative quantisation rotates the principal axes of a bounded sample until the
signs of the coordinates describe the vectors well.  The sign codes are cut into
chunks, and every chunk is the key of one table: vectors that share a key in any
table are compared by their true cosine.  How many tables are needed is measured
on pairs made for the purpose, at exactly the least cosine that counts.

A table's entry of many vectors is cut into tiles of bounded size, each compared
by one matrix product, and only counts and one link per vector leave a tile.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import hash_sample, map_batches, read_table, write_and_read
from marketlens.llm.components import connected_components

#: Vectors that the rotations are learned from, and rounds of the quantisation.
SAMPLE_ROWS = 8000
ROUNDS = 30

#: Share of pairs at the least cosine that the tables have to find.
RECALL = 0.98

#: Vectors that an entry should hold on average, and the most that one tile side holds.
ENTRY_ROWS = 64
TILE_ROWS = 1000


def learn_rotation(sample: np.ndarray, bits: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are a balanced code of ``bits`` bits."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    axes = axes[:bits].T
    projected = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(ROUNDS):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


class HammingTables:
    """Keys of unit vectors in as many tables as ``recall`` at ``least_cosine`` takes.

    Up to ``ENTRY_ROWS`` vectors share one key, so that all of them are compared.
    """

    def __init__(self, sample: np.ndarray, key_bits: int, least_cosine: float, recall: float):
        self.key_bits = min(key_bits, sample.shape[1])
        self.rotations: list[tuple[np.ndarray, np.ndarray]] = []
        self.tables = 1
        if len(sample) <= ENTRY_ROWS:
            return
        generator = np.random.default_rng(5)
        noise = generator.normal(size=sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
        partners = least_cosine * sample + math.sqrt(1 - least_cosine ** 2) * noise
        while True:
            self.rotations.append(learn_rotation(sample, sample.shape[1], len(self.rotations)))
            most = len(self.rotations) * (sample.shape[1] // self.key_bits)
            shared = self.keys(sample, most) == self.keys(partners, most)
            found = np.logical_or.accumulate(shared, axis=1).mean(axis=0)
            if found[-1] >= recall or sample.shape[1] < 2:
                self.tables = int(np.argmax(found >= recall)) + 1 if found[-1] >= recall else most
                return

    def keys(self, vectors: np.ndarray, tables: int | None = None) -> np.ndarray:
        """One integer key per vector and table."""
        if not self.rotations:
            return np.zeros((len(vectors), 1), np.int32)
        weights = 1 << np.arange(self.key_bits)
        keys = []
        for mean, projection in self.rotations:
            signs = (vectors - mean) @ projection >= 0
            for start in range(0, signs.shape[1] - self.key_bits + 1, self.key_bits):
                keys.append(signs[:, start:start + self.key_bits] @ weights)
        return np.stack(keys[:tables or self.tables], axis=1).astype(np.int32)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with the same ``key`` from sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            part = table.slice(start, stop - start)
            if held and held[0][key][0] != part[key][0]:
                yield pa.concat_tables(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_tables(held)


def _tile_links(tile: pa.Table, least_cosine: float) -> pa.RecordBatch | None:
    """Links of one tile: for each linked class its count of new links and a class it meets."""
    tile = tile.combine_chunks()
    vectors = _matrix(tile["embedding"].chunk(0))
    keys = tile["keys"].chunk(0).flatten().to_numpy().reshape(len(tile), -1).T
    ids, sizes, sides = (tile[name].to_numpy() for name in ("class_id", "size", "side"))
    linked = vectors @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    if sides.any():  # a tile of two blocks compares one with the other
        linked &= sides[:, None] != sides[None, :]
    if not linked.any():
        return None
    seen = np.zeros_like(linked)
    for earlier in keys[:tile["table"][0].as_py()]:
        seen |= earlier[:, None] == earlier[None, :]
    counts = (linked & ~seen) @ sizes
    order = np.argsort(ids)
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    root = place.copy()
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
        if (least == root).all():
            break
        root = least
    rows = linked.any(axis=1)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[rows]), pa.array(ids[order[root[rows]]]),
         pa.array(counts[rows].astype(np.int64))], ["a", "b", "n_links"])


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93,
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of (vec_id, embedding, label).

    Vectors of the same label are linked from a cosine of ``least_cosine`` on;
    no link is below it.  A vector links with nothing if its label is NULL or
    it is NULL or zero, or holds a NULL or a non-finite number.  Vectors of different lengths are
    never linked.  Equal vectors are compared as one and count
    as linked with each other.  ``kept`` marks the smallest id of a component.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    high, low = F.xxhash64("embedding").alias("high"), F.xxhash64(F.lit(1), "embedding").alias("low")
    classes = write_and_read(
        rows.where("usable").select("*", high, low).groupBy("label", "high", "low").agg(
            F.min("vec_id").alias("class_id"), F.count("*").alias("size"),
            F.min("embedding").alias("embedding")), "vector_classes")
    # Each embedding model gives vectors of one length, so there are few.
    length = F.size("embedding")
    lengths = classes.select(length.alias("length")).distinct().orderBy("length").collect()
    parts = [found for row in lengths if (found := _class_links(
        classes.where(length == row.length), least_cosine, tile_rows)) is not None]
    links = functools.reduce(DataFrame.unionByName, parts) if parts else None
    if links is None:
        found = classes.select("class_id", F.lit(0).cast("long").alias("n_links"),
                               F.col("class_id").alias("root"))
    else:
        counts = links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n_links").alias("n_links"))
        roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "class_id")
        found = counts.join(roots, "class_id")
    own = classes.select("label", "high", "low", "class_id", "size").join(
        found, "class_id", "left").select(
        "label", "high", "low", (F.col("size") - 1 + F.coalesce("n_links", F.lit(0)))
        .alias("n_links"), F.coalesce("root", "class_id").alias("root"))
    keyed = rows.select("vec_id", F.when(F.col("usable"), F.col("label")).alias("label"), high, low)
    return keyed.join(own, ["label", "high", "low"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _class_links(classes: DataFrame, least_cosine: float, tile_rows: int) -> DataFrame | None:
    """Written links (a, b, n_links) between classes; None if there is no class."""
    sample = hash_sample(classes, "class_id", SAMPLE_ROWS).select("embedding").collect()
    if not sample:
        return None
    unit = np.array([row[0] for row in sample], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    key_bits = max(8, min(16, round(math.log2(classes.count() / ENTRY_ROWS + 1))))
    tables = HammingTables(unit, key_bits, least_cosine, RECALL)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = tables.keys(_matrix(batch.column(3)))
                offsets = pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype="i4"))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                    [*batch.schema.names, "keys"])

    kind = classes.schema["label"].dataType.simpleString()
    element = classes.schema["embedding"].dataType.simpleString()
    coded = map_batches(classes.select("class_id", "size", "label", "embedding"), add_keys,
                        f"class_id bigint, size bigint, label {kind}, embedding {element}, "
                        "keys array<int>")
    coded = write_and_read(coded, "vector_codes")
    entry = ["label", "table", "key"]
    entries = coded.select("label", F.posexplode("keys").alias("table", "key")).groupBy(entry) \
        .count().where("count > 1").select(
            *entry, F.ceil(F.col("count") / tile_rows).cast("int").alias("blocks"))
    rows = coded.select("*", F.posexplode("keys").alias("table", "key")).join(entries, entry)
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    tiles = rows.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select(
        "class_id", "size", "embedding", "keys", "table",
        F.xxhash64(*entry, F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1)
        .otherwise(2).alias("side"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _groups(batches, "tile"):
            if (found := _tile_links(tile, least_cosine)) is not None:
                yield found

    ordered = tiles.repartition("tile").sortWithinPartitions("tile")
    return write_and_read(map_batches(ordered, compare, "a bigint, b bigint, n_links bigint"),
                          "vector_links")


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near copies and group of every embedding."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
