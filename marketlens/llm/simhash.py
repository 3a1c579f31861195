"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents with equal fingerprints form one class, and classes are compared.
Every class keeps a table of its Hamming distances to fixed reference
fingerprints, the pivots.  Two fingerprints at distance d differ by at most d in
every entry of that table, so most pairs are discarded by their entries and only
the rest are compared bit by bit.

Pairs come from blocks: of the quarters of two fingerprints that differ in at
most two bits, two are equal.  A block that grows beyond ``BLOCK_ROWS`` classes
is not compared pairwise.  Two fingerprints differ in at most two bits exactly
if some fingerprint lies within one bit of both, so such a block links every
member to that common neighbour instead, which costs a fixed number of rows each.
"""

from __future__ import annotations

import functools
import itertools
import operator
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import (columns_of, document_place, map_batches, read_table,
                                   write_and_read)
from marketlens.llm.components import connected_components

#: Number of reference fingerprints, and the generator's seed that gives them.
PIVOTS = 16
PIVOT_SEED = 11

#: Classes that a block may hold to be compared pairwise.
BLOCK_ROWS = 500

#: The links and blocks are exact for this many differing bits.
MAX_BITS = 2


def fingerprint(text: str, words: int) -> int:
    """Signed 64-bit SimHash of all runs of ``words`` words, repeats included.

    A-Z count as lower case and ASCII white space separates words.  A text of
    fewer words is one run; a text without words has the fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words \
        else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in runs], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint bigint) of every row; a NULL text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, fingerprint bigint")


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(classes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``MAX_BITS`` bits.

    Pairs of small blocks are linked directly.  Members of a large block are
    linked to the smallest member that shares a neighbour with them, so the
    same fingerprints are connected, by fewer links.
    """
    generator = random.Random(PIVOT_SEED)
    pivots = [generator.getrandbits(64) - (1 << 63) for _ in range(PIVOTS)]
    table = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot))).cast("byte")
             .alias(f"p{i}") for i, pivot in enumerate(pivots)]
    masks = [sum(0xFFFF << 16 * quarter for quarter in pair)
             for pair in itertools.combinations(range(4), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    blocks = F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(signed)))).alias("block")
    rows = classes.select("fingerprint", blocks).select("fingerprint", "block.*")
    sizes = rows.groupBy("mask", "bits").count().where("count > 1")
    shared = write_and_read(
        rows.join(sizes, ["mask", "bits"]).select("*", *table), "fingerprint_blocks")

    small = shared.where(F.col("count") <= block_rows).drop("count")
    left = small.select([F.col(name).alias(f"a_{name}") for name in small.columns])
    right = small.select([F.col(name).alias(f"b_{name}") for name in small.columns])
    near = [F.abs(F.col(f"a_p{i}") - F.col(f"b_p{i}")) <= MAX_BITS for i in range(PIVOTS)]
    pairs = left.join(right, functools.reduce(operator.and_, [
        F.col("a_mask") == F.col("b_mask"), F.col("a_bits") == F.col("b_bits"),
        F.col("a_fingerprint") < F.col("b_fingerprint"), *near,
        _distance("a_fingerprint", "b_fingerprint") <= MAX_BITS]))

    one_bit = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    neighbours = F.explode(F.array("fingerprint", *(
        F.col("fingerprint").bitwiseXOR(F.lit(bit)) for bit in one_bit))).alias("neighbour")
    large = shared.where(F.col("count") > block_rows).select("fingerprint").distinct() \
        .select("fingerprint", neighbours)
    least = large.groupBy("neighbour").agg(F.min("fingerprint").alias("a"),
                                           F.count("*").alias("sharing")).where("sharing > 1")
    common = large.join(least, "neighbour").where("a <> fingerprint")
    return pairs.select(F.col("a_fingerprint").alias("a"), F.col("b_fingerprint").alias("b")) \
        .unionByName(common.select("a", F.col("fingerprint").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 3,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(doc_id, fingerprint bigint, component_id), one row per input row.

    ``component_id`` is the smallest id that links of at most two differing
    bits reach, the document's own included.  Rows without an id take part;
    it is NULL where no row of the group has one.  Repeated rows share a group.
    """
    found = write_and_read(fingerprints(docs, words), "fingerprints")
    classes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(link_fingerprints(classes, block_rows))
    classes = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    named = classes.join(classes.groupBy("root").agg(F.min("least_id").alias("component_id")),
                         "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """Documents without those whose group holds one that comes before them.

    Columns stay as they are.  Documents come in the order of their ids, and those without an id
    after all others; rows with the same id count as one document.
    """
    place = document_place()
    extra = near_duplicates(docs.select(place.alias("doc_id"), "text"), words) \
        .where("doc_id > component_id").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, place == F.col("_extra"), "left_anti").select(columns_of(docs))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies for every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")
