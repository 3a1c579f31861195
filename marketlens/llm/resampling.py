"""Draws the documents that look most like a target corpus, with some chance left in.

Words and pairs of neighbouring words are features, hashed into buckets.  A bucket gains
when the target holds it more often than the corpus does, and a document's weight is the
mean gain of its features.  Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement in proportion to their likelihood ratio.

Web text repeats its lines: menus, notices, headings.  Texts are therefore cut into lines,
each different line is turned into features once, and its counts are multiplied by how often
it occurs.  Only the pairs of words that a line break separates depend on a line's
neighbours; they are counted apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import map_batches, read_table, write_and_read

BUCKETS = 10_000

#: Documents with fewer words are weighed but never drawn.
LEAST_WORDS = 20

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_LINES = bytes(code if code in _LETTERS or code > 127 or code == 10
               else code + 32 if 65 <= code <= 90 else 32 for code in range(256))


def words_of(text: str) -> bytes:
    """UTF-8 text in lower case with blanks for all but letters, digits and line breaks.

    Only ASCII letters change their case; everything outside ASCII belongs to words.
    """
    return text.encode().translate(_LINES)


def line_buckets(line: str) -> list[int]:
    """Buckets of a line's words and of its pairs of neighbouring words."""
    words = words_of(line).split()
    single = [zlib.crc32(word) for word in words]
    pairs = map(zlib.crc32, [b" " + word for word in words[1:]], single)
    return [code % BUCKETS for code in chain(single, pairs)]


def outline(text: str | None) -> tuple[list[bytes], list[int]]:
    """Keys of the lines with words, and buckets of the word pairs across their breaks."""
    keys, crossing, last = [], [], None
    for line, words in zip((text or "").split("\n"), words_of(text or "").split(b"\n")):
        words = words.strip()
        if words:
            keys.append(xxhash.xxh3_128_digest(line.encode()))
            if last is not None:
                crossing.append(zlib.crc32(last + b" " + words.split(b" ", 1)[0]) % BUCKETS)
            last = words.rsplit(b" ", 1)[-1]
    return keys, crossing


def _outlines(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [outline(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([keys for keys, _ in found], pa.list_(pa.binary())),
                 pa.array([crossing for _, crossing in found], pa.list_(pa.int32()))],
                ["doc_id", "keys", "crossing"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id bigint, keys array<binary>, crossing array<int>")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """(key, times, buckets) of every different line with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(0).to_pylist()
            keys = pa.array([xxhash.xxh3_128_digest(line.encode()) for line in lines], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [keys, batch.column(1),
                 pa.array([line_buckets(line) for line in lines], pa.list_(pa.int32()))],
                ["key", "times", "buckets"])

    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line") \
        .agg(F.count(F.lit(1)).alias("times"))
    return map_batches(lines, run, "key binary, times bigint, buckets array<int>") \
        .where(F.size("buckets") > 0)


def count_features(docs: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Outlines and different lines of (doc_id, text) rows, both written, and the bucket counts.

    An outline has a number of its own (``row``), so repeated and missing ids do no harm.
    """
    outlines = write_and_read(
        _outlines(docs).select(F.monotonically_increasing_id().alias("row"), "*"), "outlines")
    lines = write_and_read(_distinct_lines(docs), "lines")
    features = lines.select(F.explode("buckets").alias("bucket"), "times").unionByName(
        outlines.select(F.explode("crossing").alias("bucket"), F.lit(1).alias("times")))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, times in features.groupBy("bucket").agg(F.sum("times")).collect():
        counts[bucket] = times
    return outlines, lines, counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, target to corpus."""
    all_corpus, all_target = (float(counts.sum() + BUCKETS) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _summed_gains(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the last column, an array of buckets, by their ``gain`` and their number ``n``."""
    *kept, _ = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch.column(len(kept))
            offsets = buckets.offsets.to_numpy()
            used = gains[pa.ListArray.flatten(buckets).to_numpy(zero_copy_only=False)]
            sums = np.concatenate([[0], np.cumsum(used)])
            places = offsets - offsets[0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sums[places[1:]] - sums[places[:-1]], pa.int64()),
                 pa.array(np.diff(places), pa.int64())], [*kept, "gain", "n"])

    fields = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in kept)
    return map_batches(rows, run, f"{fields}, gain bigint, n bigint")


def weigh_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_features, weight) of every row of ``docs`` against the texts of ``target``."""
    outlines, lines, corpus = count_features(docs)
    *_, wanted = count_features(target.select(F.lit(None).alias("doc_id"), "text"))
    gains = bucket_gains(corpus, wanted)
    of_lines = outlines.select("row", F.explode("keys").alias("key")).join(
        _summed_gains(lines.select("key", "buckets"), gains), "key")
    parts = _summed_gains(outlines.select("row", "doc_id", "crossing"), gains).unionByName(
        of_lines.select("row", F.lit(None).cast("long").alias("doc_id"), "gain", "n"))
    sums = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("gain").alias("gain"),
                                    F.sum("n").alias("n_features"))
    floored = F.expr("(gain - pmod(gain, n_features)) div n_features")
    return sums.select("doc_id", "n_features",
                       F.when(F.col("n_features") > 0, floored).otherwise(0).alias("weight"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank), one row per row of (doc_id, text).

    ``rank`` numbers the drawn documents from the highest score, ties to the smaller id; it is
    NULL for the others.  ``percent`` of the documents with ``LEAST_WORDS`` words are drawn.
    The noise depends on the seed and the id alone.  A NULL text has no features and weight 0,
    a NULL id draws noise as an empty one, and an empty table gives an empty result.
    """
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0 ** 32
    scored = write_and_read(weigh_documents(docs, target).select(
        "*", (F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance)))).alias("score"),
        (F.col("n_features") >= 2 * LEAST_WORDS - 1).alias("eligible")), "scores")
    # Scores are whole thousandths of a logarithm, so there are some ten thousand different ones
    # at any size, and the noise leaves less than a thousandth of the documents to each.
    by_score = scored.where("eligible").groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = by_score.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"))
    drawn = scored.where("eligible").count() * percent // 100
    within = F.row_number().over(
        Window.partitionBy("score", "eligible").orderBy("doc_id", "n_features"))
    rank = F.col("above") + within
    return scored.join(above, "score", "left").select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))


def resampled_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those closest to the benchmark texts first."""
    return resample(read_table(spark, data_dir, "documents"),
                    read_table(spark, data_dir, "benchmark"))
