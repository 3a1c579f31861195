"""Removal of lines that earlier documents already hold.

Lines seen so far are kept as sorted runs of 128-bit hashes, bucketed so that a
merge join reads them without a shuffle.  Documents arrive in batches: each
batch anti-joins the runs, keeps what is new, and adds it as a run of its own.
When a level holds ``FAN_IN`` runs they are merged into one run of the next, so
a batch meets few runs however many came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import columns_of, document_place, map_batches, read_table
from marketlens.session import output_dir, run_id, ship_package

#: Runs of one level that are merged into one of the next.
FAN_IN = 3

#: Batches, by ascending document id, that a whole table is cut into.
BATCHES = 4

#: Code points that a line needs to be compared at all.
LEAST_CHARS = 10

#: ASCII white space, which does not count at the ends of a line.
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks, A-Z as lower case; None for short lines."""
    key = line.strip(BLANKS).lower()
    if len(key) < least_chars or len(key.decode("utf-8", "replace")) < least_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class SeenLines:
    """Line hashes of all batches so far, as levelled sorted runs in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"seen_lines_{run_id()}"
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, keys: DataFrame, level: int) -> str:
        self.written += 1
        table = f"{self.name}_{self.written}"
        keys.repartition(self.buckets, "high", "low").write \
            .bucketBy(self.buckets, "high", "low").sortBy("high", "low") \
            .option("path", f"{self.folder}/runs/{self.written}").saveAsTable(table)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)
        return table

    def add(self, lines: DataFrame) -> DataFrame:
        """Take a batch of (place, high, low) rows and return those to remove.

        A line stays where its hash is new and ``place`` is the smallest of
        the batch; batches come by ascending place.
        """
        new = lines.groupBy("high", "low").agg(F.min("place").alias("holder"))
        for run in [run for level in self.levels for run in level]:
            new = new.join(self.spark.table(run), ["high", "low"], "left_anti")
        added = self.spark.table(self._write(new, 0))
        kept = added.select("high", "low", F.col("holder").alias("place"))
        return lines.join(kept, ["place", "high", "low"], "left_anti")

    def compact(self) -> None:
        """Merge every level that is full into a run of the next."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN_IN:
                merged = self.spark.table(runs[0])
                for run in runs[1:]:
                    merged = merged.unionByName(self.spark.table(run))
                self.levels[level] = []
                self._write(merged, level + 1)
                for run in runs:
                    self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> None:
        """Forget the tables; their files stay in ``folder``."""
        for level in self.levels:
            for run in level:
                self.spark.sql(f"DROP TABLE {run}")
        self.levels = [[]]


def _line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """(place, high, low) for every different long line of each (place, text) row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys = [], []
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_key(line, least_chars)
                         for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                places += [place] * len(found)
                keys += found
            pairs = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(pairs[:, 0].copy()),
                 pa.array(pairs[:, 1].copy())], ["place", "high", "low"])

    return map_batches(docs, run, "place bigint, high bigint, low bigint")


def dedup_lines(docs: DataFrame, least_chars: int = LEAST_CHARS,
                batches: int = BATCHES) -> DataFrame:
    """Remove from every document the lines that a document with a smaller id holds.

    Returns the columns of ``docs`` in the struct ``doc``, with ``text``
    replaced by the lines that stay, and the numbers ``n_lines`` (before) and
    ``n_dropped``.  Lines compare without blanks at their ends and with A-Z as
    lower case; those of fewer than ``least_chars`` code points always stay.
    A NULL text counts as one empty line and stays NULL.  Rows with the same id
    are one document.  Rows without an id come after all others, in the order of a hash.
    """
    spark = docs.sparkSession
    folder = f"{output_dir(spark, 'line_dedup')}/{run_id()}"
    place = document_place()
    cuts = docs.select(F.percentile_approx(
        place, [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    batch = sum((F.when(F.col("place") > cut, 1).otherwise(0) for cut in sorted(set(cuts))),
                F.lit(0))
    _line_keys(docs.select(place.alias("place"), "text"), least_chars) \
        .withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("place bigint, high bigint, low bigint, batch int") \
        .parquet(f"{folder}/lines")
    seen = SeenLines(spark, folder)
    for number in range(len(set(cuts)) + 1):
        seen.add(lines.where(F.col("batch") == number).drop("batch")) \
            .write.mode("append").parquet(f"{folder}/removed")
        seen.compact()
    seen.close()
    removed = spark.read.schema("place bigint, high bigint, low bigint") \
        .parquet(f"{folder}/removed").groupBy("place").agg(
            F.collect_list(F.struct("high", "low")).alias("removed"))

    @F.arrow_udf("n_lines bigint, n_dropped bigint, text string")
    def keep(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for text, keys in zip(texts, removed):
            lines = (text.as_py() or "").encode().split(b"\n")
            kept = lines
            if keys.is_valid:
                pairs = np.stack([keys.values.field(0), keys.values.field(1)], axis=1)
                data = pairs.astype("<i8").tobytes()
                gone = {data[i:i + 16] for i in range(0, len(data), 16)}
                kept = [line for line in lines if line_key(line, least_chars) not in gone]
            rows.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept),
                         "text": b"\n".join(kept).decode() if text.is_valid else None})
        return pa.array(rows, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                                         ("text", pa.string())]))

    ship_package(spark)
    row = F.struct(*columns_of(docs)).alias("doc")
    found = docs.select(row, place.alias("place")).join(removed, "place", "left").select(
        "doc", keep("doc.text", "removed").alias("kept"))
    return found.select(F.col("doc").withField("text", F.col("kept.text")).alias("doc"),
                        "kept.n_lines", "kept.n_dropped")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after removing repeated ones, and a digest of the text that stays."""
    found = dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("doc.text", F.lit("")).cast("binary"), 256)
                        .alias("kept_sha256"))
