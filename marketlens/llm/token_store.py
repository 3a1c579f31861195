"""Token files: every document compressed on its own with one shared dictionary.

A store is a folder with two Parquet tables.  ``dictionary`` holds the
Zstandard dictionary, trained on serialised id arrays of a bounded sample, and
its SHA-256.  ``blocks`` holds the documents in ascending order of their ids:
each row is a block of a few megabytes with the compressed documents
(``frames``), the offset index to reach one of them without unpacking the
others, and the hash of the dictionary they need.  Spark writes and reads both,
so a store can lie wherever Spark can write, and a failed task leaves nothing
half written.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import hash_sample, map_batches, read_table
from marketlens.llm.vocabularies import library_encoder, loaded, vocabulary_path
from marketlens.session import output_dir, run_id

#: Documents and bytes of each that the dictionary is trained on, and its size.
SAMPLE_DOCUMENTS = 500
SAMPLE_BYTES = 8192
DICTIONARY_BYTES = 65536

#: Compressed bytes after which a block is closed.
BLOCK_BYTES = 4 << 20

BLOCK_SCHEMA = ("shard int, block int, first_id bigint, last_id bigint, dictionary_sha256 string, "
                "id_bytes int, doc_ids array<bigint>, n_tokens array<int>, offsets array<int>, "
                "frames binary")


def _serialise(ids: bytes, id_bytes: int) -> bytes:
    return ids if id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _excerpt(data: bytes, id_bytes: int) -> bytes:
    """``SAMPLE_BYTES`` from a place that a checksum chooses, or all of a short array."""
    places = max(0, len(data) - SAMPLE_BYTES) // id_bytes + 1
    start = zlib.crc32(data) % places * id_bytes
    return data[start:start + SAMPLE_BYTES]


def train_dictionary(docs: DataFrame, tokenizer_file: str, id_bytes: int) -> bytes:
    """Dictionary from the ids of about ``SAMPLE_DOCUMENTS`` texts; empty if they are too few."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(library_encoder, tokenizer_file)
        for batch in batches:
            samples = [_excerpt(_serialise(encoder.encode(text or ""), id_bytes), id_bytes)
                       for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], ["sample"])

    sample = hash_sample(docs, "doc_id", SAMPLE_DOCUMENTS).select("text")
    samples = [bytes(row[0]) for row in map_batches(sample, run, "sample binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                id_bytes: int = 2) -> None:
    """Encode (doc_id, text) rows and write them as a store in ``folder``.

    NULL texts count as empty; every document ends with ``end_id``.  Documents
    with equal ids keep one place each, next to one another; those without an
    id come first.  ``id_bytes`` is 2 for vocabularies of up to 65,536 ids.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer_file, id_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(library_encoder, tokenizer_file)
        compressor = _compressor(dictionary)
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            known = [x for x in doc_ids if x is not None]
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = (shard, block, min(known, default=None), max(known, default=None), digest,
                   id_bytes, doc_ids, counts, offsets, b"".join(frames))
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32(),
                     pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
            names = [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                frame = compressor.compress(_serialise(ids, id_bytes))
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield close()
                    block += 1
                    doc_ids, counts, frames, size = [], [], [], 0
        if doc_ids:
            yield close()

    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(in_order, run, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=shared)


def read_store(spark: SparkSession, folder: str, first_id: int | None = None,
               last_id: int | None = None) -> DataFrame:
    """Documents of a store: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before.  With ``first_id`` or
    ``last_id`` only blocks that can hold such ids are read, and only the
    documents asked for are unpacked.
    """
    found = spark.read.parquet(f"{folder}/dictionary").first()
    digest, dictionary = found.sha256, bytes(found.dictionary)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row a shard here: as many as tasks wrote the store.
    shards = blocks.groupBy("shard").agg(F.sum(size).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0))
                           .alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", size.alias("size")).join(shards, "shard").select(
        "shard", "block",
        (F.col("shard_start") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start"))
    if first_id is not None:
        blocks = blocks.where(F.col("last_id") >= first_id)
    if last_id is not None:
        blocks = blocks.where(F.col("first_id") <= last_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpacker = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for i in range(batch.num_rows):
                start, needed, id_bytes, doc_ids, counts, offsets, frames = (
                    column[i].as_py() for column in batch.columns)
                if needed != digest:
                    raise ValueError(f"block needs dictionary {needed}, the store has {digest}")
                begins = (start + np.cumsum([0, *counts[:-1]])).tolist()
                wanted = [k for k, doc_id in enumerate(doc_ids) if doc_id is None
                          and first_id is None and last_id is None or doc_id is not None
                          and (first_id is None or doc_id >= first_id)
                          and (last_id is None or doc_id <= last_id)]
                ids = [np.frombuffer(unpacker.decompress(frames[offsets[k]:offsets[k + 1]]),
                                     f"<u{id_bytes}").astype("<u4").tobytes() for k in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_ids[k] for k in wanted], pa.int64()),
                     pa.array([begins[k] for k in wanted], pa.int64()),
                     pa.array([counts[k] for k in wanted], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    rows = blocks.join(starts, ["shard", "block"]).select(
        "start", "dictionary_sha256", "id_bytes", "doc_ids", "n_tokens", "offsets", "frames")
    return map_batches(rows, run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and describe each as read back from it."""
    folder = f"{output_dir(spark, 'token_store')}/{run_id()}"
    write_store(read_table(spark, data_dir, "documents"), folder,
                vocabulary_path("byte_bpe_50k.json"), end_id=2)
    return read_store(spark, folder).select("doc_id", "start", "n_tokens",
                                            F.crc32("ids").alias("ids_crc32"))
