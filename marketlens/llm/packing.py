"""Best-fit packing of tokenised documents into sequences of a fixed length.

Packing needs only the lengths of the pieces, so the texts are encoded where
they lie and a few dozen bytes a piece travel on.  A piece that fills a sequence
is one already and stays where it is, so only one piece a document is dealt out,
however long the documents are.

Each packing task sees its pieces once and keeps a fixed number of sequences
open.  These are found by their free space in a bitset: the lowest set bit at or
above a piece's length is the best fit.  When a new sequence would be one too
many, the fullest is closed.  The pieces arrive in random groups of a few
thousand, the longest of a group first, which leaves about 0.05% of the places
empty; in random order 1% stays empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_batches, read_table, write_and_read
from marketlens.llm.vocabularies import library_encoder, loaded, vocabulary_path

#: Pieces for each packing task and for each group that it sorts by length,
#: and sequences that it keeps open.
PIECES_PER_TASK = 200_000
PIECES_PER_GROUP = 3_000
OPEN_SEQUENCES = 4096

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenSequences:
    """A bounded set of sequences with room, kept by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            sequence, room = self.made, self.capacity
            self.made += 1
        if room > length:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free.setdefault(room - length, []).append(sequence)
            self.free |= 1 << room - length
            self.open += 1
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        held = self.by_free[room]
        sequence = held.pop()
        if not held:
            self.free &= ~(1 << room)
        self.open -= 1
        return sequence


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int,
                  capacity: int) -> DataFrame:
    """Pieces of every document's ids, each with its start, length and CRC-32.

    NULL texts count as empty and consist of ``end_id`` alone.  Documents of
    more than ``capacity`` tokens are cut from their end, so only the first
    piece can be shorter.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(library_encoder, tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                size = len(ids) // 4
                begins = [0, *range(size % capacity or capacity, size, capacity)]
                for piece, (start, stop) in enumerate(zip(begins, [*begins[1:], size])):
                    rows.append((doc_id, piece, start, stop - start,
                                 zlib.crc32(ids[4 * start:4 * stop])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                [part.split()[0] for part in PIECE_SCHEMA.split(", ")])

    return map_batches(docs.select("doc_id", "text"), run, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, tasks: int,
                groups: int) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps.  The order of the rows
    does not matter, so a task that runs again gives the same sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, OPEN_SEQUENCES)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(length) for length in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + sequence for sequence, _ in placed], pa.int64()),
                 pa.array([offset for _, offset in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    chance = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.repartition(tasks, chance).sortWithinPartitions(
        F.pmod(chance, F.lit(groups)), F.desc("length"), chance, "doc_id", "piece")
    return map_batches(dealt, run, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2,
                   capacity: int = 1024) -> DataFrame:
    """Encode (doc_id, text) rows and pack them; one row per piece.

    Repeated rows are packed as often as they occur, and an empty table gives
    an empty result.  Ids only name the pieces and may be missing.  Sequences
    of one full piece have negative numbers.
    """
    pieces = write_and_read(
        cut_documents(docs, tokenizer_file or vocabulary_path("byte_bpe_50k.json"), end_id, capacity),
        "pieces")
    shorter = pieces.where(F.col("length") < capacity)
    count = max(1, shorter.count())
    tasks = -(-count // PIECES_PER_TASK)
    groups = -(-count // tasks // PIECES_PER_GROUP)
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return pack_pieces(shorter, capacity, tasks, groups).unionByName(full)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
