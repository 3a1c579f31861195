"""Byte-level BPE as a tree reduction over encoded halves.

Encoded strings form a monoid: two of them join by encoding the bytes around
their boundary anew and widening that window until the tokens outside it
cannot change.  What makes a window wide enough is a property of merging by
lowest rank: a sequence of tokens is the encoding of its bytes exactly if every
two neighbours are the encoding of theirs.  (Until the first merge across a
boundary, the bytes of two neighbours merge as they would alone; so the first
such merge would also happen in the pair alone.)  Decoding is the same
reduction with plain concatenation.
"""

from __future__ import annotations

import base64
import functools
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_batches, read_table
from marketlens.llm.vocabularies import (CACHE_WORDS, SPLIT_PATTERN, WordCache, loaded,
                                         vocabulary_path)


#: Tokens that a leaf of the decoding tree holds.
DECODED_AT_ONCE = 256


class TreeEncoder:
    """Encodes byte strings with a table of merge ranks.

    Strings of up to ``leaf`` bytes are merged directly; longer ones are
    encoded in halves that :meth:`join` puts together.
    """

    def __init__(self, ranks: dict[bytes, int], leaf: int = 16):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf = leaf
        self._settled = functools.lru_cache(100_000)(self._is_settled)

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbouring tokens, lowest rank first and leftmost among equals."""
        ranks, end = self.ranks, len(data)
        tokens: list[bytes | None] = [data[i:i + 1] for i in range(end)]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = []
        for i in range(end - 1):
            rank = ranks.get(data[i:i + 2])
            if rank is not None:
                queue.append((rank, i, data[i:i + 2]))
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if tokens[i] is None or j == end or tokens[i] + tokens[j] != pair:
                continue
            tokens[i], tokens[j] = pair, None
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                longer = pair + tokens[k]
                if longer in ranks:
                    heapq.heappush(queue, (ranks[longer], i, longer))
            h = before[i]
            if h >= 0:
                longer = tokens[h] + pair
                if longer in ranks:
                    heapq.heappush(queue, (ranks[longer], h, longer))
        return [ranks[token] for token in tokens if token is not None]

    def _is_settled(self, left: int, right: int) -> bool:
        return self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of the bytes of two encodings, one after the other."""
        if not left or not right or self._settled(left[-1], right[0]):
            return left + right
        m, n = 1, 1
        while True:
            window = self.merge(self.decode(left[-m:]) + self.decode(right[:n]))
            left_done = m == len(left) or self._settled(left[-m - 1], window[0])
            right_done = n == len(right) or self._settled(window[-1], right[n])
            if left_done and right_done:
                return left[:-m] + window + right[n:]
            m = m if left_done else min(2 * m, len(left))
            n = n if right_done else min(2 * n, len(right))

    def reduce(self, data: bytes) -> list[int]:
        """Encode by halves; the first has a power of two as its length, which long
        runs of one character align with."""
        if len(data) <= self.leaf:
            return self.merge(data)
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def encode(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern; a match in the table is one token."""
        whole = self.ranks.get(data)
        return self.reduce(data) if whole is None else [whole]

    def decode(self, tokens: list[int]) -> bytes:
        """Bytes of all tokens: halves are decoded and concatenated, short lists at once."""
        if len(tokens) <= DECODED_AT_ONCE:
            return b"".join(map(self.token_bytes.__getitem__, tokens))
        half = len(tokens) // 2
        return self.decode(tokens[:half]) + self.decode(tokens[half:])


def load_encoder(path: str) -> tuple[TreeEncoder, WordCache]:
    """Encoder of a rank file and its cache of words."""
    with open(path, "rb") as file:
        encoder = TreeEncoder({base64.b64decode(token): int(rank)
                               for token, rank in map(bytes.split, file)})
    matches = regex.compile(SPLIT_PATTERN)

    def encode_word(word: str) -> bytes:
        return array("I", [token for match in matches.findall(word)
                           for token in encoder.encode(match.encode())]).tobytes()

    return encoder, WordCache(encode_word, CACHE_WORDS // 2)


def encode_texts(df: DataFrame, rank_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id, ids array<int>), one row per input row.

    NULL and empty texts give an empty array.  Ids may be NULL or repeated;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, words = loaded(load_encoder, rank_file)
        for batch in batches:
            for part in _slices(batch):
                found = [words.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype="i4")
                ids = pa.ListArray.from_arrays(pa.array(offsets),
                                               pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], [id_col, "ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return map_batches(df.select(id_col, text_col), run, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(df: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """Append ``decoded``, the bytes that the column ``ids`` stands for (NULL ids: no bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = loaded(load_encoder, rank_file)
        for batch in batches:
            for part in _slices(batch):
                decoded = [encoder.decode(ids.values.to_numpy(zero_copy_only=False).tolist())
                           if ids.is_valid else b"" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(decoded, pa.binary())],
                    [id_col, "ids", "decoded"])

    kind = df.schema[id_col].dataType.simpleString()
    return map_batches(df.select(id_col, "ids"), run,
                       f"`{id_col}` {kind}, ids array<int>, decoded binary")


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def byte_pair_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    rank_file = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), rank_file)
    return decode_ids(encoded, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
