"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both encode the same bytes, so their tokens can be merged like two sorted lists of end
offsets.  All texts of a batch are merged in lockstep: one state matrix holds a pair of
pointers for every text, each step links the tokens that the pointers name, cuts where both
end, and moves the pointer that is behind.  Finished texts leave the matrix.  Long texts take
part as several lanes, cut at words that both tokenizers keep apart, so the number of steps
is bounded.

How often two tokens are linked in the whole corpus says how well they match.  The most
frequent pairs, whose number is bounded, go to every task; links of rarer pairs find their
counts in a join.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import map_batches, read_table, write_and_read
from marketlens.llm.vocabularies import loaded, vocabulary_path

#: Characters that are aligned at a time, and words in one lane.
SLICE_CHARS = 4_000_000
LANE_WORDS = 256

#: Tokens that one worker remembers for words met before.
KNOWN_TOKENS = 12_000_000

#: A pair that holds at least one link in so many goes to every task; there are no more of them.
FREQUENT_PAIRS = 400_000

# Neither vocabulary has a token across a single space between two words.
_BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")
_ODD_SPACE = re.compile(r"\A | (?=\s|\Z)")


def split_words(text: str) -> list[str]:
    """Words of a text; each stands for a space and itself, which both tokenizers encode alone."""
    return _BETWEEN_WORDS.split(text) if _ODD_SPACE.search(text) else text.split(" ")


class _Tokens:
    """Tokens of all known words in flat arrays."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.sizes = np.array([len(token) for token in spelled], np.int32)
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, found: list[list[int]]) -> None:
        self.ids = np.concatenate([self.ids, *(np.array(ids, np.int32) for ids in found)])
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.starts = np.concatenate([self.starts, ends])

    def gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of words, and the first token of each word with the total last."""
        counts = self.starts[words + 1] - self.starts[words]
        firsts = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(self.starts[words] - firsts[:-1], counts) + np.arange(firsts[-1])
        return self.ids[places], firsts


class PairEncoder:
    """Encodes words with a byte-level file (side a) and a sentence-piece file (side b)."""

    def __init__(self, paths: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        path_a, path_b = paths.split("\n")
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        size_a, size_b = self._a.get_vocab_size(), self._b.get_piece_size()
        byte_of = byte_level_alphabet()
        self.a = _Tokens([bytes(byte_of.get(char, 0) for char in self._a.id_to_token(i))
                          for i in range(size_a)])
        self.b = _Tokens([bytes([int(piece[3:5], 16)]) if self._b.is_byte(i)
                          else piece.replace("▁", " ").encode()
                          for i, piece in enumerate(map(self._b.id_to_piece, range(size_b)))])
        # Each id followed by what separates it from the next: tokens, sides or groups.
        self.written = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;"))
                        for mark in marks for i in range(size)]
        self._space = self._b.piece_to_id("▁")
        self.clear()

    def clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self.exact = np.zeros(0, bool)
        self.a.clear()
        self.b.clear()

    def number(self, texts: list[list[str]]) -> np.ndarray:
        """Number of every word; new ones are encoded first."""
        if len(self.a.ids) + len(self.b.ids) > KNOWN_TOKENS:
            self.clear()
        known = self._numbers
        new = [word for word in dict.fromkeys(word for words in texts for word in words)
               if word not in known]
        if new:
            found_a = [encoding.ids for encoding in self._a.encode_batch_fast(
                [" " + word for word in new], add_special_tokens=False)]
            found_b = [ids or [self._space] for ids in self._b.encode(new, num_threads=1)]
            self.a.add(found_a)
            self.b.add(found_b)
            self.exact = np.concatenate([self.exact, [
                b"".join(map(self.a.spelled.__getitem__, a)) == b" " + word.encode()
                == b"".join(map(self.b.spelled.__getitem__, b))
                for word, a, b in zip(new, found_a, found_b)]])
            known.update(zip(new, range(len(known), len(known) + len(new))))
        return np.fromiter((known[word] for words in texts for word in words), np.int64)


def byte_level_alphabet() -> dict[str, int]:
    """Bytes by the characters that byte-level vocabularies write them with.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [code for code in range(256) if code not in visible]
    return {chr(code): code for code in visible} | {chr(256 + i): code
                                                    for i, code in enumerate(hidden)}


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray,
                      first_b: np.ndarray, stop_a: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of all lanes whose bytes overlap.

    ``ends`` are the end offsets of all tokens; a lane runs from its first tokens to ``stop_a``
    and covers the same bytes on both sides.  Returns the linked tokens of both sides, in order,
    whether both end there, and the number of links before each lane and in all.
    """
    places = len(ends_a) + len(ends_b)
    linked_a, linked_b = np.zeros(places, np.int32), np.zeros(places, np.int32)
    cut, used = np.zeros(places, bool), np.zeros(places + 1, bool)
    begin = first_a + first_b
    state = np.stack([first_a, first_b, begin, stop_a])
    state = state[:, state[0] < state[3]]
    while state.size:
        a, b, place, stop = state
        end_a, end_b = ends_a[a], ends_b[b]
        linked_a[place], linked_b[place] = a, b
        cut[place], used[place] = end_a == end_b, True
        a += end_a <= end_b
        b += end_b <= end_a
        place += 1
        going = a < stop
        if not going.all():
            state = state[:, going]
    before = np.concatenate([[0], np.cumsum(used[:-1])])
    used = used[:-1]
    return linked_a[used], linked_b[used], cut[used], np.append(before[begin], before[-1])


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                 sizes: tuple[int, int]) -> np.ndarray:
    """Numbers of the written ids of all groups in order, given the last tokens of each group."""
    size_a, size_b = sizes
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    a, b = ids_a.astype(np.int64), ids_b.astype(np.int64) + 2 * size_a
    a[last_a] += size_a
    b[last_b] += size_b
    codes[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = a
    codes[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = b
    return codes


def align_texts(encoder: PairEncoder, texts: list[str | None]) -> list[np.ndarray | list]:
    """Columns n_a, n_b, n_groups, n_links, digest, and per text its different linked id pairs
    (as ends of one flat array), the pairs and how often each is linked."""
    split = [split_words(text) if text else [] for text in texts]
    words = encoder.number(split)
    counts = np.array([len(found) for found in split], np.int64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    same = np.bincount(text_of, ~encoder.exact[words], len(texts)) == 0
    words, counts = words[same[text_of]], counts * same
    ids_a, first_a = encoder.a.gather(words)
    ids_b, first_b = encoder.b.gather(words)

    begins = np.concatenate([[0], np.cumsum(counts)])
    lanes = -(-counts // LANE_WORDS)
    of_text = np.concatenate([[0], np.cumsum(lanes)])
    starts = np.repeat(begins[:-1] - of_text[:-1] * LANE_WORDS, lanes) \
        + np.arange(of_text[-1]) * LANE_WORDS
    bounds = np.append(starts, len(words))
    linked_a, linked_b, cut, before = merge_in_lockstep(
        np.cumsum(encoder.a.sizes[ids_a], dtype=np.int64),
        np.cumsum(encoder.b.sizes[ids_b], dtype=np.int64),
        first_a[bounds[:-1]], first_b[bounds[:-1]], first_a[bounds[1:]])

    links = before[of_text]
    groups = np.concatenate([[0], np.cumsum(cut)])[links]
    sizes = len(encoder.a.sizes), len(encoder.b.sizes)
    codes = write_groups(ids_a, ids_b, linked_a[cut], linked_b[cut], sizes)
    tokens_a, tokens_b = first_a[begins], first_b[begins]
    both = (tokens_a + tokens_b).tolist()
    written = encoder.written
    digests = [hashlib.sha256("".join([written[code] for code in codes[start:end].tolist()])[:-1]
                              .encode()).hexdigest() if end > start else ""
               for start, end in zip(both, both[1:])]

    # One sort orders the links by text and by pair.
    pair = ids_a[linked_a].astype(np.int64) * sizes[1] + ids_b[linked_b]
    of_pairs = sizes[0] * sizes[1]
    keys, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(links)) * of_pairs + pair,
                            return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * of_pairs)
    return [np.diff(tokens_a), np.diff(tokens_b), np.diff(groups), np.diff(links), digests,
            ends, keys % of_pairs, times]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_CHARS`` bytes each, or one row."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if size and size + length > SLICE_CHARS:
            yield start, row
            start, size = row, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def _aligned(docs: DataFrame, paths: str) -> DataFrame:
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(PairEncoder, paths)
        for batch in batches:
            for start, end in _slices(batch.column(1)):
                part = batch.slice(start, end - start)
                *columns, ends, pairs, times = align_texts(encoder, part.column(1).to_pylist())
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, columns),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs)),
                     pa.ListArray.from_arrays(offsets, pa.array(times))], names)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                       "groups_sha256 string, pairs array<bigint>, times array<bigint>")


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, links, best): how many links hold an id pair, and whether no pair with the same id
    on side b has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (column.flatten().to_numpy() for column in batch.columns)
            different, place = np.unique(pairs, return_inverse=True)
            sums = np.bincount(place, times, len(different)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(different), pa.array(sums)],
                                             ["pair", "links"])

    sums = map_batches(aligned.select("pairs", "times"), run, "pair bigint, links bigint") \
        .groupBy("pair").agg(F.sum("links").alias("links"))
    # At most as many pairs share an id as the other vocabulary has ids.
    same_b = Window.partitionBy(F.col("pair") % size_b)
    return sums.withColumn("best", F.col("links") == F.max("links").over(same_b))


def _with_frequent_pairs(aligned: DataFrame, frequent: tuple[np.ndarray, np.ndarray, np.ndarray]
                         ) -> DataFrame:
    """Sum the counts of frequent pairs per text and leave the ``rare`` ones with their times."""
    kept = [name for name in aligned.columns if name not in ("pairs", "times")]
    shared = aligned.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = shared.value
        for batch in batches:
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            ends = batch.column("pairs").offsets.to_numpy()
            ends = ends - ends[0]
            place = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

            counts = found * times
            rare = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept),
                 pa.array(per_text(counts * links[place] if len(known) else counts)),
                 pa.array(per_text(counts * best[place] if len(known) else counts)),
                 pa.ListArray.from_arrays(rare, pa.array(pairs[~found])),
                 pa.ListArray.from_arrays(rare, pa.array(times[~found]))],
                [*kept, "count_sum", "n_best", "rare", "times"])

    fields = ", ".join(f"{name} {aligned.schema[name].dataType.simpleString()}" for name in kept)
    return map_batches(aligned, run, f"{fields}, count_sum bigint, n_best bigint, "
                                     "rare array<bigint>, times array<bigint>")


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str,
                     frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens that two vocabularies give every text of (doc_id, text) rows.

    Side a is a byte-level ``tokenizers`` file, side b a sentence-piece model; both encode a
    space and the text.  Returns per row: the number of tokens on both sides, of groups between
    common ends and of links, how many links are the best of their b id in the corpus
    (``n_best``), the corpus-wide counts of all links summed (``count_sum``), and a digest of the
    groups.  Texts that are NULL, empty or not spelled exactly by both sides have no tokens:
    zeros and an empty digest.  Repeated rows count and return as often as they occur.
    """
    from sentencepiece import SentencePieceProcessor

    size_b = SentencePieceProcessor(model_file=path_b).get_piece_size()
    aligned = write_and_read(_aligned(docs, f"{path_a}\n{path_b}").select(
        F.monotonically_increasing_id().alias("row"), "*"), "alignment/texts")
    counts = write_and_read(count_pairs(aligned, size_b), "alignment/pairs")
    total = counts.agg(F.sum("links")).first()[0] or 0
    is_frequent = F.col("links") * frequent_pairs >= total
    frequent = counts.where(is_frequent).orderBy("pair").toArrow()
    described = _with_frequent_pairs(aligned, tuple(
        frequent.column(name).to_numpy() for name in ("pair", "links", "best")))

    rare = described.select("row", F.inline(F.arrays_zip(F.col("rare").alias("pair"), "times"))) \
        .join(counts.where(~is_frequent), "pair").groupBy("row") \
        .agg(F.sum(F.col("times") * F.col("links")).alias("more"),
             F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    return described.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def aligned_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a sentence-piece vocabulary over all documents."""
    return align_tokenizers(read_table(spark, data_dir, "documents"),
                            vocabulary_path("byte_bpe_50k.json"),
                            vocabulary_path("piece_bpe_32k.model"))
