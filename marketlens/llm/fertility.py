"""Quality rules from the way a public tokeniser cuts a text.

Text unlike what a vocabulary was made from costs more tokens, falls back to
single bytes, or repeats few of them.  Three measures show it: characters per
token, the share of byte-fallback tokens, and the entropy of the tokens.  What is
usual depends on the language and, for the entropy, on the length, so the bands
are taken from the corpus itself, per language and size class.  Where such a band
holds few texts, the nearest size classes help out, then the script, then all texts.
"""

from __future__ import annotations

import functools
import unicodedata
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import columns_of, map_batches, read_table, write_and_read
from marketlens.llm.vocabularies import CACHE_WORDS, WordCache, loaded, vocabulary_path

#: Least words of a text, and largest share of words in repeated five-word windows.
LEAST_WORDS = 10
REPEATED_PERCENT = 20

#: Characters that prose hardly uses.
SYMBOLS = "#*$%&|<>"

#: How far a measure may lie from the median of its band, in standard deviations
#: estimated from the quartiles: entropy and characters per token below it, bytes above.
ENTROPY_WIDTH = 3.5
CHARS_WIDTH = 6.0
BYTES_WIDTH = 12.0

#: Texts of different measures that a band needs; smaller ones take in similar texts.
BAND_TEXTS = 30

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, entropy double, "
            "script string")


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside runs of ``window`` words that occur at least twice."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts, covered, end = Counter(runs), 0, 0
    for start, found in enumerate(runs):
        if counts[found] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


@functools.lru_cache(100_000)
def _script(char: str) -> str:
    """First word of a letter's Unicode name, such as LATIN; empty for other characters."""
    return unicodedata.name(char, "").split(" ")[0] if char.isalpha() else ""


def main_script(text: str) -> str:
    """Script of most letters of a text; empty if it has none."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else ""
    scripts = Counter({"": 0})
    for char, count in Counter(text).items():
        scripts[_script(char)] += count
    del scripts[""]
    return max(sorted(scripts), key=scripts.get, default="")


def load_pieces(path: str) -> tuple[WordCache, np.ndarray]:
    """Encoder of a ``sentencepiece`` model and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode_word(word: str) -> bytes:
        return array("I", model.encode(word.removeprefix(" "))).tobytes()

    return WordCache(encode_word, CACHE_WORDS // 2), np.array([model.is_byte(i) for i in range(len(model))])


def measure_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, lang, measures) of every row; a NULL text has no words."""

    def measure(text: str, encoder: WordCache, is_byte: np.ndarray) -> tuple:
        words = text.encode().split()
        if not words:
            return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, None, None, None, ""
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
        ids = np.frombuffer(encoder.encode(b" ".join(words).decode()), "<u4")
        shares = np.unique(ids, return_counts=True)[1] / len(ids)
        return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                repeated_words(words), len(ids), chars / len(ids), float(is_byte[ids].mean()),
                float(-(shares * np.log2(shares)).sum()), main_script(text))

    names = ["doc_id", "lang", *(part.split()[0] for part in MEASURES.split(", "))]
    kinds = [pa.int64()] * 6 + [pa.float64()] * 3 + [pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, is_byte = loaded(load_pieces, model_file)
        for batch in batches:
            rows = [measure(text.as_py() or "", encoder, is_byte) for text in batch.column(2)]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, columns, kinds)], names)

    return map_batches(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text"),
                       run, f"doc_id long, lang string, {MEASURES}")


def choose_bands(cells: list[tuple[list[str], int, int]]) -> list[tuple]:
    """Whose texts show what is usual for each (pools, size_class, texts) cell.

    Returns (pools, size_class, pool, classes): the first pool with ``BAND_TEXTS``
    texts, or else the last one, and its nearest size classes that hold as many.
    """
    sizes: defaultdict[str, Counter] = defaultdict(Counter)
    for pools, size_class, texts in cells:
        for pool in pools:
            sizes[pool][size_class] += texts
    chosen = []
    for pools, size_class, _ in cells:
        pool = next((pool for pool in pools if sizes[pool].total() >= BAND_TEXTS), pools[-1])
        needed, near = min(BAND_TEXTS, sizes[pool].total()), []
        for distance in sorted({abs(other - size_class) for other in sizes[pool]}):
            near = [other for other in sizes[pool] if abs(other - size_class) <= distance]
            if sum(sizes[pool][other] for other in near) >= needed:
                break
        chosen.append((pools, size_class, pool, near))
    return chosen


def bands(texts: DataFrame) -> DataFrame:
    """Median and spread of each measure for all ``pools`` and size classes (doublings of tokens).

    Copies count once, and no spread is below the middle one of the bands that
    need no other texts, so a text that fills much of a band does not narrow it.
    Entropy grows by less with every doubling of a text, so that of longer texts
    counts in proportion to the class it is compared with.  Measures of half a text
    scatter more, by the root of two.  A table of under ``BAND_TEXTS`` texts has
    wider bands, as its quartiles are uncertain.
    """
    names = ["chars_per_token", "byte_share", "entropy"]
    # As many rows as there are languages, scripts and size classes.
    cells = texts.groupBy("pools", "size_class").count().collect()
    chosen = texts.sparkSession.createDataFrame(
        choose_bands([tuple(cell) for cell in cells]),
        "pools array<string>, size_class long, pool string, classes array<long>")
    sources = chosen.select(
        "pool", F.col("size_class").alias("band_class"), F.explode("classes").alias("size_class"),
        ((F.size("classes") == 1) & (F.col("pool") == F.col("pools")[0])).alias("alone")).distinct()
    share = F.least(F.lit(1.0), F.col("band_class") / F.greatest("size_class", F.lit(1)))
    quartiles = texts.select(F.explode("pools").alias("pool"), "size_class", *names).join(
        F.broadcast(sources), ["pool", "size_class"]).withColumn(
        "entropy", F.col("entropy") * share).groupBy("pool", "band_class", "alone").agg(
        F.count("*").alias("texts"),
        F.avg(F.greatest(F.col("size_class") - F.col("band_class"), F.lit(0))).alias("halvings"),
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in names))
    every = Window.partitionBy()
    spread = {name: (F.col(name)[2] - F.col(name)[0]) / 1.349 for name in names}
    least = {name: F.coalesce(*(F.percentile_approx(value, 0.5).over(every) for value in (
        F.when(F.col("alone"), spread[name]), spread[name]))) for name in names}
    wider = F.pow(F.lit(2.0), F.col("halvings") / 2) * F.greatest(
        F.lit(1.0), BAND_TEXTS / F.col("texts"))
    usual = quartiles.select(
        "pool", F.col("band_class").alias("size_class"),
        *(F.col(name)[1].alias(f"{name}_middle") for name in names),
        *((F.greatest(spread[name], least[name]) * wider).alias(f"{name}_spread")
          for name in names))
    return chosen.select("pools", "size_class", "pool").join(usual, ["pool", "size_class"]).drop("pool")


def judge_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Measures and verdict of every row of (doc_id, lang, text).

    ``base_failed`` marks texts of under ten words or with over a fifth of their
    words in repeated runs.  The others are ``kept`` unless a measure leaves the
    band of their language and size class; a NULL language is one of its own.
    Where that band is thin, :func:`choose_bands` finds texts to compare with.
    """
    measured = write_and_read(measure_texts(docs, model_file or vocabulary_path(
        "piece_bpe_32k.model")), "text_measures")
    measured = measured.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")),
        "size_class": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
        "pools": F.array(F.coalesce(F.concat(F.lit("language "), "lang"), F.lit("no language")),
                         F.concat(F.lit("script "), "script"), F.lit("all texts"))})
    usual = bands(measured.where("not base_failed").select(
        "pools", "size_class", "chars_per_token", "byte_share", "entropy").distinct())

    def off(name: str, sign: int, width: float):
        distance = sign * (F.col(name) - F.col(f"{name}_middle"))
        return F.coalesce(distance > width * F.col(f"{name}_spread"), F.lit(False))

    outside = off("entropy", -1, ENTROPY_WIDTH) | off("chars_per_token", -1, CHARS_WIDTH) | (
        off("byte_share", 1, BYTES_WIDTH) & (F.col("byte_share") > 0.1))
    return measured.join(F.broadcast(usual), ["pools", "size_class"], "left").select(
        *measured.drop("script", "size_class", "pools").columns,
        (~F.col("base_failed") & ~outside).alias("kept"))


def drop_poor_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Rows without those that :func:`judge_texts` rejects.

    Every row is judged by its own text and language, whatever its id; columns stay as they are.
    """
    key = F.xxhash64("lang", "text")
    poor = judge_texts(docs.select(key.alias("doc_id"), "lang", "text"), model_file) \
        .where("not kept").select(F.col("doc_id").alias("_poor")).distinct()
    return docs.join(poor, key == F.col("_poor"), "left_anti").select(columns_of(docs))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repetition, tokeniser measures and verdict of every document."""
    found = judge_texts(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "n_tokens", "chars_per_token",
                        "byte_share", "entropy")
