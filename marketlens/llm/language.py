"""Language identification by sparse logistic regression on character n-grams.

Runs of one to three characters are hashed and weighted by TF-IDF.  A
multinomial model is trained with follow-the-regularised-leader, whose elastic-net
penalty leaves most weights at zero, and one temperature, fitted on documents
kept out of the training, turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import columns_of, map_batches, read_table, write_and_read
from marketlens.session import ship_package

#: Hashed features and the longest run of characters.
FEATURE_BITS = 14
LONGEST_RUN = 3

#: Labelled documents that the model is fitted on, shared equally among the languages,
#: the least that a language may give, and how many of its documents, one in
#: ``CALIBRATION``, only set the temperature.
TRAINING_ROWS = 3000
LANGUAGE_ROWS = 50
CALIBRATION = 5

#: Passes over the training documents, learning rate and penalties.
PASSES = 4
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 0.02, 0.001

#: Answer for texts without a letter.
UNDETERMINED = "und"

_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def count_runs(text: str) -> np.ndarray:
    """How often each hashed run of characters occurs in the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for begin in range(0, len(chars), 1 << 20):
        part = chars[begin:begin + (1 << 20) + LONGEST_RUN - 1]
        hashed = np.zeros(len(part), np.uint32)
        for length in range(1, min(LONGEST_RUN, len(part)) + 1):
            starts = min(len(part) - length + 1, 1 << 20)
            hashed = (hashed[:starts] ^ part[length - 1:length - 1 + starts]) \
                * np.uint32(_MULTIPLIERS[length - 1])
            hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed >> np.uint32(32 - FEATURE_BITS), minlength=len(counts))
    return counts


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = counts * rarity
    return weighted / (np.sqrt(weighted @ weighted) or 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], features: int,
               classes: int) -> np.ndarray:
    """Weights (features x classes) from (feature numbers, values, class) examples."""
    lead, squares = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            numbers, values, answer = examples[i]
            z, n = lead[numbers], squares[numbers]
            current = weights(z, n)
            error = _softmax(values @ current)
            error[answer] -= 1
            gradient = values[:, None] * error
            grown = n + gradient ** 2
            lead[numbers] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / RATE * current
            squares[numbers] = grown
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, answers: np.ndarray) -> float:
    """Divisor of the scores that makes the right answers most likely."""
    if not len(scores):
        return 1.0
    choices = np.geomspace(0.02, 20, 200)
    losses = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(answers)), answers], 1e-12))
              .mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        scores = _weigh(count_runs(text), self.rarity) @ self.weights
        shares = _softmax(scores / self.temperature)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts and, for each feature, of texts that have it, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found += count_runs(text.as_py()) > 0
                total += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, len(found))), pa.array(np.append(total, found))],
            ["feature", "texts"])

    rows = map_batches(docs.where("text is not null").select("text"), run,
                       "feature bigint, texts bigint").groupBy("feature").agg(F.sum("texts"))
    sums = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    for feature, texts in rows.collect():
        sums[feature + 1] = texts
    return int(sums[0]), sums[1:]


def sample_languages(labelled: DataFrame) -> DataFrame:
    """About as many rows of every language, or all of a rare one, chosen by a hash.

    All rows are counted first, so no language is missed.
    """
    counts = write_and_read(labelled.groupBy("lang").agg(F.count("*").alias("rows")),
                            "language_counts")
    languages = counts.count()
    wanted = max(LANGUAGE_ROWS, TRAINING_ROWS // max(1, languages))
    place = F.xxhash64(F.lit("sample"), "doc_id", "text") / 2.0 ** 64 + 0.5
    return labelled.join(F.broadcast(counts), "lang").where(
        (F.col("rows") <= wanted) | (place * F.col("rows") < wanted)).drop("rows") \
        .limit(2 * wanted * max(1, languages))


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on (doc_id, text, lang); rows without text or language teach only what they have.

    Document frequencies come from all rows, weights and temperature from
    a sample that holds every language.  A table without labelled texts gives a
    model that answers ``und``.
    """
    total, frequencies = document_frequencies(labelled)
    rarity = np.log((1 + total) / (1 + frequencies)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, values = [], []
            for text in batch.column(1):
                weighted = _weigh(count_runs(text.as_py()), rarity)
                used = np.flatnonzero(weighted)
                numbers.append(used.astype("<u2").tobytes())
                values.append(weighted[used].astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(numbers, pa.binary()),
                 pa.array(values, pa.binary())], ["doc_id", "lang", "numbers", "features"])

    usable = labelled.where("text is not null and lang is not null and doc_id is not null")
    sample = sample_languages(usable.select("doc_id", "text", "lang")).select("doc_id", "text", "lang")
    rows = map_batches(sample, run, "doc_id bigint, lang string, numbers binary, features binary") \
        .orderBy("lang", "doc_id").collect()
    languages = sorted({row.lang for row in rows})
    examples = [(np.frombuffer(row.numbers, "<u2").astype(np.int64),
                 np.frombuffer(row.features, "<f4").astype(np.float64),
                 languages.index(row.lang)) for row in rows]
    # The first document of a language always trains.
    firsts = {row.lang: i for i, row in reversed(list(enumerate(rows)))}
    is_apart = [(i - firsts[row.lang]) % CALIBRATION == 1 for i, row in enumerate(rows)]
    kept = [example for example, out in zip(examples, is_apart) if not out]
    weights = train_ftrl(kept, len(rarity), len(languages))
    apart = [example for example, out in zip(examples, is_apart) if out]
    scores = np.array([values @ weights[numbers] for numbers, values, _ in apart])
    return LanguageModel(languages, rarity, weights,
                         fit_temperature(scores, np.array([answer for *_, answer in apart])))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([language for language, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id bigint, lang_pred string, score double")


def _held_out():
    """Every third document by a checksum of its id, and rows without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def _train_on_two_thirds(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.where(~_held_out()).select("doc_id", "text", "lang"))


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the documents and identify all of them.

    Returns doc_id, held_out (not trained on), lang_pred and score.
    """
    return identify_languages(docs, _train_on_two_thirds(docs)).select("doc_id", _held_out().alias("held_out"),
                                                  "lang_pred", "score")


def drop_undetermined(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Rows whose language is identified with a probability of ``least_score`` or more.

    Every row is judged by its own text, and columns stay as they are.  Where no text has a
    language to learn from, nothing speaks against any row, and all stay.
    """
    model = _train_on_two_thirds(docs)
    if not model.languages:
        return docs
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py())[1] for text in texts], pa.float64())

    return docs.where(score("text") >= least_score).select(columns_of(docs))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that a third of them did not train."""
    return identify_held_out(read_table(spark, data_dir, "documents"))
