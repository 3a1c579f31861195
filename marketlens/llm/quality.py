"""Quality classifier from heuristic labellers that nobody checked.

Several labellers vote on every text, each on one symptom; most kinds of poor
text show more than one.  How reliable each is follows from how they agree:
expectation-maximisation estimates, for good and for poor texts, how often each
labeller objects.  Only the counts of the vote patterns are needed for that, so
all documents take part.  The posterior of each pattern then serves as the label
of its texts, and a linear model on hashed word shapes learns to score texts
where the labellers say little.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import hash_sample, map_batches, read_table

#: Documents that the scorer is trained on, and its number of features.
TRAINING_ROWS = 6000
FEATURES = 1 << 12

#: Characters of a word's shape that make one feature.
SHAPE_CHARS = 16

#: Words that repetition is measured in at a time, so that it does not grow with the length.
WINDOW_WORDS = 300

#: Gradient steps over all training documents, step size and penalty.
STEPS, RATE, PENALTY = 400, 0.5, 1e-5

#: Symptoms that the labellers look at, and the share from which each objects.
LABELLERS = {
    "symbols": 0.03,            # characters that prose hardly uses
    "marked_words": 0.25,       # words with more than one mark at an end, or marks alone
    "capitals": 0.4,            # upper-case letters among all letters
    "exclamations": 0.03,       # exclamation marks among all characters
    "common_word": 0.25,        # the most frequent word among the words of any window
    "repeated_words": 0.6,      # words that occurred before in the same window, in any window
    "neighbours": 0.15,         # words equal to the one before
    "few_words": 0.1,           # one divided by the number of words
}


class _Shapes(dict):
    """Translation of characters to A, a and 0; others stay."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = ("A" if char.isupper() else "a" if char.isalpha() else
                      "0" if char.isdigit() else char)
        return self[code]


_SHAPES = _Shapes()
_RUN = re.compile(r"(.)\1+", re.DOTALL)
_MARKED = re.compile(r"[^Aa0]{2,}$|^[^Aa0]+$")


@functools.lru_cache(100_000)
def _shape(word: str) -> tuple[bool, list[int]]:
    """Whether a word of shapes is marked, and the features of its shape without repeats.

    Every ``SHAPE_CHARS`` characters are one, so that whole lines without spaces are described.
    """
    short = _RUN.sub(r"\1", word)
    return bool(_MARKED.search(word)), [
        xxhash.xxh32_intdigest(short[i:i + SHAPE_CHARS]) % FEATURES
        for i in range(0, len(short), SHAPE_CHARS)]


def describe(text: str | None) -> tuple[dict[str, float], Counter]:
    """Symptoms of a text, and how often each shape feature occurs."""
    text = text or ""
    words = text.split()
    if not words:
        return dict.fromkeys(LABELLERS, 0.0) | {"few_words": 1.0}, Counter()
    shaped = text.translate(_SHAPES)
    chars, upper, lower = len(text), shaped.count("A"), shaped.count("a")
    shapes = Counter(shaped.split())
    features: Counter = Counter()
    marked = 0
    for word, count in shapes.items():
        is_marked, parts = _shape(word)
        marked += count * is_marked
        for feature in parts:
            features[feature] += count
    last = max(0, len(words) - WINDOW_WORDS)
    size = len(words) - last
    windows = [Counter(words[start:start + size]) for start in (*range(0, last, size), last)]
    return {
        "symbols": sum(map(text.count, "#*$%&|<>")) / chars,
        "marked_words": marked / len(words),
        "capitals": upper / max(1, upper + lower),
        "exclamations": text.count("!") / chars,
        "common_word": max(max(counts.values()) for counts in windows) / max(20, size),
        "repeated_words": 1 - min(map(len, windows)) / size,
        "neighbours": sum(map(str.__eq__, words, words[1:])) / len(words),
        "few_words": 1 / len(words),
    }, features


def votes(symptoms: dict[str, float]) -> int:
    """Bit i is set if labeller i objects."""
    return sum(1 << i for i, (name, least) in enumerate(LABELLERS.items())
               if symptoms[name] > least)


def features(symptoms: dict[str, float], shapes: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features: shares of the word shapes, and the size class of each symptom."""
    total = sum(shapes.values()) or 1
    found = {feature: count / total for feature, count in shapes.items()}
    for name, value in symptoms.items():
        size = min(10, int(10 * value / (2 * LABELLERS[name])))
        feature = xxhash.xxh32_intdigest(f"{name} {size}") % FEATURES
        found[feature] = found.get(feature, 0.0) + 1.0
    return np.array(list(found), np.int64), np.array(list(found.values()))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a text is good, for each row of 0/1 ``patterns`` seen ``counts`` times.

    Labellers count as independent given the quality.  Estimation starts from
    texts without an objection as good and ends when no probability moves.
    """
    good = np.where(patterns.any(axis=1), 0.1, 0.95)
    while True:
        mass = np.stack([counts * (1 - good), counts * good])
        totals = mass.sum(axis=1)
        objecting = (mass @ patterns + 0.5) / (totals[:, None] + 1.0)
        logs = np.log(objecting) @ patterns.T + np.log(1 - objecting) @ (1 - patterns).T \
            + np.log((totals + 0.5) / (totals.sum() + 1.0))[:, None]
        before, good = good, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(good - before).max(initial=0) < 1e-9:
            return good


def train_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the last one for all texts, from soft labels."""
    row = np.repeat(np.arange(len(rows)), [len(numbers) for numbers, _ in rows])
    numbers = np.concatenate([numbers for numbers, _ in rows])
    values = np.concatenate([values for _, values in rows])
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(STEPS):
        scores = np.bincount(row, values * weights[numbers], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-scores)) - labels
        gradient = np.append(np.bincount(numbers, values * error[row], FEATURES), error.sum()) \
            / len(rows) + PENALTY * weights
        squares += gradient ** 2
        weights -= RATE * gradient / np.sqrt(squares)
    return weights


def score_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, label_score, score, kept), one row per row of (doc_id, text).

    ``label_score`` is the probability of a good text that follows from the
    labellers' votes, ``score`` the trained model's, and ``kept`` marks scores of
    a half or more.  A NULL text counts as empty; an empty table gives an empty result.  Ids may be
    missing or repeated.
    """
    docs = docs.select("doc_id", "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(describe(text.as_py())[0]) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32())], ["pattern"])

    # As many rows as there are vote patterns, 256 at most.
    seen = map_batches(docs.select("text"), vote, "pattern int").groupBy("pattern").count() \
        .orderBy("pattern").collect()
    numbers = np.array([row["pattern"] for row in seen], np.int64)
    patterns = (numbers[:, None] >> np.arange(len(LABELLERS))) & 1
    good = estimate_accuracies(patterns, np.array([row["count"] for row in seen], float))
    label = dict(zip(numbers.tolist(), good.tolist()))

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text.as_py()) for text in batch.column(1)]
            rows = [features(*description) for description in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([label[votes(symptoms)] for symptoms, _ in found]),
                 pa.array([row[0].tolist() for row in rows], pa.list_(pa.int64())),
                 pa.array([row[1].tolist() for row in rows], pa.list_(pa.float64()))],
                ["doc_id", "label", "numbers", "amounts"])

    sample = map_batches(hash_sample(docs, "doc_id", TRAINING_ROWS), represent,
                         "doc_id bigint, label double, numbers array<bigint>, "
                         "amounts array<double>").orderBy("doc_id", "label").collect()
    weights = train_scorer([(np.array(row.numbers, np.int64), np.array(row.amounts))
                            for row in sample], np.array([row.label for row in sample])) \
        if sample else np.zeros(FEATURES + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = [], []
            for text in batch.column(1):
                symptoms, shapes = describe(text.as_py())
                used, amounts = features(symptoms, shapes)
                labels.append(label.get(votes(symptoms), 0.5))
                scores.append(1 / (1 + np.exp(-(amounts @ weights[used] + weights[-1]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(labels, pa.float64()), pa.array(scores, pa.float64())],
                ["doc_id", "label_score", "score"])

    return map_batches(docs, score, "doc_id bigint, label_score double, score double") \
        .withColumn("kept", F.col("score") >= 0.5)


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labellers alone."""
    return score_quality(read_table(spark, data_dir, "documents"))
