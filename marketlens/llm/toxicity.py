"""Toxicity scores from a lexicon that is learned, matched loosely and read in context.

Words and word beginnings that mark toxic texts among labelled ones form a lexicon.  Its trie
is intersected with Levenshtein automata, so one walk over a word finds the terms within one
edit.  A term weighs less between quotation marks than as an insult of the writer's own, and
more when others stand near it; a logistic model on these context scores gives the result.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_batches, read_table, write_and_read

#: Labelled documents of each class that the lexicon and the model are learned from, at most
#: about twice as many.
TRAINING_ROWS = 10_000

#: Terms are sought among the word beginnings that tell the classes apart best.
BEGINNINGS = 20_000

#: Least letters of a beginning, least log-odds of toxic to other texts that hold a term, and
#: least gain in log likelihood over chance.
LEAST_LETTERS, LEAST_ODDS, LEAST_GAIN = 3, 2.5, 12.0

#: Letters from which a term may be misspelled.
LOOSE_LETTERS = 5

#: Words on each side of a term that count as its context.
WINDOW = 10

ALONE, IN_COMPANY, QUOTED = range(3)

# Bias, strongest term alone, in company and quoted, sum of evidence, and sum per 100 words:
# what the model believes before it sees labels, and how many texts that belief weighs.
PRIOR = np.array([-3.0, 0.8, 0.8, 0.1, 0.3, 0.3])
PRIOR_TEXTS = 2.0

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile('"[^"\n]*"|“[^”]*”|«[^»]*»|„[^“”]*[“”]')


class FuzzyLexicon:
    """Finds terms in words despite an edit.

    A term that ends in a blank is a whole word; others are beginnings, which must be spelled
    right.  The automaton's states are sets of (trie node, edits so far) and are made when a
    word first needs them.
    """

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._whole: dict[int, int] = {}
        self._begun: dict[int, int] = {}
        self._loose: set[int] = set()
        for number, term in enumerate(terms):
            node = 0
            for char in term.rstrip(" "):
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                node = self._children[node][char]
            (self._whole if term.endswith(" ") else self._begun)[node] = number
            if len(term) > LOOSE_LETTERS:
                self._loose.add(node)
        self._alphabet = {char for children in self._children for char in children}
        self._numbers: dict[frozenset, int] = {}
        self._states: list[tuple[frozenset, dict[str, int], tuple | None, int | None]] = []
        self._start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """Number of the state with the least ``edits`` of each node; -1 for none."""
        for node in [node for node, count in edits.items() if not count]:
            for child in self._children[node].values():  # the word lacks a letter
                edits.setdefault(child, 1)
        key = frozenset(edits.items())
        if key and key not in self._numbers:
            self._numbers[key] = len(self._states)
            ends = [(count, self._whole[node]) for node, count in edits.items()
                    if node in self._whole and (not count or node in self._loose)]
            begun = [self._begun[node] for node, count in edits.items()
                     if node in self._begun and not count]
            self._states.append((key, {}, min(ends, default=None), min(begun, default=None)))
        return self._numbers.get(key, -1)

    def _next(self, state: int, char: str) -> int:
        edits: dict[int, int] = {}
        for node, count in self._states[state][0]:
            same = self._children[node].get(char)
            if same is not None:
                edits[same] = min(count, edits.get(same, 1))
            if not count:
                for other in (node, *self._children[node].values()):  # one too many, or another
                    edits.setdefault(other, 1)
        return self._state(edits)

    def match(self, word: str) -> int | None:
        """Twice the number of the term that ``word`` stands for, plus one if it is misspelled.

        Correct words go before beginnings, and those before misspelled words.
        """
        state, begun = self._start, None
        for char in word:
            if char not in self._alphabet:
                char = ""
            known = self._states[state][1]
            if char not in known:
                known[char] = self._next(state, char)
            state = known[char]
            if state < 0:
                return begun
            if begun is None and self._states[state][3] is not None:
                begun = 2 * self._states[state][3]
        end = self._states[state][2]
        if end and (begun is None or not end[0]):
            return 2 * end[1] + end[0]
        return begun


def find_terms(text: str | None, lexicon: FuzzyLexicon) -> tuple[Counter, int]:
    """How often each match stands in each context (match * 3 + context), and the word count."""
    text = (text or "").lower()
    words = _WORD.findall(text)
    matches = {word: found for word in set(words) if (found := lexicon.match(word)) is not None}
    if not matches:
        return Counter(), len(words)
    hits = [(place, found.start(), matches[found[0]]) for place, found in
            enumerate(_WORD.finditer(text)) if found[0] in matches]
    places = [place for place, _, _ in hits]
    quotes = [(quote.start(), quote.end()) for quote in _QUOTES.finditer(text)]
    found: Counter = Counter()
    for place, start, match in hits:
        quote = bisect_right(quotes, (start, start)) - 1
        near = bisect_right(places, place + WINDOW) - bisect_left(places, place - WINDOW)
        context = QUOTED if quote >= 0 and start < quotes[quote][1] \
            else IN_COMPANY if near > 1 else ALONE
        found[3 * match + context] += 1
    return found, len(words)


def choose_terms(beginnings: dict[str, int]) -> list[str]:
    """Terms among the strong beginnings, given in how many toxic texts each occurs.

    From each shortest beginning the choice follows the longer one that nearly all of its texts
    share, up to the whole word, and stops where the words part.
    """
    longer: dict[str, list[str]] = {}
    for beginning in beginnings:
        longer.setdefault(beginning[:-1], []).append(beginning)
    terms = []
    for term in sorted(beginnings):
        if term[:-1] in beginnings:
            continue
        while term in longer:
            most = max(longer[term], key=lambda child: (beginnings[child], child))
            if beginnings[most] < 0.8 * beginnings[term]:
                break
            term = most
        terms.append(term)
    return terms


def learn_terms(labelled: DataFrame) -> list[str]:
    """Terms that mark the toxic ones among (text, toxic) rows.

    Copies of a text count once, and quoted words, which may be another's, do not count.
    """
    labelled = labelled.select("text", "toxic").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                words = {word + " " for word in _WORD.findall(
                    _QUOTES.sub(" ", text or "").lower())}
                counts[toxic].update({word[:size] for word in words
                                      for size in range(LEAST_LETTERS, len(word) + 1)})
            for toxic, found in enumerate(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()),
                     pa.array(list(found.values()), pa.int64())], ["beginning", "toxic", "texts"])

    totals = dict(labelled.groupBy("toxic").count().collect())
    if not totals.get(1):
        return []
    toxic, other = (F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0))
                    for label in (1, 0))
    share = totals[1] / sum(totals.values())
    odds = F.ln((F.col("t") + 0.5) / (totals[1] + 1)) - F.ln((F.col("o") + 0.5)
                                                            / (totals.get(0, 0) + 1))

    def likelihood(count, expected):
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)

    both = F.col("t") + F.col("o")
    gain = likelihood(F.col("t"), both * share) + likelihood(F.col("o"), both * (1 - share))
    strong = map_batches(labelled, run,
                         "beginning string, toxic int, texts bigint").groupBy("beginning") \
        .agg(toxic.alias("t"), other.alias("o")).where((odds >= LEAST_ODDS) & (gain >= LEAST_GAIN)) \
        .orderBy(gain.desc(), "beginning").limit(BEGINNINGS)
    return choose_terms({row["beginning"]: row["t"] for row in strong.collect()})


def weigh_terms(found: list[Counter], toxic: np.ndarray, terms: int) -> np.ndarray:
    """Evidence of each match: log-odds of the toxic texts that hold it unquoted, none below zero.

    Misspelled terms start from half the evidence of correct ones and keep it as long as few
    texts say otherwise; a common word that merely resembles a term so comes to nothing.
    """
    texts = np.zeros((2, 2 * terms))
    for counts, label in zip(found, toxic):
        texts[int(label), list({code // 3 for code in counts if code % 3 != QUOTED})] += 1
    totals = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 1
    shares = np.log((texts + 0.5) / totals[:, None])
    odds = shares[1] - shares[0]
    seen = texts.sum(axis=0)[1::2]
    odds[1::2] = (seen * odds[1::2] + 4 * odds[::2] / 2) / (seen + 4)
    return np.maximum(odds, 0.0)


def context_features(found: Counter, words: int, evidence: np.ndarray) -> list[float]:
    """Input of the model: strongest evidence in each context, and all that is not quoted."""
    strongest, total = [0.0, 0.0, 0.0], 0.0
    for code, count in found.items():
        weight, context = float(evidence[code // 3]), code % 3
        strongest[context] = max(strongest[context], weight)
        if context != QUOTED:
            total += count * weight
    return [1.0, *strongest, math.log1p(total), math.log1p(100 * total / max(words, 20))]


def fit_model(rows: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic coefficients by Newton's method, drawn towards ``PRIOR``."""
    model = PRIOR.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ model, -30, 30)))
        slope = rows.T @ (weights * (chance - toxic)) + PRIOR_TEXTS * (model - PRIOR)
        bend = (rows * (weights * chance * (1 - chance))[:, None]).T @ rows
        step = np.linalg.solve(bend + PRIOR_TEXTS * np.eye(len(model)), slope)
        model -= step * min(1.0, 2.0 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return model


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic, share): a bounded number of labelled texts of each class.

    ``share`` is the part of its class that was taken.  The choice depends on ids alone.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)") \
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    totals = dict(labels.groupBy("toxic").count().collect())
    share = F.lit(1.0)
    for label, total in totals.items():
        share = F.when(F.col("toxic") == label, min(1.0, TRAINING_ROWS / total)).otherwise(share)
    chance = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.withColumn("share", share).where(chance < F.col("share")) \
        .limit(2 * len(totals) * TRAINING_ROWS) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("share").alias("share"))
    # The limit above bounds what is broadcast, so the texts need no shuffle.
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic", "share")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score), one row per row of (doc_id, text), learned from (doc_id, toxic) rows.

    Only texts enter a score.  NULL and empty texts get the score of a text without any term;
    without labels every text does.  Ids may be missing or repeated.
    """
    labelled = write_and_read(training_rows(docs, labels), "toxicity")
    terms = learn_terms(labelled)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            found = [find_terms(text.as_py(), lexicon) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([list(counts) for counts, _ in found],
                                              pa.list_(pa.int32())),
                 pa.array([list(counts.values()) for counts, _ in found], pa.list_(pa.int32())),
                 pa.array([words for _, words in found], pa.int32())],
                ["doc_id", "toxic", "share", "codes", "counts", "words"])

    rows = map_batches(labelled.select("text", "doc_id", "toxic", "share"), describe,
                       "doc_id bigint, toxic int, share double, codes array<int>, "
                       "counts array<int>, words int").orderBy("doc_id", "words").collect()
    found = [Counter(dict(zip(row.codes, row.counts))) for row in rows]
    toxic = np.array([row.toxic for row in rows])
    evidence = weigh_terms(found, toxic, len(terms))
    model = fit_model(np.array([context_features(counts, row.words, evidence)
                                for counts, row in zip(found, rows)]), toxic,
                      np.array([1 / row.share for row in rows])) if rows else PRIOR

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            inputs = [context_features(*find_terms(text.as_py(), lexicon), evidence)
                      for text in batch.column(1)]
            scores = 1 / (1 + np.exp(-np.array(inputs).reshape(-1, len(PRIOR)) @ model))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)],
                                             ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score,
                       "doc_id bigint, score double")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by id, is kept out of the training."""
    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))

    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
