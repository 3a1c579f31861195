"""Fuzzy lexicon against edit distances, and scores on held-out texts.

All insults and texts are made up for these tests.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.toxicity import (ALONE, IN_COMPANY, LOOSE_LETTERS, QUOTED, FuzzyLexicon,
                                     choose_terms, find_terms, score_toxicity, toxicity_job)

TERMS = ["blorp ", "snarg ", "zub ", "grubl", "gru ", "snargel "]


def distance(a, b):
    """Edits between two words, by the textbook recurrence."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def looked_up(word):
    """The match of a word by trying every term."""
    if word + " " in TERMS:
        return 2 * TERMS.index(word + " ")
    begun = [2 * i for i, term in enumerate(TERMS) if term[-1] != " " and word.startswith(term)]
    loose = [2 * i + 1 for i, term in enumerate(TERMS) if term[-1] == " "
             and len(term) > LOOSE_LETTERS and distance(word, term[:-1]) == 1]
    return min(begun or loose, default=None)


@settings(max_examples=2000)
@given(st.text("blorpsnagezu", max_size=8) | st.builds(
    lambda term, place, char, cut: term[:place] + char + term[place + cut:],
    st.sampled_from([term.strip() for term in TERMS]), st.integers(0, 7),
    st.text("bloé", max_size=2), st.integers(0, 2)))
def test_lexicon_against_edit_distances(word):
    assert FuzzyLexicon(TERMS).match(word) == looked_up(word)


def test_contexts():
    lexicon = FuzzyLexicon(TERMS)
    far = " and so on" * 5
    found, words = find_terms(f"You BLORP!{far} he said “what a snrg” to me{far} zub, gru", lexicon)
    assert found == {0 * 3 + ALONE: 1, 3 * 3 + QUOTED: 1, 4 * 3 + IN_COMPANY: 1, 8 * 3 + IN_COMPANY: 1}
    assert words == 41
    assert find_terms(None, lexicon) == ({}, 0)


def test_terms_stop_where_words_part():
    shared = {"blo": 40, "blor": 40, "blorp": 39, "blorp ": 38}
    parting = {"gru": 50, "grub": 50, "grubl": 50, "grubla": 20, "grublo": 22}
    assert choose_terms(shared | parting) == ["blorp ", "grubl"]


@pytest.fixture(scope="module")
def talk(make_docs):
    """2,000 invented texts: a third insult, a tenth quote an insult, the others are plain."""
    chance = random.Random(5)
    plain = [a + b + c for a in ("lo", "me", "ta") for b in ("ri", "no", "ske") for c in ("n", "m", "")]
    insults, rows, labels = ["blorp", "snarg", "wuddle"], [], []
    for i in range(2000):
        words = chance.choices(plain, k=chance.randint(5, 200))
        kind = "insult" if i % 3 == 0 else "quote" if i % 10 == 1 else "plain"
        insult = chance.choice(insults)
        if chance.random() < 0.2:
            insult = insult[:2] + insult[3:]
        if kind != "plain":
            words.insert(chance.randrange(len(words)),
                         insult if kind == "insult" else f'"you are a {insult} today"')
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind == "insult"), "made up"))
    return make_docs(*rows), labels


def test_insults_are_told_from_quotations_and_plain_texts(spark, talk):
    docs, labels = talk
    known = spark.createDataFrame([row for row in labels if row[0] % 4],
                                  "doc_id long, toxic int, text string")
    scores = {row.doc_id: row.score for row in score_toxicity(docs, known).collect()}
    assert len(scores) == 2000 and all(0 <= score <= 1 for score in scores.values())
    right = [(scores[i] >= 0.5) == bool(toxic) for i, toxic, _ in labels if i % 4 == 0]
    assert sum(right) / len(right) > 0.97


def test_odd_rows(spark, odd_docs, talk):
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, None), (None, 1), (7, 7), (99, 1)],
                                   "doc_id long, toxic int")
    for known in labels, labels.where("doc_id > 99"):
        found = score_toxicity(odd_docs, known)
        assert found.count() == odd_docs.count()
        assert found.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert score_toxicity(odd_docs.where("doc_id > 99"), labels).count() == 0


def test_held_out_documents(spark, sf01):
    found = toxicity_job(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    wrong = found.where("held_out").join(labels, "doc_id").where("predicted <> toxic").count()
    assert wrong <= 0.05 * found.where("held_out").join(labels, "doc_id").count()
