"""Importance resampling against a version that counts every feature of every text."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm.resampling import BUCKETS, LEAST_WORDS, line_buckets, outline, resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def all_buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(feature.encode()) % BUCKETS for feature in words + pairs]


def brute_force(docs, target, percent):
    """(doc_id, n_features, weight, score, rank) of (doc_id, text) rows."""
    held, wanted = Counter(), Counter()
    for _, text in docs:
        held.update(all_buckets(text))
    for text in target:
        wanted.update(all_buckets(text))
    sizes = held.total() + BUCKETS, wanted.total() + BUCKETS
    rows = []
    for doc_id, text in docs:
        found = all_buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((held[b] + 1) * sizes[1])))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        name = "" if doc_id is None else doc_id
        chance = int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(found), weight, weight + noise, None])
    long = sorted((row for row in rows if row[1] >= 2 * LEAST_WORDS - 1),
                  key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(long[:percent * len(long) // 100], 1):
        row[4] = rank
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@given(st.text("aB9 \n\r.é\x85 ", max_size=60))
def test_lines_and_their_breaks_hold_all_features(text):
    _, crossing = outline(text)
    lines = [bucket for line in text.split("\n") for bucket in line_buckets(line)]
    assert sorted(lines + crossing) == sorted(all_buckets(text))


@pytest.mark.parametrize("percent", [25, 100])
def test_draw_against_brute_force(spark, make_docs, percent):
    # Invented menus and sentences; one line stands in every text, one text occurs forty times.
    chance = random.Random(11)
    words = [f"w{i}" for i in range(80)] + ["Été", "日本", "B2B"]
    texts = ["\n".join(["Home | About | Contact"] + [" ".join(chance.choices(words, k=9))
                                                    for _ in range(chance.randint(0, 6))])
             for _ in range(260)] + ["the same notice " * 12] * 40
    docs = list(enumerate(texts))
    target = [" ".join(chance.choices(words[:9], k=30)) for _ in range(20)] + [None, ""]
    found = resample(make_docs(*docs), spark.createDataFrame([(text, 1) for text in target],
                                                             "text string, doc_id int"), percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert in_order(found.collect()) == in_order(brute_force(docs, target, percent))


def test_odd_rows(spark, odd_docs):
    target = spark.createDataFrame([("The harbour at night",)], "text string")
    docs = [(row.doc_id, row.text) for row in odd_docs.collect()]
    plain = [row[:4] for row in brute_force(docs, ["The harbour at night"], 0)]
    found = resample(odd_docs, target, percent=50).collect()
    assert in_order(row[:4] for row in found) == in_order(plain)
    ranks = sorted(row.rank for row in found if row.rank)
    long = sum(row.n_features >= 2 * LEAST_WORDS - 1 for row in found)
    assert ranks == list(range(1, long // 2 + 1))
    assert resample(odd_docs.where("doc_id > 99"), target).count() == 0
    without_target = resample(odd_docs, target.where("text IS NULL")).count()
    assert without_target == len(docs)
