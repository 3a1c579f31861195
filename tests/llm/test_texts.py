"""Quality rules, quality classifier, languages and chat formatting."""

import hashlib
import json
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import chat, language
from marketlens.llm.fertility import drop_poor_texts, judge_texts, repeated_words
from marketlens.llm.language import drop_undetermined, fit_temperature, identify_held_out
from marketlens.llm.quality import describe, estimate_accuracies, score_quality

SYLLABLES = {"en": "the and ing ther ent ion of th er at on", "de": "sch ein ich und der ung keit für",
             "fr": "eau que ment les des oux é è une ou"}


def prose(chance, lang="en", words=120):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def mixed(make_docs):
    """Invented prose in three languages; every tenth text is spoilt with symbols."""
    chance, rows = random.Random(4), []
    for i in range(900):
        lang = list(SYLLABLES)[i % 3]
        text = prose(chance, lang)
        rows.append((i, text.replace(" ", "*** ") if i % 10 == 0 else text, lang))
    return make_docs(*rows)


@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=40))
def test_repeated_words_against_every_window(words):
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    assert repeated_words(words) == len(covered)


def test_quality_rules(mixed, odd_docs):
    found = judge_texts(mixed).collect()
    assert np.mean([row.kept == (row.doc_id % 10 > 0) for row in found]) > 0.98
    odd = {row.doc_id: row for row in judge_texts(odd_docs).collect()}
    assert (odd[1].n_words, odd[3].n_words, odd[4].n_words, odd[8].n_words) == (0, 0, 31, 3)
    assert odd[6].n_repeat_words == 60_000 and odd[6].base_failed and not odd[6].kept
    assert odd[4].kept and odd[7].kept and not odd[1].kept
    kept = drop_poor_texts(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 4, 4, 5, 7]
    assert judge_texts(odd_docs.where("doc_id > 99")).count() == 0


def test_measures_against_plain_counts(make_docs):
    # Invented texts of few words, so that lines and runs repeat.
    chance = random.Random(6)
    texts = ["".join(chance.choices(["a", "b ", "é ", "## ", "\n", "\t", "\x0b", "word ", "$|&"], k=n % 90))
             for n in range(200)]
    for row in judge_texts(make_docs(*enumerate(texts))).collect():
        text = texts[row.doc_id]
        words = re.findall("[^ \t-\r]+", text)
        lines = text.split("\n")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in text)
        assert row.n_dup_lines == sum(line in lines[:i] and bool(re.search("[^ \t-\r]", line))
                                      for i, line in enumerate(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_texts_of_thin_bands_are_judged(make_docs):
    # Prose made up for this test; a rare language and long texts have one spoilt with symbols.
    chance = random.Random(7)
    common = [(i, prose(chance), "en") for i in range(200)]
    rare = [(1000 + i, prose(chance), "nl") for i in range(5)]
    long = [(2000 + i, prose(chance, words=1500), "en") for i in range(5)]
    short = [(3000 + i, prose(chance, words=12), "en") for i in range(5)]
    spoilt = [(i + 500, text.replace(" ", "*** "), lang) for i, text, lang in (rare[4], long[4])]
    found = judge_texts(make_docs(*common, *rare, *long, *short, *spoilt)).collect()
    assert {row.doc_id for row in found if not row.kept} == {row[0] for row in spoilt}


def test_labellers_of_known_accuracy_are_recovered():
    chance = np.random.default_rng(1)
    good = chance.random(20_000) < 0.8
    objects = np.where(good[:, None], [0.02, 0.05, 0.01, 0.1], [0.8, 0.6, 0.7, 0.9])
    votes = (chance.random((20_000, 4)) < objects).astype(int)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = estimate_accuracies(patterns, counts.astype(float))[which.ravel()]
    assert np.mean((posterior > 0.5) == good) > 0.97 and abs(posterior.mean() - 0.8) < 0.01


def test_repetition_counts_wherever_it_stands():
    # Advertising made up for this test, before and after clean words.
    clean, junk = [f"word{i}" for i in range(1000)], ["buy", "now"] * 200
    for words in (clean + junk, junk + clean, clean[:500] + junk + clean[500:]):
        found = describe(" ".join(words))[0]
        assert found["common_word"] > 0.25 and found["repeated_words"] > 0.6
    assert describe(" ".join(clean))[0]["repeated_words"] == 0


def test_quality_classifier(mixed, odd_docs):
    found = score_quality(mixed).collect()
    assert np.mean([row.kept == (row.doc_id % 10 > 0) for row in found]) > 0.98
    assert score_quality(odd_docs).count() == 11
    assert score_quality(odd_docs.where("doc_id > 99")).count() == 0


def test_languages_of_held_out_documents(mixed, odd_docs):
    truth = {row.doc_id: row.lang for row in mixed.collect()}
    apart = [row for row in identify_held_out(mixed).collect() if row.held_out]
    assert len(apart) > 200 and np.mean([row.lang_pred == truth[row.doc_id] for row in apart]) > 0.98
    odd = {row.doc_id: row for row in identify_held_out(odd_docs).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (1, 2, 3))
    assert odd[4].lang_pred == "en" and 0 < odd[4].score <= 1 and odd[None].held_out
    assert drop_undetermined(odd_docs).columns == odd_docs.columns
    assert identify_held_out(odd_docs.where("doc_id > 99")).count() == 0


def test_rare_languages_are_learned(make_docs, monkeypatch):
    # Prose made up for this test: one document in two hundred is French.
    monkeypatch.setattr(language, "TRAINING_ROWS", 100)
    chance = random.Random(9)
    docs = make_docs(*((i, prose(chance, lang), lang) for i in range(2400)
                       for lang in ["fr" if i % 200 == 7 else ("en", "de")[i % 2]]))
    model = language.train_language_model(docs)
    assert model.languages == ["de", "en", "fr"]
    assert [model.predict(prose(chance, lang))[0] for lang in ("de", "en", "fr") * 5] \
        == ["de", "en", "fr"] * 5


def test_temperature_matches_the_share_of_right_answers():
    scores = np.tile([[8.0, 0.0]], (1000, 1))
    temperature = fit_temperature(scores, (np.arange(1000) % 4 == 0).astype(int))
    assert 1 / (1 + np.exp(-8 / temperature)) == pytest.approx(0.75, abs=0.02)


pieces = st.lists(st.sampled_from([*chat.CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "|", "x"]),
                  max_size=12).map("".join) | st.text(max_size=8)


@given(st.lists(st.tuples(pieces, pieces), max_size=5))
def test_any_text_reads_back(turns):
    formatted = "".join(chat.format_turn(role, text)[0] for role, text in turns)
    assert chat.read_turns(formatted) == turns
    assert all(word not in chat.escape(text) for _, text in turns for word in chat.CONTROL_STRINGS)


def test_layouts_give_the_same_turns(spark):
    # Turns made up for this test.
    records = [{"prompt": "Hi", "completion": "Hello"}, {"prompt": "Hi", "response": "Hello"},
               {"instruction": "Hi", "output": "Hello"},
               {"instruction": "Hi", "input": "", "output": "Hello"},
               {"messages": [{"role": "user", "content": "Hi"},
                             {"role": "assistant", "content": "Hello"}]},
               {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}]
    assert all(chat.canonical_turns(record) == [("user", "Hi"), ("assistant", "Hello")]
               for record in records)
    texts = [json.dumps(record) for record in records] + ['{"other": 1}', "no record", None, "[1]"]
    rows = spark.createDataFrame(list(enumerate([0] * len(texts))), "id long, place long").join(
        spark.createDataFrame(list(enumerate(texts)), "id long, record string"), "id")
    formatted = chat.format_records(rows, "id", "place")
    assert formatted.where("formatted is null").count() == 4
    found = chat.digest_conversations(formatted, "id", "place").collect()
    known = [row for row in found if not row.n_unknown]
    assert len(found) == 10 and len(known) == 6 and len({row.turns_sha256 for row in known}) == 1
    assert all((row.n_turns, row.loss_chars) == (2, 5) for row in known)
    assert all((row.n_turns, row.n_unknown) == (0, 1) for row in found if row not in known)
    unknown = chat.unknown_records(formatted).collect()
    assert sorted(row.id for row in unknown) == [6, 7, 8, 9] and all(row.fingerprint for row in unknown)


def test_other_fields_and_empty_lists(spark):
    # Turns made up for this test.
    said = [("user", "Hi"), ("assistant", "Hello")]
    messages = [{"role": "user", "content": "Hi", "id": 7}, {"role": "assistant", "content": "Hello"}]
    turns = chat.canonical_turns
    assert turns({"id": "x", "source": "web", "prompt": "Hi", "completion": "Hello"}) == said
    assert turns({"messages": messages, "meta": {"lang": ["en"]}}) == said
    assert turns({"system": "Be kind.", "messages": messages}) == [("system", "Be kind."), *said]
    assert turns({"system": None, "prompt": "Hi", "response": "Hello"}) == said
    assert turns({"messages": []}) == turns({"id": 1, "conversations": None}) == []
    assert turns({"messages": "Hi"}) is turns({"prompt": "Hi"}) is turns({}) is None
    rows = spark.createDataFrame([(1, 0, '{"messages": [], "id": 3}')], "id int, place int, record string")
    found = chat.digest_conversations(chat.format_records(rows, "id", "place"), "id", "place").first()
    assert (found.n_turns, found.formatted_chars, found.n_unknown) == (0, 0, 0)


def test_conversation_digests_against_hashes_of_the_turns(spark):
    # Turns made up for this test, with control strings of chat formats inside.
    chance = random.Random(2)
    rows = [(i, turn, chance.choice(["user", "assistant", "tool"]),
             "".join(chance.choices([*chat.CONTROL_STRINGS, "\\", "é🙂", " so ", "\n"], k=turn)))
            for i in range(30) for turn in range(chance.randint(1, 9))]
    table = spark.createDataFrame(chance.sample(rows, len(rows)),
                                  "conv_id long, turn long, role string, text string").repartition(5)
    for row in chat.format_conversations(table).collect():
        turns = [(role, text) for i, _, role, text in rows if i == row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_conversations_with_missing_values(spark):
    rows = [(1, 0, "user", None), (1, 1, None, "x"), (1, None, "assistant", "first"),
            (None, 0, "user", "y"), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: (row.n_turns, row.loss_chars)
             for row in chat.format_conversations(table).collect()}
    assert found == {1: (3, 5), None: (1, 0), 2: (2, 0)}
    assert chat.format_conversations(table.where("conv_id > 9")).count() == 0
