"""Encoders, token store and packing against the libraries that define the ids."""

import base64
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm.byte_pairs import decode_ids, encode_texts, load_encoder
from marketlens.llm.packing import OpenSequences, pack_documents
from marketlens.llm.token_store import read_store, write_store
from marketlens.llm.vocabularies import SPLIT_PATTERN, library_encoder, vocabulary_path

RANKS = vocabulary_path("byte_bpe_multi_50k.tiktoken")
LIBRARY = vocabulary_path("byte_bpe_50k.json")

texts = st.lists(st.sampled_from(
    ["a", "aa", " ", "  ", "\n", "é", "日本", "'s", "'ll", "17", "!", "\x1c", "\x85", "　", "==",
     "\t", "the", "🙂", "<|endoftext|>", "ing", ","]) | st.text(max_size=3), max_size=60).map("".join)


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@pytest.fixture(scope="module")
def tree():
    return load_encoder(RANKS)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(LIBRARY)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def numbers(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(text=texts)
def test_tree_reduction_gives_the_merges_of_the_whole(tree, reference, text):
    encoder, words = tree
    expected = reference.encode_ordinary(text)
    assert numbers(words.encode(text)) == expected
    assert encoder.decode(expected) == text.encode()


@pytest.mark.parametrize("text", ["a" * 70_001, "=" * 9_999, "ab" * 20_000, "日本語" * 5_000])
def test_long_matches_without_a_cut(tree, reference, text):
    assert numbers(tree[1].encode(text)) == reference.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(data=st.binary(max_size=80), cut=st.integers(0, 80))
def test_joining_two_encodings_encodes_their_bytes(tree, data, cut):
    encoder = tree[0]
    assert encoder.join(encoder.merge(data[:cut]), encoder.merge(data[cut:])) == encoder.merge(data)


@settings(max_examples=300, deadline=None)
@given(text=texts)
def test_words_encode_as_in_their_text(library, text):
    assert numbers(library_encoder(LIBRARY).encode(text)) == library(text)


def test_full_cache_starts_anew(library):
    encoder = library_encoder(LIBRARY)
    encoder._max_words = 3
    for text in ("one two three four", "five six one two", "seven one two three four five"):
        assert numbers(encoder.encode(text)) == library(text)


def test_round_trip_of_odd_documents(odd_docs, reference):
    rows = decode_ids(encode_texts(odd_docs, RANKS), RANKS).collect()
    expected = sorted((row.text or "") for row in odd_docs.collect())
    assert sorted(bytes(row.decoded).decode() for row in rows) == expected
    assert all(row.ids == reference.encode_ordinary(bytes(row.decoded).decode()) for row in rows)


def test_store_keeps_order_starts_and_ids(odd_docs, library, scratch, spark):
    write_store(odd_docs, scratch + "/store", LIBRARY, end_id=2)
    rows = read_store(spark, scratch + "/store").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]
    assert [row.start for row in rows] == [0, *np.cumsum([row.n_tokens for row in rows])[:-1]]
    texts = {row.doc_id: row.text for row in odd_docs.collect()}
    assert all(numbers(row.ids) == library(texts[row.doc_id]) + [2] for row in rows)
    some = read_store(spark, scratch + "/store", first_id=4, last_id=5).orderBy("start").collect()
    assert some == [row for row in rows if row.doc_id in (4, 5)]


def test_store_of_no_documents(make_docs, odd_docs, scratch, spark):
    write_store(odd_docs.where("doc_id > 99"), scratch + "/none", LIBRARY, end_id=2)
    assert read_store(spark, scratch + "/none").count() == 0


def test_packing_places_every_token_once(odd_docs, library):
    rows = pack_documents(odd_docs, LIBRARY, capacity=64).collect()
    encoded = {row.doc_id: library(row.text) + [2] for row in odd_docs.collect()}
    for row in rows:
        ids = encoded[row.doc_id][row.start:row.start + row.length]
        assert len(ids) == row.length and row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert row.length == 64 or row.piece == 0
    sequences = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 64
    full = [row.sequence_id for row in rows if row.length == 64]
    assert len(full) == len(set(full)) > 1000 and max(full) < 0
    tokens = sum(len(library(row.text)) + 1 for row in odd_docs.collect())
    assert sum(sequences.values()) == tokens
    assert pack_documents(odd_docs.where("doc_id > 99"), LIBRARY).count() == 0


@given(lengths=st.lists(st.integers(1, 50), max_size=200), limit=st.integers(1, 9))
def test_open_sequences_take_the_tightest_fit_and_close_the_fullest(lengths, limit):
    sequences = OpenSequences(50, limit)

    def rooms():
        return sorted(room for room, held in sequences.by_free.items() for _ in held)

    for length in lengths:
        expected = rooms()
        best = min((room for room in expected if room >= length), default=50)
        _, offset = sequences.place(length)
        assert offset == 50 - best
        if best in expected:
            expected.remove(best)
        if best > length:
            expected = expected[len(expected) == limit:] + [best - length]
        assert rooms() == sorted(expected) and len(expected) <= limit
