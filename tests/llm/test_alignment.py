"""Token alignment against a merge of whole texts, one text at a time."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import alignment
from marketlens.llm.alignment import (PairEncoder, align_texts, align_tokenizers,
                                      byte_level_alphabet)
from marketlens.llm.vocabularies import vocabulary_path

PATHS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
TEXTS = st.lists(st.sampled_from(
    ["a", " ", "  ", "\n", "é", "日本", "▁", "'s", "17", "!", "\x1c", "\x85", "　", "\t", "the",
     "🙂", "<s>", "<|endoftext|>", "ing", ",", "\x00"]) | st.text(max_size=3), max_size=40)


@pytest.fixture(scope="module")
def libraries():
    tokenizer = Tokenizer.from_file(PATHS[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=PATHS[1])


@pytest.fixture(scope="module")
def encoder():
    return PairEncoder("\n".join(PATHS))


def merged(libraries, text):
    """Linked id pairs and groups of a text by encoding it whole; None if it has no tokens."""
    tokenizer, pieces = libraries
    if not text:
        return None
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    letters = byte_level_alphabet()
    bytes_a = [bytes(map(letters.get, tokenizer.id_to_token(i))) for i in a]
    bytes_b = [bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece)
               else piece.replace("▁", " ").encode() for piece in map(pieces.id_to_piece, b)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    owner_a = [i for i, token in enumerate(bytes_a) for _ in token]
    owner_b = [i for i, token in enumerate(bytes_b) for _ in token]
    links = list(dict.fromkeys(zip(owner_a, owner_b)))
    groups, held = [], ([], [])
    for place, (i, j) in enumerate(zip(owner_a, owner_b)):
        ends = [place + 1 == len(owner) or owner[place + 1] != token
                for owner, token in ((owner_a, i), (owner_b, j))]
        for tokens, ended, token in zip(held, ends, (a[i], b[j])):
            tokens.extend([token] * ended)
        if all(ends):
            groups.append("|".join(",".join(map(str, tokens)) for tokens in held))
            held = ([], [])
    return [(a[i], b[j]) for i, j in links], groups, len(a), len(b)


def expected(libraries, rows):
    found = [(doc_id, merged(libraries, text)) for doc_id, text in rows]
    counts = Counter(pair for _, one in found if one for pair in one[0])
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    return [(doc_id, one[2], one[3], len(one[1]), len(one[0]),
             sum(counts[pair] == most[pair[1]] for pair in one[0]), sum(map(counts.get, one[0])),
             hashlib.sha256(";".join(one[1]).encode()).hexdigest()) if one
            else (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, one in found]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS.map("".join), max_size=5), lane=st.integers(1, 9))
def test_lockstep_gives_the_groups_of_whole_texts(encoder, libraries, texts, lane):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "LANE_WORDS", lane)
        n_a, n_b, n_groups, n_links, digests, *_ = align_texts(encoder, texts)
    columns = zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests)
    assert list(columns) == [row[1:5] + row[7:] for row in expected(libraries, enumerate(texts))]


@pytest.mark.parametrize("frequent", [400_000, 30, 1])
def test_counts_of_frequent_and_rare_pairs(make_docs, odd_docs, libraries, frequent):
    rows = [(row.doc_id, row.text) for row in odd_docs.collect()]
    found = align_tokenizers(odd_docs, *PATHS, frequent_pairs=frequent)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                             "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(libraries, rows), key=repr)


def test_empty_table(odd_docs):
    assert align_tokenizers(odd_docs.where("doc_id > 99"), *PATHS).count() == 0
    assert align_tokenizers(odd_docs.where("doc_id < 3"), *PATHS).where("n_a = 0").count() == 2
