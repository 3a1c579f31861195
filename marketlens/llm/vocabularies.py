"""Exact, cached encoding of whole texts with public tokenizer files.

Byte-level vocabularies split a text by a pattern before merging, and the
pattern always starts a new match at a space that a non-space follows.  A text
may therefore be cut there, and words met before need no second encoding.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable


#: Split pattern of the byte-level rank files, as their distributor publishes it.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

#: Words remembered by one Python worker, at about 200 bytes each.
CACHE_WORDS = 1_200_000

_SPACE_BEFORE_SPACE = re.compile(r" (?=\s|\Z)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_at_words(text: str) -> list[str]:
    """Parts of ``text`` between the spaces that precede a non-space.

    All parts but the first have lost the space before them.
    """
    if _SPACE_BEFORE_SPACE.search(text):
        return _SPACE_BEFORE_WORD.split(text)
    return text.split(" ")


class WordCache(dict):
    """Encodes texts word by word, each new word once.

    ``encode_word`` turns a string into little-endian unsigned 32-bit ids.  The
    cache is emptied before a text when it holds ``max_words``, so memory stays
    bounded on any corpus.
    """

    def __init__(self, encode_word: Callable[[str], bytes], max_words: int = CACHE_WORDS):
        super().__init__()
        self._encode_word = encode_word
        self._max_words = max_words

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode_word(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) >= self._max_words:
            self.clear()
        first, *words = cut_at_words(text)
        return self._encode_word(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=1)
def loaded(load: Callable, path: str):
    """``load(path)``, kept until the process loads another vocabulary, so one cache is alive."""
    return load(path)


def library_encoder(path: str) -> WordCache:
    """Encoder of a ``tokenizers`` file, without special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(word: str) -> bytes:
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    merge, marks = tokenizer.model.tokenize, {mark: encode(mark) for mark in ",."}

    def encode_word(word: str) -> bytes:
        # The split pattern leaves a space with ASCII letters whole and a mark after them apart,
        # and byte-level files spell that space with a dotted G, so the merges can start at once.
        mark = marks.get(word[-1:], b"")
        letters = word[1:-1] if mark else word[1:]
        if letters.isascii() and letters.isalpha() and word[0] == " ":
            merged = merge("\u0120" + letters)
            return array("I", [token.id for token in merged]).tobytes() + mark
        return encode(word)

    return WordCache(encode_word)
