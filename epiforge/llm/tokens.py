"""Fast token ids of a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte-level vocabularies write these bytes as themselves, the others as characters from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
CACHED_WORDS = 600_000
# A blank of any length is one piece, but the last character of one before a word goes with the word.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class _LongBlank(Exception):
    """A blank that is not a single space before a word: pieces at spaces would be split differently."""


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words.

    A single space always starts a new piece in byte-level BPE, so a text's ids are
    those of its space-separated words in turn. Texts with longer blanks are
    encoded whole. Names of added tokens such as ``<|endoftext|>`` get their single id, or with ``plain`` are ordinary
    text, for uses in which that id must mark nothing but the ends of documents.
    """

    def __init__(self, vocabulary: str, plain: bool = False):
        hidden = (b for b in range(256) if b not in PRINTED)
        byte_of = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(vocabulary)
        special = {token["id"] for token in model["added_tokens"]}
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in model["model"]["vocab"].items() if i not in special}
        self.size = 1 + max(*self.tokens, *special)
        ranks = {token: i for i, token in self.tokens.items()}
        self._encode, self._encode_piece = (tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                                            for name, split in (("words", SPLIT), ("piece", r"[\s\S]+")))
        self._marks = {mark: self._ids(mark) for mark in ",."}
        self._added = {} if plain else {token["content"]: array("I", [token["id"]]).tobytes() for token in model["added_tokens"]}
        self._names = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")

    def _ids(self, text: str) -> bytes:
        ids, start = array("I"), 0
        for blank in LONG_BLANK.finditer(text) if len(text) >= 1000 else ():  # the splitting pattern would overflow its stack on these
            end = blank.end() - (blank.end() < len(text))
            ids.extend(self._encode(text[start : blank.start()]))
            ids.extend(self._encode_piece(text[blank.start() : end]))
            start = end
        ids.extend(self._encode(text[start:]))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise _LongBlank
        if word[-1] in self._marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self._marks[word[-1]]
        else:
            ids = self._ids(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for null and empty texts."""
        if not text:
            return b""
        if any(name in text for name in self._added):
            return b"".join(self._added.get(part) or self._encode_words(part) for part in self._names.split(text) if part)
        return self._encode_words(text)

    def _encode_words(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except _LongBlank:
            return self._ids(text)


@lru_cache(maxsize=2)
def encoder(vocabulary: str, plain: bool = False) -> Encoder:
    """One encoder for each worker process, vocabulary (the JSON file's text) and treatment of added tokens."""
    return Encoder(vocabulary, plain)


def read_vocabulary(path: str) -> str:
    """Text of the JSON file; tasks get the text, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
