"""Word-wise encoding of texts with a cache per Python worker.

The byte-level split pattern starts a new match at every single space between
two non-blank characters, so the text between such spaces can be encoded once
and looked up afterwards. Texts with other white space are split by the full
pattern instead.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator

import regex

# The split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_TAIL = ".,;:!?"
# One match of the split pattern in every Unicode version.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
# Stands before punctuation that follows a word at once; no text has it.
_MARK = "\ud800"
BLOCK_CHARS = 1_000_000
CACHE_WORDS = 300_000
RECENT_WORDS = 100_000
CACHED_CHARS = 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


_TO_CHARACTERS = dict(enumerate(byte_characters()))
_SPACE = _TO_CHARACTERS[0x20]


def mapped(pretoken: str) -> str:
    """A pre-token with each UTF-8 byte replaced by its printable character."""
    if pretoken.isascii() and pretoken[1:].isalpha():
        return _SPACE + pretoken[1:] if pretoken[0] == " " else pretoken
    return pretoken.encode().decode("latin-1").translate(_TO_CHARACTERS)


_PACKERS = [struct.Struct(f"<{n}I").pack for n in range(16)]


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return _PACKERS[len(ids)](*ids) if len(ids) < 16 else struct.pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """Word → value: packed ids, or a count.

    ``one`` gives the value of a word that is a single pre-token, ``whole`` that
    of any other. A word is kept once it comes back within RECENT_WORDS new
    ones, so rare words don't push out frequent ones; a full cache starts anew.
    """

    def __init__(self, one: Callable[[str], object], whole: Callable[[str], object], before: str = "", known: dict | None = None):
        super().__init__(known or {})
        self.one, self.whole, self.before = one, whole, before
        self.recent: dict[str, object] = {}

    def __missing__(self, word: str):
        value = self.recent.pop(word, None)
        if value is not None:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = value
            return value
        if LETTERS.fullmatch(word):
            value = self.one(self.before + word)
        else:
            # A match of letters ends before punctuation.
            stem = word.rstrip(_TAIL)
            if stem != word and LETTERS.fullmatch(stem):
                value = self[stem] + self[_MARK + word[len(stem) :]]
            else:
                value = self.whole(word[1:] if word[:1] == _MARK else self.before + word)
        if len(word) <= CACHED_CHARS:
            if len(self.recent) >= RECENT_WORDS:
                self.recent.clear()
            self.recent[word] = value
        return value


def blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """Cut a long text before single spaces, where a new pre-token starts anyway."""
    start = 0
    while len(text) - start > size:
        cut = _SINGLE_SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PretokenEncoder:
    """Encodes whole texts from values of single pre-tokens.

    ``encode`` gives the value of one match of the split pattern: packed ids
    (bytes) or a count. ``known`` may hold values of frequent words after a space.
    """

    def __init__(self, encode: Callable[[str], object], known: dict | None = None):
        def whole(part: str):
            return self.total([encode(p) for p in _SPLIT.findall(part)])

        self.join = isinstance(encode(""), bytes)
        self.first = WordCache(encode, whole)
        self.spaced = WordCache(encode, whole, " ", known)

    def total(self, values):
        return b"".join(values) if self.join else sum(values)

    def __call__(self, text: str):
        return self.total([self._block(b) for b in blocks(text)])

    def _block(self, block: str):
        body = block[1:] if block[:1] == " " else block
        if " ".join(body.split()) != body.replace("\n", " "):
            return self.total([self.first[p] if p[0] != " " else self.spaced[p[1:]] for p in _SPLIT.findall(block)])
        if not body:
            return self.total([self.first[block]] if block else [])
        values = []
        first, spaced = self.first, self.spaced
        for number, line in enumerate(body.split("\n")):
            words = line.split(" ")
            if number:
                values.append(first["\n"])
            values.append(spaced[words[0]] if not number and body is not block else first[words[0]])
            values += [spaced[w] for w in words[1:]]
        return self.total(values)
