"""Whole-text encoding by the tokenizers library, word by word and cached.

A text that holds one of the tokenizer's added tokens is given to the library
as a whole, which treats those strings as it does by default.
"""

from __future__ import annotations

import re

from tokenizers import Tokenizer

from tempora.llm.pretokens import PretokenEncoder, WordCache, mapped, packed
from tempora.llm.worker import kept

# Python takes these for white space, the library does not.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class LibraryEncoder:
    """Callable from text to packed ids (or to a count), equal to the library's encoding."""

    def __init__(self, definition: bytes, counts: bool = False, known: dict | None = None):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.make = len if counts else packed
        # Words are kept here; the model's own cache would only slow it down.
        self.model = self.tokenizer.model
        self.model._resize_cache(0)
        lowers = self.tokenizer.normalizer is not None
        self.split = self._words if lowers else PretokenEncoder(self._pretoken, known)
        self.words = WordCache(self._word, self._whole, "", known)

    def __call__(self, text: str):
        if any(token in text for token in self.added) or _SEPARATORS.search(text):
            return self._whole(text)
        return self.split(text)

    def _whole(self, text: str):
        return self.make(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pretoken(self, pretoken: str):
        return self.make([t.id for t in self.model.tokenize(mapped(pretoken))])

    def _word(self, word: str):
        lowered = word.lower()
        return self.make([t.id for t in self.model.tokenize(lowered if lowered.isascii() else mapped(lowered))])

    def _words(self, text: str):
        """For tokenizers that drop white space: the words in turn."""
        words = self.words
        values = [words[w] for w in text.split()]
        return sum(values) if self.make is len else b"".join(values)


def library_encoder(definition: bytes) -> LibraryEncoder:
    """This worker's encoder, with the words it knows from earlier tasks."""
    return kept(("library encoder", definition), lambda: LibraryEncoder(definition))
