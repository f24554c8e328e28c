"""Token ids of whole texts with the ``tokenizers`` library, word by word.

Vocabularies that drop white space treat every word on its own, so a text's
ids are its words' ids in a row. Words come back often: their ids are kept, and
the library sees each new word once per worker instead of once per occurrence.
"""

from __future__ import annotations

import os
from array import array
from functools import cache

from tokenizers import Tokenizer

# Characters that Python's str.split() takes for white space and tokenizers do not.
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words_of(text: str, marker: str) -> list[str]:
    """The words of ``text`` for a vocabulary that drops white space and writes small
    letters. ``marker`` is the first character of its special tokens, which may
    hold small letters and nothing else in their place."""
    if any(c in text for c in SPLIT_ONLY):
        return [text]
    if text.isascii() and marker not in text:
        text = text.lower()
    return text.split()


class WordMemory(dict):
    """What ``spell(word)`` gives for each word, kept for at most ``2 * limit`` words.

    When ``limit`` new words have been added, words not used since the last
    such time are forgotten, which bounds the memory of a worker that sees an
    endless vocabulary. Values must add up: value(ab) = value(a) + value(b)
    for a word and the comma or full stop after it.
    """

    def __init__(self, spell, limit: int = 400_000):
        super().__init__()
        self.spell, self.limit, self.older = spell, limit, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            if len(word) > 1 and word[-1] in ".," and word[-2].lower().isalnum():
                value = self[word[:-1]] + self[word[-1]]
            else:
                value = self.spell(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself
    where it is printable, else the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    PROBE = "Straße der Lärchen"

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.letters = byte_letters()
        # Texts go to the library whole unless the vocabulary treats each word
        # on its own and small and capital letters alike.
        words = [self._word(w) for w in self.PROBE.split()]
        self.by_word = b"".join(words) == self._ids(self.PROBE)
        self.words = WordMemory(self._word)

    def _ids(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word; a word of Latin letters needs only the library's merges."""
        if word.isalpha() and max(word) < "\u0250" and "İ" not in word:
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters)
            return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
        return self._ids(word)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null or empty text."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids(text)
        return b"".join(map(self.words.__getitem__, words_of(text, "<")))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker and vocabulary file."""
    return TextEncoder(path)
