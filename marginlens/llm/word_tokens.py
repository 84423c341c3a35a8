"""Token ids of whole texts from a tokenizer file, with words encoded once and remembered.

Texts repeat most of their words.  Where a tokenizer never lets a token cross
white space, the ids of a text are those of its words one after the other, so a
task encodes each word it has not met yet and looks up the others.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

# Words remembered in one Python worker; about 250 bytes each.
MEMORY_WORDS = 300_000

# Unicode white space; str.split() also splits at the separators 1C-1F, which tokenizers keep.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_KEPT = re.compile("[\x1c-\x1f]")
# A full stop or comma that does not follow a plain letter or figure.
_LOOSE_STOP = re.compile("[.,](?<![0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff][.,])")
# Stands between words that are encoded in one go.
_MARK = "\x01"
_PROBES = ("a b", "A  bc.\n\n d", " x\ty ", "\xe9 \u0301e", "1 2 's t, u.", "3.14 a.b", "1,000, 2", "", " ")

_encoders: dict[str, WordEncoder] = {}


def split_words(text: str) -> list[str]:
    """The parts of a text that never share a token: those between white space, and stops behind words."""
    if not _LOOSE_STOP.search(text):
        text = text.replace(".", " .").replace(",", " ,")
    return [w for w in _SPACE.split(text) if w] if _KEPT.search(text) else text.split()


class WordEncoder:
    """Encodes texts without special tokens; ``dtype`` is the little-endian type that holds any id."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.mark = self._ids(_MARK)
        self.by_word = len(self.mark) == 1 and all(
            self._ids(t).tobytes() == b"".join(self._ids(w).tobytes() for w in split_words(t)) for t in _PROBES
        )

    def _ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype=self.dtype)

    def _learn(self, words: list[str]) -> None:
        """Remember new words, encoded in one go with a mark between."""
        ids = self._ids(f" {_MARK} ".join(words))
        ends = np.flatnonzero(ids == self.mark[0])
        if len(ends) != len(words) - 1:  # a word holds the mark
            self.known.update((w, self._ids(w).tobytes()) for w in words)
            return
        size, data, start = self.dtype.itemsize, ids.tobytes(), 0
        for word, end in zip(words, [*ends.tolist(), len(ids)]):
            self.known[word] = data[start * size : end * size]
            start = end + 1

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as bytes of ``dtype``; a null text has none."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids(text).tobytes()
        if len(self.known) > MEMORY_WORDS:
            self.known.clear()
        words = split_words(text)
        new = list(set(words).difference(self.known))
        for n in range(0, len(new), 256):
            self._learn(new[n : n + 256])
        return b"".join(map(self.known.__getitem__, words))


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the following tasks of this Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
