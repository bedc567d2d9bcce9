"""Byte-level BPE ids of whole texts, with the tokenizer carried inside the tasks.

The tokenizer never merges over the place before a space that follows a
non-space character, so a text's ids are the ids of the words between such
places. Most words were met before: their ids come from a table that each
Python worker keeps, and only new words go through the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np

_CUT = re.compile(r"(?<=\S)(?= )")
_LONG = 1 << 20  # characters of a text that are split into words at once
_KEEP = 1_000_000  # words whose ids a worker remembers, in about 200 MB
_ENDS = ".,"  # after letters, these are tokens of their own


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, to be shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[str, bytes] = {}  # ids of a space and the word, or of a line break and the word
        vocabulary = self._tokenizer.get_vocab()
        self._ends = dict(zip(_ENDS, self._direct(list(_ENDS)), strict=True))
        self._opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null and empty texts have none."""
        return np.frombuffer(b"".join(map(self._encode, _pieces(text or ""))), dtype="<u4")

    def _encode(self, text: str) -> bytes:
        first, *words = text.replace("\n", " \n").split(" ")
        new = set(words).difference(self._known)
        if len(self._known) + len(new) > _KEEP:
            self._known.clear()
            new = set(words)
        whole, ended, other = set(), [], []
        for w in new:
            if w.isalpha():
                whole.add(w)
            elif w[:-1].isalpha() and w[-1] in _ENDS:
                ended.append(w)
                if w[:-1] not in self._known:
                    whole.add(w[:-1])
            else:
                other.append(w)
        if first[-1:].isspace() or any(not w or w[-1].isspace() for w in other):
            return self._direct([text])[0]  # spaces in a row belong together
        self._learn(list(whole))
        self._known.update((w, self._known[w[:-1]] + self._ends[w[-1]]) for w in ended)
        *ids, start = self._direct([*[w if w[0] == "\n" else " " + w for w in other], first])
        self._known.update(zip(other, ids, strict=True))
        return start + b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """In one text of new words, each begins at the only token that opens with a space."""
        ids, = self._direct(["".join([" " + w for w in words])])
        at = (4 * np.flatnonzero(self._opens[np.frombuffer(ids, dtype="<u4")])).tolist() + [4 * len(ids)]
        self._known.update((w, ids[a:b]) for w, a, b in zip(words, at[:-1], at[1:], strict=True))

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > _LONG:
        cut = _CUT.search(text, at + _LONG)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    if at < len(text):
        yield text[at:]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per tokenizer and Python worker."""
    return Encoder(tokenizer_json)
