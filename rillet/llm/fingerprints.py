"""SimHash fingerprints of texts: 64 majority votes over hashed word shingles."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
_CHUNK = 1 << 16  # shingles voted on at once, so that a long text needs little memory


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit fingerprint; a text without words (or null) has fingerprint 0.

    Only A-Z are lower-cased. Repeated shingles vote each time; a text with
    fewer words than a shingle votes once, as a whole.
    """
    words = _WORDS.findall((text or "").encode("utf-8").translate(_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    flat = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = (ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]).tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for lo in range(0, n, _CHUNK):
        hashes = np.array([digest(flat[s:e], SEED) for s, e in
                           zip(starts[lo:lo + _CHUNK], ends[lo:lo + _CHUNK])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a (signed) long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return of(text)
