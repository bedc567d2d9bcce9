"""Language identification by cross-parsing against text of each language.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample text. Text of the same language needs few long phrases, other
text many short ones. The count is normalised by the sample's length; the
language with the fewest phrases wins.

The sample of a language is indexed by a suffix automaton, whose transitions are
one array. Texts are parsed in segments of ``SEGMENT`` characters, all segments
of a batch at once, so a very long text takes no longer per character than others.
Case is ignored and everything that is no letter counts as one space.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SEGMENT = 256
ALPHABET = 64  # 0: no character, 1: space, 2: letters outside the samples, then the samples' letters
DIGITS = 30  # with more letters than codes, the rarer ones are spelled with this many of the codes
_GROUP = 2_000_000  # characters parsed at once


def sample_texts(labelled: DataFrame, *, texts: int = 40, longest: int = 5000, text_col: str = "text",
                 lang_col: str = "lang") -> dict[str, str]:
    """Sample text per language: about ``texts`` different labelled texts, all of them whole.

    Only texts of up to ``longest`` characters are chosen (a language without any gives
    its shortest). The two numbers bound what is read to the driver, whatever the size of
    the table. Rows without text or label are ignored; copies count once.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    # A text and its copies have one place. A few numbers per language reach the driver, so no text is moved to be chosen.
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    short = F.col("n") <= longest
    places = rows.select("lang", F.xxhash64("text").alias("hash"), place.alias("place"),
                         F.char_length("text").alias("n")).distinct()
    found = places.groupBy("lang").agg(F.count_if(short).alias("n"), F.min(F.when(short, F.col("place"))).alias("first"),
                                       F.min_by("hash", F.struct("n", "place")).alias("shortest")).collect()
    if not found:
        return {}
    # Up to the first place at least, so that every language has a text.
    ends = F.create_map(*[F.lit(x) for r in found for x in (r.lang, max(texts / r.n, r.first) if r.n else -1.0)])
    only = [r.shortest for r in found if not r.n]
    chosen = (((F.char_length("text") <= longest) & (F.col("place") <= F.element_at(ends, F.col("lang"))))
              | F.xxhash64("text").isin(only))
    some = rows.withColumn("place", place).filter(chosen).distinct()
    out: dict[str, list[str]] = {}
    for row in some.orderBy("lang", "place", "text").collect():
        out.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(parts) for lang, parts in out.items()}


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: 2 for letters, 1 for all else."""
    return np.array([1 + chr(c).isalpha() for c in range(0x110000)], dtype=np.uint8)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _classes(points: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Character classes with runs of non-letters as one space."""
    codes = table[points]
    return codes[np.concatenate([[True], (codes[1:] != 1) | (codes[:-1] != 1)])] if len(codes) else codes


def automaton(codes: list[int]) -> np.ndarray:
    """Transitions [state, character] of the suffix automaton; state 0 stands for none, 1 for the start."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        p, last = last, new
        while p and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
    out = np.zeros((len(moves), ALPHABET), dtype=np.int32)
    for state, to in enumerate(moves):
        for c, target in to.items():
            out[state, c] = target
    return out


def _spellings(n_letters: int) -> np.ndarray:
    """Codes of a space, an unknown letter and ``n_letters`` letters, padded with 0.

    Letters have one code each as long as the codes suffice. Otherwise the rarer ones
    are spelled with several, like digits, so that no two letters share a spelling.
    """
    single = n_letters if n_letters <= ALPHABET - 3 else ALPHABET - 3 - DIGITS
    width = 1
    while DIGITS ** width < n_letters - single:
        width += 1
    out = np.zeros((3 + n_letters, width), dtype=np.uint8)
    out[:3 + single, 0] = np.arange(3 + single)
    rare = np.arange(n_letters - single)
    for i in range(width if len(rare) else 0):
        out[3 + single:, i] = ALPHABET - DIGITS + rare // DIGITS ** i % DIGITS
    return out


class Identifier:
    """Languages of texts, learned from one sample text per language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        found = Counter(c for _, text in samples for c in text.lower() if c.isalpha())
        letters = [c for c, _ in sorted(found.items(), key=lambda x: (-x[1], x[0]))]
        self._table = _letters().astype(np.int32)
        self._table[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
        self._spelling = _spellings(len(letters))
        self.languages = [lang for lang, _ in samples]
        coded = [self._coded(text).tolist() for _, text in samples]
        self._moves = [automaton(c).reshape(-1) for c in coded]
        self._scale = np.log2([len(c) + 2 for c in coded])

    def _coded(self, text: str) -> np.ndarray:
        codes = self._spelling[_classes(_points(text), self._table)].reshape(-1)
        return codes if self._spelling.shape[1] == 1 else codes[codes > 0]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1, how far ahead of the next one) of each text."""
        langs, scores, group, held = [], [], [], 0
        for i, text in enumerate(texts):
            group.append(text or "")
            held += len(group[-1])
            if held >= _GROUP or i == len(texts) - 1:
                for lang, score in self._predict(group):
                    langs.append(lang)
                    scores.append(score)
                group, held = [], 0
        return langs, scores

    def _predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        coded = [self._coded(t) for t in texts]
        spans = [-(-len(c) // SEGMENT) for c in coded]
        grid = np.zeros((sum(spans), SEGMENT), dtype=np.uint8)
        flat, at = grid.reshape(-1), 0
        for c, n in zip(coded, spans):
            flat[at:at + len(c)] = c
            at += n * SEGMENT
        steps = np.ascontiguousarray(grid.T)
        owner = np.repeat(np.arange(len(texts)), spans)
        costs = np.stack([np.bincount(owner, self._phrases(steps, m), minlength=len(texts)) * s
                          for m, s in zip(self._moves, self._scale)] or [np.zeros(len(texts))])
        for c, cost in zip(coded, costs.T):
            if not self.languages or not (c > 1).any():
                yield "und", 0.0
            else:
                best = int(cost.argmin())
                rest = min((x for i, x in enumerate(cost) if i != best), default=0)
                yield self.languages[best], float(1 - cost[best] / rest) if rest else 1.0

    @staticmethod
    def _phrases(steps: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Phrases that each column of characters needs; character 0 ends a column."""
        state = np.ones(steps.shape[1], dtype=np.int64)
        phrases = np.zeros(steps.shape[1])
        for chars in steps:
            before, state = state, moves[state * ALPHABET + chars]
            broken = np.flatnonzero(state == 0)
            # The next phrase begins with the character that ended this one; if the
            # sample lacks it, it is a phrase of its own.
            start = np.maximum(moves[ALPHABET + chars[broken]], 1)
            phrases[broken] += (before[broken] > 1).astype(int) + ((start == 1) & (chars[broken] > 0))
            state[broken] = start
        return phrases + (state > 1)


@functools.lru_cache(maxsize=2)
def _identifier(samples: tuple[tuple[str, str], ...]) -> Identifier:
    return Identifier(samples)


def identify(docs: DataFrame, samples: dict[str, str], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language and score of every document; ``und`` for a null text or one without letters.

    ``samples`` maps each language to its sample text. The automata are built in
    the tasks, once per Python worker. Without samples everything is ``und``.
    """
    learned = tuple(sorted(samples.items()))

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        langs, scores = _identifier(learned).predict(texts.tolist())
        return pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float)})

    found = docs.select(docs[id_col].alias("doc_id"), of(docs[text_col]).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
