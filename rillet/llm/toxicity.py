"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, on ordinary text and on toxic text. A short
window of a text that needs fewer bytes with the toxic dictionary than with the
ordinary one repeats something that toxic texts have in common. How often windows
save how many bytes is counted for labelled documents of both kinds; from these
counts follow the weight of each saving and the threshold of a document.

The toxic dictionary holds what is toxic in toxic texts: phrases that stand in
different surroundings in many more toxic documents than ordinary ones. Copies and
shared passages repeat their surroundings and count once. It also holds the whole
ordinary dictionary, so that windows of ordinary text compress equally well.

The labelled rows to learn from are a sample of at most ``most`` documents a label
(the smallest hashes of their ids); scores cover every whole text. Texts are compared
in lower case (A to Z). Null and empty texts have no window and score lowest. With
rows of one label only, or none, every text scores 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 24  # bytes; a window goes on to the next space, up to twice this
SAVINGS = range(2, 8)  # bytes saved in a window that count as signs, the last value and above
PHRASES = 200
DICTIONARY = 1 << 15

_WINDOWS = re.compile(rb".{1,%d}[^ ]{0,%d}" % (WINDOW, WINDOW), re.DOTALL)
# Both dictionaries end with these bytes and each window begins with them. Without such
# a match zstandard stores short windows uncompressed, which hides small savings.
_LEAD = bytes(range(128, 192))
_SETTINGS = {"window_log": 17, "hash_log": 17, "chain_log": 17, "search_log": 6, "min_match": 6, "target_length": 0,
             "strategy": zstandard.STRATEGY_BTLAZY2, "write_content_size": False, "write_dict_id": False,
             "write_checksum": False, "format": zstandard.FORMAT_ZSTD1_MAGICLESS}


@dataclass(frozen=True)
class Model:
    """Dictionaries, the weight of each saving and of each window, and the scale of the score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    per_window: float
    scale: np.ndarray


def _windows(text: str | None):
    return (m[0] for m in _WINDOWS.finditer((text or "").encode().lower()))


def _compressor(content: bytes):
    settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
    dictionary = zstandard.ZstdCompressionDict(content + _LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


def savings(texts: pd.Series, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Per text: its number of windows, then how many save 2, 3, ... bytes with the toxic dictionary."""
    plain, other = _compressor(ordinary), _compressor(toxic)
    out = np.zeros((len(texts), 1 + len(SAVINGS)), np.int64)
    for row, text in zip(out, texts):
        for window in _windows(text):
            window = _LEAD + window
            saved = len(plain(window)) - len(other(window))
            row[0] += 1
            if saved >= SAVINGS[0]:
                row[min(saved, SAVINGS[-1]) - SAVINGS[0] + 1] += 1
    return out


def _phrases(sample: DataFrame, limit: int) -> list[str]:
    """Words that toxic documents have in common and others have not, the surest first.

    ``sample`` has id, text and toxic. A word's neighbours tell its places apart: a
    place that several documents share counts for one of them.
    """
    words = F.concat(F.array(F.lit("")), F.split(F.lower("text"), r"[^\p{L}]+"), F.array(F.lit("")))
    places = (sample.select("id", "toxic", words.alias("w"))
              .select("id", "toxic", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - 2), lambda i: F.struct(
                  F.get("w", i).alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("around"))))
                  .alias("p"))
              .where("p.word != ''"))
    owners = places.groupBy("p.word", "p.around", "toxic").agg(F.min("id").alias("id"))
    counts = (owners.groupBy("word").agg(F.countDistinct(F.when(F.col("toxic") == 1, F.col("id"))).alias("t"),
                                         F.countDistinct(F.when(F.col("toxic") == 0, F.col("id"))).alias("o")))
    sizes = sample.agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")).first()
    t, o = F.col("t") + 0.5, F.col("o") + 0.5
    surprise = (F.log(t / (sizes["t"] + 1)) - F.log(o / (sizes["o"] + 1))) / F.sqrt(1 / t + 1 / o)
    best = counts.select("word", surprise.alias("s")).where("s > 4").orderBy(F.desc("s"), "word").limit(limit)
    return [r["word"] for r in best.collect()]


def _trained(samples: list[bytes]) -> bytes:
    """Dictionary content for the samples; the samples themselves where they are too few to train on."""
    if sum(map(len, samples)) > 20 * DICTIONARY:
        return zstandard.train_dictionary(DICTIONARY, samples, k=64, d=8, level=3).as_bytes()
    return b"".join(samples)[-DICTIONARY:]


def fit(docs: DataFrame, labels: DataFrame, most: int = 5000, id_col: str = "doc_id",
        text_col: str = "text") -> Model | None:
    """Learn from the texts of labelled rows: ``labels`` has ``id_col`` and ``toxic`` (1 or 0).

    What reaches the driver is bounded by ``most``: phrases, some windows of ordinary
    text, and one row of counts a document. Without toxic or ordinary rows there is no model.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("id"), "id"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(most).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(most))
    sample = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(
        F.broadcast(chosen), "id").where("text is not null").checkpoint()  # at most 2 * most narrow rows are sent
    if {r["toxic"] for r in sample.select("toxic").distinct().collect()} != {0, 1}:
        return None

    def some_windows(batches):
        for pdf in batches:
            yield pd.DataFrame({"w": [w for text in pdf["text"] for w in list(_windows(text))[::20]]})

    windows = (sample.where("toxic = 0").select("text").mapInPandas(some_windows, "w binary")
               .orderBy(F.xxhash64("w")).limit(40_000).collect())
    ordinary = _trained([bytes(r["w"]) for r in windows])
    toxic = ordinary + b"".join(b" %s " % p.encode() for p in _phrases(sample, PHRASES))

    def counted(batches):
        for pdf in batches:
            found = savings(pdf["text"], ordinary, toxic)
            yield pd.DataFrame({"toxic": pdf["toxic"], "found": list(found)})

    rows = sample.select("toxic", "text").mapInPandas(counted, "toxic int, found array<long>").collect()
    y = np.array([r["toxic"] for r in rows])
    found = np.array([r["found"] for r in rows])
    rate = [(found[y == k, 1:].sum(axis=0) + 1) / max(1, found[y == k, 0].sum()) for k in (0, 1)]
    weights, per_window = np.log(rate[1] / rate[0]), rate[1].sum() - rate[0].sum()
    share = np.array([counts[k] / (y == k).sum() for k in (0, 1)])[y]
    return Model(ordinary, toxic, weights, per_window,
                 _logistic(_features(found, weights, per_window), y, share / share.mean()))


def _features(found: np.ndarray, weights: np.ndarray, per_window: float) -> np.ndarray:
    """Evidence of a text's windows (log-likelihood ratio of rare signs), and its length."""
    evidence = found[:, 1:] @ weights - found[:, 0] * per_window
    return np.stack([np.ones(len(found)), evidence, np.log1p(np.maximum(evidence, 0)), np.log1p(found[:, 0])], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a light ridge, by Newton's method."""
    b, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - ridge @ b
        b = b + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return b


def score(text: Column, model: Model | None) -> Column:
    """Toxicity of a whole text between 0 and 1; 0.5 and above counts as toxic."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        found = savings(texts, model.ordinary, model.toxic)
        logit = _features(found, model.weights, model.per_window) @ model.scale
        return pd.Series(np.where(found[:, 0] == 0, 0.0, 1 / (1 + np.exp(-np.clip(logit, -30, 30)))))

    return scored(text)
