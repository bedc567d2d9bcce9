"""Rearranged texts, held against plain slicing, and the exact way back."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import infilling


def rearranged(key, text):
    """(length, form, prefix length, middle length, output) by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in infilling.MARKS) or h[2] % 100 >= 90:
        return len(text), "plain", low, high, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    """Made-up texts, many with pieces of marks."""
    rng = random.Random(1)
    return [None, "", "a", "<", "<P", "P>", "x<M>y", "é語😀" * 50, "long " * 20_000,
            *["".join(rng.choices("ab é語😀<>PSM\n", k=rng.randint(0, 300))) for _ in range(300)]]


def test_rearranged_and_restored(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, form int").repartition(3)
    cut = infilling.plan(F.col("doc_id"), F.col("text"))
    rows = docs.select("doc_id", F.col("form").alias("i"), "text", cut.alias("cut")).select(
        "*", infilling.rearrange(F.col("text"), F.col("cut")).alias("output")).select(
        "*", infilling.restore(F.col("output"), F.col("cut.form")).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.cut.n, r.cut.form, r.cut.low, r.cut.high, r.output) == rearranged(r.doc_id, texts[r.i])
        assert r.back == (texts[r.i] or "")
    assert {r.cut.form for r in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("block", [1, 7, 64])
def test_blocks_join_without_a_seam(monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK", block)
    texts = [t for t in _texts() if t is None or len(t) < 1000]
    want = [rearranged(i, t) for i, t in enumerate(texts)]
    n, forms, low, high, outputs = (np.array(x) for x in zip(*want))
    got = infilling.scatter(pa.array(texts), n, low, high, forms)
    assert got.to_pylist() == outputs.tolist()
    assert infilling.gather(got, forms).to_pylist() == [t or "" for t in texts]


def test_no_texts():
    none = np.array([], dtype=np.int64)
    assert len(infilling.scatter(pa.array([], pa.string()), none, none, none, none.astype(str))) == 0
