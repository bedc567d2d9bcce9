"""The corpus pipeline from documents to packed sequences."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_follow_each_other(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() < before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.filter("length <= 0 or offset + length > 1024").isEmpty() and packed.count() > 0


def test_mixed_and_packed_rows_of_a_table_with_odd_columns(spark):
    # Made-up documents: some without an id, and columns named like those the stages use themselves.
    rows = [(i if i % 3 else None, f"text number {i} " * (20 + i), "ab"[i % 2], i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    docs = docs.withColumn("col", F.lit(1)).withColumn("mixed_id", F.lit(2)).withColumn("key", F.lit(3))
    mixed = corpus_pipeline.mixed_documents(spark, docs, "").checkpoint()
    assert mixed.columns == docs.columns
    texts = [r.text for r in mixed.collect()]
    assert set(texts) <= {r[1] for r in rows} and len(texts) <= 2 * len(rows)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(f.read())
    sequences = {}
    for r in corpus_pipeline.packed_documents(spark, mixed, "").orderBy("sequence_id", "offset").collect():
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert max(map(len, sequences.values())) <= 1024
    ids = sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in texts)
    assert sum(map(len, sequences.values())) == ids
    pieces = corpus_pipeline.packed_documents(spark, docs.where("doc_id = 1"), "").orderBy("start").collect()
    got = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
    assert got == [*tokenizer.encode(rows[1][1], add_special_tokens=False).ids, 0]
