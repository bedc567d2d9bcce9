"""Toxicity scores: accuracy on held-out documents, made-up phrases and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import queries, toxicity


@pytest.fixture(scope="module")
def made_up():
    """Invented prose; toxic rows (a third) hold some of six invented insults."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "ren", "sut", "vo", "ban", "el", "thir", "o", "ga", "pe"]
    insults = ["grumblefink", "snottwit", "drabclod", "muckbrain", "slugwort", "foulnose"]

    def text(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(60, 200))]
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    return [(i, text(i % 3 == 0), int(i % 3 == 0), "x") for i in range(900)]


def test_common_phrases_are_learned(spark, made_up):
    rows = spark.createDataFrame(made_up, "doc_id long, text string, toxic int, id string")
    docs, labels = rows.drop("toxic"), rows.select("doc_id", "toxic").where("doc_id < 600")
    model = toxicity.fit(docs, labels)
    tests = docs.where("doc_id >= 600").select("doc_id", toxicity.score(F.col("text"), model).alias("score")).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in tests]
    assert sum(right) / len(right) > 0.97
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("kalo " * 50_000,), ("é" * 9999,)], "text string")
    scores = [r[0] for r in odd.select(toxicity.score(F.col("text"), model)).collect()]
    assert scores[:2] == [0, 0] and all(0 <= s < 0.5 for s in scores)


def test_one_label_or_none(spark, made_up):
    rows = spark.createDataFrame(made_up[:30], "doc_id long, text string, toxic int, id string")
    for labels in (rows.where("toxic = 1"), rows.limit(0)):
        model = toxicity.fit(rows, labels)
        assert {r[0] for r in rows.select(toxicity.score(F.col("text"), model)).collect()} == {0.0}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    right = {r.toxic: r.share for r in found.groupBy("toxic").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    # About a fifth of the toxic documents there hold none of the phrases.
    assert right[0] > 0.97 and right[1] > 0.75
