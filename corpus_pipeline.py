"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, and its result is written as Parquet
before the next one starts, so a failed stage can be run again alone.

Null texts count as empty and fail the quality rules. Repeated rows are exact copies:
one stays. Ties go to the smallest id. All columns of the table are kept up to the
packing stage, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.llm import exact_dedup, mixing, near_dedup, packing, quality
from rillet.llm.tokens import read_tokenizer
from rillet.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail a quality rule."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, distance=4, shingle_words=4)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document is known by its id and text, so documents without an id, or with the same
    one, are mixed like others.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "source", "text", F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix(keyed, mixing.cycled_weights(docs), total_share=1.5, most=2.0, id_col="key")
    copies = mixed.filter("copies > 0").groupBy(
        F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    taken = keyed.select("key", "row").join(copies, "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of up to 1024 tokens, token ids included."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, read_tokenizer(path), end_id=0, with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", different_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    out = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage-{i}")
        docs = spark.read.parquet(f"{out}/stage-{i}")
    return docs
