"""Ready queries over a folder with the stored tables ``documents`` and ``conversations``.

Each runs one operator with its production settings over the whole table and
returns one row per document, conversation or piece, with digests and positions
in place of texts, so that results are small and easy to compare.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.llm import (chat, exact_dedup, infilling, language, manifest, mixing, near_dedup, packing, privacy, quality,
                        secrets, token_files, toxicity)
from rillet.llm.spans import count_kind, spans_text
from rillet.llm.tokens import read_tokenizer


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def _tokenizer(folder: str | None = None) -> str:
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id shard files and read them back: place, length and checksum of each."""
    shards = token_files.write_shards(_documents(spark, data_dir), _tokenizer(), end_id=2)
    return token_files.read_shards(shards)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per known form, and the places of all."""
    found = secrets.scan(_documents(spark, data_dir))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in secrets.KINDS[:3]],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near copies."""
    found = near_dedup.near_duplicates(_documents(spark, data_dir), distance=4, shingle_words=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format chat turns (conv_id, turn, role, text), read them back and digest each conversation."""
    formatted = chat.format_turns(turns, chat.text_part(turns["text"]))
    return chat.conversation_digests(chat.read_turns(formatted))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.duplicate_report(_documents(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    docs = _documents(spark, data_dir)
    rows = docs.select("doc_id", quality.ledger(docs["text"]).alias("l"))
    return rows.select("doc_id", "l.n_words", "l.word_chars", "l.n_symbols", "l.n_dup_lines", "l.n_repeat_words",
                       (~quality.passes(F.col("l.failed"), "base")).alias("base_failed"),
                       quality.passes(F.col("l.failed"), "v1").alias("kept"), F.col("l.failed").alias("failed_rules"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    docs = _documents(spark, data_dir)
    mixed = mixing.mix(docs, mixing.cycled_weights(docs), total_share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per known form, and all places with disclosing words."""
    found = privacy.find(_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in privacy.KINDS[:4]],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack(_documents(spark, data_dir), _tokenizer(), end_id=0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of them."""
    docs = _documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    samples = language.sample_texts(docs.filter(~held_out))
    return language.identify(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")

    def held_out(key: Column) -> Column:
        return F.crc32(key.cast("string")) % 5 == 0

    model = toxicity.fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against texts of which a fifth lost their capital letters."""
    docs = _documents(spark, data_dir)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))

    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    proofs = manifest.prove(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(found).alias("found")))
    way = F.col("place"), F.col("path")
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(*way).alias("proof_sha256"),
                          manifest.fold(F.col("found"), *way).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in the middle, and rebuilt: cuts, form and digests."""
    docs = _documents(spark, data_dir)
    cut = docs.select("doc_id", "text", infilling.plan(F.col("doc_id"), F.col("text")).alias("cut"))
    out = cut.select("doc_id", "cut", infilling.rearrange(F.col("text"), F.col("cut")).alias("output"))
    moved = F.col("cut.form") != "plain"
    return out.select("doc_id", "cut.n", "cut.form", F.when(moved, F.col("cut.low")).alias("prefix_chars"),
                      F.when(moved, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(infilling.restore(F.col("output"), F.col("cut.form")), 256).alias("restored_sha256"))
