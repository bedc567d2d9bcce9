"""Queries over the operators' shift notes topic (``text_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import STAMP_FORMAT, decode_utf8, split_tokens
from rillet.functions.time import floor_time
from rillet.operators import ordered, words
from rillet.plans.tables import load
from rillet.sources.records import dedup_records

WORDS_TOPIC = "ops.words"
UPPER_TOPIC = "ops.shift-notes-upper"
UPPER_CHAIN = ["CAST(value AS STRING) AS line", "upper(line) AS value"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.record_values(load(spark, data_dir, "text_records"))


def record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note's text with its partition and offset."""
    return _lines(spark, data_dir).select("partition", "offset", "value")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every note split into tokens at single spaces, with token positions."""
    return words.split_words(_lines(spark, data_dir), keep=["partition", "offset"]) \
        .select("partition", "offset", F.col("pos").cast("int"), "word")


def words_view_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each 4-second batch, as selected from the per-batch view ``words``."""
    lines = _lines(spark, data_dir).select(floor_time("timestamp", 4).alias("batch_start"), "value")
    return words.split_words(lines, keep=["batch_start"], with_pos=False)


def word_count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each 2-second batch; counts restart every batch."""
    lines = _lines(spark, data_dir).select(floor_time("timestamp", 2).alias("batch_start"), "value")
    toks = words.split_words(lines, keep=["batch_start"], with_pos=False)
    return words.word_counts(toks, ["batch_start"])


def word_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the whole stream."""
    toks = words.split_words(_lines(spark, data_dir).select("value"), keep=[], with_pos=False)
    return words.word_counts(toks)


def word_top_k_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used words of each hour."""
    lines = _lines(spark, data_dir).select(floor_time("timestamp", 3600).alias("hour"), "value")
    counts = words.word_counts(words.split_words(lines, keep=["hour"], with_pos=False), ["hour"])
    return (words.top_words(counts, ["hour"], 10)
            .select("hour", F.col("rank").cast("int"), "word", "count"))


def word_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty tokens and estimated distinct words per 10-minute window."""
    lines = _lines(spark, data_dir).select(floor_time("timestamp", 600).alias("window_start"),
                                           "value")
    # explode_outer keeps lines without tokens, so their window still reports.
    toks = lines.select("window_start", F.explode_outer(split_tokens("value")).alias("word"))
    word = F.when(F.col("word") != "", F.col("word"))
    return (toks.groupBy("window_start")
            .agg(F.count(word).alias("tokens"),
                 F.approx_count_distinct(word, 0.01).alias("distinct_words")))


def split_stamp_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token as a keyless message stamped with its 4-second batch time."""
    lines = _lines(spark, data_dir).select(floor_time("timestamp", 4).alias("batch_start"), "value")
    toks = words.split_words(lines, keep=["batch_start"], with_pos=False)
    return publish_stamped(toks, WORDS_TOPIC)


def publish_stamped(toks: DataFrame, topic: str) -> DataFrame:
    return toks.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       F.concat("word", F.lit(" @ "),
                                F.date_format("batch_start", STAMP_FORMAT)).alias("value"))


def stamp_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note with " @ " and its arrival time appended; null notes stay null."""
    recs = dedup_records(load(spark, data_dir, "text_records"))
    return (recs.select("partition", "offset", decode_utf8("value").alias("value"), "timestamp")
            .select("partition", "offset",
                    F.concat("value", F.lit(" @ "),
                             F.date_format("timestamp", STAMP_FORMAT)).alias("stamped")))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 records of each 4-second batch, for a look at the stream."""
    recs = dedup_records(load(spark, data_dir, "text_records"))
    rows = recs.select(floor_time("timestamp", 4).alias("batch_start"), "partition", "offset",
                       decode_utf8("value").alias("value"))
    return (ordered.top_k_per_group(rows, ["batch_start"],
                                    [F.col("partition"), F.col("offset")], 20,
                                    salt_on=["partition", "offset"])
            .select("batch_start", "partition", "offset", "value"))


def expr_chain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes upper-cased through the expression chain, addressed to the output topic."""
    recs = dedup_records(load(spark, data_dir, "text_records"))
    out = words.expr_chain(recs, UPPER_CHAIN)
    return out.select(F.lit(UPPER_TOPIC).alias("topic"), "value")
