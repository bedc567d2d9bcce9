"""Queries over the scanner readings topic (``json_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.operators import ordered, scanner
from rillet.plans.tables import load
from rillet.sources.records import dedup_records


def _msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanner.messages(load(spark, data_dir, "json_records"))


def json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanner messages as a typed table (non-object messages are set aside)."""
    return scanner.typed_readings(_msgs(spark, data_dir))


def json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanner records whose value is no JSON object, with the reason."""
    return (_msgs(spark, data_dir).where(~F.col("is_object"))
            .select("partition", "offset", scanner.reject_reason().alias("reason"),
                    F.col("text").alias("raw")))


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per top-level field and JSON kind."""
    return scanner.field_profile(_msgs(spark, data_dir))


def json_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schema covering every field path of the messages."""
    recs = dedup_records(load(spark, data_dir, "json_records"))
    lines = recs.select(scanner.decode_utf8("value").alias("value"))
    msgs = scanner.lines_as_messages(lines)
    return scanner.infer_schema(msgs, max(scanner.nesting_depth(msgs), 1))


def json_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric reading count, skipped messages, min, max and mean per scanner."""
    t = scanner.typed_readings(_msgs(spark, data_dir))
    return (t.groupBy("device")
            .agg(F.count("reading").alias("readings"),
                 F.count(F.when(F.col("reading").isNull(), 1)).alias("skipped"),
                 F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"),
                 F.avg("reading").alias("avg_reading")))


def json_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of numeric readings per warehouse."""
    t = scanner.typed_readings(_msgs(spark, data_dir))
    q = ordered.approx_quantile_row("reading", [0.5, 0.95])
    return (t.where(F.col("reading").isNotNull() & F.col("loc_wh").isNotNull())
            .groupBy(F.col("loc_wh").alias("warehouse"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("warehouse", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def json_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages carrying each tag, per warehouse."""
    t = scanner.typed_readings(_msgs(spark, data_dir))
    return (t.select(F.col("loc_wh").alias("warehouse"),
                     F.explode(F.array_distinct("tags")).alias("tag"))
            .where(F.col("tag").isNotNull())
            .groupBy("warehouse", "tag").agg(F.count(F.lit(1)).alias("messages")))


def json_seq_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing sequence numbers per scanner."""
    msgs = _msgs(spark, data_dir).where("is_object")
    seq = F.col("m.seq")
    seqs = (msgs.where(J.variant_kind(seq) == "integer")
            .select(F.try_variant_get("m.device", "$", "string").alias("device"),
                    F.try_variant_get(seq, "$", "bigint").alias("seq"))
            .where(F.col("seq").isNotNull()))
    return ordered.missing_runs(seqs, ["device"], "seq")


def json_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose own time lies more than five minutes before their arrival."""
    t = scanner.typed_readings(_msgs(spark, data_dir), keep=["timestamp"]) \
        .withColumnRenamed("timestamp", "arrived")
    late = F.col("arrived") > F.col("at") + F.expr("INTERVAL 5 MINUTES")
    return (t.where(F.col("at").isNotNull() & late)
            .select("partition", "offset", "device", "at", "arrived",
                    F.floor((F.unix_micros("arrived") - F.unix_micros("at")) / 1_000_000)
                    .cast("bigint").alias("delay_s")))


def json_table_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanner messages as a table whose columns are the inferred union of their fields."""
    recs = load(spark, data_dir, "json_records")
    lines = dedup_records(recs).select("partition", "offset",
                                       scanner.decode_utf8("value").alias("value"))
    return scanner.json_table(lines, keep=["partition", "offset"])
