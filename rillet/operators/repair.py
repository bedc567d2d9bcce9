"""Undoing and erasing changes, and drawing small extracts of captured tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.text import decode_utf8
from rillet.operators import cdc, ordered
from rillet.operators.history import ROW, image_digest, image_fields
from rillet.sources.records import RECORD_COLUMNS, RECORD_ID, dedup_records

SLICES = 16  # tasks that one row's changes are spread over


def undo_period(records: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The change that restores each row that commits from ``start`` to before ``end`` altered.

    ``insert`` a row that is gone now, ``delete`` one that was absent before, or ``update``
    to the former ``image``. ``unknown``: the first change ever seen of the row lies in the
    period and is no insert. ``changed_later``: the row also changed after the period.
    """
    rank = F.struct(*cdc.CHANGE_ORDER)
    at = F.timestamp_millis("ts_ms")
    ch = (cdc.keyed_changes(records).where("id is not null").select(
        *ROW, "op", rank.alias("rank"), at.alias("at"), F.when(F.col("op") != "d", F.col("text")).alias("text")))
    within = (F.col("at") >= F.lit(start)) & (F.col("at") < F.lit(end))
    touched = ch.groupBy(*ROW).agg(
        F.min(F.when(within, F.col("rank"))).alias("first_within"), F.min_by("op", "rank").alias("first_op"),
        F.min("rank").alias("first"), F.bool_or(F.col("at") >= F.lit(end)).alias("changed_later"))
    unknown = (F.col("first") == F.col("first_within")) & (F.col("first_op") != "c")
    # Each row meets its changes once per slice of offsets, so that a constantly changing
    # row is spread over tasks, which then send one partial result each. Parsed changes look
    # far smaller to the planner than they are; unless told to merge, it may broadcast them all.
    wanted = (touched.where("first_within is not null")
              .select(*ROW, "first_within", F.struct(unknown.alias("unknown"), "changed_later").alias("row"),
                      F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")))
    before = F.when(F.col("rank") < F.col("first_within"), F.col("rank"))
    texts = (ch.withColumn("slice", F.pmod("rank.offset", F.lit(SLICES)).cast("int"))
             .join(wanted.hint("merge"), [*ROW, "slice"])
             .groupBy(*ROW).agg(F.first("row").alias("row"), F.max_by("text", before).alias("former"),
                                F.max_by("text", "rank").alias("now")))
    # Only these two images of a row are compared; exploding the pair computes each digest once.
    digests = F.struct(*[image_digest(image_fields("after", c)).alias(c) for c in ("former", "now")])
    pairs = texts.select(*ROW, "row.*", F.col("former").alias("text"), F.explode(F.array(digests)).alias("digest"))
    action = (F.when(F.col("unknown"), "unknown")
              .when(F.col("digest.former").isNull() & F.col("digest.now").isNotNull(), "delete")
              .when(F.col("digest.former").isNotNull() & F.col("digest.now").isNull(), "insert")
              .when(F.col("digest.former") != F.col("digest.now"), "update"))
    image = F.from_json("text", "payload struct<after: variant>", J.STRICT)["payload"]["after"]
    return (pairs.select(*ROW, action.alias("action"), F.to_json(image).alias("image"), "changed_later")
            .where("action is not null"))


def _only_key(image: Column, key: str) -> Column:
    """A row image with nothing but its key field; null stays null."""
    fields = F.try_variant_get(image, "$", "map<string,variant>")
    return F.when(fields.isNotNull(), F.parse_json(F.to_json(F.map_filter(fields, lambda k, v: k == key)))).otherwise(image)


def erase_deleted(records: DataFrame, key: str = "id") -> DataFrame:
    """The change history without the contents of rows whose last change is a delete.

    Their row images keep only the key field. A value that is no JSON becomes empty,
    since it may hold parts of such rows. All else stays byte for byte; a second run
    changes nothing.
    """
    ch = cdc.keyed_changes(records).select(*ROW, *cdc.CHANGE_ORDER, "op").where("id is not null")
    gone = ordered.latest_per_key(ch, ROW, cdc.CHANGE_ORDER, ["op"]).where("op = 'd'").select(*ROW)
    changes = cdc.keyed_changes(records).select(*RECORD_ID, *ROW, "text")
    erased = changes.join(gone, ROW, "left_semi").dropDuplicates(RECORD_ID)
    whole = J.json_map(F.col("text"))
    payload = F.try_variant_get(whole["payload"], "$", "map<string,variant>")
    images = F.transform_values(payload, lambda k, v: F.when(k.isin("before", "after"), _only_key(v, key)).otherwise(v))
    value = F.to_json(F.transform_values(whole, lambda k, v: F.when(
        k == "payload", F.parse_json(F.to_json(images))).otherwise(v)))
    cleaned = erased.select(*RECORD_ID, value.cast("binary").alias("cleaned"))
    kept = F.when(F.col("value").isNull() | J.is_json(decode_utf8("value")), F.col("value")).otherwise(F.lit(b""))
    return (dedup_records(records).join(cleaned, RECORD_ID, "left")
            .withColumn("value", F.coalesce("cleaned", kept)).select(*RECORD_COLUMNS))


def sample_rows(rows: DataFrame, size: int, seed: int, key: str = "id") -> DataFrame:
    """``size`` rows with the smallest hashes of seed and key: a fair draw.

    It depends on nothing but the keys there are, so reruns agree, and a row that is
    added or removed replaces one other at most.
    """
    return rows.orderBy(F.xxhash64(F.lit(seed), F.col(key)), key).limit(size)


def extract(records: DataFrame, table: str, parent: str, reference: str, size: int = 100, seed: int = 1) -> DataFrame:
    """``size`` current rows of ``table`` with the rows of ``parent`` that they refer to."""
    ch = cdc.keyed_changes(records, [table, parent]).select(*ROW, *cdc.CHANGE_ORDER, "op", "after").where("id is not null")
    rows = ordered.latest_per_key(ch, ROW, cdc.CHANGE_ORDER, ["op", "after"]).where("op <> 'd'")
    drawn = sample_rows(rows.where(F.col("table_name") == table), size, seed)
    wanted = drawn.select(F.try_variant_get("after", f"$.{reference}", "bigint").alias("id")).distinct()
    parents = rows.where(F.col("table_name") == parent).join(wanted, "id", "left_semi").select(*drawn.columns)
    return drawn.unionByName(parents).select(*ROW, F.to_json("after").alias("image"))
