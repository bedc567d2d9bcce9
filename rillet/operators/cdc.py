"""Change events: parse envelopes once, route, reject, unwrap row images, encode.

A change event is a record whose value is a JSON envelope
``{"payload": {"before": ROW, "after": ROW, "op": "c|u|d|r",
"source": {"table": ..., "lsn": ..., "ts_ms": ...}, "ts_ms": ...}}``.
The envelope is parsed once with a fixed schema; the row images stay
``variant`` values so that each table's rows can be typed later with that
table's declared schema, exactly (decimals never pass through a double).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.text import decode_utf8
from rillet.functions.time import batch_start
from rillet.sinks.topics import JSON_OPTIONS
from rillet.sources.records import RECORD_ID

# Only the fields the operators read; the envelope's "schema" part is skipped
# by the parser (column pruning at parse time).
ENVELOPE_SCHEMA = (
    "payload struct<before: variant, after: variant, op: string, "
    "source: struct<table: variant, lsn: bigint, ts_ms: bigint>, ts_ms: bigint>"
)

CHANGE_OPS = ["c", "u", "d", "r"]
ROW_IMAGE_OPS = ["c", "u", "r"]

# Order of changes of one row: source position, then the record id.
CHANGE_ORDER = ["lsn", "topic", "partition", "offset"]


def parse_changes(records: DataFrame) -> DataFrame:
    """Parse every non-null record value as a change envelope (tombstones dropped).

    Columns: record id, key, timestamp, batch_start, text, table_name, op,
    lsn, ts_ms, before, after, valid. ``valid`` is true exactly when the value
    is a JSON object with a string ``payload.source.table`` and a known op.
    The parse is narrow (no shuffle); dedup afterwards shuffles only the
    columns a query keeps.
    """
    text = decode_utf8("value")
    texts = (records.where(F.col("value").isNotNull())
             .select("topic", "partition", "offset", "timestamp", "key", text.alias("text")))
    parsed = J.with_object(texts, "text", ENVELOPE_SCHEMA, "env")
    table_v = F.col("env.payload.source.table")
    table_ok = F.coalesce(F.schema_of_variant(table_v) == "STRING", F.lit(False))
    op = F.col("env.payload.op")
    valid = table_ok & F.coalesce(op.isin(CHANGE_OPS), F.lit(False))
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "key", "text",
        batch_start("timestamp").alias("batch_start"),
        F.when(table_ok, F.variant_get(table_v, "$", "string")).alias("table_name"),
        op.alias("op"),
        F.col("env.payload.source.lsn").alias("lsn"),
        F.col("env.payload.source.ts_ms").alias("ts_ms"),
        F.col("env.payload.before").alias("before"),
        F.col("env.payload.after").alias("after"),
        valid.alias("valid"),
    )


def with_row_key(changes: DataFrame, key: str = "id") -> DataFrame:
    """Add ``id``: the key field of the after image, or of the before image for deletes."""
    path = f"$.{key}"
    return changes.withColumn(
        "id",
        F.when(F.col("op") == "d", F.try_variant_get("before", path, "bigint"))
        .otherwise(F.try_variant_get("after", path, "bigint")))


def keyed_changes(records: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Valid change events of ``tables`` (default: all) with the ``id`` of their row.

    Redelivered copies are kept: enough for results that a copy does not
    change, such as the latest change of a row.
    """
    ch = with_row_key(parse_changes(records).where("valid").drop("valid"))
    return ch.where(F.col("table_name").isin(list(tables))) if tables is not None else ch


def valid_changes(records: DataFrame, columns: list[str | Column] | None = None,
                  tables: list[str] | None = None) -> DataFrame:
    """Valid change events of ``tables`` (default: all), each record once.

    ``columns`` picks or computes what to keep (the record id is always kept).
    Copies of a record are equal, so tables are filtered and fields taken from
    the row images before the dedup, whose shuffle carries only the result.
    """
    ch = keyed_changes(records, tables)
    keep = [c for c in columns or ch.columns if not (isinstance(c, str) and c in RECORD_ID)]
    return ch.select(*RECORD_ID, *keep).dropDuplicates(RECORD_ID)


def route(records: DataFrame) -> DataFrame:
    """Source table and kind of change of every record with a value (each record once).

    Invalid records keep null table and op and are flagged ``rejected``.
    """
    parsed = parse_changes(records)
    return (parsed.select(
        "topic", "partition", "offset",
        F.when(F.col("valid"), F.col("table_name")).alias("table_name"),
        F.when(F.col("valid"), F.col("op")).alias("op"),
        (~F.col("valid")).alias("rejected"))
        .dropDuplicates(RECORD_ID))


def reject_reason() -> Column:
    """Why the ``text`` of a parsed record is no usable change event."""
    return (F.when(F.col("text") == "", F.lit("empty"))
            .when(~J.is_json(F.col("text")), F.lit("malformed"))
            .otherwise(F.lit("not_envelope")))


def rejects(records: DataFrame) -> DataFrame:
    """Records with a value that are no usable change event, with a reason.

    ``empty`` for a zero-length value, ``malformed`` when the text is not a JSON
    value, ``not_envelope`` for JSON without a string table name or known op.
    ``raw`` is the decoded value.
    """
    parsed = (parse_changes(records).select(*RECORD_ID, "text", "valid")
              .dropDuplicates(RECORD_ID).where(~F.col("valid")))
    return parsed.select("topic", "partition", "offset", reject_reason().alias("reason"),
                         F.col("text").alias("raw"))


# --- declared row schemas -------------------------------------------------

def declared_columns(source_columns: DataFrame) -> dict[str, list[tuple[str, str, bool]]]:
    """Declared columns per table, in declared order: (name, Spark SQL type, is_key).

    This is job configuration (one row per table column), small by nature,
    so it is read on the driver to build typed projections.
    """
    rows = (source_columns.select("table_name", "column_name", "data_type",
                                  "position", "is_key")
            .dropDuplicates(["table_name", "column_name"])
            .orderBy("table_name", "position").collect())
    out: dict[str, list[tuple[str, str, bool]]] = {}
    for r in rows:
        out.setdefault(r.table_name, []).append((r.column_name, r.data_type, bool(r.is_key)))
    return out


def _path(field: str) -> str:
    return "$['" + field.replace("\\", "\\\\").replace("'", "\\'") + "']"


def typed_image(image: str | Column, columns: list[tuple[str, str, bool]]) -> list[Column]:
    """Typed columns from a row image variant. Absent fields and JSON null give null."""
    img = F.col(image) if isinstance(image, str) else image
    return [F.try_variant_get(img, _path(name), dtype).alias(name)
            for name, dtype, _ in columns]


def after_image(changes: DataFrame, table: str,
                columns: list[tuple[str, str, bool]],
                keep: list[str] | None = None) -> DataFrame:
    """New row images of one table's c, u and r changes, typed as declared.

    ``keep`` names envelope columns to carry along (e.g. partition, offset).
    """
    rows = changes.where((F.col("table_name") == table) & F.col("op").isin(ROW_IMAGE_OPS))
    return rows.select(*(keep or []), *typed_image("after", columns))


# --- encoding rows as change events -----------------------------------------

def encode_changes(df: DataFrame, table: str, keys: list[str], op: str = "r",
                   columns: list[str] | None = None) -> DataFrame:
    """Rows of a keyed table as change events (key and value JSON texts).

    ``value`` is ``{"payload": {"before": null, "after": ROW, "op": op,
    "source": {"table": table}}}``; null fields are written as JSON null so
    that unwrapping gives the rows back exactly.
    """
    cols = columns or df.columns
    opts = JSON_OPTIONS
    after = F.struct(*[F.col(c) for c in cols])
    payload = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        F.lit(op).alias("op"),
        F.struct(F.lit(table).alias("table")).alias("source"))
    return df.select(
        F.to_json(F.struct(*[F.col(k) for k in keys]), opts).alias("key"),
        F.to_json(F.struct(payload.alias("payload")), opts).alias("value"))


def decode_changes(events: DataFrame, columns: list[tuple[str, str, bool]]) -> DataFrame:
    """Inverse of :func:`encode_changes` for key/value text columns."""
    env = F.from_json("value", "payload struct<after: variant>")
    return events.select(env.alias("e")).select(*typed_image("e.payload.after", columns))


def stock_alerts(ch: DataFrame) -> DataFrame:
    """Stock changes (c/u/r) whose after image has more reserved than on hand."""
    rows = (ch.where((F.col("table_name") == "stock_levels") & F.col("op").isin(ROW_IMAGE_OPS))
            .select(F.try_variant_get("after", "$.id", "bigint").alias("id"), "lsn",
                    F.try_variant_get("after", "$.sku", "string").alias("sku"),
                    F.try_variant_get("after", "$.warehouse", "string").alias("warehouse"),
                    F.try_variant_get("after", "$.qty", "int").alias("qty"),
                    F.try_variant_get("after", "$.reserved", "int").alias("reserved"),
                    F.timestamp_millis("ts_ms").alias("changed_at")))
    return (rows.where(F.col("reserved") > F.col("qty"))
            .select("id", "lsn", "sku", "warehouse", "qty", "reserved",
                    (F.col("reserved") - F.col("qty")).alias("shortfall"), "changed_at"))
