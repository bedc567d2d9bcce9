"""JSON messages (one JSON object per record): typing, profiling, inference, stats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions import json as J
from rillet.functions.text import decode_utf8
from rillet.sources.records import dedup_records

# Declared scanner reading columns. Top-level fields are parsed as variants,
# so no field's value can fail the parse of the whole message; types are
# applied afterwards per field.
READING_FIELDS = ["device", "seq", "reading", "battery", "tags", "loc", "at", "big", "ok", "meta"]
PARSE_SCHEMA = ", ".join(f"`{f}` variant" for f in READING_FIELDS)


def messages(records: DataFrame) -> DataFrame:
    """Each record once, with its decoded text and its fields parsed (``m``) and ``is_object``.

    ``is_object`` is true when the whole text is one JSON object; a field given twice
    keeps its last value.
    """
    recs = dedup_records(records).select("partition", "offset", "timestamp",
                                         decode_utf8("value").alias("text"))
    return (J.with_object(recs, "text", PARSE_SCHEMA, "m")
            .withColumn("is_object", F.col("m").isNotNull()))


def reject_reason() -> Column:
    return (F.when(F.col("text").isNull(), F.lit("null"))
            .when(F.trim("text") == "", F.lit("empty"))
            .when(~J.is_json(F.col("text")), F.lit("malformed"))
            .otherwise(F.lit("not_object")))


def number_or_null(v: Column, dtype: str = "double") -> Column:
    return F.when(J.is_number(v), F.try_variant_get(v, "$", dtype))


def typed_readings(msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The declared reading table from parsed messages (objects only).

    ``keep`` names message columns to carry along (e.g. the arrival timestamp).
    """
    def m(f: str) -> Column:
        return F.col(f"m.{f}")
    return (msgs.where("is_object").select(
        "partition", "offset", *(keep or []),
        F.try_variant_get(m("device"), "$", "string").alias("device"),
        number_or_null(m("seq"), "bigint").alias("seq"),
        number_or_null(m("reading")).alias("reading"),
        number_or_null(m("battery")).alias("battery"),
        F.try_variant_get(m("tags"), "$", "array<string>").alias("tags"),
        F.try_variant_get(m("loc"), "$.wh", "string").alias("loc_wh"),
        F.try_variant_get(m("loc"), "$.bay", "bigint").alias("loc_bay"),
        F.try_variant_get(m("at"), "$", "timestamp").alias("at"),
        number_or_null(m("big"), "decimal(38,0)").alias("big"),
        F.try_variant_get(m("ok"), "$", "boolean").alias("ok"),
        F.try_variant_get(m("meta"), "$.fw", "string").alias("fw")))


def field_profile(msgs: DataFrame) -> DataFrame:
    """Messages per top-level field and JSON kind of its (last) value."""
    entries = msgs.where("is_object").select(F.explode(J.object_entries(F.col("text"))).alias("e"))
    return (entries.select(F.col("e.key").alias("field"),
                           J.variant_kind(F.col("e.value"), F.col("e.raw")).alias("kind"))
            .groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n")))


NODE = "struct<path: array<string>, value: variant, raw: string, open: boolean, kind: string>"


def _children(n: Column) -> Column:
    """Child nodes of a container node: a further step ``.key`` per member, ``[]`` per array item."""
    members = F.transform(J.object_entries(n["raw"]), lambda e: F.struct(
        F.concat(n["path"], F.array(F.concat(F.lit("."), e["key"]))).alias("path"),
        e["value"].alias("value"), e["raw"].alias("raw"), F.lit(True).alias("open"),
        F.lit(None).cast("string").alias("kind")))
    items = F.transform(J.array_items(n["raw"]), lambda e: F.struct(
        F.concat(n["path"], F.array(F.lit("[]"))).alias("path"),
        e["value"].alias("value"), e["raw"].alias("raw"), F.lit(True).alias("open"),
        F.lit(None).cast("string").alias("kind")))
    return F.when(n["kind"] == "object", members).otherwise(items)


def infer_schema(msgs: DataFrame, max_depth: int) -> DataFrame:
    """One row per field path over all objects with the merged Spark SQL type.

    Paths are texts such as ``loc.wh`` or ``tags[]``; see ``infer_types``.
    """
    return infer_types(msgs, max_depth, lambda steps: F.substr(F.array_join(steps, ""), F.lit(2)))


def infer_types(msgs: DataFrame, max_depth: int,
                name: Callable[[Column], Column] = lambda steps: steps) -> DataFrame:
    """The merged Spark SQL type of every field of the objects, by ``name`` of its path.

    A path is an array of steps, ``.key`` or ``[]``, so keys may hold dots and
    brackets.

    One row per node; each level explodes the open container nodes into
    their children and closes them, so every node is parsed once and the
    work is linear in the number of nodes. ``max_depth`` bounds the levels.
    """
    empty = F.array().cast(f"array<{NODE}>")
    df = (msgs.where("is_object")
          .select(F.explode(J.object_entries(F.col("text"))).alias("e"))
          .select(F.struct(F.array(F.concat(F.lit("."), "e.key")).alias("path"), F.col("e.value").alias("value"),
                           F.col("e.raw").alias("raw"), F.lit(True).alias("open"),
                           J.variant_kind_expr(F.col("e.value"), F.col("e.raw")).alias("kind"))
                  .alias("n")))
    for _ in range(max_depth - 1):
        n = F.col("n")
        # A closed node keeps only what the type merge reads: its path, kind,
        # and the text of an integer (for its digit count).
        closed = F.struct(n["path"].alias("path"),
                          F.lit(None).cast("variant").alias("value"),
                          F.when(n["kind"] == "integer", n["raw"]).alias("raw"),
                          F.lit(False).alias("open"), n["kind"].alias("kind"))
        expand = n["open"] & n["kind"].isin("object", "array")
        df = df.select(F.explode(F.concat(
            F.array(closed), F.when(expand, F.coalesce(_children(n), empty))
            .otherwise(empty))).alias("n"))
        # Kinds of the new nodes, as a projection rather than inside lambdas.
        df = df.select(F.col("n").withField("kind", F.coalesce(
            F.col("n.kind"), J.variant_kind_expr(F.col("n.value"), F.col("n.raw")))).alias("n"))
    allp = df.select(name(F.col("n.path")).alias("path"), F.col("n.raw").alias("raw"),
                     F.col("n.kind").alias("kind"))
    digits = F.length(F.regexp_replace("raw", "^-", ""))
    fits_long = F.col("raw").try_cast("bigint").isNotNull()
    per = (allp.groupBy("path")
           .agg(F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
                F.max(F.when((F.col("kind") == "integer") & ~fits_long, digits)).alias("big_p"),
                F.max(F.when((F.col("kind") == "integer") & fits_long, 1)).alias("has_long")))
    k = F.col("kinds")

    def only(*ks: str) -> Column:
        rest = F.array_except(k, F.array(*[F.lit(x) for x in ks]))
        return (F.size(k) > 0) & (F.size(rest) == 0)
    int_type = F.when(F.col("big_p").isNotNull(),
                      F.concat(F.lit("decimal("),
                               F.greatest("big_p", F.when(F.col("has_long") == 1, 20).otherwise(0))
                               .cast("string"), F.lit(",0)"))).otherwise(F.lit("bigint"))
    dtype = (F.when(only("integer"), int_type)
             .when(only("integer", "fraction"), F.lit("double"))
             .when(only("boolean"), F.lit("boolean"))
             .when(only("object"), F.lit("struct"))
             .when(only("array"), F.lit("array"))
             .otherwise(F.lit("string")))
    return per.select("path", dtype.alias("type"))


def nesting_depth(msgs: DataFrame) -> int:
    """Deepest object/array nesting over all JSON objects in ``msgs`` (a flat object is 1).

    Each text is reduced to its brackets outside strings, whose running balance
    peaks at the depth; only the greatest depth reaches the driver.
    """
    unescaped = F.regexp_replace("text", r"(?s)\\.", "")
    brackets = F.regexp_replace(F.regexp_replace(unescaped, '"[^"]*"', ""), r"[^\[\]{}]", "")
    depth = F.aggregate(
        F.split(brackets, ""), F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda d, c: F.transform(
            F.array(d["now"] + F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)),
            lambda now: F.struct(now.alias("now"), F.greatest(d["most"], now).alias("most")))[0],
        lambda d: d["most"])
    return msgs.where("is_object").agg(F.max(depth)).first()[0] or 0


def lines_as_messages(lines: DataFrame, column: str = "value") -> DataFrame:
    """Any DataFrame with a JSON text column, shaped for the inference helpers."""
    text = F.col(column).cast("string")
    return lines.withColumn("text", text).withColumn("is_object", J.is_object(text))


def _type_at(types: dict[tuple[str, ...], str], path: tuple[str, ...],
             children: dict[tuple[str, ...], list[str]]) -> T.DataType:
    """The type at ``path``, built from its own type name and those of the paths below."""
    steps = sorted(children.get(path, []))
    if types[path] == "struct":
        return T.StructType([T.StructField(s[1:], _type_at(types, (*path, s), children))
                             for s in steps])
    if types[path] == "array":
        return T.ArrayType(_type_at(types, (*path, "[]"), children) if steps else T.StringType())
    return T._parse_datatype_string(types[path])


def inferred_schema(lines: DataFrame, column: str = "value") -> T.StructType:
    """The union schema of the JSON objects in ``column`` (fields in name order).

    The (path, type) table is computed on the executors; only that table,
    one row per distinct field path, is read on the driver to build the type.
    """
    msgs = lines_as_messages(lines, column)
    types = {tuple(r.path): r.type
             for r in infer_types(msgs, max(nesting_depth(msgs), 1)).collect()}
    children: dict[tuple[str, ...], list[str]] = {}
    for path in types:
        children.setdefault(path[:-1], []).append(path[-1])
    return _type_at({**types, (): "struct"}, (), children)


def json_table(lines: DataFrame, column: str = "value", schema: T.StructType | str | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """JSON object messages as a table: declared ``schema``, or the inferred union of fields.

    Values that are not JSON objects give no row.
    """
    schema = schema if schema is not None else inferred_schema(lines, column)
    msgs = lines_as_messages(lines, column).where("is_object")
    parsed = msgs.select(*(keep or []), F.from_json("text", schema).alias("__r"))
    return parsed.select(*(keep or []), "__r.*")
