"""JSON helpers on Spark's built-in JSON and variant expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


def variant_kind(v: Column, raw: Column | None = None) -> Column:
    """JSON kind of a variant value: null, boolean, integer, fraction, string, object, array.

    Variants store ``2.0`` as the integer 2, so when the value's JSON text
    ``raw`` is given, a number written with a point or exponent is a fraction.
    The variant's type name is computed once and bound in a lambda.
    """
    raw_frac = F.coalesce(raw.rlike("[.eE]"), F.lit(False)) if raw is not None else F.lit(False)

    def classify(t: Column) -> Column:
        is_num = F.lit(False)
        for p in NUMERIC_PREFIXES:
            is_num = is_num | t.startswith(p)
        frac_type = (t.startswith("DOUBLE") | t.startswith("FLOAT")
                     | (t.startswith("DECIMAL") & ~t.endswith(",0)")) | raw_frac)
        return (F.when(t.isNull() | (t == "VOID"), F.lit("null"))
                .when(t == "BOOLEAN", F.lit("boolean"))
                .when(t == "STRING", F.lit("string"))
                .when(t.startswith("OBJECT"), F.lit("object"))
                .when(t.startswith("ARRAY"), F.lit("array"))
                .when(is_num & frac_type, F.lit("fraction"))
                .when(is_num, F.lit("integer"))
                .otherwise(F.lit("string")))
    return F.transform(F.array(F.schema_of_variant(v)), classify)[0]


def variant_kind_expr(v: Column, raw: Column | None = None) -> Column:
    """``variant_kind`` as a plain expression, for projections (not lambdas).

    The type name is repeated in the expression; in a projection Spark
    evaluates such a repeated subexpression once.
    """
    t = F.schema_of_variant(v)
    raw_frac = F.coalesce(raw.rlike("[.eE]"), F.lit(False)) if raw is not None else F.lit(False)
    is_num = F.lit(False)
    for p in NUMERIC_PREFIXES:
        is_num = is_num | t.startswith(p)
    frac_type = (t.startswith("DOUBLE") | t.startswith("FLOAT")
                 | (t.startswith("DECIMAL") & ~t.endswith(",0)")) | raw_frac)
    return (F.when(v.isNull() | (t == "VOID"), F.lit("null"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "STRING", F.lit("string"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(is_num & frac_type, F.lit("fraction"))
            .when(is_num, F.lit("integer"))
            .otherwise(F.lit("string")))


# Set around numbers and booleans to carry them through a parser that would
# rewrite them (1.10 as 1.1), and behind a whole text. A noncharacter, which text does not contain.
MARK = "\ufdd0"
END = f'{{"{MARK}":0}}'

# Spark's parser otherwise takes single quotes and NaN, which are no JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_end(text: Column) -> Column:
    """The text as the first of two array items. Spark ignores what follows a complete value;
    here anything between the text's value and the end mark breaks the array or its length."""
    return F.concat(F.lit("["), text, F.lit(f",{END}]"))


def _raw(text: Column) -> Column:
    return F.from_json(_with_end(text), "array<string>", STRICT)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; repeated object keys are allowed."""
    return F.coalesce((F.size(_raw(text)) == 2) & (F.get(_raw(text), F.lit(1)) == END), F.lit(False))


def is_object(text: Column) -> Column:
    """Whether the whole text is one JSON object."""
    return F.coalesce(text.rlike(r"^\s*\{") & is_json(text), F.lit(False))


def with_object(df: DataFrame, text: str, fields: str, out: str) -> DataFrame:
    """``df`` with the JSON object in column ``text`` read as a struct of ``fields``.

    ``out`` is null unless the whole text is one JSON object. Exploding the one
    parse result keeps later filters above the parse; pushed below it, each
    condition would parse the text again.
    """
    items = F.from_json(_with_end(F.col(text)), f"array<struct<{fields}, `{MARK}`: int>>", STRICT)
    ended = (F.size("__items") == 2) & (F.get("__items", F.lit(1))[MARK] == 0)
    return (df.withColumn("__items", F.explode(F.array(items)))
            .withColumn(out, F.when(ended, F.get("__items", F.lit(0)))).drop("__items"))


def is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    out = F.lit(False)
    for p in NUMERIC_PREFIXES:
        out = out | t.startswith(p)
    return F.coalesce(out, F.lit(False))


def string_or_null(v: Column) -> Column:
    """The text of a variant that holds a string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def object_entries(text: Column) -> Column:
    """Top-level entries of a JSON object text as array<struct<key, value variant, raw string>>.

    A key given twice keeps only its last entry. Null when the text is not a
    JSON object.
    """
    as_var = F.map_entries(F.from_json(text, "map<string,variant>"))
    as_raw = F.map_entries(F.from_json(text, "map<string,string>"))
    zipped = F.zip_with(as_var, as_raw, lambda a, b: F.struct(
        a["key"].alias("key"), a["value"].alias("value"), b["value"].alias("raw")))
    return last_wins(zipped)


def array_items(text: Column) -> Column:
    """Elements of a JSON array text as array<struct<value variant, raw string>>."""
    as_var = F.from_json(text, "array<variant>")
    as_raw = F.from_json(text, "array<string>")
    return F.zip_with(as_var, as_raw, lambda a, b: F.struct(a.alias("value"), b.alias("raw")))


ENTRY = "struct<key: string, value: variant, raw: string>"
MAP_ENTRY = "struct<key: string, value: variant>"
TEXT_ENTRY = "struct<key: string, value: string>"


def last_wins(entries: Column, entry_type: str = ENTRY) -> Column:
    """Drop entries whose key appears again later in the array.

    Objects without a repeated key (nearly all) are returned as they are;
    otherwise a fold over the array lets each entry replace an earlier one
    with its key.
    """
    empty = F.array().cast(f"array<{entry_type}>")
    fold = F.aggregate(entries, empty, lambda acc, x: F.concat(
        F.filter(acc, lambda a: a["key"] != x["key"]), F.array(x)))
    keys = F.transform(entries, lambda e: e["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(fold)


SCALAR = r"-?[0-9][0-9.eE+-]*|true|false"


def mark_scalars(text: Column) -> Column:
    """JSON text with its numbers and booleans turned into marked strings.

    Escaped backslashes and quotes are first written as code points, so the
    quotes left enclose strings and every second piece between them is outside.
    """
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")),
                      F.lit('\\"'), F.lit("\\u0022"))
    pieces = F.transform(F.split(plain, '"'), lambda p, i: F.when(
        i % 2 == 0, F.regexp_replace(p, SCALAR, f'"{MARK}$0{MARK}"')).otherwise(p))
    return F.array_join(pieces, '"')


def as_written(value: Column) -> Column:
    """A value parsed from marked text, with its numbers and booleans as first written."""
    return F.regexp_replace(value, f'"?{MARK}([^{MARK}]*){MARK}"?', "$1")


def normal_number(text: Column) -> Column:
    """A JSON number as its digits without zeros at either end, and a power of ten.

    Equal for equal numbers of any length: 10, 10.0 and 1e1 are all ``1e1``.
    """
    mantissa = F.regexp_replace(text, "[eE].*$", "")
    power = F.coalesce(F.regexp_extract(text, "[eE](.*)$", 1).try_cast("bigint"), F.lit(0))
    digits = F.ltrim(F.regexp_replace(mantissa, "[-.]", ""), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    power = power - F.length(F.regexp_extract(mantissa, r"\.(.*)$", 1)) + F.length(digits) - F.length(kept)
    return F.when(kept == "", F.lit("0")).otherwise(
        F.concat(F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit("")), kept, F.lit("e"), power.cast("string")))


def comparable(value: Column) -> Column:
    """Text that is equal for equal JSON values: numbers by value at any depth, strings
    exactly, objects whatever the order of their fields.

    ``value`` comes from marked text, which tells the number 5 from the text "5".
    """
    nested = F.when(value.startswith("{") | value.startswith("["), F.to_json(F.try_parse_json(value)))
    pieces = F.split(F.coalesce(nested, value), MARK)
    return F.array_join(F.transform(pieces, lambda p, i: F.when(
        (i % 2 == 1) & ~p.isin("true", "false"), normal_number(p)).otherwise(p)), MARK)


def string_variant(c: Column) -> Column:
    """A string column as a JSON string variant (null stays JSON null)."""
    return F.variant_get(F.parse_json(F.to_json(F.array(c))), "$[0]", "variant")


def json_map(text: Column) -> Column:
    """A JSON object text as map<string, variant>; null when not an object.

    A key given twice keeps its last value.
    """
    entries = F.map_entries(F.from_json(text, "map<string,variant>"))
    return F.map_from_entries(last_wins(entries, MAP_ENTRY))


def overlay(config_text: Column, sets: dict[str, Column]) -> Column:
    """Set properties in a JSON object text, replacing existing ones; keeps value types.

    ``sets`` maps property names to string columns. Non-object or null
    configs give null.
    """
    m = json_map(config_text)
    names = list(sets)
    kept = F.map_filter(m, lambda k, v: ~k.isin(names))
    added = F.create_map(*[x for n in names for x in (F.lit(n), string_variant(sets[n]))])
    return F.when(m.isNotNull(), F.to_json(F.map_concat(kept, added)))


def lift(config_text: Column, field: str, first: dict[str, Column] | None = None) -> Column:
    """Lift an object under ``field`` one level up; inner values win; ``field`` is removed.

    ``first`` entries (e.g. a name) are placed before the others and are
    overridden by equal keys of the config.
    """
    m = json_map(config_text)
    inner = F.try_variant_get(m[field], "$", "map<string,variant>")
    outer = F.map_filter(m, lambda k, v: k != field)
    merged_inner = F.coalesce(inner, F.create_map().cast("map<string,variant>"))
    outer_kept = F.map_filter(outer, lambda k, v: ~F.map_contains_key(merged_inner, k))
    pieces = [outer_kept, merged_inner]
    if first:
        head = F.create_map(*[x for n, c in first.items() for x in (F.lit(n), string_variant(c))])
        keys = list(first)
        pieces = [F.map_filter(outer_kept, lambda k, v: ~k.isin(keys)),
                  F.map_filter(merged_inner, lambda k, v: ~k.isin(keys))]
        head_kept = F.map_filter(head, lambda k, v: ~F.map_contains_key(
            F.map_concat(outer_kept, merged_inner), k))
        pieces = [head_kept] + [outer_kept, merged_inner]
    return F.when(m.isNotNull(), F.to_json(F.map_concat(*pieces)))
