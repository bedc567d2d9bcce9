import re

from rillet.functions.text import decode_utf8, split_tokens, stamp
from rillet.operators import words
from rillet.plans import text as text_plans
from tests.helpers import at, rec, records

# Java String.split(" ") on each input, the rule for splitting.
SPLIT_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a b c", ["a b", "c"]),
    ("x\r\ny z", ["x\r\ny", "z"]),
]


def test_split_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", split_tokens("s").alias("t")).collect()}
    for s, expected in SPLIT_CASES:
        assert got[s] == expected, s
    assert got[None] is None


def test_split_matches_python_reference_on_odd_rows(spark, odd):
    def java_split(s):
        if s == "":
            return [""]
        parts = s.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        return parts
    lines = words.record_values(spark.read.parquet(f"{odd}/text_records.parquet"))
    rows = lines.select("value", split_tokens("value").alias("t")).collect()
    assert rows
    for r in rows:
        assert r.t == java_split(r.value)


def test_decode_replaces_invalid_bytes(spark):
    # Bytes made up for the test, deliberately not valid UTF-8.
    df = spark.createDataFrame([(bytearray(b"a\xff"),), (None,), (bytearray(b""),)], "b binary")
    got = [r.v for r in df.select(decode_utf8("b").alias("v")).collect()]
    assert got == ["a�", None, ""]


def test_stamp_has_three_fraction_digits_and_keeps_null(spark):
    import datetime as dt
    df = spark.createDataFrame([("w", dt.datetime(2026, 3, 2, 8, 0, 1, 123999)),
                                (None, dt.datetime(2026, 3, 2, 8, 0, 1))], "v string, t timestamp")
    got = [r.s for r in df.select(stamp("v", "t").alias("s")).collect()]
    assert got == ["w @ 2026-03-02T08:00:01.123Z", None]


def test_word_counts_restart_every_batch(spark, tmp_dir):
    # Notes made up for the test.
    rows = [rec("a a b", 0, ts=at(0)), rec("a", 1, ts=at(1)), rec("a", 1, ts=at(1)),
            rec("a  ", 2, ts=at(2)), rec(None, 3, ts=at(2)), rec("", 4, ts=at(3))]
    path = f"{tmp_dir}/text_records.parquet"
    records(spark, rows).write.parquet(path)
    got = {(r.batch_start.second, r.word): r["count"]
           for r in text_plans.word_count_per_batch(spark, tmp_dir).collect()}
    # copies of offset 1 count once; the 2-second batches are [0,2) and [2,4)
    assert got == {(0, "a"): 3, (0, "b"): 1, (2, "a"): 1, (2, ""): 1}


def test_expr_chain_steps_and_identity(spark):
    df = spark.createDataFrame([("x", 1)], "a string, b int")
    assert words.expr_chain(df, []).collect() == df.collect()
    out = words.expr_chain(df, ["upper(a) AS a", ["a", "a || a AS aa"]])
    assert out.columns == ["a", "aa"]
    assert out.first().asDict() == {"a": "X", "aa": "XX"}


def test_top_words_tie_break_by_code_point(spark):
    df = spark.createDataFrame([("h", "b", 2), ("h", "a", 2), ("h", "B", 2), ("h", "", 9)],
                               "hour string, word string, count long")
    got = [r.word for r in words.top_words(df, ["hour"], 2).orderBy("rank").collect()]
    assert got == ["B", "a"]


def test_stamp_values_query_on_odd_table(spark, odd):
    got = text_plans.stamp_values(spark, odd)
    rows = got.collect()
    assert rows
    stamp_tail = re.compile(r" @ \d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$", re.S)
    for r in rows:
        assert r.stamped is None or stamp_tail.search(r.stamped)
    assert got.select("partition", "offset").distinct().count() == len(rows)
