"""Queries checked against plain Python over the sf0.01 tables."""

import collections
import datetime as dt
import json
import math

import pytest

from rillet.operators import cdc as change_ops
from rillet.plans import cdc, scanner, text


def java_split(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def text_rows(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/text_records.parquet").collect()
    seen = {}
    for r in recs:
        seen[(r.topic, r.partition, r.offset)] = r
    return list(seen.values())


def decoded(r):
    return None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")


def test_split_words_and_top_words(spark, sf001, text_rows):
    want = collections.Counter()
    per_hour = collections.defaultdict(collections.Counter)
    for r in text_rows:
        v = decoded(r)
        if v is None:
            continue
        for w in java_split(v):
            want[w] += 1
            if w:
                per_hour[r.timestamp.replace(minute=0, second=0, microsecond=0)][w] += 1
    got = collections.Counter(r.word for r in text.split_words(spark, sf001).collect())
    assert got == want
    top = {}
    for r in text.word_top_k_per_hour(spark, sf001).collect():
        top.setdefault(r.hour, []).append((r.rank, r.word, r["count"]))
    for hour, counts in per_hour.items():
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        assert sorted(top[hour]) == [(i + 1, w, c) for i, (w, c) in enumerate(best)]


def test_preview_shows_at_most_twenty_distinct_records(spark, sf001, text_rows):
    per_batch = collections.Counter()
    for r in text_rows:
        ts = r.timestamp
        per_batch[ts.replace(microsecond=0) - dt.timedelta(seconds=ts.second % 4)] += 1
    got = text.preview(spark, sf001).collect()
    shown = collections.Counter(r.batch_start for r in got)
    assert len({(r.partition, r.offset) for r in got}) == len(got)
    assert shown == {b: min(20, n) for b, n in per_batch.items()}


def test_distinct_word_estimates_within_five_percent(spark, sf001, text_rows):
    words = collections.defaultdict(set)
    for r in text_rows:
        v = decoded(r)
        if v is None:
            continue
        ts = r.timestamp
        w0 = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        words[w0] |= {w for w in java_split(v) if w}
    for r in text.word_distinct_approx(spark, sf001).collect():
        exact = len(words[r.window_start])
        assert abs(r.distinct_words - exact) <= 0.05 * exact


def rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = max(1, math.floor(target - 0.01 * n))
    hi = min(n, math.ceil(target + 0.01 * n))
    return value in values[lo - 1:hi]


def test_arrival_lag_quantiles_within_rank_tolerance(spark, sf001):
    ch = change_ops.valid_changes(spark.read.parquet(f"{sf001}/change_records.parquet"),
                           ["timestamp", "table_name", "ts_ms"]).collect()
    lags = collections.defaultdict(list)
    for r in ch:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        micros = int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        lags[(r.table_name, hour)].append(micros // 1000 - r.ts_ms)
    rows = cdc.cdc_arrival_lag_quantiles(spark, sf001).collect()
    assert len(rows) == len(lags)
    for r in rows:
        vals = lags[(r.table_name, r.hour)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert rank_ok(v, vals, q)


def test_distinct_keys_within_five_percent(spark, sf001):
    ch = cdc.cdc_distinct_keys_approx(spark, sf001).collect()
    keyed = cdc._keyed(spark, sf001, ["timestamp"]).collect()
    exact = collections.defaultdict(set)
    changes = collections.Counter()
    for r in keyed:
        k = (r.table_name, r.timestamp.replace(minute=0, second=0, microsecond=0))
        changes[k] += 1
        if r.id is not None:
            exact[k].add(r.id)
    for r in ch:
        k = (r.table_name, r.hour)
        assert r.changes == changes[k]
        assert abs(r.keys - len(exact[k])) <= 0.05 * len(exact[k])


def test_reading_quantiles_within_rank_tolerance(spark, sf001):
    rows = scanner.json_table(spark, sf001).collect()
    vals = collections.defaultdict(list)
    for r in rows:
        if r.reading is not None and r.loc_wh is not None:
            vals[r.loc_wh].append(r.reading)
    got = scanner.json_reading_quantiles(spark, sf001).collect()
    assert {r.warehouse for r in got} == set(vals)
    for r in got:
        assert r.n == len(vals[r.warehouse])
        assert rank_ok(r.p50, vals[r.warehouse], 0.5)
        assert rank_ok(r.p95, vals[r.warehouse], 0.95)


def test_field_profile_matches_python_json(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/json_records.parquet").collect()
    seen = {(r.topic, r.partition, r.offset): r for r in recs}
    want = collections.Counter()

    def kind(raw_value, parsed):
        if parsed is None:
            return "null"
        if isinstance(parsed, bool):
            return "boolean"
        if isinstance(parsed, int):
            return "integer"
        if isinstance(parsed, float):
            return "fraction"
        if isinstance(parsed, str):
            return "string"
        return "object" if isinstance(parsed, dict) else "array"
    for r in seen.values():
        if r.value is None:
            continue
        try:
            obj = json.loads(bytes(r.value).decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if isinstance(obj, dict):
            for k, v in obj.items():
                want[(k, kind(None, v))] += 1
    got = {(r.field, r.kind): r.n for r in scanner.json_field_profile(spark, sf001).collect()}
    assert got == dict(want)
