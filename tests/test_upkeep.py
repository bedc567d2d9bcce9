"""Repair, comparison and monitoring queries, held against plain Python on a table with odd rows."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rillet.operators import batch_sql, cdc, repair
from rillet.plans import upkeep
from rillet.plans.cdc import current_rows
from rillet.plans.tables import load
from rillet.sources.records import RECORD_COLUMNS
from rillet.streaming import jobs
from rillet.streaming.incremental import run_until_caught_up
from tests.helpers import at, change, rec, records

MINUTE = dt.timedelta(minutes=1)


def parse(value):
    try:
        return json.loads(value, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def history(spark, odd):
    """Valid changes of the table in plain Python, each record once, in the order of changes."""
    rows = {(r.topic, r.partition, r.offset): r for r in load(spark, odd, "change_records").collect()}
    out = []
    for key, r in rows.items():
        env = parse(r.value.decode("utf-8", "replace")) if r.value is not None else None
        p = env.get("payload") if isinstance(env, dict) else None
        source = p.get("source") if isinstance(p, dict) else None
        if not isinstance(source, dict) or not isinstance(source.get("table"), str) or p.get("op") not in list("cudr"):
            continue
        image = p.get("before") if p["op"] == "d" else p.get("after")
        if isinstance(image, dict) and image.get("id") is not None and source.get("lsn") is not None:
            out.append({"table": source["table"], "id": int(image["id"]), "rank": (int(source["lsn"]), *key), "op": p["op"],
                        "row": None if p["op"] == "d" else p["after"], "ms": int(source["ts_ms"]), "at": r.timestamp})
    return sorted(out, key=lambda c: c["rank"])


def last_rows(changes):
    rows = {(c["table"], c["id"]): c["row"] for c in changes}
    return {k: v for k, v in rows.items() if v is not None}


def same(a, b):
    return {k: v for k, v in a.items() if v is not None} == {k: v for k, v in b.items() if v is not None}


def test_undone_period(spark, odd, history):
    start, end = [int(t.timestamp() * 1000) for t in (upkeep.UNDO_FROM, upkeep.UNDO_TO)]
    rows, want = defaultdict(list), {}
    for c in history:
        rows[c["table"], c["id"]].append(c)
    for key, changes in rows.items():
        inside = [i for i, c in enumerate(changes) if start <= c["ms"] < end]
        if not inside:
            continue
        before = changes[inside[0] - 1]["row"] if inside[0] else None
        now, later = changes[-1]["row"], any(c["ms"] >= end for c in changes)
        if not inside[0] and changes[0]["op"] != "c":
            want[key] = ("unknown", None, later)
        elif before is None and now is not None:
            want[key] = ("delete", None, later)
        elif before is not None and now is None:
            want[key] = ("insert", before, later)
        elif before is not None and not same(before, now):
            want[key] = ("update", before, later)
    got = {(r.table_name, r.id): (r.action, r.image and parse(r.image), r.changed_later)
           for r in upkeep.cdc_undo_period(spark, odd).collect()}
    assert got == want and want


def test_deleted_rows_are_erased_for_good(spark, odd, history):
    recs = load(spark, odd, "change_records")
    once = {(r.topic, r.partition, r.offset): r for r in recs.collect()}
    kept, of = last_rows(history), {c["rank"][1:]: (c["table"], c["id"]) for c in history}
    cleaned = repair.erase_deleted(recs).checkpoint()
    got = {(r.topic, r.partition, r.offset): r for r in cleaned.collect()}
    assert got.keys() == once.keys() and cleaned.count() == len(once)
    erased = 0
    for key, r in got.items():
        old, new = once[key].value, r.value
        env = parse(old.decode("utf-8", "replace")) if old is not None else None
        if key in of and of[key] not in kept:
            for image in ("before", "after"):
                if isinstance(env["payload"].get(image), dict):
                    env["payload"][image] = {k: v for k, v in env["payload"][image].items() if k == "id"}
            assert parse(new.decode()) == env
            erased += 1
        elif old is not None and parse(old.decode("utf-8", "replace")) is None and old != b"null":
            assert new == b""
        else:
            assert new == old
        assert [r[c] for c in RECORD_COLUMNS if c != "value"] == [once[key][c] for c in RECORD_COLUMNS if c != "value"]
    assert erased
    assert {(r.topic, r.partition, r.offset): r for r in repair.erase_deleted(cleaned).collect()} == got


def test_extract_changes_by_one_row_at_most(spark, odd, history):
    rows = last_rows(history)
    got = [(r.table_name, r.id, parse(r.image)) for r in upkeep.cdc_test_extract(spark, odd).collect()]
    drawn = [(i, row) for t, i, row in got if t == "shipments"]
    ships = [i for t, i in rows if t == "shipments"]
    assert len(drawn) == min(100, len(ships)) and all(rows["shipments", i] == row for i, row in drawn)
    wanted = {int(row["courier_id"]) for _, row in drawn if row.get("courier_id") is not None}
    assert {i for t, i, _ in got if t == "couriers"} == {i for i in wanted if ("couriers", i) in rows}
    ids = spark.range(1000)
    all_rows = {r.id for r in repair.sample_rows(ids, 50, 7).collect()}
    gone = min(all_rows)
    assert len(all_rows - {r.id for r in repair.sample_rows(ids.where(F.col("id") != gone), 50, 7).collect()}) == 1


def test_consumer_lag(spark, odd):
    once = {(r.topic, r.partition, r.offset): r.timestamp for r in load(spark, odd, "change_records").collect()}
    log = load(spark, odd, "batch_log").collect()
    end, want = max(b.started_at for b in log), defaultdict(list)
    for (topic, partition, offset), arrived in once.items():
        reads = [(b.batch_id, b.started_at) for b in log
                 if (b.topic, b.partition) == (topic, partition) and b.from_offset <= offset <= b.to_offset]
        minute = arrived.replace(second=0, microsecond=0)
        minute += MINUTE * (minute < arrived)
        while minute <= end and (not reads or minute < min(reads)[1]):
            want[topic, partition, minute].append(arrived)
            minute += MINUTE
    got = {(r.topic, r.partition, r.minute): (r.waiting, r.oldest_wait_ms)
           for r in upkeep.topic_consumer_lag(spark, odd).collect()}
    assert got == {k: (len(v), (k[2] - min(v)) // dt.timedelta(milliseconds=1)) for k, v in want.items()} and want


def test_stock_timeline(spark, odd, history):
    stock, step, want = [c for c in history if c["table"] == "stock_levels"], 600_000, {}
    times = [c["ms"] for c in stock]
    for moment in range(min(times) // step + 1, max(times) // step + 2):
        for row in last_rows(c for c in stock if c["ms"] < moment * step).values():
            if row.get("warehouse") is not None:
                q, r = row.get("qty"), row.get("reserved")
                w = want.setdefault((row["warehouse"], moment * step), [0, 0, 0, 0])
                for i, n in enumerate((1, q or 0, r or 0, q is not None and r is not None and r > q)):
                    w[i] += int(n)
    got = {(r.warehouse, int(r.moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): [r["items"], r.qty, r.reserved, r.oversold]
           for r in upkeep.warehouse_stock_timeline(spark, odd).collect()}
    assert got == want


def test_result_changes_add_up_to_the_current_results(spark, odd):
    recs = load(spark, odd, "change_records")
    schemas = cdc.declared_columns(load(spark, odd, "source_columns"))
    queries = batch_sql.registered_queries(load(spark, odd, "query_registry"))
    changes = upkeep.cdc_sql_result_changes(spark, odd).collect()
    total = Counter()
    for r in changes:
        total[r.query_id, r.result] += r.copies
    now = batch_sql.current_sql(spark, {t: current_rows(recs, t, c) for t, c in schemas.items()}, queries)
    assert +total == Counter((r.query_id, r.result) for r in now.collect()) and not -total
    assert len({r.refreshed_at for r in changes}) > 3


def test_result_change_job_resumes_and_reports_broken_queries(spark, tmp_dir):
    # Changes and queries made up for the test.
    from rillet.sources.records import topic_stream
    queries = {"s": [(1, "SELECT count(*) AS n FROM s"), (2, "SELECT id FROM s"), (3, "SELECT nothing FROM s")]}
    steps = [[("c", 1), ("c", 2)], [("d", 1)], [("d", 2)]]
    for i, step in enumerate(steps):
        rows = [rec(change("s", op, {"id": k} if op == "c" else None, {"id": k}, lsn=10 * i + k), 10 * i + k, ts=at(i))
                for op, k in step]
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/src")
        run_until_caught_up(jobs.result_changes(
            topic_stream(spark, f"{tmp_dir}/src"), queries, {"s": [("id", "bigint", True)]}, f"{tmp_dir}/work",
            f"{tmp_dir}/ck", "results", f"{tmp_dir}/topic", {"availableNow": True}))
    sent = [json.loads(r.value) for r in spark.read.parquet(f"{tmp_dir}/topic").collect()]
    got = sorted((m["refresh"], m["query_id"], *json.loads(m["result"]).values(), m["copies"]) for m in sent)
    assert got == [(0, 1, 2, 1), (0, 2, 1, 1), (0, 2, 2, 1), (1, 1, 1, 1), (1, 1, 2, -1), (1, 2, 1, -1),
                   (2, 1, 0, 1), (2, 1, 1, -1), (2, 2, 2, -1)]
    assert {r.query_id for r in spark.read.parquet(f"{tmp_dir}/work/problems").collect()} == {3}


def test_ranges_are_answered_from_summaries(spark, odd, tmp_dir):
    once = {(r.topic, r.partition, r.offset): r for r in load(spark, odd, "text_records").collect()}
    blocks = defaultdict(Counter)
    for r in once.values():
        if r.value is not None:
            words = [w for w in r.value.decode("utf-8", "replace").split(" ") if w]
            if words:
                blocks[r.timestamp.replace(minute=r.timestamp.minute // 10 * 10, second=0, microsecond=0)].update(words)
    got = {(r.range_start, r.range_end): r for r in upkeep.word_range_summaries(spark, odd).collect()}
    starts = sorted(blocks)
    want = {(a, b + 10 * MINUTE) for a in starts for b in starts if a <= b and a.date() == b.date()}
    assert got.keys() == want
    for (a, b), r in got.items():
        words = sum((blocks[s] for s in starts if a <= s < b), Counter())
        n = sum(words.values())
        assert r.tokens == n and abs(r.distinct_words - len(words)) <= 0.05 * len(words)
        frequent = set(r.frequent_words)
        assert len(frequent) == len(r.frequent_words)
        assert {w for w, c in words.items() if c >= 0.01 * n} <= frequent <= {w for w, c in words.items() if c >= 0.005 * n}


def test_capture_overlap(spark):
    # Connector settings made up for the test.
    from rillet.operators import connectors

    def config(host="h", port=5432, db="d", tables=None, **more):
        c = {"database.hostname": host, "database.port": port, "database.dbname": db}
        return json.dumps(c | ({"table.include.list": tables} if tables is not None else {}) | more)

    rows = [("a", config(tables="x, y")), ("b", config(port="5432", tables="y,z,y")), ("b", config(tables="x")), ("c", config()),
            ("d", config(host="other", tables="x")), ("e", config(host="other", config={"database.hostname": "h"})),
            ("f", None), ("g", "[]"), ("h", config(db=None)), ("a", config(tables="x"))]
    got = Counter((r.name_a, r.name_b, r.hostname, r.port, r.dbname, r.tables and tuple(r.tables)) for r in
                  connectors.capture_overlap(spark.createDataFrame(rows, "name string, config string")).collect())
    place = ("h", "5432", "d")
    want = [("a", "b", *place, ("y",)), ("a", "b", *place, ("x",)), ("a", "b", *place, ("x",)), ("c", "e", *place, None)]
    want += [(n, o, *place, t) for n, t in [("a", ("x", "y")), ("a", ("x",)), ("b", ("y", "z")), ("b", ("x",))] for o in "ce"]
    assert got - Counter(want) == Counter() == Counter(want) - got
