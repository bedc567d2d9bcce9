"""Records that arrive far behind others are kept, and broken ones are told apart."""

import json
import os
from datetime import timedelta, timezone

import pytest

from rillet.operators import cdc, keyed
from rillet.sources.records import RECORD_SCHEMA, topic_stream
from rillet.streaming import jobs, tables
from rillet.streaming.incremental import run_until_caught_up
from tests.helpers import T0, at, change, rec, records

ONCE = {"availableNow": True}


@pytest.fixture()
def lagging(spark, tmp_dir):
    """Five files read one by one; one partition lies ten hours behind, and every file repeats a record."""
    src = f"{tmp_dir}/src"
    for i in range(5):
        now = T0 + timedelta(hours=10, minutes=i)
        rows = [rec(change("stock_levels", "c", {"id": 10 + i}, lsn=2 * i, ts_ms=0), i, partition=0, ts=now),
                rec(change("stock_levels", "c", {"id": 20 + i}, lsn=2 * i + 1, ts_ms=0), i, partition=1, ts=at(i)),
                rec(change("stock_levels", "c", {"id": 10}, lsn=0, ts_ms=0), 0, partition=0, ts=T0 + timedelta(hours=10))]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        for name in os.listdir(src):
            if name.startswith("part-"):
                path = f"{src}/{name}"
                os.utime(path, (1_000_000 + i, 1_000_000 + i)) if os.stat(path).st_mtime > 2_000_000 else None
    return topic_stream(spark, src, options={"maxFilesPerTrigger": "1", "pathGlobFilter": "*.parquet"})


def test_ingest_keeps_a_partition_ten_hours_behind(spark, lagging, tmp_dir):
    run_until_caught_up(jobs.ingest(lagging, f"{tmp_dir}/raw", f"{tmp_dir}/ck", ONCE))
    got = [(r.partition, r.offset) for r in spark.read.parquet(f"{tmp_dir}/raw").collect()]
    assert sorted(got) == [(p, i) for p in (0, 1) for i in range(5)]


def test_replica_keeps_a_partition_ten_hours_behind(spark, lagging, tmp_dir):
    schemas = {"stock_levels": [("id", "bigint", True)]}
    run_until_caught_up(jobs.replica(lagging, schemas, f"{tmp_dir}/state", f"{tmp_dir}/bad", f"{tmp_dir}/ck", ONCE))
    assert tables.latest_version(spark, f"{tmp_dir}/state") is not None
    rows = jobs.read_replica(spark, f"{tmp_dir}/state", "stock_levels", schemas["stock_levels"]).collect()
    assert sorted(r.id for r in rows) == [10, 11, 12, 13, 14, 20, 21, 22, 23, 24]


def test_windows_count_a_partition_ten_hours_behind(spark, tmp_dir):
    # Changes made up for the test: the second file arrives ten hours behind the first.
    src, ms = f"{tmp_dir}/src", int(T0.replace(tzinfo=timezone.utc).timestamp() * 1000)
    for i, hours in enumerate((10, 0)):
        now = T0 + timedelta(hours=hours)
        rows = [rec(change("stock_levels", "c", {"id": k}, lsn=k, ts_ms=ms + 3_600_000 * hours), k, partition=i,
                    ts=now + timedelta(minutes=20 * (k == 2))) for k in range(3)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{src}/{i}")
        run_until_caught_up(jobs.windowed_changes(topic_stream(spark, f"{src}/*"), f"{tmp_dir}/out", f"{tmp_dir}/ck", trigger=ONCE))
    rows = jobs.window_totals(spark, f"{tmp_dir}/out").orderBy("window_start").collect()
    assert [(r.n, r.dropped) for r in rows] == [(2, 1), (2, 1)]


def test_text_after_an_envelope_is_rejected(spark):
    # Deliberately broken: a whole envelope followed by something else.
    whole = json.dumps(change("shipments", "c", {"id": 1}))
    df = records(spark, [rec(whole + " trailing", 0), rec(whole + whole, 1), rec(f" {whole}\n", 2), rec("", 3)])
    got = {r.offset: r.valid for r in cdc.parse_changes(df).collect()}
    assert got == {0: False, 1: False, 2: True, 3: False}


def test_two_updates_of_one_key_are_refused(spark):
    table = spark.createDataFrame([(1, "a")], "k long, v string")
    rows = spark.createDataFrame([(1, "b"), (1, "c")], "k long, v string")
    with pytest.raises(Exception, match="several updates for one key"):
        keyed.keyed_update(table, rows, ["k"]).collect()


def test_encoded_times_keep_microseconds(spark):
    df = spark.sql("SELECT 1 AS id, TIMESTAMP'2026-03-02 08:00:00.123456Z' AS t")
    assert "08:00:00.123456" in cdc.encode_changes(df, "x", ["id"]).first().value
