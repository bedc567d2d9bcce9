"""Streams whose partitions move at different speeds, copies after restarts, and reused folders."""

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rillet import serve
from rillet.sources.records import RECORD_SCHEMA, broker_bounds, kafka_options, tls_options, topic_stream
from rillet.streaming import jobs, offsets, tables
from rillet.streaming.incremental import run_until_caught_up
from tests.helpers import T0, at, change, rec

ONCE = {"availableNow": True}
SCHEMAS = {"s": [("id", "bigint", True)]}
COUNT = {"s": [(1, "SELECT count(*) AS n FROM s")]}


def add_file(spark, src, rows):
    """A file of records that is newer than those before it."""
    n = len(os.listdir(src)) if os.path.exists(src) else 0
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{src}/{n}")
    for name in os.listdir(f"{src}/{n}"):
        os.utime(f"{src}/{n}/{name}", (1_000_000 + n, 1_000_000 + n))


def read(spark, src):
    return topic_stream(spark, f"{src}/*", options={"maxFilesPerTrigger": "1", "pathGlobFilter": "*.parquet"})


def test_a_window_runs_once_when_all_partitions_have_passed_it(spark, tmp_dir):
    # Two changes a minute on each of two partitions, made up; partition 1 is read ten minutes late.
    src, minutes, behind, waiting = f"{tmp_dir}/src", 40, 10, []
    for m in range(minutes):
        rows = [rec(change("s", "c", {"id": k}, lsn=m, ts_ms=0), 2 * m + k, partition=0, ts=at(60 * m + k)) for k in (0, 1)]
        if m >= behind:
            late = m - behind
            rows += [rec(change("s", "c", {"id": k}, lsn=m, ts_ms=0), 2 * late + k, partition=1, ts=at(60 * late + k))
                     for k in (0, 1)]
        elif m == 0:
            rows.append(rec(None, -1, partition=1, ts=at(0)))  # the partition is known from the start
        waiting += rows
        if m % 5 == 4:
            add_file(spark, src, waiting)
            waiting = []
        if m in (19, minutes - 1):  # a stop and a restart in between
            run_until_caught_up(jobs.cdc_sql(read(spark, src), COUNT, SCHEMAS, f"{tmp_dir}/out", f"{tmp_dir}/bad",
                                             f"{tmp_dir}/ck", ONCE, pending_dir=f"{tmp_dir}/held"))
    got = [(r.batch_start, json.loads(r.result)["n"]) for r in spark.read.parquet(f"{tmp_dir}/out").collect()]
    assert len(got) == len({w for w, _ in got}) > 20
    assert {n for _, n in got} == {4}
    assert spark.read.parquet(f"{tmp_dir}/held/late").isEmpty()


def test_offsets_are_kept_as_intervals(spark, tmp_dir):
    n = 300_000
    ids = spark.range(n).select(F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"),
                                F.floor(F.col("id") / 2).alias("offset"))
    first, second = ids.where("offset < 100000"), ids.where("offset >= 90000 and offset <> 120000")
    assert offsets.first_deliveries(first.union(first), 0, tmp_dir).count() == 200_000
    assert offsets.first_deliveries(second, 1, tmp_dir).count() == 2 * 49_999
    # The same batch again, after a failure, finds what it found before.
    assert offsets.first_deliveries(second, 1, tmp_dir).count() == 2 * 49_999
    kept = tables.read_latest(spark, tmp_dir)
    assert sorted((r.partition, r.first, r["last"]) for r in kept.collect()) == [
        (p, a, b) for p in (0, 1) for a, b in ((0, 119_999), (120_001, 149_999))]
    assert offsets.first_deliveries(ids, 2, tmp_dir).count() == 2
    assert tables.read_latest(spark, tmp_dir).count() == 2


def test_a_folder_of_another_checkpoint_is_refused(spark, tmp_dir):
    add_file(spark, f"{tmp_dir}/src", [rec("x", 0)])
    run_until_caught_up(jobs.ingest(read(spark, f"{tmp_dir}/src"), f"{tmp_dir}/out", f"{tmp_dir}/ck", ONCE))
    run_until_caught_up(jobs.ingest(read(spark, f"{tmp_dir}/src"), f"{tmp_dir}/out", f"{tmp_dir}/ck", ONCE))
    with pytest.raises(Exception, match="another checkpoint"):
        run_until_caught_up(jobs.ingest(read(spark, f"{tmp_dir}/src"), f"{tmp_dir}/out", f"{tmp_dir}/ck2", ONCE))


def test_dropped_changes_are_recorded_after_their_window_is_given(spark, tmp_dir):
    ms = int((T0 - T0.__class__(1970, 1, 1)).total_seconds() * 1000)
    for i, minute in enumerate((0, 5, 20, 40)):
        # One change of the minute it arrives in, and one more of the first minute.
        add_file(spark, f"{tmp_dir}/src", [
            rec(change("s", "c", {"id": 1}, lsn=i, ts_ms=ms + 60_000 * minute), 2 * i, ts=T0 + timedelta(minutes=minute)),
            rec(change("s", "c", {"id": 1}, lsn=i, ts_ms=ms), 2 * i + 1, ts=T0 + timedelta(minutes=minute))])
        run_until_caught_up(jobs.windowed_changes(read(spark, f"{tmp_dir}/src"), f"{tmp_dir}/out", f"{tmp_dir}/ck", trigger=ONCE))
    final = [(r.window_start, r.n) for r in spark.read.parquet(f"{tmp_dir}/out/final").orderBy("window_start").collect()]
    assert [n for _, n in final] == [3, 1, 1]
    totals = jobs.window_totals(spark, f"{tmp_dir}/out").orderBy("window_start").collect()
    assert [(r.n, r.dropped) for r in totals] == [(3, 2), (1, 0), (1, 0), (1, 0)]


def test_broker_options(tmp_dir):
    # File names and a password made up for the test.
    with open(f"{tmp_dir}/tls.properties", "w") as f:
        f.write("# brokers\nkeystore.location = /keys/client.p12\nkeystore.password=a=b\n")
    tls = serve.properties(f"{tmp_dir}/tls.properties")
    want = {"kafka.security.protocol": "SSL", "kafka.ssl.keystore.location": "/keys/client.p12",
            "kafka.ssl.keystore.password": "a=b"}
    assert tls_options(tls) == want
    assert want.items() <= kafka_options("b:9093", topics="t", tls=tls).items()
    args = serve.parser().parse_args(["sql", "kafka://b:9093", "/out", "--config", "/c", "--target", "kafka://b:9093"])
    assert args.target == "kafka://b:9093"
    bounds = broker_bounds("t", {0: 5}, {0: 9, 1: 7})
    assert json.loads(bounds["startingOffsets"]) == {"t": {"0": 5, "1": -2}}
    assert json.loads(bounds["endingOffsets"]) == {"t": {"0": 10, "1": 8}}
