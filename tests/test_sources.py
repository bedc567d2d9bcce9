import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators import keyed
from rillet.plans import text as text_plans
from rillet.sources.records import kafka_options, topic_replay
from tests.helpers import at, rec, records


def test_kafka_options_prefix_tls_and_need_topics():
    # Settings made up for the test.
    opts = kafka_options("b1:9093", topics=["a", "b"],
                         tls={"truststore.location": "/t.jks", "keystore.password": "x"})
    assert opts["subscribe"] == "a,b"
    assert opts["kafka.security.protocol"] == "SSL"
    assert opts["kafka.ssl.truststore.location"] == "/t.jks"
    assert "kafka.ssl.endpoint.identification.algorithm" not in opts
    assert opts["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        kafka_options("b1:9093")


def test_topic_replay_bounds_and_copies(spark):
    rows = [rec("a", o, topic="x", partition=p) for p in (0, 1) for o in range(5)]
    rows += [rec("a", 2, topic="x", partition=0), rec("z", 0, topic="other")]
    df = records(spark, rows)
    got = topic_replay(df, "x", start={0: 1, 1: 0}, end={0: 3, 1: 1})
    assert sorted((r.partition, r.offset) for r in got.collect()) == \
        [(0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]
    assert topic_replay(df, "x").count() == 10


KEYS = st.lists(st.tuples(st.integers(0, 30), st.text(max_size=3)), max_size=25)


@settings(max_examples=10, deadline=None)
@given(KEYS, KEYS)
def test_reconcile_then_apply_leaves_nothing_to_do(spark, desired_rows, actual_rows):
    desired = spark.createDataFrame(desired_rows, "k long, v string").dropDuplicates(["k"])
    actual = spark.createDataFrame(actual_rows, "k long, v string").dropDuplicates(["k"])
    plan = keyed.reconcile(desired, actual, ["k"])
    applied = keyed.keyed_insert(
        keyed.keyed_delete(actual, plan.where("action = 'delete'").select("k"), ["k"]),
        plan.where("action = 'add'").select("k", "v"))
    assert keyed.reconcile(desired, applied, ["k"]).count() == 0


def test_per_batch_counts_sum_to_the_total(spark, tmp_dir):
    lines = ["a b", "b  c", "", "   ", "a\tb c ", "c"]
    rows = [rec(v, i, ts=at(i * 3)) for i, v in enumerate(lines)]
    records(spark, rows).write.parquet(f"{tmp_dir}/text_records.parquet")
    per_batch = (text_plans.word_count_per_batch(spark, tmp_dir)
                 .groupBy("word").agg(F.sum("count").alias("count")))
    total = text_plans.word_count_total(spark, tmp_dir)
    assert sorted(per_batch.collect()) == sorted(total.collect())


def test_text_and_csv_readers_stream_new_files_once(spark, tmp_dir):
    # Notes and listings made up for the test.
    from rillet.sources.files import csv_scan, text_scan
    from rillet.streaming.incremental import incremental_run, run_until_caught_up, write_batch
    notes, listing = f"{tmp_dir}/notes", f"{tmp_dir}/listing"
    os.makedirs(notes)
    os.makedirs(listing)

    def run(reader, out, ckpt):
        q = incremental_run(reader, lambda b, i: write_batch(b, out, i), ckpt,
                            {"availableNow": True})
        run_until_caught_up(q)

    for i, (lines, rows) in enumerate([("a\r\nb\n", "\ufeffx;1\r\ny;\r\n"), ("c\rd\n", "z;3\r\n")]):
        with open(f"{notes}/n{i}.txt", "w", newline="") as f:
            f.write(lines)
        with open(f"{listing}/l{i}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(rows)
        run(text_scan(spark, notes, streaming=True), f"{tmp_dir}/t", f"{tmp_dir}/ct")
        run(csv_scan(spark, listing, "name string, tasks int", streaming=True),
            f"{tmp_dir}/c", f"{tmp_dir}/cc")
    got = sorted(r.value for r in spark.read.parquet(f"{tmp_dir}/t").collect())
    assert got == ["a", "b", "c", "d"]
    got = sorted((r.name, r.tasks) for r in spark.read.parquet(f"{tmp_dir}/c").collect())
    assert got == [("x", 1), ("y", None), ("z", 3)]
