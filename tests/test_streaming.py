import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from rillet.operators import batch_sql, cdc
from rillet.plans import cdc as cdc_plans
from rillet.plans import text as text_plans
from rillet.sources.records import RECORD_COLUMNS, RECORD_SCHEMA, topic_stream
from rillet.streaming import jobs
from rillet.streaming.incremental import incremental_run, run_until_caught_up, write_batch
from tests.helpers import at, change, rec, records

ONCE = {"availableNow": True}


def split_by_hour(spark, table_path, out_dir):
    """Write a record table as one file per arrival hour, oldest first."""
    recs = spark.read.schema(RECORD_SCHEMA).parquet(table_path)
    hours = [r.h for r in recs.select(F.date_trunc("hour", "timestamp").alias("h"))
             .distinct().orderBy("h").collect()]
    paths = []
    for i, h in enumerate(hours):
        tmp = f"{out_dir}/_w{i}"
        recs.where(F.date_trunc("hour", "timestamp") == h).coalesce(1).write.parquet(tmp)
        paths.append((tmp, i))
    return paths


def publish(paths, src, upto):
    """Copy the written files for the first ``upto`` hours into the watched folder."""
    os.makedirs(src, exist_ok=True)
    for tmp, i in paths[:upto]:
        dst = f"{src}/part{i:03d}.parquet"
        if os.path.exists(dst):
            continue
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        shutil.copyfile(f"{tmp}/{f}", dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def hourly(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("hourly"))
    return base, split_by_hour(spark, f"{sf001}/change_records.parquet", base)


def stream(spark, src):
    return topic_stream(spark, src, options={"maxFilesPerTrigger": "1",
                                             "pathGlobFilter": "*.parquet"})


def test_ingest_resumes_without_loss_or_duplicates(spark, sf001, hourly, tmp_dir):
    base, paths = hourly
    src = f"{tmp_dir}/src"
    publish(paths, src, 2)
    run_until_caught_up(jobs.ingest(stream(spark, src), f"{tmp_dir}/raw", f"{tmp_dir}/ck", ONCE))
    first = spark.read.parquet(f"{tmp_dir}/raw").count()
    publish(paths, src, len(paths))
    run_until_caught_up(jobs.ingest(stream(spark, src), f"{tmp_dir}/raw", f"{tmp_dir}/ck", ONCE))
    got = spark.read.parquet(f"{tmp_dir}/raw").select(*RECORD_COLUMNS)
    want = spark.read.parquet(f"{sf001}/change_records.parquet").dropDuplicates(
        ["topic", "partition", "offset"])
    assert 0 < first < got.count()
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_replayed_batch_leaves_one_copy(spark, hourly, tmp_dir):
    base, paths = hourly
    src = f"{tmp_dir}/src"
    publish(paths, src, 2)
    state = {"fail": True}

    def process(batch, batch_id):
        write_batch(batch.select("topic", "partition", "offset"), f"{tmp_dir}/out", batch_id)
        if batch_id == 1 and state["fail"]:
            state["fail"] = False
            raise RuntimeError("stopped after the write, before the commit")

    q = incremental_run(stream(spark, src), process, f"{tmp_dir}/ck", ONCE)
    with pytest.raises(Exception):
        run_until_caught_up(q)
    run_until_caught_up(incremental_run(stream(spark, src), process, f"{tmp_dir}/ck", ONCE))
    out = spark.read.parquet(f"{tmp_dir}/out")
    n_src = spark.read.parquet(src).count()
    assert out.count() == n_src
    assert sorted(r.batch_id for r in out.select("batch_id").distinct().collect()) == [0, 1]


def test_cdc_sql_stream_equals_batch_and_resumes(spark, sf001, hourly, tmp_dir):
    base, paths = hourly
    src = f"{tmp_dir}/src"
    schemas = cdc.declared_columns(spark.read.parquet(f"{sf001}/source_columns.parquet"))
    queries = batch_sql.registered_queries(spark.read.parquet(f"{sf001}/query_registry.parquet"))
    publish(paths, src, 1)

    def run():
        q = jobs.cdc_sql(stream(spark, src), queries, schemas, f"{tmp_dir}/out", f"{tmp_dir}/rej",
                         f"{tmp_dir}/ck", ONCE)
        run_until_caught_up(q)
    run()
    publish(paths, src, len(paths))
    run()
    got = spark.read.parquet(f"{tmp_dir}/out").select("query_id", "batch_start", "result")
    want = cdc_plans.cdc_sql(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    rej = spark.read.parquet(f"{tmp_dir}/rej")
    assert rej.count() == cdc_plans.cdc_rejects(spark, sf001).count()


def test_replica_resumes_and_matches_snapshot(spark, sf001, hourly, tmp_dir):
    base, paths = hourly
    src = f"{tmp_dir}/src"
    schemas = cdc.declared_columns(spark.read.parquet(f"{sf001}/source_columns.parquet"))
    for upto in (2, len(paths)):
        publish(paths, src, upto)
        run_until_caught_up(jobs.replica(stream(spark, src), schemas, f"{tmp_dir}/state",
                                         f"{tmp_dir}/rej", f"{tmp_dir}/ck", ONCE))
    got = jobs.read_replica(spark, f"{tmp_dir}/state", "shipments", schemas["shipments"])
    want = cdc_plans.cdc_table_snapshot(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_word_count_total_keeps_state_across_restarts(spark, sf001, tmp_dir):
    text = f"{sf001}/text_records.parquet"
    recs = spark.read.schema(RECORD_SCHEMA).parquet(text)
    src = f"{tmp_dir}/src"
    # Two deliveries in arrival order, as a topic is read.
    cut = "2026-03-02 10:00:00"
    halves = [recs.where(F.col("timestamp") < cut), recs.where(F.col("timestamp") >= cut)]
    for h in halves:
        h.coalesce(1).write.mode("append").parquet(src)
        run_until_caught_up(jobs.word_count_total(
            topic_stream(spark, src), f"{tmp_dir}/out", f"{tmp_dir}/ck", ONCE))
    out = spark.read.parquet(f"{tmp_dir}/out")
    last = out.agg(F.max("batch_id")).first()[0]
    got = out.where(F.col("batch_id") == last).select("word", "count")
    want = text_plans.word_count_total(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_words_and_publish_jobs_match_batch_queries(spark, sf001, tmp_dir):
    changes = topic_stream(spark, f"{sf001}/change_records.parquet")
    run_until_caught_up(jobs.stock_alerts(changes, f"{tmp_dir}/alerts", f"{tmp_dir}/ck1", ONCE))
    got = spark.read.parquet(f"{tmp_dir}/alerts").drop("batch_id")
    want = cdc_plans.cdc_stock_alerts(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    texts = f"{sf001}/text_records.parquet"
    run_until_caught_up(jobs.words_view(topic_stream(spark, texts), f"{tmp_dir}/words",
                                        f"{tmp_dir}/ck2", ONCE))
    got = spark.read.parquet(f"{tmp_dir}/words").select("batch_start", "word")
    want = text_plans.words_view_batches(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    run_until_caught_up(jobs.split_stamp_publish(topic_stream(spark, texts), "ops.words",
                                                 f"{tmp_dir}/pub", f"{tmp_dir}/ck3", ONCE))
    got = spark.read.parquet(f"{tmp_dir}/pub").select(
        "topic", "key", F.col("value").cast("string").alias("value"))
    want = text_plans.split_stamp_publish(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0

    run_until_caught_up(jobs.expr_chain(topic_stream(spark, texts), text_plans.UPPER_CHAIN,
                                        text_plans.UPPER_TOPIC, f"{tmp_dir}/upper",
                                        f"{tmp_dir}/ck4", ONCE))
    got = spark.read.parquet(f"{tmp_dir}/upper").select(
        "topic", F.col("value").cast("string").alias("value"))
    want = text_plans.expr_chain_stream(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_jobs_require_a_checkpoint(spark, sf001):
    stream_df = topic_stream(spark, f"{sf001}/change_records.parquet")
    with pytest.raises(ValueError):
        incremental_run(stream_df, lambda b, i: None, "")
    with pytest.raises(ValueError):
        jobs.mirror(stream_df, "", "/nowhere", "/nowhere-ckpt")


def test_live_status_counts_keep_state_across_restarts(spark, sf001, hourly, tmp_dir):
    base, paths = hourly
    src = f"{tmp_dir}/src"
    for upto in (1, len(paths)):
        publish(paths, src, upto)
        run_until_caught_up(jobs.live_status_counts(stream(spark, src), f"{tmp_dir}/state",
                                                    f"{tmp_dir}/out", f"{tmp_dir}/rej",
                                                    f"{tmp_dir}/ck", ONCE))
    out = spark.read.parquet(f"{tmp_dir}/out")
    last = out.agg(F.max("batch_id")).first()[0]
    got = out.where(F.col("batch_id") == last).drop("batch_id")
    want = cdc_plans.cdc_live_status_counts(spark, sf001)
    assert sorted(got.collect()) == sorted(want.collect())


def test_json_table_job_writes_readings_and_rejects(spark, sf001, tmp_dir):
    from rillet.plans import scanner as scanner_plans
    src = topic_stream(spark, f"{sf001}/json_records.parquet")
    run_until_caught_up(jobs.json_table(src, f"{tmp_dir}/t", f"{tmp_dir}/r", f"{tmp_dir}/ck", ONCE))
    got = spark.read.parquet(f"{tmp_dir}/t").drop("batch_id")
    want = scanner_plans.json_table(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    rej = spark.read.parquet(f"{tmp_dir}/r").drop("batch_id")
    assert rej.count() == scanner_plans.json_rejects(spark, sf001).count()


def test_cdc_sql_stream_holds_back_open_windows(spark, sf001, tmp_dir):
    """Files cut in the middle of 4-second windows: results still equal the replay."""
    recs = spark.read.schema(RECORD_SCHEMA).parquet(f"{sf001}/change_records.parquet")
    src = f"{tmp_dir}/src"
    # Cut points that fall inside 4-second windows.
    cuts = ["2026-03-02 09:00:01.5", "2026-03-02 10:30:02.7", "2026-03-02 11:45:03.1"]
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = recs
        if bounds[i]:
            part = part.where(F.col("timestamp") >= bounds[i])
        if bounds[i + 1]:
            part = part.where(F.col("timestamp") < bounds[i + 1])
        part.coalesce(1).write.parquet(f"{tmp_dir}/w{i}")
        f = [x for x in os.listdir(f"{tmp_dir}/w{i}") if x.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        shutil.copyfile(f"{tmp_dir}/w{i}/{f}", f"{src}/p{i}.parquet")
        os.utime(f"{src}/p{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    schemas = cdc.declared_columns(spark.read.parquet(f"{sf001}/source_columns.parquet"))
    queries = batch_sql.registered_queries(spark.read.parquet(f"{sf001}/query_registry.parquet"))
    # Stopped after two files with windows still open, looked at, then resumed.
    os.makedirs(f"{tmp_dir}/live")
    for files in (["p0", "p1"], ["p2", "p3"]):
        for f in files:
            shutil.copy2(f"{src}/{f}.parquet", f"{tmp_dir}/live/{f}.parquet")
        run_until_caught_up(jobs.cdc_sql(
            stream(spark, f"{tmp_dir}/live"), lambda: queries, schemas, f"{tmp_dir}/out",
            f"{tmp_dir}/rej", f"{tmp_dir}/ck", ONCE, pending_dir=f"{tmp_dir}/pending",
            topic="results", endpoint=f"{tmp_dir}/topic"))
        rest = jobs.open_windows_sql(spark, queries, schemas, f"{tmp_dir}/pending")
        assert rest.count() > 0
    done = spark.read.parquet(f"{tmp_dir}/out").select("query_id", "batch_start", "result")
    assert spark.read.parquet(f"{tmp_dir}/topic").count() == done.count()
    got = done.unionByName(rest)
    want = cdc_plans.cdc_sql(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_windowed_changes_hold_each_window_once_across_restarts(spark, sf001, hourly, tmp_dir):
    base, paths = hourly
    src = f"{tmp_dir}/src"
    for upto in (2, len(paths)):
        publish(paths, src, upto)
        run_until_caught_up(jobs.windowed_changes(stream(spark, src), f"{tmp_dir}/out",
                                                  f"{tmp_dir}/ck", trigger=ONCE))
    final = spark.read.parquet(f"{tmp_dir}/out/final")
    assert final.count() > 0 and final.groupBy("table_name", "window_start").count().where("count > 1").isEmpty()
    got = jobs.window_totals(spark, f"{tmp_dir}/out")
    want = cdc_plans.cdc_windowed_changes(spark, sf001)
    assert final.join(want, ["table_name", "window_start", "n"], "left_anti").isEmpty()
    assert got.groupBy("table_name", "window_start").count().where("count > 1").count() == 0
    assert got.exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_service_runs_queries_registered_between_runs(spark, tmp_dir):
    # Changes and queries made up for the test.
    from rillet import serve
    columns = [("s", "id", "bigint", 1, True)]
    spark.createDataFrame(columns, "table_name string, column_name string, data_type string, "
                          "position int, is_key boolean").write.parquet(
        f"{tmp_dir}/conf/source_columns.parquet")
    for i, text in enumerate(["SELECT count(*) AS n FROM s", "SELECT max(id) AS m FROM s"]):
        spark.createDataFrame([(i, "s", text)], "query_id int, table_name string, "
                              "query_text string").write.mode("append").parquet(
            f"{tmp_dir}/conf/query_registry.parquet")
        records(spark, [rec(change("s", "c", {"id": i}), 2 * i, ts=at(600 * i)),
                        rec(change("s", "c", {"id": i}), 2 * i + 1, ts=at(600 * i + 300))]
                ).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/src")
        serve.main(["sql", f"{tmp_dir}/src", f"{tmp_dir}/out", "--config", f"{tmp_dir}/conf", "--once"])
    got = spark.read.parquet(f"{tmp_dir}/out/messages")
    values = [json.loads(r.value) for r in got.collect()]
    assert sorted((v["query_id"], *v["row"].items()) for v in values) == [
        (0, ("n", 1)), (0, ("n", 1)), (0, ("n", 1)), (1, ("m", 0)), (1, ("m", 1))]
