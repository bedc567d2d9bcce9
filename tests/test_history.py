"""Histories of captured rows, on small records made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from rillet.operators import batch_sql, cdc
from tests.helpers import T0, at, change, rec, records

LOG = "batch_id long, topic string, partition int, from_offset long, to_offset long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_queries_run_from_the_batch_after_their_registration(spark):
    text = "SELECT count(*) AS n FROM s"
    registry = spark.createDataFrame(
        [(1, "s", text, at(6)), (2, "s", text, at(3)), (3, "s", "SELECT nothing FROM s", at(0))],
        "query_id int, table_name string, query_text string, registered_at timestamp")
    df = records(spark, [rec(change("s", "c", {"id": i}), i, ts=at(4 * i)) for i in range(3)])
    ch = cdc.valid_changes(df, ["batch_start", "table_name", "op", "after"])
    out = batch_sql.service_results(ch, registry, {"s": [("id", "bigint", True)]})
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    values = [json.loads(r.value) for r in batch_sql.result_messages(out, "o").collect()]
    assert sorted(values, key=repr) == [
        {"query_id": 2, "batch_ms": start + 4000 * i, "row": {"n": 1}} for i in range(3)]


def test_queries_on_current_tables(spark):
    tables = {"a": spark.createDataFrame([(1, None), (2, "x")], "id long, s string"),
              "b": spark.createDataFrame([(2,)], "id long")}
    queries = {"a": [(1, "SELECT a.* FROM a JOIN b USING (id)"), (2, "SELECT bad FROM a")],
               "b": [(3, "SELECT max(s) AS m, count(*) AS n FROM a")], "c": [(4, "SELECT 1")]}
    got = batch_sql.current_sql(spark, tables, queries)
    assert rows(got) == [(1, '{"id":2,"s":"x"}'), (3, '{"m":"x","n":2}')]
    assert got.where(F.col("query_id") == 4).count() == 0
