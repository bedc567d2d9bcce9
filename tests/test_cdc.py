from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators import batch_sql, cdc, ordered
from rillet.sources.records import read_records
from tests.helpers import at, change, rec, records

SHIP_COLS = [("id", "bigint", True), ("status", "string", False),
             ("declared_value", "decimal(18,2)", False), ("created_at", "timestamp", False),
             ("priority", "string", False)]


def odd_records(spark):
    # Records made up for the test, several of them deliberately broken.
    ship = "shipments"
    rows = [
        rec("{\"payload\": {\"op\": \"c\"", 0, ts=at(0)),                      # truncated first
        rec(change(ship, "c", {"id": 1, "status": "CREATED",
                               "declared_value": Decimal("1234567890123456.78"),
                               "created_at": "2026-03-02T08:00:00.123456Z"}, lsn=10), 1, ts=at(0)),
        rec(change(ship, "u", {"id": 1, "status": "PICKED", "declared_value": None,
                               "priority": "high"}, lsn=11), 2, ts=at(1)),
        rec(change(ship, "u", {"id": 1, "status": "PICKED", "declared_value": None,
                               "priority": "high"}, lsn=11), 2, ts=at(1)),        # redelivered
        rec({"schema": {}, "payload": None}, 3, ts=at(1)),                      # no envelope
        rec("", 4, ts=at(2)),                                                   # empty
        rec(None, 5, key="{\"id\":1}", ts=at(2)),                               # tombstone
        rec(change(5, "c", {"id": 9}), 6, ts=at(2)),                            # table not a string
        rec(change(ship, "x", {"id": 9}), 7, ts=at(2)),                         # unknown op
        rec(change(ship, "d", None, {"id": 1}, lsn=12), 8, ts=at(5)),
        rec(change("couriers", "c", {"id": 3, "name": "n"}, lsn=13), 9, ts=at(5)),
        rec(b"{\"payload\": {\"op\": \"c\", \"source\": {\"table\": \"shipments\"}, "
            b"\"after\": {\"id\": 4, \"status\": \"\xff\"}}}", 10, ts=at(6)),   # invalid UTF-8
    ]
    return records(spark, rows)


def test_route_and_rejects(spark):
    recs = odd_records(spark)
    routed = {r.offset: (r.table_name, r.op, r.rejected) for r in cdc.route(recs).collect()}
    assert 5 not in routed                           # tombstones give no row
    assert routed[0] == (None, None, True)
    assert routed[1] == ("shipments", "c", False)
    assert routed[6] == (None, None, True)
    assert routed[7] == (None, None, True)
    assert routed[10] == ("shipments", "c", False)
    assert len(routed) == 10
    reasons = {r.offset: r.reason for r in cdc.rejects(recs).collect()}
    assert reasons == {0: "malformed", 3: "not_envelope", 4: "empty", 6: "not_envelope",
                       7: "not_envelope"}


def test_after_image_is_typed_and_exact(spark):
    ch = cdc.valid_changes(odd_records(spark), ["table_name", "op", "after"])
    rows = {r.offset: r for r in cdc.after_image(ch, "shipments", SHIP_COLS,
                                                 keep=["offset"]).collect()}
    assert set(rows) == {1, 2, 10}                  # deletes excluded, copies once
    assert rows[1].declared_value == Decimal("1234567890123456.78")
    assert rows[1].created_at.microsecond == 123456
    assert rows[1].priority is None                 # absent before the column appears
    assert rows[2].declared_value is None and rows[2].priority == "high"
    assert rows[10].status == "�"


def test_latest_per_key_ignores_late_older_change(spark):
    df = spark.createDataFrame(
        [("t", 1, 5, "new"), ("t", 1, 3, "old-late"), ("t", 2, 1, "x"), ("t", 2, 1, "x")],
        "table_name string, id long, lsn long, v string")
    got = {r.id: r.v for r in ordered.latest_per_key(df, ["table_name", "id"], ["lsn"], ["v"])
           .collect()}
    assert got == {1: "new", 2: "x"}


def test_cdc_sql_runs_each_query_per_batch(spark):
    ch = cdc.valid_changes(odd_records(spark), ["batch_start", "table_name", "op", "after"])
    queries = {"shipments": [(1, "SELECT status, count(*) AS n FROM shipments GROUP BY status"),
                             (2, "SELECT count(*) AS n FROM shipments;"),
                             (4, "SELECT status, row_number() OVER (ORDER BY id) AS r "
                                 "FROM shipments ORDER BY r LIMIT 1")],
               "returns": [(3, "SELECT count(*) AS n FROM returns")]}
    schemas = {"shipments": SHIP_COLS, "couriers": [("id", "bigint", True)]}
    got = sorted((r.query_id, r.batch_start.second, r.result)
                 for r in batch_sql.cdc_sql(ch, queries, schemas).collect())
    assert got == [
        (1, 0, '{"status":"CREATED","n":1}'),
        (1, 0, '{"status":"PICKED","n":1}'),
        (1, 4, '{"status":"�","n":1}'),
        (2, 0, '{"n":2}'),
        (2, 4, '{"n":1}'),
        (4, 0, '{"status":"CREATED","r":1}'),
        (4, 4, '{"status":"�","r":1}'),
    ]


def test_registry_ignores_repeated_text(spark):
    reg = spark.createDataFrame([(1, "t", "SELECT 1"), (2, "t", "SELECT 2"), (3, "t", "SELECT 1"),
                                 (4, "u", "SELECT 1")], "query_id int, table_name string, query_text string")
    assert batch_sql.registered_queries(reg) == {"t": [(1, "SELECT 1"), (2, "SELECT 2")],
                                                 "u": [(4, "SELECT 1")]}


ROWS = st.lists(st.tuples(
    st.integers(min_value=-2**63, max_value=2**63 - 1),
    st.one_of(st.none(), st.text(max_size=20)),
    st.one_of(st.none(), st.decimals(min_value=-10**15, max_value=10**15, places=2,
                                     allow_nan=False, allow_infinity=False))),
    min_size=1, max_size=20)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_encode_then_unwrap_gives_rows_back(spark, rows):
    schema = "id long, name string, amount decimal(18,2)"
    df = spark.createDataFrame(rows, schema)
    events = cdc.encode_changes(df, "accounts", ["id"], "r")
    cols = [("id", "bigint", True), ("name", "string", False), ("amount", "decimal(18,2)", False)]
    back = cdc.decode_changes(events, cols)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    keys = events.select(F.get_json_object("key", "$.id").cast("long").alias("k"))
    assert sorted(r.k for r in keys.collect()) == sorted(r[0] for r in rows)


def test_cdc_sql_passes_joins_rollups_sets_and_udfs_through(spark):
    from pyspark.sql.types import StringType
    spark.udf.register("shout", lambda s: None if s is None else s.upper() + "!", StringType())
    ch = cdc.valid_changes(odd_records(spark), ["batch_start", "table_name", "op", "after"])
    schemas = {"shipments": SHIP_COLS, "couriers": [("id", "bigint", True), ("name", "string", False)]}
    queries = {"shipments": [
        (1, "SELECT s.id, c.name FROM shipments s LEFT JOIN couriers c ON c.id = s.id + 2"),
        (2, "SELECT status, count(*) AS n FROM shipments GROUP BY ROLLUP(status)"),
        (3, "SELECT status FROM shipments UNION SELECT 'X' AS status"),
        (4, "SELECT status FROM shipments INTERSECT SELECT 'PICKED'"),
        (5, "SELECT shout(status) AS s FROM shipments WHERE id = 1"),
    ]}
    got = sorted((r.query_id, r.batch_start.second, r.result)
                 for r in batch_sql.cdc_sql(ch, queries, schemas).collect())
    assert got == sorted([
        (1, 0, '{"id":1,"name":null}'), (1, 0, '{"id":1,"name":null}'),
        (1, 4, '{"id":4,"name":null}'),
        (2, 0, '{"status":"CREATED","n":1}'), (2, 0, '{"status":"PICKED","n":1}'),
        (2, 0, '{"status":null,"n":2}'),
        (2, 4, '{"status":"�","n":1}'), (2, 4, '{"status":null,"n":1}'),
        (3, 0, '{"status":"CREATED"}'), (3, 0, '{"status":"PICKED"}'), (3, 0, '{"status":"X"}'),
        (3, 4, '{"status":"�"}'), (3, 4, '{"status":"X"}'),
        (4, 0, '{"status":"PICKED"}'),
        (5, 0, '{"s":"CREATED!"}'), (5, 0, '{"s":"PICKED!"}'),
    ])


def test_a_broken_registered_query_is_skipped(spark):
    ch = cdc.valid_changes(odd_records(spark), ["batch_start", "table_name", "op", "after"])
    queries = {"shipments": [(1, "SELECT no_such_column FROM shipments"),
                             (2, "SELEC oops"),
                             (3, "SELECT count(*) AS n FROM shipments")]}
    got = sorted((r.query_id, r.result) for r in
                 batch_sql.cdc_sql(ch, queries, {"shipments": SHIP_COLS}).collect())
    assert got == [(3, '{"n":1}'), (3, '{"n":2}')]


def test_repeated_keys_are_not_malformed(spark):
    # Values made up for the test; the second is deliberately truncated.
    recs = records(spark, [rec('{"a":1,"a":2}', 0), rec('{"a":', 1), rec("null", 2)])
    reasons = {r.offset: r.reason for r in cdc.rejects(recs).collect()}
    assert reasons == {0: "not_envelope", 1: "malformed", 2: "not_envelope"}


def test_field_given_twice_in_a_row_image_keeps_its_last_value(spark, tmp_dir):
    # A change with a deliberately repeated field, made up for the test.
    text = ('{"payload":{"after":{"id":1,"status":"old","status":"new"},"op":"c",'
            '"source":{"table":"shipments","lsn":1,"ts_ms":0}}}')
    records(spark, [rec(text, 0)]).write.parquet(f"{tmp_dir}/records")
    ch = cdc.valid_changes(read_records(spark, f"{tmp_dir}/records"))
    rows = cdc.after_image(ch, "shipments", SHIP_COLS).collect()
    assert [(r.id, r.status) for r in rows] == [(1, "new")]
