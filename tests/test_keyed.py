import json

from rillet.operators import connectors as C
from rillet.operators import keyed
from rillet.plans import connectors as plans


def test_update_delete_insert_semantics(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (2, "b2")], "k long, v string")
    rows = spark.createDataFrame([(2, None), (9, "x"), (None, "y")], "k long, v string")
    got = sorted(keyed.keyed_update(table, rows, ["k"]).collect(), key=str)
    assert got == sorted([(1, "a"), (2, None), (None, "n"), (2, None)], key=str)
    got = sorted(keyed.keyed_delete(table, rows, ["k"]).collect(), key=str)
    assert got == sorted([(1, "a"), (None, "n")], key=str)
    assert keyed.keyed_insert(table, rows).count() == 7


def test_reconcile_and_rebuild(spark):
    desired = spark.createDataFrame([("a", "1"), ("b", "2")], "name string, config string")
    actual = spark.createDataFrame([("b",), ("c",)], "name string")
    got = sorted(tuple(r) for r in keyed.reconcile(desired, actual, ["name"]).collect())
    assert got == [("add", "a", "1"), ("delete", "c", None)]
    empty = spark.createDataFrame([], "name string")
    assert keyed.reconcile(desired, empty, ["name"]).count() == 2
    got = keyed.rebuild(desired, actual, ["name"]).orderBy("phase", "name").collect()
    assert [(r.phase, r.action, r.name) for r in got] == \
        [(1, "delete", "b"), (1, "delete", "c"), (2, "add", "a"), (2, "add", "b")]


def overlay_py(config, name):
    try:
        obj = json.loads(config) if config is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    obj = dict(obj)
    obj.pop(C.CLASS_KEY, None)
    obj.pop(C.SLOT_KEY, None)
    obj[C.CLASS_KEY] = C.CONNECTOR_CLASS
    obj[C.SLOT_KEY] = name
    return obj


def replay_py(conn, reqs):
    """Sequential replay of the request log, the plain definition."""
    rows = [[r.name, json.loads(r.config) if r.config else r.config] for r in conn]
    seen = set()
    log = []
    for r in reqs:
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        log.append(r)
    for r in sorted(log, key=lambda r: (r.requested_at, r.request_id)):
        if r.name is None:
            continue
        new = overlay_py(r.config, r.name)
        if r.action == "add" and new is not None:
            rows.append([r.name, new])
        elif r.action == "update" and new is not None:
            for row in rows:
                if row[0] == r.name:
                    row[1] = new
        elif r.action == "delete":
            rows = [row for row in rows if row[0] != r.name]
    return sorted((n, json.dumps(c, sort_keys=True) if isinstance(c, dict) else c) for n, c in rows)


def normalise(rows):
    out = []
    for r in rows:
        try:
            c = json.loads(r.config) if r.config is not None else None
        except ValueError:
            c = r.config
        out.append((r.name, json.dumps(c, sort_keys=True) if isinstance(c, dict) else c))
    return sorted(out)


def test_request_replay_matches_sequential_definition(spark, sf001, odd):
    for d in (sf001, odd):
        conn = spark.read.parquet(f"{d}/connectors.parquet").collect()
        reqs = spark.read.parquet(f"{d}/connector_requests.parquet").collect()
        got = normalise(plans.connector_requests_apply(spark, d).collect())
        assert got == replay_py(conn, reqs), d


def test_update_last_request_wins_and_is_no_upsert(spark, sf001):
    conn = spark.read.parquet(f"{sf001}/connectors.parquet").collect()
    reqs = spark.read.parquet(f"{sf001}/connector_requests.parquet").collect()
    latest = {}
    for r in reqs:
        if r.action != "update" or r.name is None or overlay_py(r.config, r.name) is None:
            continue
        k = (r.requested_at, r.request_id)
        if r.name not in latest or k > latest[r.name][0]:
            latest[r.name] = (k, overlay_py(r.config, r.name))
    want = []
    for r in conn:
        if r.name in latest:
            want.append((r.name, json.dumps(latest[r.name][1], sort_keys=True)))
        else:
            want.append((r.name, json.dumps(json.loads(r.config), sort_keys=True)
                         if r.config else r.config))
    assert normalise(plans.connector_update(spark, sf001).collect()) == sorted(want)


def test_sync_adds_one_row_per_name(spark, odd):
    got = plans.connector_sync(spark, odd).collect()
    names = [r.name for r in got]
    assert len(names) == len(set(names))
    run = {r.name for r in spark.read.parquet(f"{odd}/running_connectors.parquet").collect()}
    des = {r.name for r in spark.read.parquet(f"{odd}/connectors.parquet").collect()}
    assert {r.name for r in got if r.action == "add"} == des - run
    assert {r.name for r in got if r.action == "delete"} == run - des


def test_quarantine_rows_match_problem_list(spark, odd):
    conn = spark.read.parquet(f"{odd}/connectors.parquet").select("name", "config")
    quarantined = C.invalid_rows(conn)
    names_with_problems = {r.name for r in C.config_problems(conn).collect()}
    assert {r.name for r in quarantined.collect()} == names_with_problems


def ignored_py(conn, reqs):
    rows = [r.name for r in conn]
    seen, log = set(), []
    for r in reqs:
        if r.request_id not in seen:
            seen.add(r.request_id)
            log.append(r)
    out = []
    for r in sorted(log, key=lambda r: (r.requested_at, r.request_id)):
        if r.name is None:
            out.append((r.request_id, "null_name"))
            continue
        obj = overlay_py(r.config, r.name)
        if r.action == "add":
            if obj is None:
                out.append((r.request_id, "invalid_config"))
            else:
                rows.append(r.name)
        elif r.action == "update":
            if r.config is None:
                out.append((r.request_id, "null_config"))
            elif obj is None:
                out.append((r.request_id, "invalid_config"))
            elif r.name not in rows:
                out.append((r.request_id, "unknown_name"))
        elif r.action == "delete":
            if r.name not in rows:
                out.append((r.request_id, "unknown_name"))
            rows = [n for n in rows if n != r.name]
    return sorted(out)


def test_ignored_requests_match_sequential_definition(spark, sf001, odd):
    for d in (sf001, odd):
        conn = spark.read.parquet(f"{d}/connectors.parquet").collect()
        reqs = spark.read.parquet(f"{d}/connector_requests.parquet").collect()
        got = sorted((r.request_id, r.reason)
                     for r in plans.connector_requests_ignored(spark, d).collect())
        assert got == ignored_py(conn, reqs), d


def test_resulting_tables_and_messages_are_written(spark, sf001, tmp_dir):
    from rillet.sinks.topics import publish_rows, write_messages
    out = plans.connector_add(spark, sf001)
    C.write_table(out, f"{tmp_dir}/connectors")
    assert spark.read.parquet(f"{tmp_dir}/connectors").count() == out.count()
    run = spark.read.parquet(f"{sf001}/running_connectors.parquet")
    write_messages(publish_rows(run, "ops.connector-listing"), f"{tmp_dir}/topic")
    back = spark.read.parquet(f"{tmp_dir}/topic")
    assert back.count() == run.count()
    assert {r.topic for r in back.collect()} == {"ops.connector-listing"}


def test_sync_sets_only_the_connector_class(spark):
    # Connector rows made up for the test.
    desired = spark.createDataFrame([("a", '{"k":"v","slot.name":"s"}'), ("a", None), ("b", None),
                                     ("c", '{"k":1}')], "name string, config string")
    running = spark.createDataFrame([("c", "RUNNING"), ("d", "FAILED")], "name string, state string")
    got = {r.name: (r.action, json.loads(r.config) if r.config else None)
           for r in C.sync(desired, running).collect()}
    assert got == {"a": ("add", {"k": "v", "slot.name": "s", C.CLASS_KEY: C.CONNECTOR_CLASS}),
                   "b": ("add", None), "d": ("delete", None)}
