import json

from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.operators import connectors, scanner
from tests.helpers import rec, records


def test_kinds_and_last_wins(spark):
    # A message made up for the test.
    df = spark.createDataFrame([('{"a":1,"a":2.0,"b":"7","c":null,"d":[1],"e":{"x":1},'
                                 '"f":false,"g":123456789012345678901234,"h":1e3}',)], "t string")
    got = {r.key: r.kind for r in df.select(F.explode(J.object_entries(F.col("t"))).alias("e"))
           .select(F.col("e.key").alias("key"),
                   J.variant_kind(F.col("e.value"), F.col("e.raw")).alias("kind")).collect()}
    assert got == {"a": "fraction", "b": "string", "c": "null", "d": "array", "e": "object",
                   "f": "boolean", "g": "integer", "h": "fraction"}


def test_overlay_keeps_types_and_replaces(spark):
    # Connector settings made up for the test.
    df = spark.createDataFrame([("n1", '{"connector.class":"old","database.port":5432,"k":"v"}'),
                                ("n2", None), ("n3", "[1,2]"), ("n4", '{"a":1')],
                               "name string, config string")
    got = {r.name: r.config for r in connectors.json_overlay(df).collect()}
    assert json.loads(got["n1"]) == {"connector.class": connectors.CONNECTOR_CLASS,
                                     "database.port": 5432, "k": "v", "slot.name": "n1"}
    assert got["n2"] is None and got["n3"] is None and got["n4"] is None


def test_service_payload_lifts_inner_config(spark):
    # Connector settings made up for the test.
    df = spark.createDataFrame([("c1", '{"a":"1","config":{"a":"2","b":3},"c":"x"}'),
                                ("c2", "not json")], "name string, config string")
    got = {r.name: json.loads(r.body) for r in connectors.service_payload(df).collect()}
    assert got == {"c1": {"name": "c1", "a": "2", "b": 3, "c": "x"}}


def test_schema_inference_rules(spark):
    # Messages made up for the test.
    msgs = ['{"a":1,"b":1,"c":null,"d":"2024-01-01T00:00:00Z","e":[1],'
            '"f":123456789012345678901234,"g":true,"h":{"i":[{"j":1.5}]}}',
            '{"a":1.5,"b":"x"}', '[1,2]', '']
    df = records(spark, [rec(m, i) for i, m in enumerate(msgs)])
    got = {r.path: r.type for r in scanner.infer_schema(scanner.messages(df), 6).collect()}
    assert got == {"a": "double", "b": "string", "c": "string", "d": "string", "e": "array",
                   "e[]": "bigint", "f": "decimal(24,0)", "g": "boolean", "h": "struct",
                   "h.i": "array", "h.i[]": "struct", "h.i[].j": "double"}


def test_typed_readings_and_rejects(spark):
    # Readings made up for the test, some deliberately broken.
    msgs = ['{"device":"d1","seq":1,"reading":"n/a","tags":["x","x"],"loc":{"wh":"W","bay":3},'
            '"at":"2026-03-02T08:00:00.000001Z","big":123456789012345678901234,"ok":true,'
            '"meta":{"fw":"1.2"},"reading":4}',
            '{"device":"d2","reading":2.5,"loc":null}', '{"device":', '', None, '[1]']
    df = records(spark, [rec(m, i) for i, m in enumerate(msgs)])
    m = scanner.messages(df)
    rows = {r.offset: r for r in scanner.typed_readings(m).collect()}
    assert set(rows) == {0, 1}
    r0 = rows[0]
    assert (r0.device, r0.seq, r0.reading, r0.loc_wh, r0.loc_bay, r0.fw, r0.ok) == \
        ("d1", 1, 4.0, "W", 3, "1.2", True)
    assert r0.at.microsecond == 1 and str(r0.big) == "123456789012345678901234"
    assert rows[1].reading == 2.5 and rows[1].loc_wh is None
    reasons = {r.offset: r.reason for r in m.where(~F.col("is_object"))
               .select("offset", scanner.reject_reason().alias("reason")).collect()}
    assert reasons == {2: "malformed", 3: "empty", 4: "null", 5: "not_object"}


def test_json_table_infers_union_of_fields(spark):
    # Messages made up for the test.
    df = spark.createDataFrame([('{"a":1,"b":{"c":"x"}}',), ('{"a":2.5,"d":[true]}',), ("[1]",),
                                ("oops",)], "value string")
    out = scanner.json_table(df)
    assert out.schema.simpleString() == \
        "struct<a:double,b:struct<c:string>,d:array<boolean>>"
    assert sorted(r.a for r in out.collect()) == [1.0, 2.5]


def test_schema_covers_repeated_fields_and_odd_names(spark):
    # Messages made up for the test.
    msgs = ['{"a":1,"a":2,"b":{"c":{"d":1}}}', '{"a>>":1,"b":{"c":{"e":"[{\\"[{"}}}',
            '{"x.y":1,"z[]":{"k.l":[[true]]}}']
    lines = spark.createDataFrame([(m,) for m in msgs], "value string")
    m = scanner.lines_as_messages(lines)
    assert scanner.nesting_depth(m) == 4
    got = {r.path: r.type for r in scanner.infer_schema(m, 4).collect()}
    assert got == {"a": "bigint", "b": "struct", "b.c": "struct", "b.c.d": "bigint",
                   "a>>": "bigint", "b.c.e": "string", "x.y": "bigint", "z[]": "struct",
                   "z[].k.l": "array", "z[].k.l[]": "array", "z[].k.l[][]": "boolean"}
    assert scanner.inferred_schema(lines).simpleString() == (
        "struct<a:bigint,a>>:bigint,b:struct<c:struct<d:bigint,e:string>>,x.y:bigint,"
        "z[]:struct<k.l:array<array<boolean>>>>")


def test_settings_keep_numbers_as_written(spark):
    # Connector settings made up for the test.
    config = ('{"a":1.10,"b":1e3,"c":1234567890123456.78,"d":"5 \\\\","e":"say \\"7\\"",'
              '"f":{"g":2.50,"h":"2.50"},"i":true,"j":null,"k":-0.0}')
    df = spark.createDataFrame([("n", config), ("bad", '{"a":01'), ("none", None)],
                               "name string, config string")
    got = {r.setting: r.value for r in connectors.config_settings(df).collect()}
    assert got == {"a": "1.10", "b": "1e3", "c": "1234567890123456.78", "d": "5 \\",
                   "e": 'say "7"', "f": '{"g":2.50,"h":"2.50"}', "i": "true", "j": None,
                   "k": "-0.0"}
