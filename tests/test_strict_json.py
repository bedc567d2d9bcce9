"""What counts as a JSON message or change event: the whole text, and JSON only."""

import pytest
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.operators import cdc, scanner
from tests.helpers import rec, records

# Deliberately broken texts made up for the test, around an object O, with the expected reason.
BROKEN = {"O junk": "malformed", "O}": "malformed", "O]": "malformed", "O{}": "malformed", "O,O": "malformed",
          "O,{}]": "malformed", "],[O": "malformed", "O O": "malformed", "[O": "malformed", "NaN": "malformed",
          "'x'": "malformed", "[O]": "not_object", "1": "not_object", '"O"': None, "null": "not_object",
          "{}": "object", " O\n": "object", "{'a':1}": "malformed", '{"a":NaN}': "malformed", '{"a":01}': "malformed",
          '{"a":1,"a":2}': "object"}


@pytest.mark.parametrize("obj", ['{"device":"d"}'])
def test_scanner_messages(spark, obj):
    texts = {k.replace("O", obj): v for k, v in BROKEN.items() if v}
    msgs = scanner.messages(records(spark, [rec(t, i) for i, t in enumerate(texts)]))
    got = {r.text: "object" if r.is_object else r.reason
           for r in msgs.select("text", "is_object", scanner.reject_reason().alias("reason")).collect()}
    assert got == texts
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    assert {r.text for r in scanner.lines_as_messages(lines).where("is_object").collect()} == {
        t for t, v in texts.items() if v == "object"}


def test_change_events(spark):
    event = '{"payload":{"source":{"table":"couriers","lsn":1},"op":"d","before":{"id":1}}}'
    texts = {k.replace("O", event): v for k, v in BROKEN.items() if v}
    texts |= {event.replace('"', "'"): "malformed", event: "valid", f" {event}\n": "valid"}
    recs = records(spark, [rec(t, i) for i, t in enumerate(texts)])
    assert {r.text for r in cdc.parse_changes(recs).where("valid").collect()} == {event, f" {event}\n"}
    reasons = {r.raw: r.reason for r in cdc.rejects(recs).collect()}
    assert reasons == {t: "malformed" if v == "malformed" else "not_envelope" for t, v in texts.items()
                       if event not in t.strip() or t.strip() != event}


def test_numbers_compare_by_value_at_any_length_and_depth(spark):
    equal = [("10", "1e1"), ("10", "10.00"), ("0", "-0.0"), ("0.001", "1E-3"), ('{"a":[1e1],"b":2}', '{"b":2.0,"a":[10]}')]
    different = [("0.0000000000000001", "0.0000000000000002"), ("123456789012345678901234567", "123456789012345678901234568"),
                 ("5", '"5"'), ("1", "-1"), ("true", '"true"'), ('{"a":0.10}', '{"a":"0.1"}'), ("100", "10")]
    rows = [(f'{{"v":{a}}}', f'{{"v":{b}}}', same) for pairs, same in ((equal, True), (different, False)) for a, b in pairs]

    def value(c):
        return J.comparable(F.from_json(J.mark_scalars(F.col(c)), "map<string,string>")["v"])

    for r in spark.createDataFrame(rows, "a string, b string, same boolean").select(
            "a", "b", "same", (value("a") == value("b")).alias("got")).collect():
        assert r.got == r.same, r
